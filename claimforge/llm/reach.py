"""Exact bounds for pruning a group's similarity candidates without pairwise comparisons.

A set's overlap is limited to shingles that also occur in its candidate matches. This gives an
upper bound on the size of a similar set, called its `reach`. In any similar pair, the smaller set
has a reach of at least its own size. A member can therefore be pruned if its reach is below the
size of the smallest such set in its group.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, zeroifnull

from claimforge.llm.shingles import shingle_sets
from claimforge.llm.steps import Store
from claimforge.llm.words import make_text_udf
from claimforge.operators.skew import skew_aware_join

MEMBER_KEY = ["group", "doc_id"]

_SHINGLE_KEY = ["group", "shingle"]


@dataclass(frozen=True)
class CandidateFilter:
    """Prunes group members (group, doc_id, n_shingles, family) using their text in `texts`."""

    texts: DataFrame
    width: int
    threshold: Fraction
    store: Store

    def of_any_member(self, members: DataFrame) -> DataFrame:
        """Return members that may be similar to another member of their group."""
        by_shingle = self._uses(members).groupBy(*_SHINGLE_KEY)
        doc_frequencies = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_users")
        )
        unique_shingles = doc_frequencies.where(col("n_users") == 1)
        return self._within(
            members, unique_shingles, col("n_shingles") - zeroifnull("count")
        )

    def of_another_family(self, members: DataFrame) -> DataFrame:
        """Return members that may match a member of another cluster (`family`) in their group."""
        postings = self._uses(members)
        is_common = (F.min("family") < F.max("family")).alias("is_common")
        common_shingles = self.store(
            postings.groupBy(*_SHINGLE_KEY).agg(is_common).where("is_common")
        )
        shared_postings = skew_aware_join(
            postings, common_shingles, _SHINGLE_KEY, "left_semi", nulls_match=True
        )
        return self._within(members, shared_postings, zeroifnull("count"))

    def _uses(self, members: DataFrame) -> DataFrame:
        shingle_udf = make_text_udf(
            partial(_shingle_lists, width=self.width), "array<long>"
        )
        shingle = explode(shingle_udf(col("text"))).alias("shingle")
        return members.join(self.texts, "doc_id").select(*MEMBER_KEY, "family", shingle)

    def _within(
        self, members: DataFrame, postings: DataFrame, max_overlap: Column
    ) -> DataFrame:
        """Apply the size bound. `max_overlap` derives from each member's `count` of `postings`."""
        counted = members.join(
            postings.groupBy(*MEMBER_KEY).count(), MEMBER_KEY, "left"
        )
        size, (numerator, denominator) = (
            col("n_shingles"),
            self.threshold.as_integer_ratio(),
        )
        max_match_size = (
            floor(max_overlap * (numerator + denominator) / numerator) - size
        )
        bounds = self.store(
            counted.select(*members.columns, max_match_size.alias("reach"))
        )
        smaller_candidates = bounds.where(col("reach") >= size)
        min_sizes = smaller_candidates.groupBy("group").agg(F.min(size).alias("least"))
        candidates = skew_aware_join(
            bounds, min_sizes, ["group"], nulls_match=True
        ).where("reach >= least")
        return candidates.select(members.columns)


def _shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    sets = [shingles.view("int64") for shingles in shingle_sets(texts, width)]
    return pa.array(sets, pa.list_(pa.int64()))
