"""Near-duplicate detection: a chosen-path similarity join over MinHash sketches.

1. Sketch each text, and collapse texts with identical shingle sets into a single numbered node.
2. `chosen_path` builds groups of candidate sets. Only ids and node hashes are shuffled.
3. `group_links` verifies matches on the full shingle sets, rebuilt from the candidates' texts.
4. Label each text with the smallest doc_id in its set's connected component.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from claimforge.llm.chosen_path import candidate_groups
from claimforge.llm.group_links import linked_components
from claimforge.llm.shingles import SKETCH_TYPE, sketch_texts
from claimforge.llm.steps import stored, workspace
from claimforge.llm.words import sanitize_text, make_text_udf
from claimforge.operators.key_filter import prefilter_for_join
from claimforge.operators.skew import skew_aware_join

# The text hash distinguishes rows that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. There are no false positives. A pair exactly at the threshold is found with
    probability `recall` even at the maximum path depth, and with much higher probability
    otherwise. `leaf_size` and `block_size` only control how many sets are compared at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 128
    block_size: int = 256

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )
        if min(self.shingle_words, self.leaf_size, self.block_size) < 1:
            raise ValueError("sizes must be positive")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    `component_id` is the smallest id in the row's connected component, and `kept` is true when it
    equals the row's doc_id. Null, empty and blank texts never match. Rows with a null id never
    match and are always kept. Identical rows get the same result. Different texts that share an
    id are matched independently; a shared id alone does not link them.
    """
    return _label_components(docs, similarity).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop rows whose connected component contains a smaller id, preserving all columns."""
    duplicates = _label_components(docs, similarity).where(~col("kept"))
    duplicate_keys = stored(
        duplicates.select(*_DOCUMENT_KEY).toDF("copy_id", "copy_hash")
    )
    same_text = xxhash64(sanitize_text(docs["text"])) == duplicate_keys["copy_hash"]
    return docs.join(
        duplicate_keys,
        (docs["doc_id"] == duplicate_keys["copy_id"]) & same_text,
        "left_anti",
    )


def _label_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the result of `find_near_duplicates`, including each row's `text_hash`."""
    width = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    doc_id = col("doc_id")
    text = sanitize_text(col("text"))
    docs = docs.select(
        doc_id.cast("long"), xxhash64(text).alias("text_hash"), text.alias("text")
    )
    sketch = make_text_udf(partial(sketch_texts, width=width), SKETCH_TYPE)(col("text"))
    with workspace(docs.sparkSession) as store:
        sketches = store(
            docs.withColumn("text", sketch).select(*_DOCUMENT_KEY, "text.*")
        )
        eligible = sketches.where(doc_id.isNotNull() & (col("n_shingles") > 0))
        representatives = eligible.groupBy("digest").agg(
            F.min(struct(*_DOCUMENT_KEY)).alias("first")
        )
        # Materialize the ids before use so that a task retry cannot reassign them.
        node_id = monotonically_increasing_id().alias("node")
        nodes = store(representatives.select("digest", "first.*", node_id))
        node_lookup = nodes.drop("digest")
        node_as_doc_id = col("node").alias("doc_id")
        # Deduplicate before dropping the join keys so that distinct() reuses the join's shuffle.
        sets = eligible.drop("digest").join(node_lookup, _DOCUMENT_KEY).distinct()
        sets = store(sets.select(node_as_doc_id, "n_shingles", "tokens"))

        members = candidate_groups(
            sets, similarity.threshold, similarity.recall, similarity.leaf_size, store
        )
        # Materialize the candidates separately to avoid shuffling the texts of other documents.
        candidates = store(
            node_lookup.join(members.select(doc_id.alias("node")), "node", "left_semi")
        )
        texts = prefilter_for_join(docs, candidates, _DOCUMENT_KEY).join(
            candidates, _DOCUMENT_KEY
        )
        texts = store(texts.distinct().select(node_as_doc_id, "text"))
        components = linked_components(
            members, texts, width, threshold, similarity.block_size, store
        )

        cluster_id = coalesce("component", "node").alias("family")
        clusters = store(
            nodes.join(components, "node", "left").select("digest", doc_id, cluster_id)
        )
        min_doc_ids = clusters.groupBy("family").agg(F.min(doc_id).alias("component"))
        labels = skew_aware_join(
            clusters, min_doc_ids, ["family"], nulls_match=True
        ).drop("doc_id", "family")
        component = when(doc_id.isNotNull(), coalesce("component", doc_id))
        labeled = skew_aware_join(
            sketches, labels, ["digest"], "left", nulls_match=True
        )
        is_kept = doc_id.eqNullSafe(component).alias("kept")
        return stored(
            labeled.select(
                *_DOCUMENT_KEY, "n_shingles", component.alias("component_id"), is_kept
            )
        )
