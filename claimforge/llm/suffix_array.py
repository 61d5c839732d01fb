"""Distributed suffix array construction and repeated substring detection over many sequences.

Input rows are (sequence, symbols): a unique, sortable key and an array of sortable symbols. A
suffix is keyed by (sequence, offset) and never crosses a sequence boundary. Identical suffixes
are ordered by that key.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    last,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)

from claimforge.llm.steps import Store, compute_slice_size
from claimforge.operators.ordered import OrderedGroups, preceding_max, row_number
from claimforge.operators.skew import SALT_BUCKETS_PER_TASK

MAX_BLOCK_ROWS = 200_000
BLOCKS_PER_MERGE = 512

_SUFFIX_KEY = ["sequence", "offset"]


def build_suffix_array(sequences: DataFrame, store: Store) -> DataFrame:
    """Return one row per suffix of the materialized sequences: sequence, offset, rank and lcp.

    `rank` is the zero-based position in sorted order. `lcp` is the length of the longest common
    prefix (LCP) with the suffix at the previous rank.
    """
    return store(_with_lcp(_rank_by_prefix_doubling(sequences, store), sequences))


def find_longest_previous_matches(
    suffix_array: DataFrame, store: Store, blocks_per_merge: int = BLOCKS_PER_MERGE
) -> DataFrame:
    """Return the `length` of each suffix's longest prefix that also occurs at a smaller suffix key.

    Suffixes with a common prefix form an interval of the array, in which all but the earliest are
    duplicates of that prefix. Each block of consecutive ranks resolves the intervals it contains.
    For intervals that touch a block boundary, only the earliest suffix is carried into the next
    pass, which uses larger blocks. An interval of any size therefore costs a task one row per block.
    """
    total_rows = suffix_array.count()
    block_rows = min(
        MAX_BLOCK_ROWS, SALT_BUCKETS_PER_TASK * compute_slice_size(suffix_array)
    )
    pending = suffix_array.withColumns({"length": lit(0), "is_open": lit(True)})
    resolved_dfs = []
    while True:
        blocks = pending.withColumn("block", floor(col("rank") / block_rows))
        key_rank = F.row_number().over(
            Window.partitionBy("block").orderBy(*_SUFFIX_KEY)
        )
        by_block = blocks.withColumn("age", key_rank).groupBy("block")
        matches = store(
            by_block.applyInArrow(_traverse_lcp_intervals, pending.schema.toNullable())
        )
        if block_rows >= total_rows:
            return reduce(DataFrame.unionByName, resolved_dfs, matches).select(
                *_SUFFIX_KEY, "length"
            )
        resolved_dfs.append(matches.where(~col("is_open")))
        pending = matches.where("is_open")
        block_rows *= blocks_per_merge


def _rank_by_prefix_doubling(sequences: DataFrame, store: Store) -> DataFrame:
    """Rank suffixes by their first 1, 2, 4, ... symbols until all ranks are unique.

    Tied suffixes share the starting rank of their bucket. Each bucket is split on the rank of the
    suffix `depth` symbols ahead, which represents the next `depth` symbols. Uniquely ranked
    suffixes are not sorted again, and sequences with no ties are excluded from later iterations.
    Each row also records the `depth` at which it became unique and its preceding symbol, `before`.
    """
    sequence_window = Window.partitionBy("sequence")
    symbols = sequences.select("*", posexplode("symbols").alias("offset", "next"))
    prev_symbol = get("symbols", col("offset") - 1).alias("before")
    tied = store(
        symbols.select(
            *_SUFFIX_KEY, prev_symbol, "next", lit(0).cast("long").alias("rank")
        )
    )
    untied_dfs, completed_dfs, depth = [], [], 1
    make_buckets = partial(OrderedGroups.of, floor=compute_slice_size(tied))
    while True:
        buckets = make_buckets(tied, ["rank"], ["next", *_SUFFIX_KEY])
        if not buckets.is_cut:
            make_buckets = (
                OrderedGroups  # Buckets only shrink, so skip further skew detection.
            )
        ranked = reduce(
            DataFrame.unionByName, untied_dfs, _split_buckets(buckets, depth)
        )
        suffixes = store(
            ranked.withColumns(
                {
                    "next": lead("rank", depth).over(sequence_window.orderBy("offset")),
                    "is_needed": F.max("is_tied").over(sequence_window),
                }
            )
        )
        completed_dfs.append(suffixes.where(~col("is_needed")))
        tied = suffixes.where("is_tied")
        if tied.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs).select(
                *_SUFFIX_KEY, "before", "rank", "depth"
            )
        untied_dfs = [
            suffixes.where(col("is_needed") & ~col("is_tied")).select(*ranked.columns)
        ]
        depth *= 2


def _split_buckets(buckets: OrderedGroups, depth: int) -> DataFrame:
    """Assign a rank to each run of equal `next` values. Null (end of sequence) never ties."""
    key = col("next")
    numbered = buckets.scan(
        place=row_number(),
        key_below=buckets.previous(key),
        key_above=buckets.following(key),
    )
    equals_prev, equals_next = (
        coalesce(key == col(neighbor_col), lit(False))
        for neighbor_col in ("key_below", "key_above")
    )
    run_start = when(~equals_prev, col("place"))
    with_run_starts = numbered.scan(earlier_start=preceding_max(run_start))
    return with_run_starts.result().select(
        *_SUFFIX_KEY,
        "before",
        (col("rank") + coalesce(run_start, "earlier_start") - 1).alias("rank"),
        lit(depth).alias("depth"),
        (equals_prev | equals_next).alias("is_tied"),
    )


def _with_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add `lcp`, comparing symbols only for irreducible LCP values (Kärkkäinen et al., 2009).

    If two suffixes of adjacent rank have the same preceding symbol, the suffixes starting one
    position earlier are also adjacent, with an LCP one greater, so the value can be derived. The
    remaining (irreducible) LCP values sum to O(n log n).
    """
    suffix = struct(*_SUFFIX_KEY, "before", "depth")
    predecessors = suffixes.select(
        (col("rank") + 1).alias("rank"), suffix.alias("below")
    )
    pairs = suffixes.select("rank", suffix.alias("own")).join(
        predecessors, "rank", "left"
    )

    is_reducible = coalesce(col("own.before") == col("below.before"), lit(False))
    irreducible = pairs.where((col("rank") > 0) & ~is_reducible).select(
        "rank",
        least("own.depth", "below.depth").alias("most"),
        inline(array("own", "below")),
    )
    prefix = F.slice("symbols", col("offset") + 1, col("most"))
    prefixes = irreducible.join(sequences, "sequence").select(
        "rank", prefix.alias("prefix")
    )
    prefix_pairs = prefixes.groupBy("rank").agg(collect_list("prefix").alias("two"))
    symbol_matches = zip_with(
        col("two")[0], col("two")[1], lambda a, b: a.eqNullSafe(b)
    )
    common_length = array_position(array_append(symbol_matches, False), False) - 1
    compared = pairs.join(
        prefix_pairs.select("rank", common_length.alias("common")), "rank", "left"
    )

    match_end = col("own.offset") + when(col("rank") == 0, 0).otherwise(col("common"))
    match_ends = compared.select(
        "own.sequence", "own.offset", "rank", match_end.alias("match_end")
    )
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    lcp = last("match_end", ignorenulls=True).over(offset_window) - col("offset")
    return match_ends.select(*_SUFFIX_KEY, "rank", lcp.cast("int").alias("lcp"))


def _traverse_lcp_intervals(block: pa.Table) -> pa.Table:
    """Traverse a block's LCP intervals bottom-up, tracking the earliest suffix of each.

    When two child intervals merge, the later of their earliest suffixes is a duplicate of the
    parent's prefix. A suffix stays open if its LCP with a block boundary exceeds its match length.
    Its `lcp` is then relative to the previous open suffix.
    """
    block = block.sort_by("rank")
    lcp, key_ranks, lengths = (
        block[name].to_pylist() for name in ("lcp", "age", "length")
    )
    stack = []
    for earliest, next_lcp in enumerate([*lcp[1:], 0]):
        while stack and stack[-1][0] >= next_lcp:
            depth, later = stack.pop()
            if key_ranks[later] < key_ranks[earliest]:
                earliest, later = later, earliest
            lengths[later] = max(lengths[later], depth)
        stack.append((next_lcp, earliest))

    left_boundary_lcp = np.minimum.accumulate(lcp)
    right_boundary_lcp = np.minimum.accumulate([np.inf, *lcp[:0:-1]])[::-1]
    is_open = np.maximum(left_boundary_lcp, right_boundary_lcp) > lengths
    open_indices = np.flatnonzero(is_open)
    lcp = np.array(lcp, np.int32)
    lcp[open_indices] = np.minimum.reduceat(lcp, np.append(0, open_indices[:-1] + 1))
    return (
        block.select([*_SUFFIX_KEY, "rank"])
        .append_column("lcp", pa.array(lcp))
        .append_column("length", pa.array(lengths, pa.int32()))
        .append_column("is_open", pa.array(is_open))
    )
