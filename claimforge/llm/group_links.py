"""Find exact similarity links within groups of any size, using tiles that each fit in one task.

Texts in a tile are compared exhaustively on their full shingle sets. Each is linked only to the
first text in its cluster, so there are never more links than rows. A small group is a single tile.

A large group mostly consists of near-duplicates of one or a few texts. It is partitioned into
slightly overlapping tiles, which connects each set of near-duplicates into a component (`family`)
at linear cost. Members of the same component need no further comparison. Outliers (`is_stray`),
the members outside the group's largest component, are compared with all members unless
`CandidateFilter` rules out a match. No link that affects the components is skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from claimforge.llm.components import connected_components
from claimforge.llm.reach import MEMBER_KEY, CandidateFilter
from claimforge.llm.shingles import shingle_sets, cluster_similar_sets
from claimforge.llm.steps import Store
from claimforge.llm.words import iter_chunks, map_text_batches
from claimforge.operators.skew import skew_aware_join

BLOCK_SHINGLES = 500_000
# Expected number of members per block that are also assigned to a second tile.
BRIDGES_PER_BLOCK = 24

_LINKS_PER_BATCH = 10_000


def linked_components(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_size: int,
    store: Store,
) -> DataFrame:
    """Return the same result as `connected_components` over all similar pairs within each group.

    `members` is the output of `candidate_groups`, and `texts` holds their doc_id and text. A block
    contains about `block_size` members (fewer for long texts), and a tile up to two blocks.
    """
    find_links = partial(_compare_tiles, texts=texts, width=width, threshold=threshold)
    group_sizes = members.groupBy("group").agg(
        _count_blocks(lit(True), block_size).alias("blocks"),
        count("*").alias("n_members"),
    )
    members = store(skew_aware_join(members, group_sizes, ["group"], nulls_match=True))
    links = store(
        find_links(members.withColumn("family", col("doc_id")), _overlapping_tiles())
    )
    components = connected_components(links, store)

    unresolved = _filter_multi_component_groups(
        members.where(col("blocks") > 1), components, store
    )
    if unresolved.isEmpty():
        return components
    candidates = _flag_outliers(
        unresolved, CandidateFilter(texts, width, threshold, store), block_size, store
    )
    links = store(find_links(*_build_outlier_tiles(candidates, block_size)))
    if links.isEmpty():
        return components
    return connected_components(links.union(components), store)


def _count_blocks(condition: Column, block_size: int) -> Column:
    """Return the number of blocks needed for the group members that satisfy `condition`."""
    total_shingles = F.sum(when(condition, least("n_shingles", lit(BLOCK_SHINGLES))))
    return ceil(
        greatest(count_if(condition) / block_size, total_shingles / BLOCK_SHINGLES)
    )


def _hash_bucket(n_buckets_col: str, draw: int = 0) -> Column:
    """Hash the member key, salted with `draw`, to a deterministic bucket below `n_buckets_col`."""
    return pmod(xxhash64(*MEMBER_KEY, lit(draw)), col(n_buckets_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _overlapping_tiles() -> Column:
    is_bridge = _hash_bucket("n_members", draw=1) < BRIDGES_PER_BLOCK * col("blocks")
    second_tile = when(is_bridge, _hash_bucket("blocks", draw=2))
    return array_distinct(array_compact(array(_hash_bucket("blocks"), second_tile)))


def _filter_multi_component_groups(
    members: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return members of groups that span multiple components, with the component id as `family`."""
    if members.isEmpty():
        return members
    labelled = members.join(components, col("doc_id") == col("node"), "left")
    component_id = coalesce("component", "doc_id").alias("family")
    labelled = store(labelled.select(*MEMBER_KEY, "n_shingles", component_id))
    groups = labelled.groupBy("group").agg(
        (F.min("family") < F.max("family")).alias("is_divided")
    )
    return skew_aware_join(
        labelled, groups.where("is_divided"), ["group"], "left_semi", nulls_match=True
    )


def _flag_outliers(
    members: DataFrame, candidate_filter: CandidateFilter, block_size: int, store: Store
) -> DataFrame:
    """Return link candidates, flagged so every cross-component link has an `is_stray` endpoint.

    Outside the group's largest component, all members of small components are outliers. Members of
    large components are outliers only if they may be similar to a member of another large
    component or of the largest one.
    """
    members = store(candidate_filter.of_any_member(members))
    component_sizes = members.groupBy("group", "family").agg(count("*").alias("size"))
    largest = component_sizes.groupBy("group").agg(
        F.max(struct("size", "family"))["family"].alias("main")
    )
    is_largest = col("family") == col("main")
    components = skew_aware_join(
        component_sizes, largest, ["group"], nulls_match=True
    ).withColumns(
        {"is_stray": ~is_largest, "is_large": is_largest | (col("size") > block_size)}
    )
    members = store(
        skew_aware_join(members, components, ["group", "family"], nulls_match=True)
    )

    groups_to_refine = members.where("is_stray AND is_large").select("group").distinct()
    if groups_to_refine.isEmpty():
        return members
    members_to_check = skew_aware_join(
        members.where("is_large"),
        groups_to_refine,
        ["group"],
        "left_semi",
        nulls_match=True,
    )
    candidates = candidate_filter.of_another_family(members_to_check).select(
        *MEMBER_KEY, lit(True).alias("is_close")
    )
    is_outlier = col("is_stray") & (~col("is_large") | isnotnull("is_close"))
    return store(
        members.join(candidates, MEMBER_KEY, "left").withColumn("is_stray", is_outlier)
    )


def _build_outlier_tiles(
    candidates: DataFrame, block_size: int
) -> tuple[DataFrame, Column]:
    """Assign tiles that pair each outlier block with every member block in the same group."""
    block_counts = candidates.groupBy("group").agg(
        _count_blocks(lit(True), block_size).alias("blocks"),
        _count_blocks(col("is_stray"), block_size).alias("stray_blocks"),
    )
    members = skew_aware_join(
        candidates, block_counts.where("stray_blocks > 0"), ["group"], nulls_match=True
    )
    n_blocks = col("blocks")
    member_tiles = transform(
        _all_block_ids("stray_blocks"),
        lambda row: row * n_blocks + _hash_bucket("blocks"),
    )
    outlier_tiles = transform(
        _all_block_ids("blocks"),
        lambda column: _hash_bucket("stray_blocks") * n_blocks + column,
    )
    combined_tiles = array_union(member_tiles, outlier_tiles)
    return members, when(col("is_stray"), combined_tiles).otherwise(member_tiles)


def _compare_tiles(
    members: DataFrame,
    tiles: Column,
    *,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Shuffle each member's text to its `tiles` and link similar components within each tile."""
    tiled_texts = (
        members.select(*MEMBER_KEY, "family", tiles.alias("tiles"))
        .join(texts, "doc_id")
        .select("group", explode("tiles").alias("tile"), "family", "text")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "family")
    )
    find_links = partial(_link_batches, width=width, threshold=threshold)
    return map_text_batches(tiled_texts, find_links, "node long, other long")


def _link_batches(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    links = _iter_links(_iter_shingled_rows(batches, width), threshold)
    while rows := list(islice(links, _LINKS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), names=["node", "other"])


def _iter_shingled_rows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    """Yield each row with its text replaced by its shingle set."""
    for batch in batches:
        sets = (
            shingles
            for chunk in iter_chunks(batch["text"])
            for shingles in shingle_sets(chunk, width)
        )
        yield from zip(*(column.to_pylist() for column in batch.columns[:-1]), sets)


def _iter_links(
    rows: Iterator[tuple], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    for _, tile_rows in groupby(rows, itemgetter(0, 1)):
        _, _, component_ids, sets = zip(*tile_rows)
        roots = (
            component_ids[index]
            for index in cluster_similar_sets(sets, threshold).tolist()
        )
        yield from {
            (node, root) for node, root in zip(component_ids, roots) if node != root
        }
