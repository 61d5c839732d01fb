"""Exact co-occurrence counts: the number of distinct owners of each item pair.

The counts are the sparse product of the owner-by-item matrix with its transpose. Spark partitions
the owners, each task multiplies its block of the matrix, and Spark sums the partial counts. Each
block emits one row per pair with its count, which avoids exploding to one row per owner and pair.
"""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from claimforge.operators.skew import skew_aware_join, materialize_for_size_stats
from claimforge.session import parallelism
from claimforge.storage import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits that bound task memory: items per basket, entries per block and pairs per chunk.
BASKET_ITEMS = 10_000
BLOCK_ENTRIES = 8_000_000
PRODUCTS_PER_STEP = 4_000_000


def frequent_pairs(
    owner_items: DataFrame, owner_col: str, item_col: str, min_owners: int
) -> DataFrame:
    """Return pairs of string items that co-occur for at least `min_owners` owners.

    Columns: `item_a` < `item_b`, `owners_both`, `owners_a`, `owners_b` and `all_owners`. Duplicates
    and rows with nulls are ignored. Items are hashed into buckets of about `BASKET_ITEMS` items
    (usually a single bucket). Each owner has one basket per bucket, which bounds basket size.
    """
    owner_items = owner_items.select(owner_col, item_col).toDF("owner", "item").dropna()
    candidates = materialize(_find_candidate_items(owner_items, min_owners))
    num_buckets = max(1, math.ceil(candidates.count() / BASKET_ITEMS))
    baskets = materialize(
        skew_aware_join(owner_items, candidates, ["item"], "left")
        .groupBy("owner", _item_bucket("item", num_buckets).alias("section"))
        .agg(sort_array(collect_set("candidate")).alias("items"))
    )

    # A frequent pair still appears after excluding any `min_owners - 1` owners. Skip the costly
    # multiplication for owners with the largest baskets and track them in a per-item bitmask.
    baskets_by_size = baskets.where(col("section") == 0).orderBy(
        size("items").desc(), "owner"
    )
    owner_bit = lit(0).cast("long")
    for i, (heavy_owner,) in enumerate(
        baskets_by_size.select("owner").take(min(min_owners - 1, 62))
    ):
        owner_bit = when(col("owner") == heavy_owner, 2**i).otherwise(owner_bit)

    frequent_items = materialize_for_size_stats(
        baskets.select(explode("items").alias("item"), owner_bit.alias("bit"))
        .groupBy("item")
        .agg(count("*").alias("owners"), bit_or("bit").alias("bits"))
        .where(col("owners") >= min_owners)
    )
    pairs = (
        _partial_pair_counts(baskets.where(owner_bit == 0), num_buckets)
        .groupBy("item_a", "item_b")
        .agg(F.sum("owners").alias("multiplied"))
    )
    for side in "ab":
        item_stats = frequent_items.toDF(
            f"item_{side}", f"owners_{side}", f"bits_{side}"
        )
        pairs = skew_aware_join(pairs, item_stats, [f"item_{side}"])
    support_count = col("multiplied") + bit_count(
        col("bits_a").bitwiseAND(col("bits_b"))
    )
    total_owners = baskets.select(count_distinct("owner")).scalar()
    return pairs.where(support_count >= min_owners).select(
        "item_a",
        "item_b",
        support_count.alias("owners_both"),
        "owners_a",
        "owners_b",
        total_owners.alias("all_owners"),
    )


def _find_candidate_items(owner_items: DataFrame, min_owners: int) -> DataFrame:
    """Return items that may reach `min_owners`, using an upper bound to avoid a distinct count."""
    owners_upper_bound = when(F.min("owner") < F.max("owner"), count("*")).otherwise(1)
    return (
        owner_items.groupBy("item")
        .agg(owners_upper_bound.alias("most_owners"))
        .where(col("most_owners") >= min_owners)
        .select("item", col("item").alias("candidate"))
    )


def _item_bucket(item_col: str, num_buckets: int) -> Column:
    return pmod(xxhash64(item_col), lit(num_buckets))


def _partial_pair_counts(baskets: DataFrame, num_buckets: int) -> DataFrame:
    """Compute partial pair counts within each basket and across baskets of the same owner."""

    def count_pairs(df: DataFrame) -> DataFrame:
        item_lists = df.where(size("items") > 1).select("items")
        return item_lists.mapInArrow(
            _count_pairs_in_blocks, "item_a string, item_b string, owners long"
        )

    if num_buckets == 1:
        return count_pairs(baskets)
    merged = (
        baskets.join(baskets.toDF("owner", "other_section", "other_items"), "owner")
        .where(col("section") < col("other_section"))
        .repartition(
            parallelism(baskets.sparkSession), "owner", "section", "other_section"
        )
        .select(sort_array(concat("items", "other_items")).alias("items"))
    )
    cross_bucket_counts = count_pairs(merged).where(
        _item_bucket("item_a", num_buckets) != _item_bucket("item_b", num_buckets)
    )
    return count_pairs(baskets).union(cross_bucket_counts)


def _count_pairs_in_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer a partition's baskets into blocks of about `BLOCK_ENTRIES` and count pairs in each."""
    block, num_entries = [], 0
    for batch in batches:
        block.append(batch.column(0))
        num_entries += len(batch.column(0).flatten())
        if num_entries >= BLOCK_ENTRIES:
            yield from _multiply_block(pa.concat_arrays(block))
            block, num_entries = [], 0
    if num_entries:
        yield from _multiply_block(pa.concat_arrays(block))


def _multiply_block(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero counts above the diagonal of a block's co-occurrence matrix, in chunks."""
    encoded = baskets.flatten().dictionary_encode()
    item_names = encoded.dictionary
    item_ids = encoded.indices.to_numpy().astype(np.int64)
    basket_sizes = baskets.value_lengths().to_numpy()
    # Baskets are sorted, so each entry pairs only with the later entries in its basket.
    pairs_per_entry = (
        np.repeat(np.cumsum(basket_sizes), basket_sizes) - np.arange(len(item_ids)) - 1
    )
    chunk_by_item = (
        np.cumsum(np.bincount(item_ids, pairs_per_entry)) // PRODUCTS_PER_STEP
    )
    chunk_by_entry = chunk_by_item[item_ids]

    for chunk in np.unique(chunk_by_item):
        entry_indices = np.flatnonzero(chunk_by_entry == chunk)
        num_pairs = pairs_per_entry[entry_indices]
        offsets = entry_indices + 1 - (np.cumsum(num_pairs) - num_pairs)
        col_indices = item_ids[
            np.repeat(offsets, num_pairs) + np.arange(num_pairs.sum())
        ]
        pair_keys, counts = np.unique(
            np.repeat(item_ids[entry_indices], num_pairs) * len(item_names)
            + col_indices,
            return_counts=True,
        )
        ids_a, ids_b = np.divmod(pair_keys, len(item_names))
        yield pa.record_batch(
            [item_names.take(ids_a), item_names.take(ids_b), counts],
            ["item_a", "item_b", "owners"],
        )
