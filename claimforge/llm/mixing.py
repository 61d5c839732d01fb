"""Mix data sources to target weights using weighted fair queueing.

Each source is a shuffled queue of documents that repeats when exhausted. A document's virtual
finish time is its source's cumulative token count, including that document, divided by the
source's target. The queues are merged by finish time and truncated at the budget, so every prefix
of the result matches the target mix to within about one document per source. When a long document
would exceed its source's target, shorter ones are scheduled first, reducing the overall error.

Only ids and sizes are sorted. Running sums are computed over range slices, so neither a skewed
source nor the merged queue is processed by a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from claimforge.llm.steps import Store, build_balanced_groups, stored, workspace
from claimforge.llm.words import word_count
from claimforge.operators.ordered import OrderedGroups, preceding_sum, row_number
from claimforge.operators.skew import equi_join, skew_aware_join

# Documents up to this fraction of their source's target are treated as equal when sorting by size.
NEGLIGIBLE_FRACTION = 0.001

_DOCUMENT_KEY = ["source", "doc_id"]


class Mix(NamedTuple):
    """A sampling plan for a data mix.

    `targets` has one row per source: source, source_size and target. `schedule` has one row per
    sampled copy of a document: source, doc_id, epoch, size, finish_time and position (the number
    of preceding tokens).
    """

    targets: DataFrame
    schedule: DataFrame


def document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each row's doc_id, source and size (word count by default; 0 if null)."""
    size = word_count(col("text")) if size is None else zeroifnull(size).cast("long")
    return stored(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = stored(
        sizes.select("source", isnull("source").alias("is_null")).distinct()
    )
    ranked = OrderedGroups.of(sources, [], ["is_null", "source"]).scan(
        place=row_number()
    )
    weight = lit([float(value) for value in cycle])[(col("place") - 1) % len(cycle)]
    return ranked.result().select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Allocate `budget` tokens (the corpus size by default) by `weights` (source, weight).

    Each document is sampled at most `max_epochs` times; a source's shortfall is redistributed to
    the others by weight. Null is treated as a regular source. Sources without a positive weight
    and documents of size 0 are never sampled. Rows with the same source and id, including nulls,
    count as one document. Ties are broken by source and id, so the plan is deterministic for a
    given input and `seed`.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    size = col("size")
    with workspace(sizes.sparkSession) as store:
        capacity = store(_compute_source_capacity(sizes, weights, max_epochs))
        targets = stored(_allocate_by_water_filling(capacity, budget))

        documents = (
            sizes.groupBy(*_DOCUMENT_KEY).agg(F.sum(size).alias("size")).where(size > 0)
        )
        shuffled = store(documents.withColumn("lot", xxhash64(lit(seed), "doc_id")))
        queues = build_balanced_groups(shuffled, ["source"], ["lot", "doc_id"]).scan(
            ahead=preceding_sum(size)
        )
        epoch_queues = (
            skew_aware_join(
                store(queues.result()), targets, ["source"], nulls_match=True
            )
            .where(col("target") > 0)
            .withColumn("epoch", explode(lit(list(range(max_epochs)))))
            .withColumn("ahead", col("epoch") * col("source_size") + col("ahead"))
        )
        finish_time = ((col("ahead") + size) / col("target")).alias("finish_time")
        candidates = store(
            _fill_remaining_budget(epoch_queues, store).select(
                *_DOCUMENT_KEY, "epoch", size, finish_time
            )
        )

        merged = OrderedGroups.of(
            candidates, [], ["finish_time", *_DOCUMENT_KEY, "epoch"]
        )
        schedule = merged.scan(position=preceding_sum(size)).result()
        return Mix(targets, stored(schedule.where(col("position") + size <= budget)))


def mix_report(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Report the source size and target, and the tokens and copies sampled, per row of `sizes`."""
    copy_counts = mix.schedule.groupBy(*_DOCUMENT_KEY).agg(count("*").alias("n_copies"))
    sizes_with_targets = skew_aware_join(
        sizes, mix.targets, ["source"], nulls_match=True
    )
    n_copies = zeroifnull("n_copies")
    sampled_tokens = (n_copies * col("size")).alias("taken")
    return equi_join(sizes_with_targets, copy_counts, _DOCUMENT_KEY, "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_tokens,
        "source",
        n_copies.alias("n_copies"),
    )


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Select, repeat and order the rows of `docs` by the mix schedule, preserving all columns."""
    keyed_docs = docs.select(*_DOCUMENT_KEY, struct("*").alias("row"))
    sampled = equi_join(
        keyed_docs, mix.schedule.select(*_DOCUMENT_KEY, "position"), _DOCUMENT_KEY
    )
    return sampled.orderBy("position").select("row.*")


def _fill_remaining_budget(queues: DataFrame, store: Store) -> DataFrame:
    """Reorder each queue from the first document that exceeds the target, and update `ahead`.

    Documents that fit within the remaining target come first, ordered by epoch and then by size.
    """
    size = col("size")
    token_offset = col("ahead")
    target = col("target")
    exceeds_target = token_offset + size > target
    overflow = queues.where(exceeds_target)
    cutoffs = overflow.groupBy("source").agg(F.min(token_offset).alias("served"))
    sort_columns = {
        "is_too_long": col("served") + size > target,
        "bulk": greatest(size, NEGLIGIBLE_FRACTION * target),
    }
    pending = store(
        skew_aware_join(overflow, cutoffs, ["source"], nulls_match=True).withColumns(
            sort_columns
        )
    )
    ordered = build_balanced_groups(
        pending, ["source"], ["is_too_long", "epoch", "bulk", "lot", "doc_id"]
    )
    requeued = ordered.scan(passing=preceding_sum(size)).result()
    requeued = requeued.withColumn("ahead", col("served") + col("passing"))
    return queues.where(~exceeds_target).unionByName(requeued.select(queues.columns))


def _compute_source_capacity(
    sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Compute each source's weight, token capacity (`most`) and saturation level (`spent_at`)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = weights.where(col("weight") > 0)
    weights = positive_weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return (
        equi_join(totals, weights, ["source"], "left")
        .withColumn("most", col("source_size") * max_epochs)
        .withColumn("spent_at", col("most") / col("weight"))
    )


def _allocate_by_water_filling(capacity: DataFrame, budget: int) -> DataFrame:
    """Set each source's target to its weight times a common level, capped at its capacity.

    Each candidate level assumes that the first sources to saturate contribute their full capacity
    and that the others share the remaining budget uncapped. This never overestimates the level and
    is exact for the correct number of saturated sources, so the true level is the maximum.
    """
    weighted = capacity.where(col("weight").isNotNull())
    total_weight = weighted.agg(F.sum("weight")).first()[0]
    prefix_sums = OrderedGroups.of(weighted, [], ["spent_at", "source"]).scan(
        given=preceding_sum(col("most")), spent_weight=preceding_sum(col("weight"))
    )
    remaining_weight = greatest(lit(total_weight) - col("spent_weight"), col("weight"))
    level = (
        prefix_sums.result()
        .agg(F.max((budget - col("given")) / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = least(col("most").cast("double"), zeroifnull("weight") * level)
    return capacity.select("source", "source_size", target.alias("target"))
