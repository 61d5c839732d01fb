"""Skew-resistant window functions: row numbers, running aggregates, lag and lead.

A standard window sorts each group in a single task. `OrderedGroups` range-partitions oversized
groups into slices, evaluates the window within each slice, and then merges each row's partial
result with the aggregates of the group's other slices. The results are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from claimforge.operators.skew import (
    SAMPLED_ROWS_PER_SALT,
    find_hot_keys,
    equi_join,
    get_max_salt_buckets,
)
from claimforge.session import materialize_small_df

SLICE = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed slice by slice.

    `fold` aggregates both row values and per-slice aggregates, each over `frame`, and
    `merge` combines the two results.
    """

    value: Column
    fold: Callable[[Column], Column]
    frame: tuple[int, int]
    merge: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> RunningAggregate:
    """Return the sum over the group's preceding rows, or zero for its first row."""
    return RunningAggregate(
        value, F.sum, _PRECEDING_ROWS, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum over the group's preceding rows, or null for its first row."""
    return RunningAggregate(value, F.max, _PRECEDING_ROWS, greatest)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    preceding_count = preceding_sum(lit(1))
    return replace(preceding_count, merge=lambda a, b: preceding_count.merge(a, b) + 1)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows sorted ascending by `order`, which must be unique within each group."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    cut_groups: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        floor: int | None = None,
    ) -> "OrderedGroups":
        """Detect hot groups and slice them. If `group_by` is empty, all rows form one hot group.

        Groups of up to `floor` rows are not split. `df` is scanned more than once, so materialize
        it first if it is expensive to compute.
        """
        if not group_by:
            rows_per_slice = df.count() / get_max_salt_buckets(df)
            return cls(_cut(df, df, order_by, rows_per_slice), group_by, order_by)
        hot_keys = find_hot_keys(df, group_by, floor)
        if hot_keys is None:
            return cls(df, group_by, order_by)
        hot_df = equi_join(df, broadcast(hot_keys.table), group_by, "left_semi")
        return cls(
            _cut(df, hot_df, [*group_by, *order_by], hot_keys.piece_rows),
            group_by,
            order_by,
            hot_keys.table,
        )

    @property
    def is_cut(self) -> bool:
        """Whether any group was sliced, in which case the rows have a `SLICE` column."""
        return SLICE in self.rows.columns

    def previous(self, value: Column) -> RunningAggregate:
        """Return the previous row's value (lag), or null for the group's first row."""
        return self._neighbour(value, F.max, -1)

    def following(self, value: Column) -> RunningAggregate:
        """Return the next row's value (lead), or null for the group's last row."""
        return self._neighbour(value, F.min, 1)

    def _neighbour(
        self, value: Column, agg_fn: Callable[[Column], Column], offset: int
    ) -> RunningAggregate:
        keyed_value = struct(*self.order, value.alias("_value"))
        return RunningAggregate(
            keyed_value, agg_fn, (offset, offset), lambda a, b: coalesce(a, b)["_value"]
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Slices are preserved, so another `scan` needs no extra shuffle."""
        return replace(self, rows=self.rows.where(condition))

    def scan(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add one column per running aggregate."""
        partition_cols = [*self.group, SLICE] if self.is_cut else self.group
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.rows.withColumns(
            {
                name: agg.fold(agg.value).over(window.rowsBetween(*agg.frame))
                for name, agg in aggregates.items()
            }
        )
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        if self.is_cut:
            carry_df = self._carries(aggregates).withColumnsRenamed(carry_cols)
            df = equi_join(df, broadcast(carry_df), partition_cols, "left")
        else:
            df = df.withColumns(dict.fromkeys(carry_cols.values(), lit(None)))
        merged_cols = {
            name: agg.merge(col(name), col(carry_cols[name]))
            for name, agg in aggregates.items()
        }
        return replace(
            self, rows=df.withColumns(merged_cols).drop(*carry_cols.values())
        )

    def result(self) -> DataFrame:
        """Return the rows with all computed columns, dropping the internal `SLICE` column."""
        return self.rows.drop(SLICE)

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each slice's carry-over from the other slices: a few rows per parallel task."""
        df = self.rows
        if self.cut_groups is not None:
            df = equi_join(df, broadcast(self.cut_groups), self.group, "left_semi")
        slice_aggs_df = df.groupBy(*self.group, SLICE).agg(
            *(agg.fold(agg.value).alias(name) for name, agg in aggregates.items())
        )
        slice_window = Window.partitionBy(*self.group).orderBy(SLICE)
        return slice_aggs_df.withColumns(
            {
                name: agg.fold(col(name)).over(slice_window.rowsBetween(*agg.frame))
                for name, agg in aggregates.items()
            }
        )


def _cut(
    df: DataFrame, hot_df: DataFrame, sort_cols: Sequence[str], rows_per_slice: float
) -> DataFrame:
    """Assign slice IDs using range boundaries evenly spaced in a sample of `hot_df`.

    The sample size per slice is fixed, so the sample scales with parallelism, not data volume.
    """
    sort_key = struct(*sort_cols)
    stride = max(1, min(SAMPLED_ROWS_PER_SALT, int(rows_per_slice)))
    sample_df = hot_df.select(sort_key.alias("place")).sample(
        stride / max(1.0, rows_per_slice), seed=2
    )
    boundaries = F.filter(
        sort_array(collect_list("place")), lambda _, i: i % stride == 0
    )
    # Materialize so that all downstream stages and retries see the same boundaries.
    boundaries_df = materialize_small_df(sample_df.agg(boundaries.alias("cuts")))
    boundary_count = boundaries_df.select(size("cuts")).first()[0]

    # Binary search for the number of boundaries below the row's sort key, one bit at a time.
    df = df.withColumn(SLICE, lit(0))
    for bit in reversed(range(boundary_count.bit_length())):
        is_above_boundary = (
            get(boundaries_df.scalar(), col(SLICE) + (2**bit - 1)) < sort_key
        )
        df = df.withColumn(
            SLICE, col(SLICE) + when(is_above_boundary, 2**bit).otherwise(0)
        )
    return df
