"""Compare two full raw extracts using snapshot diffs, without a revision feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from claimforge.functions.money import to_money
from claimforge.operators.cleaning import (
    clean_claims,
    rename_columns,
    filter_valid_claims,
)
from claimforge.operators.key_filter import prefilter_for_join
from claimforge.operators.skew import equi_join, skew_aware_join
from claimforge.operators.star import dim_provider
from claimforge.schema import CLAIM_KEY, CLEAN_NAMES, RAW_CLAIMS
from claimforge.storage import materialize

_RAW_TO_CLEAN_KEY_NAMES = {
    raw: clean for raw, clean in CLEAN_NAMES.items() if clean in CLAIM_KEY
}
_COMPARED_COLUMNS = sorted(
    name for name in RAW_CLAIMS.names if name not in _RAW_TO_CLEAN_KEY_NAMES
)
_ROW_COUNT_COLUMNS = ("rows_before", "rows_after")


def compare_extracts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the claims whose valid rows differ between two extracts.

    Rows are compared as multisets over all 28 columns, using null-safe equality. `change_kind` is
    added, removed or changed. For a changed claim, `changed_columns` lists the raw columns whose
    distinct values differ. It is empty if only the counts or combinations of those values differ.
    Rows are aggregated rather than joined, so hot keys add no extra cost.

    For unchanged claims, only keys and row hashes are shuffled, at the cost of scanning the
    extracts more than once.
    """
    rows_before, rows_after = map(col, _ROW_COUNT_COLUMNS)
    count_aggs = [F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS]
    combined = _prepare_for_diff(before, (1, 0)).unionByName(
        _prepare_for_diff(after, (0, 1))
    )
    changed_rows = _filter_changed_claims(combined).withColumn(
        "hcpcs_desc", md5("hcpcs_desc")
    )
    row_counts = materialize(
        changed_rows.groupBy(*CLAIM_KEY, *_COMPARED_COLUMNS).agg(*count_aggs)
    )
    claims = row_counts.groupBy(*CLAIM_KEY).agg(
        *count_aggs, some(rows_before != rows_after).alias("moved")
    )
    change_kind = (
        when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("changed")
    )
    claims = materialize(
        claims.where("moved").select(
            *CLAIM_KEY, change_kind.alias("change_kind"), *_ROW_COUNT_COLUMNS
        )
    )

    is_changed = col("change_kind") == "changed"
    changed_keys = claims.where(is_changed).select(*CLAIM_KEY)
    values = array(*(col(name).cast("string") for name in _COMPARED_COLUMNS))
    column_diffs = (
        skew_aware_join(
            row_counts, changed_keys, CLAIM_KEY, "left_semi", nulls_match=True
        )
        .select(
            *CLAIM_KEY, *_ROW_COUNT_COLUMNS, posexplode(values).alias("place", "value")
        )
        .groupBy(*CLAIM_KEY, "place", "value")
        .agg(*count_aggs)
        .where((rows_before == 0) | (rows_after == 0))
        .groupBy(*CLAIM_KEY)
        .agg(
            sort_array(collect_set(lit(_COMPARED_COLUMNS)[col("place")])).alias("names")
        )
    )
    changed_columns = when(is_changed, concat_ws(",", "names")).alias("changed_columns")
    return equi_join(claims, column_diffs, CLAIM_KEY, "left").select(
        *claims.columns, changed_columns
    )


def revenue_change_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build a price-volume bridge from `payment_before` to `payment_after` per provider type.

    A revenue line is keyed by provider type, provider, procedure and place of service. Lines in
    only one extract count as gained or lost, so a provider that changes type is lost from the old
    type and gained by the new one. For matched lines, `volume_effect` is the change in services
    at the old price, and `price_effect` is the residual.
    """
    paid_before = col("paid_before")
    paid_after = col("paid_after")
    lines = _revenue_lines(clean_claims(before), clean_claims(after))
    volume_growth = (col("services_after") - col("services_before")) / col(
        "services_before"
    )
    components = {
        "payment_before": paid_before,
        "gained_payment": when(paid_before.isNull(), paid_after),
        "lost_payment": when(paid_after.isNull(), paid_before),
        "volume_effect": paid_before * volume_growth,
        "price_effect": paid_after - paid_before,
        "payment_after": paid_after,
    }
    bridge = lines.groupBy("provider_type").agg(
        *(
            zeroifnull(F.sum(expr)).cast("double").alias(name)
            for name, expr in components.items()
        )
    )
    return bridge.withColumn("price_effect", col("price_effect") - col("volume_effect"))


def _prepare_for_diff(raw: DataFrame, counts: tuple[int, int]) -> DataFrame:
    """Return the valid rows, tagged with `counts` as `rows_before` and `rows_after`."""
    valid = filter_valid_claims(rename_columns(raw.select(*RAW_CLAIMS.names))).toDF(
        *RAW_CLAIMS.names
    )
    count_columns = (
        lit(count).alias(name) for name, count in zip(_ROW_COUNT_COLUMNS, counts)
    )
    return valid.withColumnsRenamed(_RAW_TO_CLEAN_KEY_NAMES).select(
        *CLAIM_KEY, *_COMPARED_COLUMNS, *count_columns
    )


def _filter_changed_claims(combined: DataFrame) -> DataFrame:
    """Keep all rows of claims where any 128-bit row hash has different before and after counts."""
    # xxhash64 skips nulls, so include null flags to capture which columns are null.
    hash_inputs = [*_COMPARED_COLUMNS, *(isnull(name) for name in _COMPARED_COLUMNS)]
    hash_columns = (
        xxhash64(lit(salt), *hash_inputs).alias(f"digest_{salt}") for salt in (1, 2)
    )
    rows_before, rows_after = map(col, _ROW_COUNT_COLUMNS)
    count_deltas = combined.groupBy(*CLAIM_KEY, *hash_columns).agg(
        F.sum(rows_after - rows_before).alias("gain")
    )
    changed_keys = materialize(
        count_deltas.where(col("gain") != 0).select(*CLAIM_KEY).distinct()
    )
    candidates = prefilter_for_join(combined, changed_keys, CLAIM_KEY)
    return skew_aware_join(
        candidates, changed_keys, CLAIM_KEY, "left_semi", nulls_match=True
    )


def _revenue_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each revenue line's `provider_type` and its before and after payments and services.

    Measures are null for an extract that lacks the line. The cleaned claims of both extracts are
    aggregated by claim key first, so only one row per claim is joined to the provider types.
    """
    measures = ["paid_before", "services_before", "paid_after", "services_after"]
    claims = (
        _paid_claims(before, "before")
        .unionByName(_paid_claims(after, "after"), allowMissingColumns=True)
        .groupBy(*CLAIM_KEY)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    types_before, types_after = (
        dim_provider(clean_df).select("provider_id", col("provider_type").alias(name))
        for clean_df, name in ((before, "type_before"), (after, "type_after"))
    )
    claims_with_types = claims.join(
        types_before.join(types_after, "provider_id", "full"), "provider_id"
    )

    def build_line(type_column: str, included: list[str]) -> Column:
        values = (
            when(lit(name in included), col(name)).alias(name) for name in measures
        )
        return struct(col(type_column).alias("provider_type"), *values)

    single_line = array(build_line("type_before", measures))
    split_lines = array(
        build_line("type_before", measures[:2]), build_line("type_after", measures[2:])
    )
    is_same_type = col("type_before").eqNullSafe(col("type_after"))
    lines = claims_with_types.select(
        inline(when(is_same_type, single_line).otherwise(split_lines))
    )
    return lines.where(isnotnull("services_before") | isnotnull("services_after"))


def _paid_claims(clean_df: DataFrame, suffix: str) -> DataFrame:
    return clean_df.dropna(subset=["provider_id", "total_medicare_payment"]).select(
        *CLAIM_KEY,
        to_money("total_medicare_payment").alias(f"paid_{suffix}"),
        col("total_services").alias(f"services_{suffix}"),
    )
