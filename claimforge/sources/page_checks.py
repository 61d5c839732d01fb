"""Completeness and schema drift checks on the paged source's request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    every,
    explode,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from claimforge.functions.text import empty_to_null
from claimforge.operators.ordered import OrderedGroups
from claimforge.operators.skew import skew_aware_join
from claimforge.schema import SOURCE_FIELD_NAMES
from claimforge.session import create_small_df
from claimforge.sources.page_log import (
    MAP_RECORD_SCHEMA,
    get_latest_pages,
    get_pull_end_offsets,
    request_outcomes,
    filter_valid_pages,
    with_records,
)
from claimforge.storage import materialize

_UNBOUNDED_OFFSET = 2**63 - 1


def _summarize_pulls(outcomes: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each pull's request counts, offset `step` between pages, and end offset, if any."""
    return (
        outcomes.groupBy("pull_id")
        .agg(
            F.count("*").alias("requests"),
            count_if(col("record_count").isNull()).alias("failed_requests"),
            F.max("page_size").alias("step"),
            F.max("page_offset").alias("last_offset"),
        )
        .join(get_pull_end_offsets(pages), "pull_id", "left")
    )


def audit_pulls(responses: DataFrame) -> DataFrame:
    """Report failed requests, missing pages and completeness for each pull."""
    outcomes = request_outcomes(responses)
    pages = get_latest_pages(outcomes)
    pulls = _summarize_pulls(outcomes, pages)

    offset = col("page_offset")
    end = col("end_offset")
    step = col("step")
    is_before_end = end.isNull() | (offset < end)
    counts = {
        "pages": count_if(is_before_end),
        "records": F.sum(when(is_before_end, col("record_count"))),
        "records_after_end": F.sum(when(offset > end, col("record_count"))),
        "expected_found": count_if(
            is_before_end & (offset >= 0) & (offset % step == 0)
        ),
    }
    page_stats = (
        skew_aware_join(
            pages, pulls.select("pull_id", "end_offset", "step"), ["pull_id"]
        )
        .groupBy("pull_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )

    # Count the expected offsets without enumerating them, so a huge outlier offset adds no cost.
    max_offset = coalesce(end - 1, col("last_offset"))
    expected_count = when(
        max_offset >= 0, call_function("div", max_offset, step) + 1
    ).otherwise(0)
    missing_count = expected_count - col("expected_found")
    is_complete = (
        end.isNotNull() & (missing_count == 0) & (col("records_after_end") == 0)
    )
    return (
        pulls.join(page_stats, "pull_id", "left")
        .fillna(0, list(counts))
        .select(
            "pull_id",
            "requests",
            "failed_requests",
            "end_offset",
            "pages",
            "records",
            "records_after_end",
            missing_count.alias("missing_pages"),
            is_complete.alias("is_complete"),
        )
    )


def all_pulls_complete(responses: DataFrame) -> bool:
    """Return whether at least one pull exists and every pull passes its audit."""
    return bool(audit_pulls(responses).agg(every("is_complete")).first()[0])


def refetch_plan(responses: DataFrame) -> DataFrame:
    """Return each pull's missing page ranges, from `first_offset` to `last_offset`.

    If a pull never reached its end, its last range is unbounded: `last_offset` and `page_count`
    are null, and fetching continues until a page is empty. An empty page that precedes a non-empty
    page does not mark the end and must be refetched.
    """
    outcomes = request_outcomes(responses)
    pages = materialize(filter_valid_pages(get_latest_pages(outcomes)))
    pulls = _summarize_pulls(outcomes, pages).select("pull_id", "step", "end_offset")
    offset = col("page_offset")
    end = col("end_offset")
    step = col("step")

    # A missing range ends just before a fetched page, or at the end of its pull.
    fetched_pages = skew_aware_join(pages, pulls, ["pull_id"]).where(
        (end.isNull() | (offset < end)) & (offset >= 0) & (offset % step == 0)
    )
    pull_ends = pulls.withColumn("page_offset", coalesce(end, lit(_UNBOUNDED_OFFSET)))
    boundaries = materialize(
        pull_ends.unionByName(fetched_pages.select(*pull_ends.columns))
    )
    ordered = OrderedGroups.of(boundaries, ["pull_id"], ["page_offset"])

    first_offset = zeroifnull(col("stop_before") + step)
    page_count = when(
        offset != _UNBOUNDED_OFFSET,
        call_function("div", offset - 1 - first_offset, step) + 1,
    )
    return (
        ordered.scan(stop_before=ordered.previous(offset))
        .result()
        .where(first_offset < offset)
        .select(
            "pull_id",
            first_offset.alias("first_offset"),
            (first_offset + (page_count - 1) * step).alias("last_offset"),
            step.alias("page_size"),
            page_count.alias("page_count"),
        )
    )


def field_drift(responses: DataFrame) -> DataFrame:
    """Report how often and when each observed or expected field occurs in valid responses."""
    entries = (
        with_records(responses, MAP_RECORD_SCHEMA)
        .select("pull_id", "fetched_at", explode("records").alias("record"))
        .select(
            "pull_id",
            "fetched_at",
            posexplode_outer("record").alias("place", "field_name", "value"),
        )
    )
    per_pull = entries.groupBy("field_name", "pull_id").agg(
        F.count("*").alias("records_with"),
        count_if(empty_to_null(col("value")).isNull()).alias("blank_values"),
        # Each record is counted once, under its first key, or under null if it has no keys.
        count_if(zeroifnull("place") == 0).alias("records_begun"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    field_stats = materialize(
        per_pull.groupBy("field_name").agg(
            F.sum("records_with").alias("records_with"),
            F.sum("blank_values").alias("blank_values"),
            F.sum("records_begun").alias("records_begun"),
            F.count("*").alias("pulls_with"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    total_records = zeroifnull(field_stats.select(F.sum("records_begun")).scalar())
    expected_fields = create_small_df(
        responses.sparkSession, zip(SOURCE_FIELD_NAMES), "field_name string"
    )
    return (
        field_stats.dropna(subset="field_name")
        .join(expected_fields, "field_name", "full")
        .fillna(0)
        .select(
            "field_name",
            col("field_name").isin(SOURCE_FIELD_NAMES).alias("is_expected"),
            "records_with",
            (total_records - col("records_with")).alias("records_without"),
            "blank_values",
            "pulls_with",
            "first_seen",
            "last_seen",
        )
    )
