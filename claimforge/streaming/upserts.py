"""Streaming upserts that keep the latest version of each API page and provider.

The target table is the only state. Merges are idempotent, so replaying a batch is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.streaming import StreamingQuery

from claimforge.operators.cleaning import clean_claims
from claimforge.revisions.latest import get_latest_revisions, as_baseline_revisions
from claimforge.schema import PROVIDER_ATTRIBUTES, REVISION_ORDER
from claimforge.session import create_small_df
from claimforge.sources.keyed import KeyedTable
from claimforge.sources.page_log import PAGE_KEY, claim_fields, with_records
from claimforge.streaming.runner import start


def _page_rows(responses: DataFrame) -> DataFrame:
    """Explode valid responses into records. An empty page yields one row with null record fields."""
    pages = with_records(responses).dropna(subset="records")
    records = pages.select(
        *PAGE_KEY, "request_id", posexplode_outer("records").alias("place", "record")
    )
    record_no = (col("place") + 1).alias("record_no")
    return records.select(
        *PAGE_KEY, record_no, "request_id", *claim_fields(col("record"))
    )


def land_pages(
    responses: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each page's records into a table. A refetched page replaces its previous version."""
    spark = responses.sparkSession
    if not KeyedTable.exists(spark, path):
        empty_df = _page_rows(create_small_df(spark, [], responses.schema))
        KeyedTable.create(empty_df, path, PAGE_KEY, ["request_id"])
    table = KeyedTable.open(spark, path)
    writer = responses.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(_page_rows(batch_df))
    )
    return start(spark, writer, checkpoint, every)


def landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `land_pages`."""
    return KeyedTable.open(spark, path).read().dropna(subset="record_no")


def upsert_providers(
    providers: DataFrame,
    revisions: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert revisions into the provider dimension, seeded from `providers` on the first run."""
    spark = revisions.sparkSession
    key_columns = ["provider_id"]
    if not KeyedTable.exists(spark, path):
        KeyedTable.create(
            as_baseline_revisions(providers.dropna(subset=key_columns)),
            path,
            key_columns,
            REVISION_ORDER,
        )
    table = KeyedTable.open(spark, path)
    updates = clean_claims(revisions).select(
        *key_columns, *PROVIDER_ATTRIBUTES, *REVISION_ORDER
    )
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(get_latest_revisions(batch_df, key_columns))
    )
    return start(spark, writer, checkpoint, every)


def current_providers(spark: SparkSession, path: str) -> DataFrame:
    """Read the dimension written by `upsert_providers`, with each row's `revision_id`, if any."""
    return KeyedTable.open(spark, path).read().drop("published_at")
