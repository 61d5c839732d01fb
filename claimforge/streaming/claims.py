"""Streaming jobs that process each revision independently: cleaning, scoring and intake counts.

Each takes a stream of raw revisions. Spark's file sink and checkpointing give exactly-once output.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from claimforge.functions.dates import utc_day
from claimforge.ml.examples import FEATURES, LABEL
from claimforge.ml.models import predict
from claimforge.operators.cleaning import clean_claims, standardize
from claimforge.revisions.latest import with_contribution
from claimforge.schema import (
    BIGINT,
    CLEAN_CLAIMS,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from claimforge.sources.snapshots import SnapshotStore
from claimforge.streaming.runner import deduplicate_revisions, start

LATE_AFTER_HOURS = 24

# Output schemas of the three streaming jobs.
CLEAN_REVISIONS = StructType(
    [*build_schema(revision_id=BIGINT, published_at=TIMESTAMP), *CLEAN_CLAIMS]
)
SCORED_REVISIONS = build_schema(
    revision_id=BIGINT,
    provider_id=BIGINT,
    hcpcs_code=STRING,
    avg_medicare_payment=DOUBLE,
    prediction=DOUBLE,
    residual=DOUBLE,
)
DAILY_INTAKE = build_schema(
    published_day=DateType(),
    revision_count=BIGINT,
    late_count=BIGINT,
    valid_count=BIGINT,
    rejected_count=BIGINT,
    total_payment=DOUBLE,
)


def _append(
    df: DataFrame, path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path)
    return start(df.sparkSession, writer, checkpoint, every)


def append_clean_claims(
    revisions: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate revisions, appending the valid ones to a Parquet dataset."""
    clean_df = clean_claims(revisions).select(*CLEAN_REVISIONS.names)
    return _append(deduplicate_revisions(clean_df), path, checkpoint, every)


def append_scores(
    revisions: DataFrame,
    model_path: str,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a saved model's prediction and residual for every valid revision."""
    id_columns = ["revision_id", "provider_id", "hcpcs_code"]
    claims = deduplicate_revisions(
        clean_claims(revisions).select(*id_columns, *FEATURES, LABEL)
    )
    residual = (col(LABEL) - col("prediction")).alias("residual")
    scores = predict(PipelineModel.load(model_path), claims)
    return _append(
        scores.select(*id_columns, LABEL, "prediction", residual),
        path,
        checkpoint,
        every,
    )


def count_daily_intake(
    revisions: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain total, late, valid and rejected counts and total payment per UTC publication day.

    Late revisions update earlier days, so each batch rewrites the table: one small row per day.
    """
    delay_micros = unix_micros("received_at") - unix_micros("published_at")
    intake_df = with_contribution(standardize(revisions)).select(
        "revision_id",
        utc_day("published_at").alias("published_day"),
        (delay_micros > LATE_AFTER_HOURS * 3_600 * 10**6).alias("is_late"),
        (col("claim_rows") > 0).alias("is_valid"),
        "payment",
    )
    daily_metrics = (
        deduplicate_revisions(intake_df)
        .groupBy("published_day")
        .agg(
            count("*").alias("revision_count"),
            count_if("is_late").alias("late_count"),
            count_if("is_valid").alias("valid_count"),
            count_if(~col("is_valid")).alias("rejected_count"),
            F.sum("payment").cast("double").alias("total_payment"),
        )
    )
    snapshots = SnapshotStore(revisions.sparkSession, path, DAILY_INTAKE)
    writer = daily_metrics.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: snapshots.publish(batch_df)
    )
    return start(revisions.sparkSession, writer, checkpoint, every)


def daily_intake(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `count_daily_intake`, as of its last committed batch."""
    return SnapshotStore(spark, path, DAILY_INTAKE).read()
