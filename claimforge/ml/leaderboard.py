"""Reports on tracked runs: model leaderboard, champion selection and metric trends.

Each report takes a runs table and a metrics log, such as those from a `RunStore`.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    some,
    struct,
    when,
)

from claimforge.functions.text import format_metric
from claimforge.ml.metrics import METRICS
from claimforge.ml.models import PAYMENT_MODELS
from claimforge.operators.ordered import OrderedGroups, preceding_max, row_number


def join_run_metrics(
    runs: DataFrame, metrics: DataFrame, metric_names: Sequence[str] = METRICS
) -> DataFrame:
    """Add a column per metric with each run's latest finite value. Ties go to the largest value."""
    name_col = col("metric_name")
    value_col = col("metric_value")
    entry = struct("logged_at", value_col)
    latest_metrics = (
        metrics.where(
            name_col.isin(list(metric_names)) & (F.abs(value_col) < float("inf"))
        )
        .groupBy("run_id")
        .agg(
            *(
                F.max(when(name_col == name, entry))["metric_value"].alias(name)
                for name in metric_names
            )
        )
    )
    return runs.withColumnRenamed("run_name", "model").join(
        latest_metrics, "run_id", "left"
    )


def _filter_finished_runs(runs: DataFrame) -> DataFrame:
    return runs.where(col("run_status") == "FINISHED")


def flag_best_model(results: DataFrame) -> DataFrame:
    """Flag the run with the highest `r2` per refresh as `is_best`. Ties go to the larger run id."""
    best_runs = (
        results.dropna(subset="r2")
        .groupBy("refresh_id")
        .agg(F.max(struct("r2", "run_id")).alias("winner"))
        .select("winner.run_id", lit(True).alias("is_best"))
    )
    return results.join(best_runs, "run_id", "left").fillna({"is_best": False})


def build_leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return finished runs with raw and formatted metrics, flagging the best run per refresh."""
    return flag_best_model(
        join_run_metrics(_filter_finished_runs(runs), metrics)
    ).select(
        "run_id",
        "refresh_id",
        "experiment",
        "model",
        *METRICS,
        *(format_metric(col(name)).alias(f"{name}_text") for name in METRICS),
        "is_best",
    )


def select_champions(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Select each experiment's best usable run from the latest refresh that has one.

    A run is usable if it finished, saved its model and has an `r2`.
    """
    is_usable = (
        (col("run_status") == "FINISHED")
        & col("model_path").isNotNull()
        & col("r2").isNotNull()
    )
    candidate = struct("r2", "run_id", "refresh_id", "model", "model_path")
    refreshes = (
        join_run_metrics(runs, metrics, ["r2"])
        .groupBy("experiment", "refresh_id")
        .agg(
            count("*").alias("runs"),
            count_if(is_usable).alias("usable"),
            F.max(when(is_usable, struct("started_at", "run_id"))).alias("last_start"),
            F.max(when(is_usable, candidate)).alias("best"),
        )
    )
    champion = max_by("best", "last_start")
    return refreshes.groupBy("experiment").agg(
        F.sum("runs").alias("run_count"),
        F.sum("usable").alias("usable_runs"),
        *(
            champion[f].alias(f)
            for f in ("refresh_id", "run_id", "model", "model_path", "r2")
        ),
    )


def audit_refreshes(
    runs: DataFrame, metrics: DataFrame, models: Collection[str] = PAYMENT_MODELS
) -> DataFrame:
    """Count each refresh's incomplete runs and list the models that have no complete run.

    A run is complete if it finished, saved its model and has all metrics.
    """
    status = col("run_status")
    has_results = reduce(
        and_, (col(name).isNotNull() for name in ("model_path", *METRICS))
    )
    is_complete_run = (status == "FINISHED") & has_results
    missing_models = (
        when(~some(is_complete_run & (col("model") == name)), name) for name in models
    )
    return (
        join_run_metrics(runs, metrics)
        .groupBy("experiment", "refresh_id")
        .agg(
            F.min("started_at").alias("started_at"),
            count("*").alias("run_count"),
            count_if(status != "FINISHED").alias("unfinished_runs"),
            count_if((status == "FINISHED") & ~has_results).alias(
                "runs_lacking_results"
            ),
            concat_ws(",", *missing_models).alias("missing_models"),
        )
        .withColumn("is_complete", col("missing_models") == "")
    )


def metric_trend(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare each finished run's `r2` with earlier runs of the same model and experiment."""
    id_columns = ["run_id", "experiment", "model", "started_at"]
    r2 = col("r2")
    scored = (
        join_run_metrics(_filter_finished_runs(runs), metrics, ["r2"])
        .dropna(subset="r2")
        .select(*id_columns, r2)
    )
    series = OrderedGroups.of(scored, ["experiment", "model"], ["started_at", "run_id"])
    trend = series.scan(
        run_no=row_number(),
        previous_r2=series.previous(r2),
        best_earlier_r2=preceding_max(r2),
    )
    return trend.result().select(
        *id_columns,
        col("run_no").cast("int"),
        r2,
        "previous_r2",
        "best_earlier_r2",
        coalesce(r2 < col("previous_r2"), lit(False)).alias("is_worse"),
    )
