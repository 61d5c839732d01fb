"""The four batch jobs: ingest, transform, load and train. They share only files and tables."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from claimforge.functions.money import sum_money
from claimforge.ml.comparison import FitFunction
from claimforge.ml.examples import (
    FEATURES,
    LABEL,
    SPLIT_KEY,
    cached_split,
    training_set,
)
from claimforge.ml.leaderboard import select_champions
from claimforge.ml.metrics import METRICS
from claimforge.ml.models import PAYMENT_MODELS, predict
from claimforge.ml.tracking import RunStore, new_id
from claimforge.ml.training import TrainingSession, Trial
from claimforge.operators.cleaning import clean_claims
from claimforge.operators.star import Star, build_star_schema
from claimforge.session import MAX_CONCURRENT_JOBS, run_concurrently
from claimforge.sources.csv_files import land_raw_csv, read_raw_claims
from claimforge.sources.page_checks import all_pulls_complete
from claimforge.sources.page_log import extract_pull_records
from claimforge.sources.paged import (
    IncompleteSourceError,
    PagedSource,
    fetch_pages,
    extract_page_records,
)
from claimforge.sources.parquet import parquet_sink
from claimforge.sources.warehouse import Warehouse, read_curated_star
from claimforge.sources.zone import ProcessedZone
from claimforge.storage import working_folder

log = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "claim-payments"
WIDE_TABLE = "clean_claims"
ZONES = ("raw", "processed", "curated")

# Claims come from the live source or from a log of previously fetched responses.
Source = PagedSource | DataFrame
Result = TypeVar("Result")


def run_with_retry(
    name: str, step: Callable[[], Result], delay_seconds: float
) -> Result:
    """Run a step, retrying once after `delay_seconds` on failure. A second failure propagates."""
    try:
        return step()
    except Exception:
        log.exception("%s failed; trying once more in %g s", name, delay_seconds)
    time.sleep(delay_seconds)
    return step()


def ingest(
    spark: SparkSession,
    source: Source,
    raw_path: str,
    require_complete: bool = False,
    require_records: bool = False,
) -> int:
    """Land the source records in the raw zone as CSV and return the record count.

    Fetching finishes before the write starts, so existing data is preserved if the source fails
    or is rejected. `require_records` rejects an empty source. `require_complete` rejects a pull
    that fails its audit or reaches the row limit before the end of the source.
    """
    with working_folder(spark) as work_dir:
        if isinstance(source, DataFrame):
            records = extract_pull_records(source)
            maybe_partial = require_complete and not all_pulls_complete(source)
        else:
            pages = fetch_pages(spark, source, f"{work_dir}/pages")
            records = extract_page_records(pages)
            maybe_partial = (
                source.row_limit is not None
                and pages.where("size(records) = 0").isEmpty()
            )
        if maybe_partial and require_complete:
            raise IncompleteSourceError("the source was not read completely")
        if maybe_partial:
            log.warning(
                "no page below the row limit was empty; the source may hold more"
            )
        if require_records and records.isEmpty():
            raise IncompleteSourceError(
                f"there are no records to replace those in {raw_path}"
            )
        return land_raw_csv(records, raw_path)


def transform(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    curated_path: str,
    plain_numerals: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Clean the raw CSV, overwrite the processed and curated zones, and return the wide table.

    The CSV is parsed once. The other four datasets are written concurrently from the persisted
    wide table, and each reads only the columns it needs.
    """
    raw_df = read_raw_claims(spark, raw_path, plain_numerals, multi_line)
    clean_df = parquet_sink(clean_claims(raw_df), f"{curated_path}/{WIDE_TABLE}")
    writes = [partial(ProcessedZone(spark, processed_path).overwrite, clean_df)] + [
        partial(parquet_sink, table, f"{curated_path}/{name}")
        for name, table in build_star_schema(clean_df)._asdict().items()
    ]
    run_concurrently(spark, lambda write: write(), writes)
    log_args = (clean_df.count(), len(clean_df.columns), clean_df.schema.treeString())
    log.info("%d clean rows in %d columns\n%s", *log_args)
    return clean_df


def load(curated_path: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the three star schema tables with the curated datasets and return a load summary.

    If any dataset is unreadable or does not match its declared schema, no table is modified.
    """
    warehouse.replace_tables(read_curated_star(warehouse.spark, curated_path)._asdict())
    return describe_star(warehouse.star())


def describe_star(star: Star) -> DataFrame:
    """Return row, column and null-key counts per table, plus the fact table's total payment."""

    def describe_table(name: str, table: DataFrame) -> DataFrame:
        keys = [
            col(key) for key in ("provider_id", "hcpcs_code") if key in table.columns
        ]
        has_payments = "total_medicare_payment" in table.columns
        payment = sum_money("total_medicare_payment") if has_payments else lit(None)
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            count_if(keys[0].isNull() | keys[-1].isNull()).alias("null_key_rows"),
            payment.cast("double").alias("total_payment"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, star._fields, star))


def train(
    fact: DataFrame,
    store: RunStore,
    experiment: str = DEFAULT_EXPERIMENT,
    refresh_id: int | None = None,
    models: Mapping[str, FitFunction] = PAYMENT_MODELS,
    at_once: int = MAX_CONCURRENT_JOBS,
) -> DataFrame:
    """Fit, evaluate, log and save each model on a shared train/test split, and return the metrics.

    Each call appends new runs, skipping models that already finished under the given `refresh_id`.
    See `TrainingSession.run` for the state left by a failed fit.
    """
    refresh_id = new_id() if refresh_id is None else refresh_id
    in_refresh = (col("experiment") == experiment) & (col("refresh_id") == refresh_id)
    is_finished = in_refresh & (col("run_status") == "FINISHED")
    finished_models = {
        run.run_name
        for run in store.records().where(is_finished).select("run_name").collect()
    }
    trials = [
        Trial(name, fit) for name, fit in models.items() if name not in finished_models
    ]
    with cached_split(training_set(fact)) as split:
        TrainingSession(store, experiment, refresh_id).run(split, trials, at_once)
    return (
        store.records()
        .where(is_finished)
        .orderBy("run_id")
        .select(
            col("run_name").alias("model"),
            lit(split.train_rows).cast("long").alias("train_rows"),
            lit(split.test_rows).cast("long").alias("test_rows"),
            *(col("metrics")[name].alias(name) for name in METRICS),
        )
    )


def train_with_retry(
    fact: DataFrame,
    store: RunStore,
    experiment: str = DEFAULT_EXPERIMENT,
    models: Mapping[str, FitFunction] = PAYMENT_MODELS,
    delay_seconds: float = 0.0,
) -> DataFrame:
    """Train the models sequentially. If a fit fails, abort and retry once from scratch."""
    attempt = partial(train, fact, store, experiment, models=models, at_once=1)
    return run_with_retry("training", attempt, delay_seconds)


def score(
    fact: DataFrame, store: RunStore, path: str, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Predict each fact row's payment with the experiment's champion model and write the result."""
    runs = store.runs().where(col("experiment") == experiment)
    champion = (
        select_champions(runs, store.metrics()).dropna(subset="model_path").first()
    )
    if champion is None:
        raise LookupError(
            f"the experiment {experiment} has no run with a saved model and an r2"
        )
    claims = fact.select(
        *SPLIT_KEY, *FEATURES, LABEL, lit(champion.model).alias("model")
    )
    return parquet_sink(predict(PipelineModel.load(champion.model_path), claims), path)
