"""The command line: one command per batch job, and `run` for any ready-made query."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from claimforge import storage
from claimforge.ml.leaderboard import build_leaderboard
from claimforge.ml.tracking import RunStore
from claimforge.operators import profiling
from claimforge.operators.star import Star
from claimforge.plans import steps
from claimforge.plans.refresh import Refresh
from claimforge.plans.reload import (
    MAX_LOST_FRACTION,
    RELOAD_RESULT_SCHEMA,
    guarded_reload,
)
from claimforge.reports.revenue import publish_dashboard
from claimforge.revisions.extracts import compare_extracts, revenue_change_bridge
from claimforge.schema import INPUT_TABLES, RAW_CLAIMS, STAR_TABLES
from claimforge.session import build_session, create_small_df
from claimforge.sources import csv_lines, pulls
from claimforge.sources.csv_files import csv_scan, read_raw_claims
from claimforge.sources.csv_folder import read_csv_records
from claimforge.sources.json_records import json_records, write_json_records
from claimforge.sources.keyed import KeyedTable
from claimforge.sources.page_checks import audit_pulls
from claimforge.sources.paged import PagedSource
from claimforge.sources.parquet import parquet_typed_scan
from claimforge.sources.warehouse import Warehouse, read_curated_star, run_sql_query

QUERY_PACKAGES = [
    "plans",
    "sources",
    "operators",
    "reports",
    "revisions",
    "streaming",
    "ml",
]

CSV_CHECKS = {
    "records": lambda records: records,
    "headers": csv_lines.check_headers,
    "types": csv_lines.infer_column_types,
    "claims": csv_lines.typed_records,
    "faults": csv_lines.faulty_lines,
}

Job = Callable[[SparkSession, Namespace], DataFrame]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's `queries` module, by name."""
    modules = [
        import_module(f"claimforge.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_paged_source(args: Namespace) -> PagedSource:
    return PagedSource(
        args.address, args.page_size, args.row_limit, args.requests_at_once
    )


def _build_source(spark: SparkSession, args: Namespace) -> steps.Source:
    if args.page_log:
        return parquet_typed_scan(spark, args.page_log, INPUT_TABLES["api_pages"])
    return _build_paged_source(args)


def _read_fact(spark: SparkSession, name_or_path: str) -> DataFrame:
    if "/" in name_or_path:
        return parquet_typed_scan(spark, name_or_path, STAR_TABLES["fact_claims"])
    return spark.table(name_or_path)


def _read_star_schema(spark: SparkSession, database_or_path: str) -> Star:
    if "/" in database_or_path:
        return read_curated_star(spark, database_or_path)
    return Star(*(spark.table(f"{database_or_path}.{name}") for name in Star._fields))


def _read_extract(spark: SparkSession, path: str, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return parquet_typed_scan(spark, path, RAW_CLAIMS)
    return read_raw_claims(spark, path)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Spark's default folder for tables lies on this machine, which will not do on a cluster."""
    default = f"{spark.conf.get('spark.sql.warehouse.dir')}/{args.database}.db"
    is_private = storage.qualify_path(spark, default).startswith("file:")
    if (
        not args.location
        and is_private
        and not spark.sparkContext.master.startswith("local")
    ):
        raise RuntimeError("give --location, a folder that all executors share")
    return Warehouse(spark, args.database, args.location or default)


def pull(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the pages that a pull still lacks into a page log, and audit the pull."""
    return audit_pulls(
        pulls.pull(spark, _build_paged_source(args), args.log, args.pull_id)
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land the source's records in the raw zone as CSV."""
    landed = steps.ingest(
        spark, _build_source(spark, args), args.raw, args.require_complete
    )
    return create_small_df(spark, [(landed,)], "row_count long")


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show five whole rows of a raw extract, and the statistics of every column."""
    if args.format == "parquet":
        raw = spark.read.parquet(args.raw)
    elif args.format == "any-csv":
        raw = csv_scan(spark, args.raw, infer_types=True)
    else:
        raw = read_raw_claims(spark, args.raw)
    profiling.preview(raw).show(truncate=False)
    return profiling.profile(raw).orderBy("ordinal")


def inspect_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read CSV files whatever their headers, and show their records or a check on them."""
    return CSV_CHECKS[args.report](
        storage.materialize(read_csv_records(spark, args.raw))
    )


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the claims that were added, removed or changed between two extracts."""
    return compare_extracts(
        _read_extract(spark, args.before, args), _read_extract(spark, args.after, args)
    )


def bridge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Explain why each provider type's revenue moved between two extracts."""
    before, after = (
        _read_extract(spark, path, args) for path in (args.before, args.after)
    )
    return revenue_change_bridge(before, after)


def transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the raw CSV and replace the processed and curated zones."""
    zones = args.raw, args.processed, args.curated
    clean = steps.transform(
        spark, *zones, args.plain_numerals, multi_line=not args.single_line
    )
    return profiling.profile_shape(clean)


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the curated datasets and replace the three star tables of a database."""
    return steps.load(args.curated, _build_warehouse(spark, args))


def reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the star tables from an extract, unless that would lose too many of their rows."""
    raw = _read_extract(spark, args.raw, args)
    outcome = guarded_reload(raw, _build_warehouse(spark, args), args.max_lost_share)
    return create_small_df(spark, [outcome], RELOAD_RESULT_SCHEMA)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold the deltas of a keyed table into its base, which makes it faster to read."""
    table = KeyedTable.open(spark, args.table)
    table.compact()
    return profiling.profile_shape(table.read())


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate, record and save the three payment models."""
    job = steps.train_with_retry if args.retry else steps.train
    return job(
        _read_fact(spark, args.fact), RunStore(spark, args.runs), args.experiment
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict every fact's payment with the best model of the latest training."""
    fact = _read_fact(spark, args.fact)
    store = RunStore(spark, args.runs)
    return (
        steps.score(fact, store, args.scored, args.experiment).groupBy("model").count()
    )


def board(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the recorded runs and flag the best model of each refresh."""
    store = RunStore(spark, args.runs)
    return build_leaderboard(store.runs(), store.metrics()).orderBy("run_id")


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, transform, load and train; or resume a refresh that stopped."""
    source = _build_source(spark, args)
    options = args.root, args.database, args.experiment, args.retry_delay
    chain = Refresh(spark, source, *options, require_complete=args.require_complete)
    return chain.run(args.start_over)


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the top provider types and states, and the model scores, as JSON records."""
    if args.runs:
        write_json_records(board(spark, args), f"{args.feed}/models")
    star = _read_star_schema(spark, args.star)
    return publish_dashboard(star.fact_claims, star.dim_provider, args.feed)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer SQL text over fact_claims, dim_provider and dim_procedure."""
    return run_sql_query(_read_star_schema(spark, args.star), args.text)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on the tables of a data folder."""
    query = discover_queries()[args.query]
    return (
        query(spark, args.data, output=args.output)
        if args.output
        else query(spark, args.data)
    )


_POSITIONAL_ARG_HELP = {
    "log": "folder of the page log, which is added to",
    "raw": "folder of the raw zone",
    "before": "folder of the earlier extract",
    "after": "folder of the later extract",
    "table": "folder of a table that merges or streams keep",
    "processed": "folder of the partitioned zone",
    "curated": "folder of the wide table and the star datasets",
    "database": "catalog database of the star tables",
    "star": "catalog database, or path of a curated folder (with a slash)",
    "fact": "catalog table of facts, or path of its Parquet folder (with a slash)",
    "runs": "folder of recorded runs and saved models",
    "scored": "folder for the scored facts",
    "root": "folder under which all zones, tables and runs are kept",
    "feed": "folder for the JSON records",
    "text": "the SQL text",
    "query": "a name that the list command shows",
    "data": "folder with the input tables as <name>.parquet",
}


def _add_source_options(command: ArgumentParser, live_only: bool) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--address", help="URL or file pattern of the paged source")
    if not live_only:
        source.add_argument(
            "--page-log", help="log of responses that were fetched earlier"
        )
        command.add_argument(
            "--require-complete",
            action="store_true",
            help="land nothing if records may be missing",
        )
    command.add_argument("--page-size", type=int, default=PagedSource.page_size)
    command.add_argument(
        "--row-limit",
        type=int,
        help="request the offsets below it, instead of all up to the end",
    )
    command.add_argument("--requests-at-once", type=int, help="to spare the source")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("claimforge", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(job: Job, *operands: str) -> ArgumentParser:
        word = job.__name__.replace("_", "-")
        command = commands.add_parser(word, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for name in operands:
            command.add_argument(name, help=_POSITIONAL_ARG_HELP[name])
        command.add_argument(
            "--save", metavar="FOLDER", help="a new folder for the whole result"
        )
        command.add_argument("--json", action="store_true", help="give JSON records")
        command.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        if job in (pull, ingest, refresh):
            _add_source_options(command, live_only=job is pull)
        if job in (train, score, refresh):
            command.add_argument("--experiment", default=steps.DEFAULT_EXPERIMENT)
        if job in (compare, bridge, reload):
            command.add_argument("--format", choices=["csv", "parquet"], default="csv")
        if job in (load, reload):
            command.add_argument("--location", help="folder for the tables")
        return command

    add(pull, "log").add_argument(
        "--pull-id", type=int, default=1, help="one per slice of the source"
    )
    add(ingest, "raw")
    add(profile, "raw").add_argument(
        "--format", choices=["claims-csv", "any-csv", "parquet"], default="claims-csv"
    )
    add(inspect_csv, "raw").add_argument(
        "--report", choices=CSV_CHECKS, default="records"
    )
    add(compare, "before", "after")
    add(bridge, "before", "after")
    cleaning = add(transform, "raw", "processed", "curated")
    cleaning.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break: split large files",
    )
    cleaning.add_argument(
        "--plain-numerals",
        action="store_true",
        help="take exponents for garbled, as refresh does",
    )
    add(load, "curated", "database")
    add(reload, "raw", "database").add_argument(
        "--max-lost-share", type=float, default=MAX_LOST_FRACTION
    )
    add(compact, "table")
    add(train, "fact", "runs").add_argument(
        "--retry",
        action="store_true",
        help="fit one by one, and start over once after a failure",
    )
    add(score, "fact", "runs", "scored")
    add(board, "runs")
    chain = add(refresh, "root")
    chain.add_argument("--database", default=Refresh.database)
    chain.add_argument("--retry-delay", type=float, default=Refresh.retry_delay_seconds)
    chain.add_argument(
        "--start-over", action="store_true", help="give up an unfinished refresh"
    )
    add(dashboard, "star", "feed").add_argument(
        "--runs", help=_POSITIONAL_ARG_HELP["runs"]
    )
    add(sql, "star", "text")
    add(run, "query", "data").add_argument(
        "--output", help="folder for what the query stores"
    )
    return parser


def _validate_query_args(parser: ArgumentParser, args: Namespace) -> None:
    query = discover_queries().get(args.query)
    if query is None:
        parser.error(f"there is no query {args.query}; see the list command")
    if args.output and "output" not in inspect.signature(query).parameters:
        parser.error(f"{args.query} stores nothing; use --save to keep its result")


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.save and args.json:
        json_records(result).write.text(args.save)
    elif args.save:
        result.write.parquet(args.save)
    elif args.json:
        for (record,) in json_records(result).take(args.show):
            print(record)
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job that fails raises, so the process ends with an error status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    if args.job is run:
        _validate_query_args(parser, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimforge").setLevel(logging.INFO)
    _output_result(args.job(build_session(f"claimforge-{args.command}"), args), args)
