"""Tests for loading star schema tables into the catalog and querying them with SQL."""

from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from claimforge import storage
from claimforge.operators.cleaning import clean_claims
from claimforge.operators.star import build_star_schema
from claimforge.plans import steps
from claimforge.plans.reload import ReloadResult, guarded_reload
from claimforge.schema import CLEAN_NAMES, STAR_TABLES
from claimforge.sources.json_records import json_records
from claimforge.sources.parquet import SchemaMismatchError, parquet_sink
from claimforge.sources.warehouse import Warehouse, run_sql_query
from tests.datasets import make_claim, frame
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    collect_tuples,
    inject_crash,
)


@pytest.fixture
def warehouse(spark, tmp_path, database):
    return Warehouse(spark, database, str(tmp_path / "ware house"))


@pytest.fixture
def curate(spark, tmp_path):
    """Return a function that writes star tables for N providers, with an optional fact transform."""

    def write_curated(num_providers: int, transform=lambda fact: fact) -> str:
        raw_df = frame(
            spark, [make_claim(provider_id=i, city=None) for i in range(num_providers)]
        )
        star = build_star_schema(clean_claims(raw_df))
        for name, df in (
            star._replace(fact_claims=transform(star.fact_claims))._asdict().items()
        ):
            parquet_sink(df, str(tmp_path / "curated" / name))
        return str(tmp_path / "curated")

    return write_curated


def sizes(warehouse) -> list[int]:
    return [table.count() for table in warehouse.star()]


def make_column_cast(name: str, data_type: str):
    return lambda fact: fact.withColumn(name, col(name).cast(data_type))


def test_every_load_replaces_all_rows(warehouse, curate):
    for num_providers in (3, 1, 2):
        steps.load(curate(num_providers), warehouse)
        assert sizes(warehouse) == [num_providers, num_providers, 1]
    assert [table.schema for table in warehouse.star()] == list(STAR_TABLES.values())


@pytest.mark.parametrize(
    ("change", "problem"),
    [
        (lambda fact: fact.drop("payment_ratio"), "payment_ratio is missing"),
        (
            make_column_cast("total_beneficiaries", "double"),
            "total_beneficiaries is double",
        ),
        (make_column_cast("hcpcs_code", "int"), "hcpcs_code is int"),
    ],
)
def test_schema_mismatch_leaves_all_tables_intact(warehouse, curate, change, problem):
    steps.load(curate(3), warehouse)
    with pytest.raises(SchemaMismatchError, match=problem):
        steps.load(curate(1, change), warehouse)
    assert sizes(warehouse) == [3, 3, 1]


@pytest.mark.parametrize("lacking_file", ["a.parquet", "z.parquet"])
def test_load_fails_if_any_file_is_missing_a_column(
    warehouse, curate, tmp_path, lacking_file
):
    steps.load(curate(3), warehouse)
    curated_dir = curate(8)
    fact_dir = tmp_path / "curated" / "fact_claims"
    valid_table = pq.read_table(max(list_data_files(fact_dir)))
    pq.write_table(
        valid_table.drop_columns("total_medicare_payment"), fact_dir / lacking_file
    )
    with pytest.raises(
        SchemaMismatchError, match=f"{lacking_file}: total_medicare_payment is missing"
    ):
        steps.load(curated_dir, warehouse)
    assert sizes(warehouse) == [3, 3, 1]


def test_crash_during_table_swap_leaves_all_tables_readable(spark, warehouse, curate):
    steps.load(curate(3), warehouse)
    curated_dir, original_sql = curate(1), spark.sql

    def crash_on_dim_provider(statement, args):
        if statement.startswith(("ALTER", "DROP")) and args[0].endswith("dim_provider"):
            raise SimulatedCrash
        assert not statement.startswith("DROP")
        return original_sql(statement, args)

    with patch.object(spark, "sql", crash_on_dim_provider), pytest.raises(
        SimulatedCrash
    ):
        steps.load(curated_dir, warehouse)
    assert [warehouse.table(name).count() for name in STAR_TABLES] == [1, 3, 1]
    assert sizes(warehouse) == [1, 1, 1]


def test_new_catalog_recovers_live_data_without_overwriting_it(warehouse, curate):
    steps.load(curate(3), warehouse)
    new_warehouse = replace(warehouse, database=f"{warehouse.database}_new")
    curated_dir = curate(1)
    with inject_crash(storage, "write_note"), pytest.raises(SimulatedCrash):
        steps.load(curated_dir, new_warehouse)
    assert sizes(warehouse) == sizes(new_warehouse) == [3, 3, 1]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [(slice(4, 60), "FAILED_READ_FILE"), (slice(-56, None), "CANNOT_READ_FILE_FOOTER")],
    ids=["rows", "footer"],
)
def test_corrupt_file_fails_load_and_leaves_all_tables_intact(
    warehouse, curate, tmp_path, damaged, error
):
    steps.load(curate(3), warehouse)
    curated_dir = curate(8, lambda fact: fact.repartition(2))
    # Corrupt a copy so that the file used for schema inference stays readable.
    valid_file = max(list_data_files(tmp_path / "curated" / "fact_claims"))
    content = bytearray(valid_file.read_bytes())
    content[damaged] = bytes(56)
    valid_file.with_name("z.parquet").write_bytes(content)
    with pytest.raises(Exception, match=error):
        steps.load(curated_dir, warehouse)
    assert sizes(warehouse) == [3, 3, 1]


def test_truncate_load_widens_types_and_recreate_empties_table(warehouse, curate):
    name = "fact_claims"
    schema = STAR_TABLES["fact_claims"]
    path = f"{curate(2, make_column_cast('provider_id', 'int'))}/{name}"
    assert warehouse.truncate_load(name, path, schema) == 2
    assert warehouse.table(name).schema == schema
    warehouse.recreate_table(name, schema)
    assert (warehouse.table(name).count(), warehouse.table(name).schema) == (0, schema)


def test_sql_binds_parameters_and_json_preserves_nulls(warehouse, curate):
    steps.load(curate(3), warehouse)
    query = """
        SELECT city, total_medicare_payment AS paid
        FROM fact_claims JOIN dim_provider USING (provider_id) WHERE provider_id = :wanted
    """
    result = run_sql_query(warehouse.star(), query, {"wanted": 2})
    assert collect_tuples(json_records(result)) == [('{"city":null,"paid":800.0}',)]


def test_reload_is_rejected_only_above_loss_threshold(spark, warehouse):
    def attempt_reload(provider_ids) -> ReloadResult:
        return guarded_reload(
            frame(spark, [make_claim(provider_id=i) for i in provider_ids]), warehouse
        )

    assert attempt_reload([None, None, *range(8)]) == (10, 0, True, 10, 9, 1, 8000.0)
    assert attempt_reload(range(20)) == (20, 2, False, 10, 9, 1, 8000.0)
    assert attempt_reload([]) == (0, 10, False, 10, 9, 1, 8000.0)
    assert attempt_reload([None, *range(7)]) == (8, 1, True, 8, 8, 1, 6400.0)


def test_reload_stages_data_without_invalid_rows_or_derived_columns(spark, warehouse):
    original_replace_tables = Warehouse.replace_tables
    staged_summaries = []

    def spy_replace_tables(self, tables):
        staged_df = spark.read.parquet(*tables["fact_claims"].inputFiles())
        staged_summaries.append((staged_df.columns, staged_df.count()))
        original_replace_tables(self, tables)

    raw_df = frame(
        spark,
        [
            make_claim(first_name=None),
            make_claim(provider_id=None),
            make_claim(total_services=0),
        ],
    )
    with patch.object(Warehouse, "replace_tables", spy_replace_tables):
        guarded_reload(raw_df, warehouse)
    assert staged_summaries == [(list(CLEAN_NAMES.values()), 2)]
    for actual, expected in zip(
        warehouse.star(), build_star_schema(clean_claims(raw_df))
    ):
        assert_same_rows(actual, expected)
