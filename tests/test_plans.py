"""Tests that physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import lit

from claimforge.ml import queries as ml
from claimforge.operators import queries as operators
from claimforge.operators.star import Star
from claimforge.plans.queries import PAYMENTS_BY_ENTITY_AND_DRUG
from claimforge.reports import queries as reports
from claimforge.reports.revenue import DRUG_SHARE_SQL
from claimforge.session import settings
from claimforge.sources import page_log
from claimforge.sources import queries as sources
from claimforge.sources.tables import read_star, read_table
from claimforge.sources.warehouse import run_sql_query
from claimforge.storage import materialize
from tests.datasets import make_priced_claims, write_tables
from tests.support import get_executed_plan


@pytest.mark.parametrize("query", [operators.fact_claims, ml.training_split])
def test_facts_and_examples_prune_columns_and_push_down_filters_without_shuffle(
    spark, tiny_dir, query
):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert "Exchange" not in plan and "hcpcs_desc" not in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(tot_benes,11\)", plan)


def test_top_provider_types_aggregates_before_join_and_avoids_global_sort(
    spark, tiny_dir, as_if_huge
):
    plan = get_executed_plan(reports.top_provider_types(spark, tiny_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#.*\n.*partial_", plan)
    assert shuffle_keys == ["provider_type", "provider_id", "provider_id"]
    assert plan.count("Exchange") == 3 and "TakeOrderedAndProject" in plan


def test_top_n_per_group_applies_limit_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(reports.top_providers_per_state(spark, tiny_dir))
    assert re.search(
        r"Exchange hashpartitioning\(state#.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        operators.profile_raw_claims,
        operators.approx_column_cardinality,
        reports.claim_consistency_checks,
        reports.measure_correlations,
    ],
)
def test_profiling_queries_scan_input_once(spark, tiny_dir, query):
    assert get_executed_plan(query(spark, tiny_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        operators.profile_raw_claims,
        operators.approx_column_cardinality,
        reports.approx_payment_quantiles,
    ],
)
def test_summaries_do_not_coalesce_scan_partitions(spark, tiny_dir, query):
    assert not re.search(r"Coalesce \d", get_executed_plan(query(spark, tiny_dir)))


def test_sketches_are_merged_in_groups_before_final_aggregation(spark, tiny_dir):
    plan = get_executed_plan(operators.approx_column_cardinality(spark, tiny_dir))
    assert re.findall(r"Exchange (\w+)", plan) == [
        "SinglePartition",
        "hashpartitioning",
    ]
    assert "Sort" not in plan


def test_json_and_csv_are_parsed_once_without_python_udfs(spark, tiny_dir):
    json_plan = get_executed_plan(
        page_log.extract_pull_records(read_table(spark, tiny_dir, "api_pages"))
    )
    csv_plan = get_executed_plan(sources.csv_typed_scan(spark, tiny_dir))
    assert (
        json_plan.count("from_json")
        == csv_plan.count("regexp_extract_all(concat(line_text") - 1
        == 1
    )
    assert not re.search("Python|Arrow|Pandas", json_plan + csv_plan)


@pytest.mark.parametrize(
    ("text", "key", "remedy"),
    [
        (DRUG_SHARE_SQL, "hcpcs_code", r"SortMergeJoin\(skew=true\) \[hcpcs_code"),
        (
            DRUG_SHARE_SQL,
            "provider_id",
            r"hashpartitioning\(provider_id.*\n.*partial_sum",
        ),
        (
            PAYMENTS_BY_ENTITY_AND_DRUG,
            "hcpcs_code",
            r"SortMergeJoin\(skew=true\) \[hcpcs_code",
        ),
        (
            PAYMENTS_BY_ENTITY_AND_DRUG,
            "provider_id",
            r"SortMergeJoin\(skew=true\) \[provider_id",
        ),
    ],
    ids=[
        "drug share, code",
        "drug share, provider",
        "free SQL, code",
        "free SQL, provider",
    ],
)
def test_sql_reports_use_skew_join_or_preaggregate_hot_keys(
    spark, as_if_huge, tmp_path, text, key, remedy
):
    rows = make_priced_claims(3_000, lambda a, b, charge: charge / 2)
    if key == "provider_id":
        rows = [
            row | {"rndrng_npi": 1, "hcpcs_cd": f"C{row['rndrng_npi']}"} for row in rows
        ]
    star = read_star(spark, write_tables(tmp_path, raw_claims=rows))
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    drugs_df = star.dim_procedure.withColumn("drug_indicator", lit("Y"))
    materialized_star = Star._make(
        map(materialize, star._replace(dim_procedure=drugs_df))
    )
    with settings(spark, small_thresholds):
        assert re.search(
            remedy, get_executed_plan(run_sql_query(materialized_star, text))
        )
