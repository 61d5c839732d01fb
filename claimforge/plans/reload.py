"""Full warehouse reload from a new extract, guarded by a data loss threshold."""

import logging
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, lit

from claimforge.operators.cleaning import (
    clean_claims,
    drop_columns,
    rename_columns,
    filter_valid_claims,
)
from claimforge.operators.star import build_star_schema
from claimforge.plans.steps import describe_star
from claimforge.schema import STAR_TABLES
from claimforge.sources.warehouse import Warehouse
from claimforge.storage import materialize, working_folder

log = logging.getLogger(__name__)

MAX_LOST_FRACTION = 0.1

_FACT_KEY = ["provider_id", "hcpcs_code"]


class ReloadResult(NamedTuple):
    """The staged row count, projected row loss, load status and resulting warehouse totals."""

    offered_rows: int
    lost_rows: int
    is_loaded: bool
    fact_rows: int
    provider_rows: int
    procedure_rows: int
    total_payment: float


RELOAD_RESULT_SCHEMA = (
    "offered_rows long, lost_rows long, is_loaded boolean, "
    "fact_rows long, provider_rows long, procedure_rows long, total_payment double"
)


def guarded_reload(
    raw_df: DataFrame, warehouse: Warehouse, max_lost_share: float = MAX_LOST_FRACTION
) -> ReloadResult:
    """Overwrite the star schema tables from a raw extract unless too many rows would be lost.

    A live fact row is lost if no staged row matches its provider and procedure (null-safe). If the
    fraction of lost rows exceeds `max_lost_share`, all tables are left unchanged.
    """
    if not 0 <= max_lost_share <= 1:
        raise ValueError("max_lost_share lies between 0 and 1")
    warehouse.attach()
    with working_folder(warehouse.spark) as staging_dir:
        # Validate and load the same materialized snapshot. It omits columns that cleaning derives.
        valid_df = filter_valid_claims(rename_columns(drop_columns(raw_df)))
        staged_star = build_star_schema(
            clean_claims(
                materialize(valid_df, f"{staging_dir}/valid", compression="zstd")
            )
        )
        staged_count, live_count, lost_count = staged_star.fact_claims.count(), 0, 0
        if warehouse.has_table("fact_claims"):
            live_df = warehouse.table("fact_claims")
            live_count, lost_count = live_df.count(), _count_lost_rows(
                live_df, staged_star.fact_claims
            )
        should_load = lost_count <= Fraction(str(max_lost_share)) * live_count
        if should_load:
            tables = staged_star._asdict().items()
            warehouse.replace_tables(
                {name: df.to(STAR_TABLES[name]) for name, df in tables}
            )
        else:
            log.warning(
                "held back: the extract would lose %d of %d facts",
                lost_count,
                live_count,
            )
    table_stats = {
        row.table_name: row for row in describe_star(warehouse.star()).collect()
    }
    row_counts = (table_stats[name].row_count for name in STAR_TABLES)
    total_payment = table_stats["fact_claims"].total_payment or 0.0
    return ReloadResult(
        staged_count, lost_count, should_load, *row_counts, total_payment
    )


def _count_lost_rows(live_df: DataFrame, staged_df: DataFrame) -> int:
    """Count live fact rows whose key is not in `staged_df`, shuffling pre-aggregated keys once."""
    keys_df = live_df.select(*_FACT_KEY, lit(True).alias("is_live")).unionByName(
        staged_df.select(*_FACT_KEY, lit(False).alias("is_live"))
    )
    key_counts_df = keys_df.groupBy(*_FACT_KEY).agg(
        count("*").alias("rows"), every("is_live").alias("is_lost")
    )
    return key_counts_df.where("is_lost").agg(F.sum("rows")).first()[0] or 0
