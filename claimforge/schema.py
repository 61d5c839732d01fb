"""Column names and schemas for all claims datasets."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()


class SourceField(NamedTuple):
    """One field of the published extract."""

    spelling: str
    data_type: DataType
    clean_name: str | None

    @property
    def name(self) -> str:
        """The field's column name in raw tables."""
        return self.spelling.lower()


# Extract fields in source order: source column name, data type and clean name (None if dropped).
SOURCE_FIELDS = (
    SourceField("Rndrng_NPI", BIGINT, "provider_id"),
    SourceField("Rndrng_Prvdr_Last_Org_Name", STRING, "provider_name"),
    SourceField("Rndrng_Prvdr_First_Name", STRING, "first_name"),
    SourceField("Rndrng_Prvdr_MI", STRING, None),
    SourceField("Rndrng_Prvdr_Crdntls", STRING, "credentials"),
    SourceField("Rndrng_Prvdr_Ent_Cd", STRING, "entity_code"),
    SourceField("Rndrng_Prvdr_St1", STRING, "address"),
    SourceField("Rndrng_Prvdr_St2", STRING, None),
    SourceField("Rndrng_Prvdr_City", STRING, "city"),
    SourceField("Rndrng_Prvdr_State_Abrvtn", STRING, "state"),
    SourceField("Rndrng_Prvdr_State_FIPS", STRING, None),
    SourceField("Rndrng_Prvdr_Zip5", STRING, None),
    SourceField("Rndrng_Prvdr_RUCA", DOUBLE, None),
    SourceField("Rndrng_Prvdr_RUCA_Desc", STRING, None),
    SourceField("Rndrng_Prvdr_Cntry", STRING, None),
    SourceField("Rndrng_Prvdr_Type", STRING, "provider_type"),
    SourceField("Rndrng_Prvdr_Mdcr_Prtcptg_Ind", STRING, None),
    SourceField("HCPCS_Cd", STRING, "hcpcs_code"),
    SourceField("HCPCS_Desc", STRING, "hcpcs_desc"),
    SourceField("HCPCS_Drug_Ind", STRING, "drug_indicator"),
    SourceField("Place_Of_Srvc", STRING, "place_of_service"),
    SourceField("Tot_Benes", BIGINT, "total_beneficiaries"),
    SourceField("Tot_Srvcs", DOUBLE, "total_services"),
    SourceField("Tot_Bene_Day_Srvcs", BIGINT, "total_bene_day_services"),
    SourceField("Avg_Sbmtd_Chrg", DOUBLE, "avg_submitted_charge"),
    SourceField("Avg_Mdcr_Alowd_Amt", DOUBLE, "avg_medicare_allowed"),
    SourceField("Avg_Mdcr_Pymt_Amt", DOUBLE, "avg_medicare_payment"),
    SourceField("Avg_Mdcr_Stdzd_Amt", DOUBLE, "avg_standardized_amount"),
)

SOURCE_FIELD_NAMES = [field.spelling for field in SOURCE_FIELDS]
CLEAN_NAMES = {
    field.name: field.clean_name for field in SOURCE_FIELDS if field.clean_name
}
DROPPED_COLUMNS = [field.name for field in SOURCE_FIELDS if not field.clean_name]

PROVIDER_ATTRIBUTES = [
    "provider_name",
    "first_name",
    "credentials",
    "entity_code",
    "address",
    "city",
    "state",
    "provider_type",
]
PROCEDURE_ATTRIBUTES = ["hcpcs_desc", "drug_indicator", "place_of_service"]
SOURCE_MEASURES = [
    "total_beneficiaries",
    "total_services",
    "total_bene_day_services",
    "avg_submitted_charge",
    "avg_medicare_allowed",
    "avg_medicare_payment",
    "avg_standardized_amount",
]
DERIVED_MEASURES = ["total_submitted_charge", "total_medicare_payment", "payment_ratio"]

# Partition columns of the processed zone, and their copies stored in the data files.
ZONE_PARTITION_COLUMNS = ["provider_type", "state"]
ZONE_PARTITION_COLUMN_COPIES = ["provider_type_col", "state_col"]

# The business key of a claim, and the columns that order its revisions.
CLAIM_KEY = ["provider_id", "hcpcs_code", "place_of_service"]
REVISION_ORDER = ["published_at", "revision_id"]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def project_schema(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named columns, in the order given."""
    return StructType([schema[name] for name in names])


RAW_CLAIMS = build_schema(**{field.name: field.data_type for field in SOURCE_FIELDS})

CLEAN_CLAIMS = build_schema(
    **{
        field.clean_name: field.data_type for field in SOURCE_FIELDS if field.clean_name
    },
    **dict.fromkeys(DERIVED_MEASURES, DOUBLE),
    **dict.fromkeys(ZONE_PARTITION_COLUMN_COPIES, STRING),
)

STAR_TABLES = {
    "fact_claims": project_schema(
        CLEAN_CLAIMS, ["provider_id", "hcpcs_code", *SOURCE_MEASURES, *DERIVED_MEASURES]
    ),
    "dim_provider": project_schema(CLEAN_CLAIMS, ["provider_id", *PROVIDER_ATTRIBUTES]),
    "dim_procedure": project_schema(
        CLEAN_CLAIMS, ["hcpcs_code", *PROCEDURE_ATTRIBUTES]
    ),
}

INPUT_TABLES = {
    "raw_claims": RAW_CLAIMS,
    "claim_revisions": build_schema(
        revision_id=BIGINT,
        published_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **{field.name: field.data_type for field in SOURCE_FIELDS},
    ),
    "api_pages": build_schema(
        request_id=BIGINT,
        pull_id=BIGINT,
        page_offset=BIGINT,
        page_size=INT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        response_body=STRING,
    ),
    "csv_lines": build_schema(file_id=BIGINT, line_no=BIGINT, line_text=STRING),
    "model_runs": build_schema(
        run_id=BIGINT,
        refresh_id=BIGINT,
        experiment=STRING,
        run_name=STRING,
        test_size=DOUBLE,
        run_status=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        model_path=STRING,
    ),
    "run_metrics": build_schema(
        run_id=BIGINT, metric_name=STRING, metric_value=DOUBLE, logged_at=TIMESTAMP
    ),
}
