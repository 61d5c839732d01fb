"""Tests for derived measures, validation and default values, using handcrafted rows."""

import pytest

from claimforge.ml.examples import training_set
from claimforge.operators import cleaning
from claimforge.schema import CLEAN_CLAIMS, DERIVED_MEASURES, RAW_CLAIMS
from tests.datasets import make_claim, frame
from tests.support import collect_tuples


@pytest.mark.parametrize(
    ("patients", "services", "charge", "payment", "derived", "fate"),
    [
        (11, 20, 100, 40, (2000.0, 800.0, 0.4), "example"),
        (10, 20, 100, 40, (2000.0, 800.0, 0.4), "beneficiaries_below_11"),
        (None, 20, 100, 40, (2000.0, 800.0, 0.4), "beneficiaries_null"),
        (11, 12.5, 10, 0.01, (125.0, 0.13, 0.001), "example"),
        (11, 11.5, 3, 0.35, (34.5, 4.02, 0.1167), "example"),
        (11, 20, 0, 40, (0.0, 800.0, 40.0), "charge_not_positive"),
        (11, 0, None, 40, (None, 0.0, None), "charge_null,services_not_positive"),
        (11, 20, 50, 0, (1000.0, 0.0, 0.0), "fact"),
        (11, 20, 50, -5, (1000.0, -100.0, -0.1), "fact"),
        (11, 20, 50, None, (1000.0, None, None), "fact"),
    ],
)
def test_derived_measures_and_validation_outcome(
    spark, patients, services, charge, payment, derived, fate
):
    row = make_claim(
        total_beneficiaries=patients,
        total_services=services,
        avg_submitted_charge=charge,
        avg_medicare_payment=payment,
    )
    raw_df = frame(spark, [row])
    clean_df = cleaning.clean_claims(raw_df)
    is_valid = fate in ("fact", "example")
    assert collect_tuples(cleaning.standardize(raw_df).select(*DERIVED_MEASURES)) == [
        derived
    ]
    assert len(clean_df.collect()) == is_valid
    assert len(training_set(clean_df).collect()) == (fate == "example")
    assert collect_tuples(cleaning.rejected_claims(raw_df)) == (
        [] if is_valid else [(*row.values(), fate)]
    )


def test_only_first_name_and_credentials_get_defaults(spark):
    raw_df = frame(
        spark,
        [
            make_claim(first_name=None, credentials=None, city=None),
            make_claim(first_name=""),
        ],
    )
    result_df = cleaning.clean_claims(raw_df).select(
        "first_name", "credentials", "city"
    )
    assert collect_tuples(result_df) == [
        ("Unknown", "Unknown", None),
        ("", "M.D.", "Sampleton"),
    ]


def test_clean_and_rejected_claims_have_expected_schemas(spark):
    raw_df = frame(spark, [])
    assert cleaning.clean_claims(raw_df).schema.toNullable() == CLEAN_CLAIMS
    assert cleaning.rejected_claims(raw_df).columns == [*RAW_CLAIMS.names, "reasons"]


def test_drop_and_rename_ignore_missing_columns(spark):
    raw_df = frame(spark, []).select("hcpcs_cd", "rndrng_prvdr_mi")
    assert cleaning.rename_columns(cleaning.drop_columns(raw_df)).columns == [
        "hcpcs_code"
    ]
