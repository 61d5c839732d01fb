"""Tests for writing and reading CSV files in the raw zone."""

import csv
from itertools import product

import pytest

from claimforge.schema import RAW_CLAIMS, SOURCE_FIELD_NAMES
from claimforge.session import settings, create_small_df
from claimforge.sources import csv_files, csv_lines
from claimforge.sources.csv_folder import read_csv_records
from claimforge.sources.parquet import SchemaMismatchError
from tests.datasets import EDGE_CASE_TEXTS, make_claim, frame, record
from tests.support import assert_same_rows, collect_tuples

EDGE_CASE_CLAIMS = [make_claim(hcpcs_desc=text) for text in EDGE_CASE_TEXTS if text]


def write_csv(path, columns, rows, **dialect) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(map(record, rows))
    return str(path)


def test_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    csv_files.land_raw_csv(frame(spark, [make_claim(city="stale")]), str(tmp_path))
    csv_files.land_raw_csv(
        frame(spark, [*EDGE_CASE_CLAIMS, make_claim(city="")]), str(tmp_path)
    )
    result_df = csv_files.read_raw_claims(spark, str(tmp_path))
    assert_same_rows(
        result_df, frame(spark, [*EDGE_CASE_CLAIMS, make_claim(city=None)])
    )


def test_round_trip_preserves_extreme_numbers(spark, tmp_path):
    amounts = [1.2e7, 0.0005, 5e-324, -1.7976931348623157e308]
    df = frame(
        spark, [make_claim(total_services=x, provider_id=2**63 - 1) for x in amounts]
    )
    csv_files.land_raw_csv(df, str(tmp_path))
    assert_same_rows(csv_files.read_raw_claims(spark, str(tmp_path)), df)


def test_malformed_numbers_are_null_in_both_parsing_modes(spark, tmp_path):
    texts = ["NaN", "Infinity", "1e999", "7F", " 7", "1,234.50", "1e3"]
    path = write_csv(
        tmp_path / "a.csv",
        SOURCE_FIELD_NAMES,
        [make_claim(total_services=text) for text in texts],
    )
    for plain_numerals, expected_last in [(False, 1000.0), (True, None)]:
        services_df = csv_files.read_raw_claims(spark, path, plain_numerals).select(
            "tot_srvcs"
        )
        assert collect_tuples(services_df) == [(None,)] * 6 + [(expected_last,)]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate all short sequences of characters that CSV readers often treat specially.
    special_chars = 'a ,"\\\r\n\t\0#\x1a\x85\u2028\ufeff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    schema = ", ".join(f"{name} string" for name in RAW_CLAIMS.names)
    df = create_small_df(
        spark, [[text] * len(RAW_CLAIMS) for text in [*texts, None]], schema
    )
    assert csv_files.land_raw_csv(df, str(tmp_path)) == len(texts) + 1
    assert_same_rows(csv_files.read_raw_text(spark, str(tmp_path)), df)


def test_quotes_fields_only_when_needed(spark, tmp_path):
    texts = [
        "a,b",
        'a"b',
        "a\nb",
        "a\rb",
        " a ",
        None,
        *["007"] * (len(RAW_CLAIMS) - 6),
    ]
    schema = ", ".join(f"{name} string" for name in RAW_CLAIMS.names)
    csv_files.land_raw_csv(
        create_small_df(spark, [texts], schema).coalesce(1), str(tmp_path)
    )
    expected_fields = ['"a,b"', '"a""b"', '"a\nb"', '"a\rb"', " a ", "", *texts[6:]]
    content = next(tmp_path.glob("*.csv")).read_bytes().decode()
    assert content == f"{','.join(SOURCE_FIELD_NAMES)}\n{','.join(expected_fields)}\n"


def test_output_is_readable_by_standard_csv_reader(spark, tmp_path):
    csv_files.land_raw_csv(frame(spark, EDGE_CASE_CLAIMS).coalesce(1), str(tmp_path))
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        reader = csv.DictReader(file)
        assert reader.fieldnames == SOURCE_FIELD_NAMES
        assert [row["HCPCS_Desc"] for row in reader] == [
            c["hcpcs_desc"] for c in EDGE_CASE_CLAIMS
        ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_external_files_by_column_name(spark, tmp_path, line_end):
    rows = [make_claim(hcpcs_code="0001F", hcpcs_desc='x "y",\nz\\'), make_claim()]
    path = write_csv(
        tmp_path / "a.csv",
        ["Note", *SOURCE_FIELD_NAMES[::-1]],
        rows,
        lineterminator=line_end,
    )
    assert_same_rows(csv_files.read_raw_claims(spark, path), frame(spark, rows))


def test_rejects_file_missing_required_column(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", SOURCE_FIELD_NAMES[1:], [make_claim()])
    with pytest.raises(SchemaMismatchError, match="rndrng_npi"):
        csv_files.read_raw_claims(spark, path)


def test_schema_inference_parses_numbers_and_drops_leading_zeros(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", ["HCPCS_Cd", "Tot_Srvcs"], [make_claim()])
    assert collect_tuples(csv_files.csv_scan(spark, path)) == [("00100", "20.0")]
    assert collect_tuples(csv_files.csv_scan(spark, path, infer_types=True)) == [
        (100, 20.0)
    ]


def test_validates_files_with_different_headers_together(spark, tmp_path):
    valid_claims = [
        make_claim(hcpcs_desc='two "lines",\r\n\nz\\'),
        make_claim(provider_id=2),
    ]
    malformed_claim = make_claim(provider_id=3, total_services="*")
    write_csv(
        tmp_path / "7.csv", SOURCE_FIELD_NAMES, valid_claims, lineterminator="\r\n"
    )
    write_csv(
        tmp_path / "other.csv",
        ["Note", *SOURCE_FIELD_NAMES[::-1]],
        [malformed_claim],
        lineterminator="\n",
    )

    records_df = read_csv_records(spark, str(tmp_path))
    valid_file_df = records_df.where("file_id = 7").select("line_no", "field_count")
    assert_same_rows(valid_file_df, [(0, 28), (1, 28), (2, 28)])
    expected_df = frame(
        spark, [*valid_claims, make_claim(provider_id=3, total_services=None)]
    )
    assert_same_rows(
        csv_lines.typed_records(records_df).drop("file_id", "line_no"), expected_df
    )
    errors_df = csv_lines.faulty_lines(records_df).select(
        "line_no", "reason", "bad_fields"
    )
    assert collect_tuples(errors_df) == [(1, "bad_number", "tot_srvcs")]


def test_reads_quoted_fields_spanning_file_splits(spark, as_if_huge, tmp_path):
    texts = [["", f'{n},"a\n""b\r\n{n}"', f" é{n} "][n % 3] for n in range(600)]
    (tmp_path / "1.csv").write_bytes("\r\n".join(texts).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = read_csv_records(spark, str(tmp_path))
    assert_same_rows(records_df.select("line_no", "line_text"), enumerate(texts))
