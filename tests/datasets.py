"""Test input rows. All providers, claims and malformed text are synthetic."""

import csv
import io
import json
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimforge.ml.examples import FEATURES
from claimforge.schema import INPUT_TABLES, SOURCE_FIELDS, SOURCE_FIELD_NAMES

START = datetime(2023, 3, 31, 23, 0, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'x "y", z',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "windows\r\nline",
    "#hash",
    "Muñoz",
    "￮",
    "😀 beyond the basic plane, and long",
    "null",
]
_CODES = ["", "100", "0001F", "a0001", "A0001\n", *"BCDEFGH"]
_TYPES = ["General Care", "General Care ", "", 'a/b: "c" 5%25=é, for a long time']
_EDGE_CASE_DECIMALS = ["*", "1,234.50", "1e3", " 7", "NaN", "7\n", "7.", "007"]
_EDGE_CASE_INTEGERS = ["NaN", "7F", "1,234.50", "17.5", "7\n", "9" * 19, "-07"]

_DEFAULT_CLAIM = {
    "provider_id": 1,
    "provider_name": "Example",
    "first_name": "Pat",
    "credentials": "M.D.",
    "entity_code": "I",
    "address": "1 Sample St",
    "city": "Sampleton",
    "state": "AA",
    "provider_type": "General Care",
    "hcpcs_code": "00100",
    "hcpcs_desc": "Sample visit",
    "drug_indicator": "N",
    "place_of_service": "O",
    "total_beneficiaries": 11,
    "total_services": 20.0,
    "total_bene_day_services": 15,
    "avg_submitted_charge": 100.0,
    "avg_medicare_allowed": 50.0,
    "avg_medicare_payment": 40.0,
    "avg_standardized_amount": 38.0,
}


def make_claim(**overrides) -> dict:
    """Build a valid raw claim. Override columns by clean name, or raw name if they have none."""
    values = _DEFAULT_CLAIM | overrides
    row = {
        field.name: values.pop(field.clean_name or field.name, None)
        for field in SOURCE_FIELDS
    }
    assert not values, f"no such columns: {values}"
    return row


def make_revision(
    revision_id: int, hours: float = 0, delay_hours: float = 1, **overrides
) -> dict:
    published_at = START + timedelta(hours=hours)
    return {
        "revision_id": revision_id,
        "published_at": published_at,
        "received_at": published_at + timedelta(hours=delay_hours),
        **make_claim(**overrides),
    }


def record(row: dict) -> dict:
    """Convert a raw row to the record format returned by the paginated API."""
    return {
        f.spelling: None if row[f.name] is None else str(row[f.name])
        for f in SOURCE_FIELDS
    }


def make_response(
    request_id: int, body, offset: int = 0, pull: int = 1, status: int | None = 200
):
    """Build an API request log row. If `body` is a list of raw rows, serialize it as JSON."""
    return {
        "request_id": request_id,
        "pull_id": pull,
        "page_offset": offset,
        "page_size": 10,
        "fetched_at": START + timedelta(minutes=request_id),
        "http_status": status,
        "response_body": (
            json.dumps(list(map(record, body))) if isinstance(body, list) else body
        ),
    }


def write_page_files(
    output_dir: Path, rows: list[dict], page_size: int, row_limit: int
) -> str:
    """Write a JSON file for each page offset below `row_limit` and return the URL template."""
    for offset in range(0, row_limit, page_size):
        page = list(map(record, rows[offset : offset + page_size]))
        (output_dir / f"{page_size}-{offset}.json").write_text(json.dumps(page))
    return f"{output_dir.as_uri()}/{{size}}-{{offset}}.json"


def make_priced_claims(
    count: int, price_fn: Callable[[float, int, float], float]
) -> list[dict]:
    """Build one claim per provider, with payment `price_fn(services, beneficiaries, charge)`."""
    rng, rows = random.Random(count), []
    for provider_id in range(count):
        values = rng.uniform(1, 50), rng.randint(11, 40), rng.uniform(5, 500)
        features = dict(zip(FEATURES, values))
        rows.append(
            make_claim(
                provider_id=provider_id,
                avg_medicare_payment=price_fn(*values),
                **features,
            )
        )
    return rows


def csv_record(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))


def frame(
    spark: SparkSession, rows: list[dict], table_name: str = "raw_claims"
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), data_dir / "arriving")
    (data_dir / "arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table as up to three files in `data_dir`. Omitted tables are empty."""
    for table_name in INPUT_TABLES:
        rows = tables.get(table_name, [])
        for part in range(3 if rows else 1):
            append_table_file(data_dir, table_name, rows[part::3])
    return str(data_dir)


def _make_edge_case_values(rng: random.Random) -> dict:
    """Sample low-cardinality values to force duplicate keys, attribute conflicts and tied amounts."""

    def choice_or_null(*values):
        return None if rng.random() < 0.05 else rng.choice(values)

    is_hot_key = rng.random() < 1 / 3
    charge = choice_or_null(
        0.0, -5.0, 3.0, 10.0, 10.0, 1.2e7, *(round(rng.uniform(99, 101), 3),) * 12
    )
    return {
        "provider_id": 1 if is_hot_key else choice_or_null(*range(2, 60)),
        "hcpcs_code": "00100" if is_hot_key else choice_or_null(*_CODES),
        "place_of_service": "O" if is_hot_key else choice_or_null("F", "O", "O", "o"),
        "provider_name": choice_or_null(*EDGE_CASE_TEXTS),
        "first_name": choice_or_null("", "Al", "Zed"),
        "credentials": choice_or_null("M.D.", "md"),
        "entity_code": choice_or_null("I", "O", "i"),
        "address": choice_or_null("1 Sample St", "1 Sample St", "2 Sample St"),
        "state": choice_or_null("AA", "AA", "AA", "aa", "01", "NA", ""),
        "provider_type": choice_or_null(*_TYPES),
        "hcpcs_desc": choice_or_null(*EDGE_CASE_TEXTS, 'very "long", ' * 400),
        "drug_indicator": choice_or_null("Y", "N"),
        "rndrng_prvdr_zip5": choice_or_null("00100", "99999"),
        "total_beneficiaries": choice_or_null(10, 11, 11, *range(12, 30)),
        "total_services": choice_or_null(
            0.0, -1.0, 0.5, 11.5, 12.5, *map(float, range(15, 25))
        ),
        "total_bene_day_services": choice_or_null(11, 20, 30),
        "avg_submitted_charge": charge,
        "avg_medicare_allowed": choice_or_null(0.35, 50.0, 200.0),
        "avg_medicare_payment": choice_or_null(
            0.0, -5.0, -0.0001, 0.01, 0.35, 1.005, 3.0, 40.0, 150.0
        ),
        "avg_standardized_amount": choice_or_null(0.0, 0.01, 38.0),
    }


def _make_edge_case_responses(rng: random.Random) -> list[dict]:
    def make_page() -> str:
        records = [
            record(make_claim(**_make_edge_case_values(rng)))
            for _ in range(rng.randint(1, 10))
        ]
        for rec in records[::3]:
            rec["Tot_Srvcs"] = rng.choice(_EDGE_CASE_DECIMALS)
            rec[rng.choice(["rndrng_npi", "Note"])] = rec.pop("Rndrng_Prvdr_Zip5")
        shuffled = [dict(rng.sample(list(rec.items()), len(rec))) for rec in records]
        return json.dumps(shuffled, ensure_ascii=rng.random() < 0.5)

    valid_body = '[{"HCPCS_Cd": "X"}]'
    malformed_bodies = [
        *(None, "", "null", "<html>", '{"HCPCS_Cd": "X"}', "[null]", "[1]", '[""]'),
        *("[[]]", "[{},]"),
        *(
            valid_body[:-1],
            valid_body + "x",
            valid_body + "]",
            valid_body + valid_body,
            f"{valid_body},{valid_body}",
            "[]]}",
        ),
        *(
            "[{'HCPCS_Cd': 'X'}]",
            '[{"Note": "\\x"}]',
            '[{"Note": "a\nb"}]',
            '[{}, "x"]',
        ),
    ]
    rows = [
        make_response(i, body, pull=100 + i)
        for i, body in enumerate([*malformed_bodies, " [\n] ", "[{}]"])
    ]
    for request_id in range(100, 260):
        pull = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7])
        empty_pages = ["[]"] if pull > 2 else []
        body = rng.choice(
            [
                make_page(),
                make_page(),
                make_page(),
                make_page(),
                rng.choice(malformed_bodies),
                *empty_pages,
            ]
        )
        offset = rng.choice([5, *range(0, 300 if pull == 1 else 60, 10)])
        rows.append(
            make_response(
                request_id, body, offset, pull, rng.choice([200] * 8 + [500, None])
            )
        )
    return rows


def _make_edge_case_csv_lines(rng: random.Random) -> list[dict]:
    headers = {
        1: SOURCE_FIELD_NAMES,
        2: SOURCE_FIELD_NAMES[::-1],
        3: ['Note, "quoted"', *SOURCE_FIELD_NAMES[2:], "rndrng_npi", " Tot_Benes"],
        4: SOURCE_FIELD_NAMES,
        5: ["Tot_Benes"],
        6: SOURCE_FIELD_NAMES,
    }
    lines = []
    for file_id, n_rows in {1: 120, 2: 30, 3: 30, 4: 0, 5: 10, 6: 5}.items():
        texts = [csv_record(headers[file_id])]
        for _ in range(n_rows):
            values = record(make_claim(**_make_edge_case_values(rng)))
            if file_id != 2 and rng.random() < 0.3:
                for name in rng.sample(["Tot_Benes", "Tot_Srvcs", "Rndrng_NPI"], 2):
                    values[name] = rng.choice(_EDGE_CASE_INTEGERS)
            fields = [values.get(name) for name in headers[file_id]]
            texts.append(
                csv_record(rng.choice([fields] * 12 + [fields[:-1], [*fields, ""], []]))
            )
        lines += [
            {"file_id": file_id, "line_no": i, "line_text": t}
            for i, t in enumerate(texts)
        ]
    return [line for line in lines if (line["file_id"], line["line_no"]) != (6, 0)]


def _make_edge_case_runs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    runs = [
        {
            "run_id": run_id,
            "refresh_id": rng.choice([0, run_id // 4]),
            "experiment": rng.choice(["main", "main", "Main", f"rare {run_id}"]),
            "run_name": rng.choice(["linear_regression", "random_forest"]),
            "run_status": rng.choice(["FINISHED"] * 5 + ["FAILED", "finished"]),
            "started_at": START + timedelta(days=rng.randint(0, 9)),
            "model_path": rng.choice([None, "a", "b", "c"]),
        }
        for run_id in range(150)
    ]
    values = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        0.5,
        0.7,
        0.12345,
        -1e-5,
        1234.644,
    ]
    metrics = [
        {
            "run_id": rng.randrange(150),
            "metric_name": rng.choice(["r2", "r2", "R2", "rmse", "mae"]),
            "metric_value": rng.choice([*values, round(rng.random(), 5)]),
            "logged_at": START + timedelta(hours=rng.randint(0, 2)),
        }
        for _ in range(1200)
    ]
    return runs, metrics


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all six tables with nulls, blanks, duplicates, ties, malformed text and a hot key."""
    rng = random.Random(seed)
    claims = [make_claim(**_make_edge_case_values(rng)) for _ in range(700)]
    revisions = [
        make_revision(
            revision_id,
            hours=rng.choice([0, 1, 1, rng.randint(0, 40), rng.randint(4500, 9000)]),
            delay_hours=rng.choice([0, 24, 24.001, 1000]),
            **_make_edge_case_values(rng),
        )
        for revision_id in range(300)
    ]
    revisions += rng.choices(revisions, k=30) + [revisions[0]] * 40
    rng.shuffle(revisions)
    runs, metrics = _make_edge_case_runs(rng)
    return {
        "raw_claims": claims + rng.choices(claims, k=80),
        "claim_revisions": revisions,
        "api_pages": _make_edge_case_responses(rng),
        "csv_lines": _make_edge_case_csv_lines(rng),
        "model_runs": runs,
        "run_metrics": metrics,
    }


def make_large_claims(
    count: int, n_chars: int, column: str = "rndrng_prvdr_st2"
) -> list[dict]:
    """Build claims with sequential provider IDs and `n_chars` of poorly compressible text each."""
    rng = random.Random(1)
    texts = (rng.randbytes(n_chars // 2).hex() for _ in range(count))
    return [make_claim(provider_id=i, **{column: text}) for i, text in enumerate(texts)]
