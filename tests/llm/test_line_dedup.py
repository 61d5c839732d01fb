import os
import random

import pytest

from claimforge.llm.line_dedup import delete_repeated_runs, line_dedup_report
from claimforge.llm.queries import deduplicated_lines
from claimforge.llm.tables import read_text_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_line_dedup(rows: list[tuple], min_chars: int = 0) -> list[tuple]:
    """Deduplicate runs of lines by checking every earlier occurrence of each run's first line."""
    suffixes_by_line, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines = (text or "").split("\n")
        line_indices = [i for i, line in enumerate(lines) if split_words(line)]
        nonblank_lines, deleted_indices = [lines[i] for i in line_indices], set()
        for start, line in enumerate(nonblank_lines):
            earlier_suffixes = suffixes_by_line.setdefault(line, [])
            runs = (
                os.path.commonprefix([nonblank_lines[start:], suffix])
                for suffix in earlier_suffixes
            )
            longest_run = max(runs, key=len, default=[])
            if longest_run and sum(map(len, longest_run)) >= min_chars:
                deleted_indices.update(
                    range(
                        line_indices[start],
                        line_indices[start + len(longest_run) - 1] + 1,
                    )
                )
            earlier_suffixes.append(nonblank_lines[start:])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        )
        results.append(
            (doc_id, None if text is None else deduped_text, len(deleted_indices))
        )
    return results


@pytest.mark.parametrize("options", [{}, {"min_chars": 20}])
def test_matches_brute_force_on_short_blank_and_long_lines(spark, options):
    rng = random.Random(3)
    pool = [
        "}",
        "end if",
        "",
        "  ",
        "return none",
        "é" * 19,
        "é" * 20,
        generate_text(1, 9),
        generate_text(2, 60),
    ]

    def generate_line() -> str:
        return rng.choice(pool) if rng.random() < 0.9 else f"only {rng.random()}"

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(12))) for _ in range(80)
    ]
    rows = list(
        enumerate([*texts, *texts[:4], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-5)
    )
    report_df = line_dedup_report(documents(spark, rows), **options)
    expected = brute_force_line_dedup(rows, **options)
    assert_same_rows(report_df.select("doc_id", "text", "n_deleted_lines"), expected)


def test_deduplicates_short_lines_between_unique_lines(spark):
    rows = [
        (doc_id, f"Home\n{generate_text(doc_id, 10)}\nRead more")
        for doc_id in range(30)
    ]
    report_df = line_dedup_report(
        documents(spark, [*rows, (30, "x"), (31, "x\nits own end")])
    )
    bodies = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(1, 30)]
    expected = [rows[0], *bodies, (30, "x"), (31, "its own end")]
    assert_same_rows(report_df.select("doc_id", "text"), expected)


def test_full_table_matches_brute_force(spark, tiny_dir):
    rows = collect_tuples(
        read_text_table(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    report_df = deduplicated_lines(spark, tiny_dir).select(
        "doc_id", "text", "n_deleted_lines"
    )
    assert_same_rows(report_df, brute_force_line_dedup(rows))


def test_handles_null_and_duplicate_ids_long_texts_and_extra_columns(spark):
    first, second, third = (generate_text(seed, 10) for seed in range(3))
    long_text = "\n".join(f"line number {i} of a long text" for i in range(20_000))
    rows = [
        (None, first),
        (1, f"{first}\n{second}"),
        (2, third),
        (2, third),
        (3, long_text),
        (4, f"{long_text}\nits own end"),
        (5, long_text),
        (6, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = delete_repeated_runs(docs_df)
    assert result_df.columns == docs_df.columns
    deduped_rows = records(result_df)
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduped_rows],
        [(None, first), (1, second), *rows[2:5], (4, "its own end"), (6, None)],
    )
    assert {row["runs"] for row in deduped_rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert line_dedup_report(documents(spark, [])).count() == 0
