import random
import re
from collections import Counter

import pytest

from claimforge.llm.quality import (
    NGRAM_LIMITS,
    QualityRules,
    drop_low_quality,
    quality_report,
)
from claimforge.llm.queries import repetition_quality
from claimforge.llm.tables import read_text_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )

    def find_repeated_positions(n: int, include_first: bool) -> set[int]:
        ngram_starts = {}
        for start in range(len(words) - n + 1):
            ngram_starts.setdefault(tuple(words[start : start + n]), []).append(start)
        repeats = (
            starts[not include_first :]
            for starts in ngram_starts.values()
            if len(starts) > 1
        )
        return {
            start + offset
            for starts in repeats
            for start in starts
            for offset in range(n)
        }

    line_chars = sum(len(line) * count for line, count in line_counts.items())
    ratios = {
        "dup_line_share": (line_chars - sum(map(len, line_counts))) / max(1, line_chars)
    } | {
        f"dup_{n}gram_share": sum(
            len(words[i]) for i in find_repeated_positions(n, False)
        )
        / max(1, word_chars)
        for n in NGRAM_LIMITS
    }
    limits = [QualityRules().line_limit, *NGRAM_LIMITS.values()]
    failed_rules = [
        name for (name, ratio), limit in zip(ratios.items(), limits) if ratio > limit
    ]
    n_repeat_words = len(find_repeated_positions(8, True))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        word_chars,
        n_symbols,
        line_counts.total() - len(line_counts),
        n_repeat_words,
    )
    rule_results = (
        base_failed,
        not base_failed and not failed_rules,
        ",".join(failed_rules),
    )
    return doc_id, *counts, *rule_results, *ratios.values()


def test_matches_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é😀 ", "\n", "\n", "#|\t", "a b c d e f g h ", " \r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)
    ]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        generate_text(1, 30),
        "spam " * 5000,
        generate_text(2, 30_000, 4),
    ]
    rows = [*enumerate(texts), (None, generate_text(3, 25)), (0, random_texts[0])]
    report = quality_report(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        report, [brute_force_quality_metrics(*row) for row in rows], tolerance=1e-12
    )


def test_full_table_matches_brute_force_without_shuffle(spark, tiny_dir):
    rows = collect_tuples(
        read_text_table(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    report = repetition_quality(spark, tiny_dir)
    assert_same_rows(
        report, [brute_force_quality_metrics(*row) for row in rows], tolerance=1e-12
    )
    assert "Exchange" not in get_executed_plan(report)


def test_detects_repeated_ngram_at_end_of_long_text(spark):
    text = f"{generate_text(1, 500_000, 10**9)} {generate_text(1, 8, 10**9)}"
    assert (
        collect_by_id(quality_report(documents(spark, [(1, text)])))[1][
            "n_repeat_words"
        ]
        == 16
    )


def test_filter_preserves_clean_rows_and_evaluates_udf_once(spark):
    repetitive_text = " ".join(
        f"{generate_text(seed, 6)} sing the same five words" for seed in range(10)
    )
    rows = [
        (1, generate_text(1, 50)),
        (2, repetitive_text),
        (3, "too short"),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(docs)
    assert_same_rows(filtered_df, docs.where("doc_id = 1"))
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert quality_report(documents(spark, [])).count() == 0


def test_rejects_unigram_limit():
    with pytest.raises(ValueError):
        QualityRules(ngram_limits={1: 0.5})
