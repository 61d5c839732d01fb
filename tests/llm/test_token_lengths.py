import pytest

from claimforge.llm.queries import token_length_histogram
from claimforge.llm.tables import read_text_table
from claimforge.llm.token_lengths import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 30, seed % 30) for seed in range(92)),
    generate_text(1, 3000),
]


def sorted_token_lengths(library_tokenizer, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    return sorted(
        map(len, library_tokenizer.encode_batch(texts, add_special_tokens=False))
    )


def expected_truncation_stats(lengths: list[int], limit: int) -> tuple:
    retained_tokens = sum(min(length, limit) for length in lengths)
    return (
        limit,
        sum(length > limit for length in lengths),
        retained_tokens,
        sum(lengths) - retained_tokens,
    )


@pytest.fixture(scope="module")
def histogram(spark, tokenizer):
    docs = documents(spark, [(None, text) for text in TEXTS])
    return length_histogram(with_conflicting_columns(docs), tokenizer)


def test_full_table_matches_brute_force(spark, tiny_dir, library_tokenizer):
    texts = [
        text
        for (text,) in collect_tuples(
            read_text_table(spark, tiny_dir, "documents")[["text"]]
        )
    ]
    lengths = sorted_token_lengths(library_tokenizer, texts)
    expected = [
        (
            length,
            lengths.count(length),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            expected_truncation_stats(lengths, length)[2],
        )
        for length in set(lengths)
    ]
    columns = ["n_tokens", "n_docs", "total_tokens", "quantile", "truncated_total"]
    assert_same_rows(token_length_histogram(spark, tiny_dir).select(*columns), expected)


def test_truncated_totals_for_default_and_explicit_context_limits(
    histogram, library_tokenizer
):
    lengths = sorted_token_lengths(library_tokenizer, TEXTS)
    expected = [
        expected_truncation_stats(lengths, limit) for limit in range(lengths[-1] + 1)
    ]
    assert_same_rows(truncated_totals(histogram), expected)
    limits = [0, 7, 512, 10**9]
    assert_same_rows(
        truncated_totals(histogram, limits),
        [expected_truncation_stats(lengths, n) for n in limits],
    )


def test_quantiles_are_exact_with_ties(histogram, library_tokenizer):
    lengths = sorted_token_lengths(library_tokenizer, TEXTS)
    assert len(lengths) == 100
    percentiles = [0, 1, 7, 50, 57, 99, 100]
    expected = [
        (percentile / 100, lengths[max(percentile, 1) - 1])
        for percentile in percentiles
    ]
    assert_same_rows(
        length_quantiles(histogram, [quantile for quantile, _ in expected]), expected
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert length_histogram(documents(spark, []), tokenizer).collect() == []
