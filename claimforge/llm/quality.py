"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines.

Each metric depends only on the text itself, so the rules run during the scan, without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, lit, when

from claimforge.llm.words import (
    ROLLING_HASH_BASE,
    Words,
    hash_strings,
    sizes_to_offsets,
    splitmix64_finalize,
    split_words,
    make_text_udf,
)

SYMBOLS = r"[#*$%&|<>]"
# Maximum duplicate character fraction for each n-gram length (Rae et al., 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "line_chars",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality text.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent in
    repeated windows of `repeat_window` words. The coverage rules limit the fraction of characters
    in duplicate lines and in duplicate n-grams of each length in `ngram_limits`. Unlike the base
    rules, they do not count first occurrences.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    line_limit: float = 0.2
    ngram_limits: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def __post_init__(self) -> None:
        if min([self.repeat_window, *self.ngram_limits]) < 2:
            raise ValueError("windows and n-grams need at least two words")


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics and rule results for each row of `docs` (doc_id, text).

    `failed_rules` lists the violated coverage rules, and `kept` is true when all coverage and base
    rules pass. Null and empty texts score zero on every metric and fail the base rules. Rows are
    evaluated independently, so null ids and duplicate rows are preserved.
    """
    metrics_df = docs.select(
        "doc_id", _compute_metrics(col("text"), rules).alias("measures")
    )
    metrics = col("measures")
    coverage = _coverage_checks(metrics, rules)
    failed_rules = [
        when(ratio > limit, name) for name, (ratio, limit) in coverage.items()
    ]
    return metrics_df.select(
        "doc_id",
        *(metrics[name].alias(name) for name in _COUNT_METRICS[:5]),
        _fails_base_rules(metrics, rules).alias("base_failed"),
        _passes_rules(metrics, rules).alias("kept"),
        concat_ws(",", *failed_rules).alias("failed_rules"),
        *(ratio.alias(name) for name, (ratio, _) in coverage.items()),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `quality_report` marks as kept, preserving all columns."""
    return docs.where(_passes_rules(_compute_metrics(col("text"), rules), rules))


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    exceeds_repeat_limit = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    return (n_words < rules.min_words) | exceeds_repeat_limit


def _coverage_checks(
    metrics: Column, rules: QualityRules
) -> dict[str, tuple[Column, float]]:
    """Map each coverage rule name to its duplicate character ratio and limit."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return metrics[numerator] / greatest(metrics[denominator], lit(1))

    return {
        "dup_line_share": (safe_ratio("dup_line_chars", "line_chars"), rules.line_limit)
    } | {
        f"dup_{n}gram_share": (safe_ratio(f"dup_{n}gram_chars", "word_chars"), limit)
        for n, limit in rules.ngram_limits.items()
    }


def _passes_rules(metrics: Column, rules: QualityRules) -> Column:
    passes = ~_fails_base_rules(metrics, rules)
    for ratio, limit in _coverage_checks(metrics, rules).values():
        passes &= ratio <= limit
    return passes


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    lengths = tuple(rules.ngram_limits)
    result_type = ", ".join(f"{name} long" for name in _metric_names(lengths))
    metrics_fn = partial(
        _compute_chunk_metrics, lengths=lengths, window=rules.repeat_window
    )
    return make_text_udf(metrics_fn, result_type)(text)


def _metric_names(lengths: Sequence[int]) -> list[str]:
    return [*_COUNT_METRICS, *(f"dup_{n}gram_chars" for n in lengths)]


def _compute_chunk_metrics(
    texts: pa.Array, lengths: Sequence[int], window: int
) -> pa.StructArray:
    words = split_words(texts)
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    metrics = _compute_line_metrics(texts) | {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
    }
    for n, starts, is_duplicate in _find_repeated_ngrams(
        words, max([window, *lengths])
    ):
        if n == window:
            covered = _clipped_window_ends(starts, n) - starts
            metrics["n_repeat_words"] = np.bincount(
                words.owners[starts], covered, len(texts)
            )
        if n in lengths:
            dup_starts = starts[is_duplicate]
            covered = (
                char_offsets[_clipped_window_ends(dup_starts, n)]
                - char_offsets[dup_starts]
            )
            metrics[f"dup_{n}gram_chars"] = np.bincount(
                words.owners[dup_starts], covered, len(texts)
            )
    names = _metric_names(lengths)
    return pa.StructArray.from_arrays(
        [metrics[name].astype(np.int64) for name in names], names
    )


def _find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start offsets, duplicate mask) for n-grams repeated within a text, from n = 2.

    The mask marks occurrences after the first. Each iteration extends the rolling hashes by one
    word. An n-gram can only repeat if its prefix does, so the candidate set shrinks quickly.
    """
    hashes = hash_strings(words.vocabulary)[words.codes]
    text_ends = words.offsets[1:][words.owners]
    starts = np.arange(len(hashes))
    rolling = (
        hashes
        + splitmix64_finalize(np.arange(len(words.offsets), dtype=np.uint64))[
            words.owners
        ]
    )
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        rolling = rolling[in_bounds] * ROLLING_HASH_BASE + hashes[starts + n - 1]
        codes, is_duplicate = _number(rolling)
        has_repeats = np.bincount(codes)[codes] > 1
        starts = starts[has_repeats]
        rolling = rolling[has_repeats]
        yield n, starts, is_duplicate[has_repeats]


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count total and duplicate lines and their characters per text, ignoring blank lines."""
    split_lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(split_lines.flatten()), "")
    lines = split_lines.flatten().filter(has_word)
    text_indices = pc.list_parent_indices(split_lines).filter(has_word).to_numpy()
    line_lengths = pc.utf8_length(lines).to_numpy()
    _, is_duplicate = _number(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "line_chars": np.bincount(text_indices, line_lengths, len(texts)),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
        "dup_line_chars": np.bincount(
            text_indices, line_lengths * is_duplicate, len(texts)
        ),
    }


def _number(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of first appearance, and flag subsequent occurrences."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _clipped_window_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the ends of sorted windows, clipped to the next start to avoid double counting."""
    stops = starts + n
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    return stops
