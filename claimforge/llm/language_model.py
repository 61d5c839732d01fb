"""Text likelihoods per language: naive Bayes over hashed trigrams of UTF-8 bytes."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from claimforge.llm.words import (
    iter_chunks,
    list_array,
    map_text_batches,
    sanitize_text,
    make_text_udf,
    utf8_bytes,
)

UNDETERMINED = "und"
# These limits cap the model size at 64 MB, regardless of the training data.
MAX_LANGUAGES = 256
BUCKET_BITS = 16
# Each byte occurs in three trigrams. Count it once so the text does not overwhelm other signals.
OVERLAP = 3
# Expected fraction of a language's trigrams that come from the background distribution.
BACKGROUND_WEIGHT = 0.02

_NO_TRIGRAM = 2**BUCKET_BITS
# Intermediate arrays hold one value per byte of text, so small chunks keep them in the CPU cache.
_CHUNK_BYTES = 2**17


class LanguageModel(NamedTuple):
    """An ordered list of languages and their log weights for every trigram bucket."""

    languages: list[str]
    weights: np.ndarray


def fit_language_model(training_df: DataFrame) -> LanguageModel:
    """Fit a model on the trigram counts of all rows (text, lang) with a non-null language.

    If there are no such rows, the model contains only the language ``und``.
    """
    training_df = training_df.where(isnotnull("lang"))
    language_rows = training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows) or [UNDETERMINED]

    texts = training_df.select("lang", sanitize_text(col("text")).alias("text"))
    count_trigrams = partial(_count_trigrams, languages=languages)
    partial_counts = map_text_batches(texts, count_trigrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _NO_TRIGRAM + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts[:, _NO_TRIGRAM] = 0

    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = frequencies.mean(axis=0)
    ratios = np.divide(
        frequencies, background, out=np.ones_like(frequencies), where=background > 0
    )
    weights = np.log((1 - BACKGROUND_WEIGHT) * ratios + BACKGROUND_WEIGHT) / OVERLAP
    return LanguageModel(languages, weights.astype(np.float32))


def log_likelihoods(text: Column, model: LanguageModel) -> Column:
    """Return the full text's log likelihood per language minus the max, or null if no letters."""
    score_chunk = partial(_score_chunk, weights=model.weights)
    return make_text_udf(score_chunk, "array<double>", _CHUNK_BYTES)(text)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centred on each letter byte, and each text's offset."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    letter_lookup = np.arange(256, dtype=np.uint32)
    letter_lookup[: ord("a")] = letter_lookup[ord("z") + 1 : 0x80] = 0
    letters = letter_lookup[np.insert(data, offsets[1:], 0)]
    trigrams = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    starts = offsets[:-1] + np.arange(len(texts))
    return np.where(letters > 0, buckets, _NO_TRIGRAM).astype(np.intp), starts


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _NO_TRIGRAM + 1), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for texts in iter_chunks(language_texts, _CHUNK_BYTES):
                chunk_counts = np.bincount(
                    _hash_trigrams(texts)[0], minlength=counts.shape[1]
                )
                counts[languages.index(language.as_py())] += chunk_counts
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts.flat[nonzero_indices]})


def _score_chunk(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    buckets, starts = _hash_trigrams(texts)
    raw_scores = [
        np.add.reduceat(row[buckets], starts, dtype=np.float64) for row in weights
    ]
    scores = np.column_stack(raw_scores) - np.max(raw_scores, axis=0)[:, None]
    score_lists = list_array(
        np.arange(0, scores.size + 1, len(weights)), scores.ravel()
    )
    has_letters = np.minimum.reduceat(buckets, starts) < _NO_TRIGRAM
    return pc.if_else(has_letters, score_lists, pa.scalar(None, score_lists.type))
