"""I-Match document fingerprints with lexicon randomisation (Kolcz et al., 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF): common terms carry
little information, and rare ones are mostly noise. A signature is the hash of a text's sorted
distinct terms within a random subset of the lexicon, and a fingerprint is one signature per subset.
The first subset is the full lexicon, and each subsequent one is sampled at a lower rate, so for any
text length some subsets contain few enough of its terms to be unaffected by an edit.

When a text has low lexicon coverage, for example in a near-duplicate cluster so large that its
terms become common, the terms outside the IDF range serve as a secondary lexicon.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode_outer,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from claimforge.llm.steps import stored, hash128, workspace
from claimforge.llm.words import (
    iter_chunks,
    hash_strings,
    list_array,
    map_text_batches,
    sizes_to_offsets,
    sanitize_text,
    splitmix64_finalize,
    sorted_distinct,
    split_words,
    make_text_udf,
)
from claimforge.operators.skew import skew_aware_join

NUM_SUBSETS = 64
# Subset k includes each lexicon term with probability SAMPLING_DECAY ** k.
SAMPLING_DECAY = 0.89
# As a text's lexicon coverage drops from the high to the low threshold, the sampling rate of its
# out-of-lexicon terms rises from 0 to 1. A hard cutoff would separate similar texts on either side.
HIGH_COVERAGE_THRESHOLD = 0.5
LOW_COVERAGE_THRESHOLD = 0.25
# Lexicons up to this many terms (32 MB) are sent to every task. Larger ones use a join.
MAX_BROADCAST_TERMS = 4_000_000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»‘’“”„…¡¿"


def build_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 8.5
) -> DataFrame:
    """Return each hashed `term` in `docs` (text) whose IDF, ln(documents / `n_docs`), is in range.

    A term is a lowercased word with surrounding punctuation stripped. Identical texts count as one
    document, and null is treated as empty text. Lexicon size is bounded regardless of corpus size:
    it has at most e**max_idf times as many terms as the average text.
    """
    texts = docs.select(sanitize_text(col("text")).alias("text"))
    texts = texts.withColumn("key", hash128(col("text")))
    with workspace(docs.sparkSession) as store:
        keys = store(texts.select("key"))
        key_counts = store(keys.groupBy("key").count())
        n_distinct = key_counts.count()
        duplicate_keys = store(key_counts.where(col("count") > 1))
        # Weight duplicates by 1 / count to avoid shuffling the texts just to deduplicate them.
        weighted_texts = skew_aware_join(
            texts, duplicate_keys, ["key"], "left", sample_from=keys
        ).select("text", (1 / coalesce("count", lit(1))).alias("vote"))
        term_counts = map_text_batches(
            weighted_texts, _count_terms, "term long, votes double"
        )
        n_docs = F.round(F.sum("votes")).cast("long").alias("n_docs")
        in_idf_range = col("n_docs").between(
            n_distinct * math.exp(-max_idf), n_distinct * math.exp(-min_idf)
        )
        return stored(term_counts.groupBy("term").agg(n_docs).where(in_idf_range))


def with_fingerprints(
    docs: DataFrame, lexicon: DataFrame, max_shipped_terms: int = MAX_BROADCAST_TERMS
) -> DataFrame:
    """Add or replace the `fingerprint` column, an array of signatures of the full `text`.

    A signature is null if the text has no term in that subset, so all are null for a null or empty
    text. If under half of a text's terms are in the lexicon, a sample of its other terms is also
    used; at a quarter or less, all of them are. A fingerprint depends only on the text and the
    lexicon.
    """
    if lexicon.count() <= max_shipped_terms:
        terms = np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
        fingerprint_udf = make_text_udf(
            partial(_fingerprint_chunk, lexicon=terms), "array<long>"
        )
        return docs.withColumn("fingerprint", fingerprint_udf(col("text")))

    keyed_docs = docs.select(
        hash128(sanitize_text(col("text"))).alias("key"), struct("*").alias("row")
    )
    fingerprints = _fingerprint_by_join(keyed_docs.select("key", "row.text"), lexicon)
    row = col("row").withField("fingerprint", col("fingerprint"))
    return (
        skew_aware_join(keyed_docs, fingerprints, ["key"])
        .select(row.alias("row"))
        .select("row.*")
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' terms. Identical fingerprints return 1.

    At similarity J, about log(1 - J) / log(SAMPLING_DECAY) signatures match, for any text length.
    """
    n_matches = size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match)
    )
    return when(left == right, 1.0).otherwise(1 - F.pow(lit(SAMPLING_DECAY), n_matches))


def _fingerprint_by_join(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the fingerprint for each `key` using a join, which scales to any lexicon size."""
    terms_udf = make_text_udf(_term_lists, "array<long>")
    terms = stored(
        texts.select("key", explode_outer(terms_udf(col("text"))).alias("term"))
    )
    flagged_terms = skew_aware_join(
        terms, lexicon.select("term", col("term").alias("known")), ["term"], "left"
    )
    term = when(isnotnull("term"), struct("term", isnotnull("known").alias("is_known")))
    terms_by_key = flagged_terms.groupBy("key").agg(
        sort_array(collect_set(term)).alias("terms")
    )
    fingerprint = arrow_udf(_fingerprint_flagged_terms, "array<long>")(
        "terms.term", "terms.is_known"
    )
    return stored(terms_by_key.select("key", fingerprint.alias("fingerprint")))


def _fingerprint_flagged_terms(sorted_terms: pa.Array, marks: pa.Array) -> pa.Array:
    offsets = sizes_to_offsets(sorted_terms.value_lengths().to_numpy())
    in_lexicon = marks.flatten().to_numpy(zero_copy_only=False)
    return _compute_signatures(
        _select_terms(sorted_terms.flatten().to_numpy(), in_lexicon, offsets)
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's sorted terms, each text's sorted indices into them, and text offsets."""
    words = split_words(texts)
    normalized_words = pc.utf8_lower(pc.utf8_trim(words.vocabulary, PUNCTUATION))
    terms, term_indices = np.unique(
        hash_strings(normalized_words).view(np.int64), return_inverse=True
    )
    doc_term_pairs = sorted_distinct(words.owners << 32 | term_indices[words.codes])
    return (
        terms,
        doc_term_pairs & 0xFFFFFFFF,
        np.searchsorted(doc_term_pairs, np.arange(len(texts) + 1) << 32),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = batch["vote"].to_numpy()
        for texts in iter_chunks(batch["text"]):
            terms, term_indices, offsets = _distinct_terms(texts)
            chunk_weights, weights = np.split(weights, [len(texts)])
            weighted_counts = np.bincount(
                term_indices, np.repeat(chunk_weights, np.diff(offsets))
            )
            yield pa.record_batch(
                {"term": terms, "votes": weighted_counts.astype(np.float64)}
            )


def _term_lists(texts: pa.Array) -> pa.ListArray:
    terms, term_indices, offsets = _distinct_terms(texts)
    return list_array(offsets, terms[term_indices])


def _fingerprint_chunk(texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
    terms, term_indices, offsets = _distinct_terms(texts)
    in_lexicon = (
        np.searchsorted(lexicon, terms, "right") > np.searchsorted(lexicon, terms)
    )[term_indices]
    return _compute_signatures(_select_terms(terms[term_indices], in_lexicon, offsets))


def _select_terms(
    terms: np.ndarray, in_lexicon: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Select each text's lexicon terms, plus a sample of its other terms if coverage is low.

    Sampling uses a hash of the term alone, so similar texts add the same terms.
    """
    sizes = np.diff(offsets)
    coverage = np.diff(sizes_to_offsets(in_lexicon)[offsets]) / np.maximum(sizes, 1)
    sample_rate = (HIGH_COVERAGE_THRESHOLD - coverage) / (
        HIGH_COVERAGE_THRESHOLD - LOW_COVERAGE_THRESHOLD
    )
    uniform_hashes = (
        splitmix64_finalize(terms.view(np.uint64)) >> np.uint64(32)
    ) / 2**32
    is_selected = in_lexicon | (uniform_hashes < np.repeat(sample_rate, sizes))
    return list_array(sizes_to_offsets(is_selected)[offsets], terms[is_selected])


def _compute_signatures(sorted_terms: pa.Array) -> pa.Array:
    """Hash the intersection of each term list with each subset."""
    flat_terms = sorted_terms.flatten()
    encoded = flat_terms.dictionary_encode()
    terms = flat_terms.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)
    distinct_terms = encoded.dictionary.to_numpy().view(np.uint64)
    offsets = sizes_to_offsets(sorted_terms.value_lengths().to_numpy())

    signatures = np.zeros((len(sorted_terms), NUM_SUBSETS), np.uint64)
    multipliers = splitmix64_finalize(
        np.arange(1, NUM_SUBSETS + 1, dtype=np.uint64)
    ) | np.uint64(1)
    for subset, multiplier in enumerate(multipliers):
        in_subset = distinct_terms * multiplier <= np.uint64(
            int(SAMPLING_DECAY**subset * 2**64) - 1
        )
        subset_indices = np.flatnonzero(in_subset[codes])
        data = terms[subset_indices].tobytes()
        byte_offsets = (
            np.searchsorted(subset_indices, offsets) * terms.itemsize
        ).tolist()
        signatures[:, subset] = [
            xxhash.xxh3_64_intdigest(data[start:stop]) if stop > start else 0
            for start, stop in pairwise(byte_offsets)
        ]
    values = signatures.ravel().view(np.int64)
    return list_array(
        np.arange(0, len(values) + 1, NUM_SUBSETS), pa.array(values, mask=values == 0)
    )
