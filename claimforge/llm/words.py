"""Word splitting and text utilities for Spark columns and for flat arrays within tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    zeroifnull,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# An odd multiplier for polynomial hashes of word hashes, modulo 2**64.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `chunk_bytes` to bound task memory. Texts are not split."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which maps a chunk of sanitized texts to one value each."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_chunks(texts, chunk_bytes))

    _configure_arrow_batch_size(SparkSession.active())
    udf = arrow_udf(process_chunks, return_type)
    return lambda text: udf(sanitize_text(text))


def map_text_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow` with a batch size suited to rows that contain full texts."""
    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES` unless the session already sets a limit.

    Spark's default is 64 MB, and the JVM and Python worker each hold several off-heap copies.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(CHUNK_BYTES))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all 64 input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and the offsets that delimit them."""
    joined = pc.binary_join(
        list_array([0, len(strings)], strings.cast(pa.string())), ""
    )[0]
    offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(joined.as_buffer(), np.uint8), offsets


class Words(NamedTuple):
    """The dictionary-encoded words of a chunk of texts, in order.

    Word `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`. The words of text `t` lie
    between `offsets[t]` and `offsets[t + 1]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    pieces = pc.ascii_split_whitespace(texts)
    flat_pieces = pieces.flatten()
    is_word = pc.greater(pc.binary_length(flat_pieces), 0)
    encoded = flat_pieces.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_indices, offsets)
