"""Executor-side helpers for building, sketching and comparing sets of word shingles."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimforge.llm.words import (
    ROLLING_HASH_BASE,
    hash_strings,
    list_array,
    splitmix64_finalize,
    sorted_distinct,
    split_words,
)

SKETCH_TOKENS = 128
SKETCH_TYPE = "n_shingles long, digest binary, tokens array<int>"

_SKETCH_BATCH_SIZE = 2048
_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text shorter than `width` words produces one shingle, and a text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    remaining_words = words.offsets[1:][words.owners] - np.arange(len(hashes))
    rolling = hashes
    for step in range(1, width):
        extended = rolling * ROLLING_HASH_BASE + np.roll(hashes, -step)
        rolling = np.where(step < remaining_words, extended, rolling)
    shingles = splitmix64_finalize(rolling)
    return [
        sorted_distinct(shingles[start:stop][: max(1, stop - start - width + 1)])
        for start, stop in pairwise(words.offsets.tolist())
    ]


def sketch_texts(texts: pa.Array, width: int) -> pa.StructArray:
    """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
    sets = shingle_sets(texts, width)
    seeds = splitmix64_finalize(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64))
    multipliers = (seeds.astype(np.uint32) | np.uint32(1))[:, None]
    signatures = np.full((len(sets), SKETCH_TOKENS), np.iinfo(np.uint32).max, np.uint32)
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _SKETCH_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SKETCH_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=1), out=signature)
    columns = [
        pa.array([len(shingles) for shingles in sets], pa.int64()),
        pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        ),
        list_array(
            np.arange(0, signatures.size + 1, SKETCH_TOKENS),
            signatures.ravel().view(np.int32),
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "tokens"])


def cluster_similar_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set in a small batch with the lowest index in its connected component.

    Two sets are linked if their Jaccard similarity is at least `threshold`.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _intersection_sizes(sets, sizes)
    union_sizes = sizes[:, None] + sizes - overlaps
    is_linked = threshold.denominator * overlaps >= threshold.numerator * union_sizes
    labels = np.arange(len(sets))
    while True:
        new_labels = np.where(is_linked, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(new_labels, labels)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise overlaps as the incidence matrix of shared shingles times its transpose."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    adjacent_equal = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_shared = equals_prev | equals_next
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    block_size = max(1, _MATRIX_CELLS // len(sets))
    for block_start in range(0, n_columns, block_size):
        start, stop = np.searchsorted(columns, [block_start, block_start + block_size])
        incidence = np.zeros(
            (len(sets), min(block_size, n_columns - block_start)), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - block_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
