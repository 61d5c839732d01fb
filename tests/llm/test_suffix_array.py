import os
import random

import pytest

from claimforge.llm.steps import workspace
from claimforge.llm.suffix_array import (
    build_suffix_array,
    find_longest_previous_matches,
)
from claimforge.session import create_small_df
from tests.support import assert_same_rows


def common(left: list, right: list) -> int:
    return len(os.path.commonprefix([left, right]))


def assert_matches_naive_sort(spark, sequences: list[list[int]]) -> None:
    suffixes = [
        (s[i:], seq_id, i) for seq_id, s in enumerate(sequences) for i in range(len(s))
    ]
    sorted_suffixes = sorted(suffixes)
    expected_array = [
        (
            seq_id,
            offset,
            rank,
            common(suffix, sorted_suffixes[rank - 1][0]) if rank else 0,
        )
        for rank, (suffix, seq_id, offset) in enumerate(sorted_suffixes)
    ]
    expected_matches = [
        (
            seq_id,
            offset,
            max((common(suffix, s) for s, _, _ in suffixes[:index]), default=0),
        )
        for index, (suffix, seq_id, offset) in enumerate(suffixes)
    ]
    with workspace(spark) as store:
        sequences_df = store(
            create_small_df(
                spark, enumerate(sequences), "sequence long, symbols array<int>"
            )
        )
        suffix_array = build_suffix_array(sequences_df, store)
        assert_same_rows(suffix_array, expected_array)
        assert_same_rows(
            find_longest_previous_matches(suffix_array, store, blocks_per_merge=4),
            expected_matches,
        )


def repetitive_sequences(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    sequences = [
        rng.choices([0, 1, 2], [6, 3, 1], k=rng.randrange(14)) for _ in range(60)
    ]
    return [*sequences, *sequences[:5], [0] * 15, [0, 1] * 7, []]


def test_ranks_lcp_and_previous_matches_agree_with_naive_sort(spark):
    assert_matches_naive_sort(spark, repetitive_sequences(1))


@pytest.mark.usefixtures("as_if_huge")
def test_splitting_skewed_buckets_and_merging_blocks_preserves_results(spark):
    assert_matches_naive_sort(spark, repetitive_sequences(2))
