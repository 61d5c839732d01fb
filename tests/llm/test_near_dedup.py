import random
import string
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import explode

from claimforge.llm import group_links, steps
from claimforge.llm.chosen_path import trees_for_recall
from claimforge.llm.components import connected_components
from claimforge.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from claimforge.llm.queries import near_duplicate_groups
from claimforge.llm.steps import workspace
from claimforge.llm.tables import read_text_table
from claimforge.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples, shuffles_less_than

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingle_set(text: str | None) -> set:
    words = split_words((text or "").translate(ASCII_LOWER))
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_dedup(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: build_shingle_set(text) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def make_near_duplicate_clusters() -> list[tuple]:
    """Build variants of one text, a chain of overlapping texts, and texts sharing a passage."""
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    words = generate_text(3, 900).split(" ")
    variants = [replace_random_words(base, seed, seed % 7) for seed in range(150)]
    edited_variants = [
        replace_random_words(text, 1000 + seed, 2)
        for seed, text in enumerate(variants[:40])
    ]
    truncated = [
        " ".join(text.split(" ")[: 150 + seed])
        for seed, text in enumerate(variants[:40])
    ]
    chain = [" ".join(words[start : start + 200]) for start in range(0, 600, 14)]
    with_passage = [
        f"{passage} {generate_text(100 + seed, 5 + seed)}" for seed in range(60)
    ]
    texts = [
        *variants,
        *edited_variants,
        *truncated,
        *chain,
        *with_passage,
        base.upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(4).shuffle(texts)
    return list(enumerate(texts, start=-20))


def test_full_table_matches_brute_force(spark, tiny_dir):
    rows = collect_tuples(
        read_text_table(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        near_duplicate_groups(spark, tiny_dir), brute_force_near_dedup(rows, 85)
    )


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicate_clusters()
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_near_dedup(rows, 80)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_deep_trees_and_tiled_groups_match_brute_force(spark):
    rows = make_near_duplicate_clusters()
    config = SimilarityConfig(threshold=0.85, leaf_size=4, block_size=16)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), config),
        brute_force_near_dedup(rows, 85),
    )


def make_similar_cluster_pair(cluster_size: int) -> list[tuple]:
    """Build two 70%-similar clusters (odd and even IDs), with ID 0 equally far from the even one."""
    prefix = generate_text(1, 165)
    bases = [f"{prefix} {generate_text(seed, 35)}" for seed in (2, 3)]
    variants = [
        (doc_id, replace_random_words(bases[doc_id % 2], doc_id, 1))
        for doc_id in range(1, 2 * cluster_size + 1)
    ]
    return [(0, replace_random_words(bases[0], 0, 8)), *variants]


def test_large_similar_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    compare_tiles = group_links._compare_tiles
    tile_row_counts = []

    def spy_compare_tiles(members, tiles, **kwargs):
        tile_row_counts.append(members.select(explode(tiles)).count())
        assert sum(tile_row_counts) < 20 * len(rows)
        return compare_tiles(members, tiles, **kwargs)

    monkeypatch.setattr(group_links, "_compare_tiles", spy_compare_tiles)
    rows = make_similar_cluster_pair(2000)
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(threshold=0.85, block_size=64)
    )
    assert_same_rows(
        result_df.groupBy("component_id").count(), [(0, 1), (1, 2000), (2, 2000)]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_finds_single_edge_between_large_clusters(spark):
    words = generate_text(1, 240).split(" ")
    left, near_left, near_right, right = (
        " ".join(words[n : n + 200]) for n in (0, 9, 24, 33)
    )
    variants = [
        replace_random_words(base, seed, 1)
        for seed, base in enumerate([left, right] * 200)
    ]
    rows = list(enumerate([*variants, near_left, near_right]))
    assert {
        component for _, _, component, _ in brute_force_near_dedup(rows[:-1], 85)
    } == {0, 1}

    docs = documents(spark, rows)
    members = docs.selectExpr("0L AS group", "doc_id", "196L AS n_shingles")
    with workspace(spark) as store:
        result_df = group_links.linked_components(
            members, docs, 5, Fraction("0.85"), 8, store
        )
        assert_same_rows(result_df, [(doc_id, 0) for doc_id in range(1, len(rows))])


def test_similarity_threshold_is_inclusive(spark):
    rows = []
    for pair in range(100):
        words = generate_text(pair, 104).split(" ")
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 89 - pair % 2])),
        ]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(threshold=0.85)
    )
    assert_same_rows(
        result_df.where("NOT kept").select("doc_id"), [(n,) for n in range(1, 200, 4)]
    )


def test_handles_null_and_duplicate_ids_long_texts_and_extra_columns(spark):
    short = generate_text(1, 50)
    long = generate_text(2, 300_000)
    rows = [
        (None, short),
        (1, short),
        (1, short),
        (2, short),
        (3, long),
        (4, replace_random_words(long, 1, 900)),
    ]
    duplicate_id_rows = [
        (7, generate_text(3, 50)),
        (7, generate_text(4, 50)),
        (8, generate_text(3, 50)),
        (9, generate_text(4, 50)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, None), (6, None), *duplicate_id_rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id"), zip([None, 1, 1, 3, 5, 6, 7, 7]))


def test_texts_with_same_id_are_deduplicated_independently(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    expected = [(1, replace_random_words(text_c, 1, 1)), (7, text_a), (7, text_b)]
    docs = documents(
        spark,
        [
            *expected,
            (7, text_c),
            (8, replace_random_words(text_a, 2, 1)),
            (9, replace_random_words(text_b, 3, 1)),
        ],
    )
    result_df = find_near_duplicates(docs).select("doc_id", "component_id")
    assert_same_rows(result_df, [(1, 1), (7, 7), (7, 7), (7, 1), (8, 7), (9, 7)])
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_texts_without_candidate_pairs_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(steps, "_RELEASE_SHUFFLES", {})
    # Random words that compress poorly, 4 MB in total.
    texts = [random.Random(seed).randbytes(10_000).hex(" ", 20) for seed in range(200)]
    docs = documents(spark, list(enumerate([*texts, f"{texts[5]} more"])))
    with shuffles_less_than(spark, 2_000_000):
        result_df = find_near_duplicates(docs)
    assert_same_rows(
        result_df.where("NOT kept").select("doc_id", "component_id"), [(200, 5)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_long_randomly_ordered_paths(spark):
    nodes = random.Random(5).sample(range(400), 400)
    paths = [nodes[:300], nodes[300:]]
    edges = [edge for path in paths for edge in pairwise(path)] + [(7, 7), (1000, 1000)]
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    with workspace(spark) as store:
        edges_df = store(create_small_df(spark, edges, "node long, other long"))
        assert_same_rows(connected_components(edges_df, store), expected)


def test_tree_count_increases_with_recall_and_depth():
    assert trees_for_recall(0.8, 0.9, 3) < trees_for_recall(0.8, 0.9999, 3)
    assert trees_for_recall(0.8, 0.9999, 1) < trees_for_recall(0.8, 0.9999)
    assert all(
        trees_for_recall(percent / 100, 0.9999) < 20 for percent in range(50, 100)
    )
    assert trees_for_recall(1.0, 0.9999, 9) == 1


@pytest.mark.parametrize(
    "setting", [{"threshold": 0.1}, {"recall": 1}, {"leaf_size": 0}]
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        SimilarityConfig(**setting)
