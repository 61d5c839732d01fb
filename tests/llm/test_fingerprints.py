import math
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col

from claimforge.llm.fingerprints import (
    NUM_SUBSETS,
    build_lexicon,
    estimate_jaccard,
    with_fingerprints,
)
from claimforge.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples

TEXTS = [f"the {generate_text(seed, 120, 3000)} rare{seed}" for seed in range(300)]
IDF_RANGE = {"min_idf": 1.0, "max_idf": 5.0}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate([*TEXTS, None])), **IDF_RANGE)


def collect_fingerprints(
    spark, lexicon, texts: list[str | None], **options
) -> list[list]:
    rows_by_id = collect_by_id(
        with_fingerprints(documents(spark, enumerate(texts)), lexicon, **options)
    )
    return [rows_by_id[doc_id]["fingerprint"] for doc_id in range(len(texts))]


def compute_similarities(spark, left: list[list], right: list[list]) -> list[float]:
    pairs_df = create_small_df(
        spark, zip(left, right), "one array<long>, other array<long>"
    )
    return [
        value
        for (value,) in collect_tuples(
            pairs_df.select(estimate_jaccard(col("one"), col("other")))
        )
    ]


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(word for text in TEXTS for word in set(split_words(text)))
    expected = [
        n for n in doc_freqs.values() if 1.0 <= math.log((len(TEXTS) + 1) / n) <= 5.0
    ]
    assert sorted(n for (n,) in collect_tuples(lexicon.select("n_docs"))) == sorted(
        expected
    )


def test_fingerprint_ignores_order_case_duplicates_and_terms_outside_idf_range(
    spark, lexicon
):
    words = TEXTS[0].split(" ")
    variants = [
        TEXTS[0],
        ", ".join(reversed(words)).upper(),
        " ".join(words[1:-1] * 2 + ["new"]),
    ]
    original, *others, unrelated = collect_fingerprints(
        spark, lexicon, [*variants, TEXTS[1]]
    )
    assert others == [original, original]
    assert unrelated[0] != original[0]


def test_fingerprint_similarity_approximates_jaccard(spark, lexicon):
    original_texts = TEXTS[:100]
    edited_texts = [
        " ".join(a.split(" ")[:90] + b.split(" ")[:30])
        for a, b in zip(TEXTS, TEXTS[200:])
    ]
    fingerprints = collect_fingerprints(
        spark, lexicon, [*original_texts, *edited_texts, *TEXTS[100:200]]
    )
    original = fingerprints[:100]
    edited = fingerprints[100:200]
    unrelated = fingerprints[200:]
    assert set(compute_similarities(spark, original, original)) == {1.0}
    assert mean(compute_similarities(spark, original, edited)) == pytest.approx(
        0.6, abs=0.08
    )
    assert mean(compute_similarities(spark, original, unrelated)) < 0.06


@pytest.mark.usefixtures("as_if_huge")
def test_many_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    docs_df = documents(spark, enumerate([*TEXTS, None, "", *[TEXTS[0]] * 150]))
    assert sorted(collect_tuples(build_lexicon(docs_df, **IDF_RANGE))) == sorted(
        collect_tuples(lexicon)
    )


def test_similarity_is_robust_to_large_near_duplicate_cluster(spark):
    near_duplicates = [f"{TEXTS[0]} own{i}" for i in range(150)]
    lexicon = build_lexicon(documents(spark, enumerate([*TEXTS, *near_duplicates])))
    edited_texts = [
        " ".join(TEXTS[0].split(" ")[:90] + text.split(" ")[:30])
        for text in TEXTS[1:51]
    ]
    texts = [TEXTS[0], *near_duplicates[:50], *edited_texts, *TEXTS[51:101]]
    original, *others = collect_fingerprints(spark, lexicon, texts)
    assert collect_fingerprints(spark, lexicon, texts, max_shipped_terms=0) == [
        original,
        *others,
    ]
    assert min(compute_similarities(spark, [original] * 50, others[:50])) > 0.8
    assert mean(compute_similarities(spark, [original] * 50, others[50:100])) > 0.4
    assert mean(compute_similarities(spark, [original] * 50, others[100:])) < 0.06


@pytest.mark.usefixtures("as_if_huge")
def test_lexicon_join_matches_broadcast_lookup(spark, lexicon):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS[:20],
        *[TEXTS[0]] * 20,
        "unknown words",
        generate_text(1, 100_000),
    ]
    fingerprints = collect_fingerprints(spark, lexicon, texts)
    assert (
        collect_fingerprints(spark, lexicon, texts, max_shipped_terms=0) == fingerprints
    )
    assert fingerprints[0] == fingerprints[1] == [None] * NUM_SUBSETS
    assert (
        fingerprints[texts.index("one")] != fingerprints[texts.index("unknown words")]
    )


@pytest.mark.parametrize("max_shipped_terms", [0, 10**6])
def test_preserves_extra_columns_and_duplicate_rows(spark, lexicon, max_shipped_terms):
    docs_df = with_conflicting_columns(documents(spark, [(None, TEXTS[0])] * 2))
    first, second = records(with_fingerprints(docs_df, lexicon, max_shipped_terms))
    assert first == second
    assert list(first) == [*docs_df.columns, "fingerprint"]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert with_fingerprints(docs_df, build_lexicon(docs_df)).collect() == []
