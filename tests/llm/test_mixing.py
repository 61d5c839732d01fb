from collections import Counter

import pytest

from claimforge.llm import mixing
from claimforge.llm.queries import fair_queue_mix
from claimforge.session import create_small_df
from tests.llm.corpus import documents, records, with_conflicting_columns, split_words
from tests.support import assert_same_rows, collect_tuples

SOURCES = ["hot"] * 40 + ["b", "Z", "é", None] * 4 + ["tiny"]
ROWS = [
    *((i, "word " * (1 + i % 9), SOURCES[i % 57]) for i in range(570)),
    (1000, None, "silent"),
    (1001, " ", "b"),
    (None, "no id", "b"),
    (0, "word ", "hot"),
]


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3.0 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def check_report(report: list[dict]) -> None:
    sizes, sampled = Counter(), Counter()
    for row in report:
        sizes[row["source"]] += row["size"]
        sampled[row["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = compute_expected_targets(sizes, weights, sizes.total())
    max_doc_size = max(row["size"] for row in report)
    for row in report:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
    assert all(
        abs(sampled[source] - targets[source]) <= max_doc_size for source in sizes
    )
    assert sizes.total() - max_doc_size < sampled.total() <= sizes.total()


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(documents(spark, ROWS, ", source string"))


@pytest.fixture(scope="module")
def sizes(docs):
    return mixing.document_sizes(docs)


@pytest.fixture(scope="module")
def mix(sizes):
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))


def test_full_table_meets_source_targets(spark, tiny_dir):
    check_report(records(fair_queue_mix(spark, tiny_dir)))


def test_edge_case_rows_and_exhausted_sources_meet_targets(sizes, mix):
    report = records(mixing.mix_report(sizes, mix))
    assert len(report) == len(ROWS)
    check_report(report)
    assert {row["n_copies"] for row in report if row["source"] == "tiny"} == {3}


def test_long_document_does_not_starve_its_source(spark):
    rows = [
        (100 * source + i, f"s{source}", 5 + i % 20 if i else 5000)
        for source in range(12)
        for i in range(100)
    ]
    sizes = create_small_df(spark, rows, "doc_id long, source string, size long")
    mix = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes), budget=24_000)
    sampled = dict(collect_tuples(mix.schedule.groupBy("source").sum("size")))
    assert sampled == pytest.approx(
        dict(collect_tuples(mix.targets.select("source", "target"))), abs=25
    )


def test_every_output_prefix_matches_target_proportions(docs, mix):
    mixed_df = mixing.apply_mix(docs, mix)
    assert mixed_df.columns == docs.columns
    targets = dict(collect_tuples(mix.targets.select("source", "target")))
    word_counts = Counter()
    for row in records(mixed_df):
        word_counts[row["source"]] += len(split_words(row["text"]))
        progress = word_counts.total() / sum(targets.values())
        assert all(
            abs(word_counts[s] - progress * target) <= 18
            for s, target in targets.items()
        )
    assert word_counts.total() == sum(
        size for (size,) in collect_tuples(mix.schedule.select("size"))
    )


@pytest.mark.usefixtures("as_if_huge")
def test_schedule_is_independent_of_partitioning(sizes, mix):
    repartitioned_mix = mixing.plan_mix(
        sizes.repartition(7), mixing.assign_cyclic_weights(sizes)
    )
    assert_same_rows(repartitioned_mix.schedule, mix.schedule)


def test_oversized_budget_exhausts_sources_with_positive_weight(spark, sizes):
    rows = [("Z", 1.0), ("b", 0.0), ("absent", 5.0)]
    weights = create_small_df(spark, rows, "source string, weight double")
    schedule = mixing.plan_mix(sizes, weights, budget=10**9, max_epochs=2).schedule
    assert_same_rows(
        schedule.groupBy("source", "epoch").count(), [("Z", 0, 40), ("Z", 1, 40)]
    )


def test_document_sizes_counts_all_words_in_long_text(spark):
    docs = documents(spark, [(1, "word\n" * 10**6, "a")], ", source string")
    assert collect_tuples(mixing.document_sizes(docs)) == [(1, "a", 10**6)]


def test_empty_input_returns_no_rows(spark):
    sizes = mixing.document_sizes(documents(spark, [], ", source string"))
    mix = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    assert mixing.mix_report(sizes, mix).collect() == []
