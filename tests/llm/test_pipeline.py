from collections import Counter

import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from claimforge.llm.tables import TEXT_TABLES
from claimforge.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)
CLEAN = generate_text(1, 40)
REPEATED = generate_text(2, 40)
LONG = generate_text(3, 60_000)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, CLEAN),
    (10, REPEATED),
    (10, REPEATED),
    (11, LONG),
]


def table(spark, rows):
    return create_small_df(spark, rows, TEXT_TABLES["documents"])


def make_edge_case_df(spark, rows):
    return with_conflicting_columns(
        table(spark, [(*row, None, None, None) for row in rows])
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library_tokenizer):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)}
    footer = "a footer that many pages carry"
    texts[0] += f"\n{footer}"
    dirty_texts = {
        1: f"{texts[1]}\n{footer}",
        100: "buy now " * 50,
        101: texts[2],
        102: replace_random_words(texts[3], 1, 1),
    }
    rows = [
        (
            doc_id,
            text,
            "en",
            "rare" if doc_id < 5 or doc_id >= 100 else "common",
            len(text),
        )
        for doc_id, text in (texts | dirty_texts).items()
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    encoded = records(corpus_pipeline.run(spark, str(tmp_path)))
    copy_counts = Counter(row["doc_id"] for row in encoded)
    assert [copy_counts[doc_id] for doc_id in (0, 1, 2, 3, 4, 100, 101, 102)] == [
        3
    ] * 5 + [0] * 3
    assert len(encoded) == 59
    for row in encoded:
        text = texts[row["doc_id"]]
        assert (
            row["ids"] == library_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_cli_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", raise_error(lit("stopped on purpose")).cast("string")
        )

    def patch_stages(first, last):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", first), ("last", last)]
        )

    rows = [(1, CLEAN, "en", "a", 0), (2, "too short", "en", "a", 0)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    args = [str(tmp_path), str(tmp_path / "output")]
    patch_stages(STAGES["quality_rules"], failing_stage)
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.main(args)

    patch_stages(failing_stage, STAGES["bpe_encoding"])
    corpus_pipeline.main(args)
    (encoded,) = records(spark.read.parquet(str(tmp_path / "output" / "last" / "2")))
    assert capsys.readouterr().out == f"1 documents, {len(encoded['ids'])} tokens\n"

    table(spark, []).write.parquet(str(tmp_path / "other" / "documents.parquet"))
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), args[1])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", EDGE_CASE_ROWS[len(EDGE_CASE_TEXTS) :]),
        ("line_dedup", EDGE_CASE_ROWS),
        ("near_dedup", EDGE_CASE_ROWS),
        ("source_mix", EDGE_CASE_ROWS[3:]),
    ],
)
def test_stage_keeps_edge_case_rows_intact_or_drops_them(spark, name, kept):
    docs = make_edge_case_df(spark, EDGE_CASE_ROWS)
    result_df = STAGES[name](spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df.drop("n_chars"), make_edge_case_df(spark, kept).drop("n_chars")
    )


def test_bpe_stage_encodes_all_edge_case_rows(spark):
    encoded_df = STAGES["bpe_encoding"](
        spark, make_edge_case_df(spark, EDGE_CASE_ROWS), "unused"
    )
    expected = [(doc_id, bool(split_words(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(encoded_df.select("doc_id", encoded_df.n_tokens > 0), expected)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, name):
    assert STAGES[name](spark, table(spark, []), "unused").collect() == []
