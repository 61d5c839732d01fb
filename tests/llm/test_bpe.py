import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from claimforge.llm import bpe
from claimforge.llm.merges import SHORT_WORD_BYTES
from claimforge.llm.queries import bpe_digests
from claimforge.llm.tables import read_text_table
from claimforge.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

FRAGMENTS = [
    *"aA'sStTİΣßǅ1½ \n \u0085\u001c​́­<|>",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
]
TOKENIZER_CLASSES = {
    bpe.DEFAULT_VOCABULARY: bpe.WordBpe,
    bpe.DEFAULT_BYTE_VOCABULARY: bpe.ByteBpe,
}


def vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=TOKENIZER_CLASSES)
def both_tokenizers(request) -> tuple:
    path = vocabulary_path(request.param)
    return TOKENIZER_CLASSES[request.param](path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(
    tokenizer, library_tokenizer, texts: list[str]
) -> None:
    encoded = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    expected = [encoding.ids for encoding in encoded]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    decoded = library_tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert tokenizer.decode(ids).to_pylist() == decoded


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_matches_reference_on_arbitrary_text(both_tokenizers, texts):
    assert_matches_reference_tokenizer(*both_tokenizers, texts)


def test_matches_reference_on_latin_characters_in_every_position(both_tokenizers):
    texts = [f"{c} a{c}b {c}{c}'s 1{c}." for c in map(chr, range(0x400))]
    assert_matches_reference_tokenizer(*both_tokenizers, texts)


def test_matches_reference_on_word_lengths_around_heap_threshold(both_tokenizers):
    rng = random.Random(1)
    sizes = [*range(SHORT_WORD_BYTES - 3, SHORT_WORD_BYTES + 4), 5000]
    random_words = ["".join(rng.choices("theaing", k=size)) for size in sizes]
    assert_matches_reference_tokenizer(
        *both_tokenizers, [*random_words, *("a" * size for size in sizes)]
    )


def test_full_table_digests_match_reference(spark, tiny_dir, library_tokenizer):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = collect_tuples(
        read_text_table(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    result_df = bpe_digests(spark, tiny_dir)
    assert_same_rows(result_df, [compute_digests(*row) for row in rows])
    assert "Exchange" not in get_executed_plan(result_df)


def test_encodes_edge_case_duplicate_and_long_rows(spark, tokenizer, library_tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    result_df = bpe.encode_and_decode(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    expected = [
        (doc_id, library_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "ids"), expected)


def test_decoding_restores_the_words(spark, tokenizer):
    docs_df = documents(spark, [(1, "Unbelievably  LONG-winded\nsentences")])
    decoded_col = bpe.decode(bpe.encode(col("text"), tokenizer), tokenizer)
    words = docs_df.select(decoded_col).first()[0].replace(" ", "").split("</w>")
    assert words == ["unbelievably", "long", "-", "winded", "sentences", ""]


def test_byte_bpe_round_trip_is_lossless(spark, tiny_dir):
    rows = collect_tuples(
        read_text_table(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    rows += [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, "".join(FRAGMENTS), generate_text(1, 50_000)]
    ]
    result_df = bpe.encode_and_decode(documents(spark, rows), bpe.ByteBpe())
    assert_same_rows(
        result_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_truncated_utf8_decodes_to_replacement_character():
    tokenizer = bpe.ByteBpe()
    (ids,) = tokenizer.encode(pa.array(["a😀"])).to_pylist()
    id_lists = pa.array([ids[:-1], [None, 10**6], None], pa.list_(pa.int32()))
    assert tokenizer.decode(id_lists).to_pylist() == ["a\ufffd", "", ""]


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    ids_df = create_small_df(
        spark, [([0, None, -1, 10**6, 1],), (None,), ([],)], "ids array<int>"
    )
    assert_same_rows(
        ids_df.select(bpe.decode(col("ids"), tokenizer)), [('! "',), ("",), ("",)]
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode_and_decode(documents(spark, []), tokenizer).collect() == []


def test_rejects_incompatible_tokenizer_types():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe(vocabulary_path(bpe.DEFAULT_BYTE_VOCABULARY))
    with pytest.raises(ValueError, match="unchanged"):
        bpe.ByteBpe(vocabulary_path(bpe.DEFAULT_VOCABULARY))
