import random
import re

import pytest
from pyspark.sql.functions import col

from claimforge.llm.chat import format_conversations, masked_text, parse_turns
from claimforge.llm.tables import TEXT_TABLES
from claimforge.session import create_small_df
from tests.llm.corpus import collect_by_id, records, with_conflicting_columns
from tests.support import get_executed_plan, collect_tuples

# All turns in this file are synthetic, including those that mimic the chat template's special tokens.
FRAGMENTS = ["<|im_start|>", "<|im_end|>", *"<|\\\n%", "%0A", "assistant", "é😀", "$1"]


def make_conversations_df(spark, rows):
    return create_small_df(spark, rows, TEXT_TABLES["conversations"]).repartition(3)


def parse_formatted_chat(formatted_df):
    text = col("formatted")
    return formatted_df.withColumns(
        {"turns": parse_turns(text), "loss": masked_text(text, col("loss_spans"))}
    )


def get_role_text_pairs(row: dict) -> list[tuple]:
    return [(turn["role"], turn["text"]) for turn in row["turns"]]


def test_plain_turns_are_rendered_verbatim_with_loss_mask(spark):
    rows = [(1, 1, "assistant", "a\\b | <c> 😀"), (1, 0, "user", "50%?")]
    (row,) = records(format_conversations(make_conversations_df(spark, rows)))
    assert row["formatted"] == (
        "<|im_start|>user\n50%?<|im_end|>\n<|im_start|>assistant\na\\b | <c> 😀<|im_end|>\n"
    )
    ((start, length),) = [span.values() for span in row["loss_spans"]]
    assert row["formatted"][start : start + length] == "a\\b | <c> 😀"
    assert row["n_escaped"] == 0


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(1)

    def generate_content() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    role_fns = [
        generate_content if rng.random() < 0.3 else lambda: "assistant"
        for _ in range(1500)
    ]
    rows = [
        (i // 5, i, role_fn(), generate_content()) for i, role_fn in enumerate(role_fns)
    ]
    results = collect_by_id(
        parse_formatted_chat(format_conversations(make_conversations_df(spark, rows))),
        "conv_id",
    )
    assert len(results) == 300
    for conv_id, row in results.items():
        expected_turns = [
            (role, text)
            for turn_conv_id, _, role, text in rows
            if turn_conv_id == conv_id
        ]
        assert get_role_text_pairs(row) == expected_turns
        assert row["round_trips"]
        assert row["loss"] == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert len(re.findall(r"<\|", row["formatted"])) == 2 * len(expected_turns)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "<\\|x" * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(make_conversations_df(spark, rows))
    (row,) = records(parse_formatted_chat(format_conversations(turns_df)))
    user_turns = [("user", text) for text in ("a", "a", "b", "last")]
    assert get_role_text_pairs(row) == [("assistant", long_text), ("", ""), *user_turns]
    assert row["loss"] == long_text


@pytest.mark.usefixtures("as_if_huge")
def test_splits_conversation_exceeding_max_turns(spark):
    rows = [(7, turn, "user", f"turn {turn}") for turn in range(250)]
    parts = collect_by_id(
        parse_formatted_chat(
            format_conversations(make_conversations_df(spark, rows), max_turns=100)
        ),
        "part",
    )
    assert [len(parts[part]["turns"]) for part in range(3)] == [100, 100, 50]
    assert [turn for part in range(3) for turn in get_role_text_pairs(parts[part])] == [
        row[2:] for row in rows
    ]


def test_parser_returns_null_for_malformed_input(spark):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    malformed = [
        f"x{valid}",
        f"{valid}x",
        valid[:-1],
        valid.replace("\nhi", ""),
        "<|im_start|>user\nhi",
    ]
    texts_df = create_small_df(spark, [(text,) for text in malformed], "text string")
    assert set(collect_tuples(texts_df.select(parse_turns(col("text"))))) == {(None,)}


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert format_conversations(make_conversations_df(spark, [])).collect() == []
    plan = get_executed_plan(
        format_conversations(make_conversations_df(spark, [(1, 1, "user", "hi")]))
    )
    assert not re.search("Python|Pandas|Arrow", plan)
