"""Small synthetic corpora for testing the text operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimforge.llm.words import WORD_PATTERN
from claimforge.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c",
    "ΟΔΟΣ İz 😀 漢字 é",
    "\n\nx\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept size rank row key group node digest runs lines position weight place part end safe "
    "count votes scores own directory measures ids n_tokens text_hash copy_id _slice _salt"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with doc_id, text and any `extra_schema` columns."""
    return create_small_df(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {record[id_column]: record for record in records(df)}
