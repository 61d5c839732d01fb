"""Convert raw documents to token ids: filter, deduplicate lines and documents, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the document schema and pass extra columns through unchanged. Long texts are never
truncated, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, zeroifnull

from claimforge.llm import bpe, line_dedup, mixing, near_dedup, quality
from claimforge.llm.steps import load_or_materialize
from claimforge.llm.tables import read_text_table
from claimforge.session import build_session
from claimforge.storage import qualify_path, create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including those with null or empty text.

    The filter depends only on a row's text, so duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate line sequences, and documents with no other content.

    Null and empty texts are kept. Null ids sort first, and identical rows are not deduplicated
    against each other.
    """
    deduplicated_df = line_dedup.delete_repeated_runs(docs)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity).

    Rows with no words or a null id are kept. Duplicate rows are kept or dropped together.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to a budget equal to the corpus word count, with cyclic source weights 1, 2, 3.

    Rows are returned in training order, and each document appears as often as it is sampled: 0 to
    3 times. Rows with no words are never sampled, null counts as its own source, and duplicate
    rows are sampled together.
    """
    sizes = mixing.document_sizes(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, returning its token ids and the decoded text.

    Every input row, including duplicates, yields one output row. Null or empty text has no tokens.
    """
    return bpe.encode_and_decode(docs, bpe.WordBpe())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    Each stage writes to its own directory under `output`, which defaults to scratch space. A rerun
    with the same `output` resumes at the first incomplete stage, so use a new one if the input
    documents change.
    """
    output = output or create_scratch_dir(spark, "corpus")
    source_path = qualify_path(spark, sf_dir)
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{output}/{name}", source_path, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where the stages are kept; name it again to resume"
    )
    args = parser.parse_args(argv)
    encoded_df = run(build_session("corpus-pipeline"), args.data_dir, args.output)
    n_docs, n_tokens = encoded_df.agg(count("*"), zeroifnull(F.sum("n_tokens"))).first()
    print(f"{n_docs} documents, {n_tokens} tokens")


if __name__ == "__main__":
    main()
