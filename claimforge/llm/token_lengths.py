"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Cumulative sums then give
totals, quantiles and the tokens retained under any context limit, without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from claimforge.llm.bpe import token_count
from claimforge.llm.steps import stored
from claimforge.llm.vocabulary import Bpe
from claimforge.operators.ordered import OrderedGroups, preceding_sum


def length_histogram(docs: DataFrame, tokenizer: Bpe) -> DataFrame:
    """Return one row per document length `n_tokens`, with its document count `n_docs`.

    - `docs_from` and `tokens_from` are totals over documents of at least this length.
    - `total_docs` and `total_tokens` are totals over all documents.
    - `quantile` is the fraction of documents of at most this length.
    - `truncated_total` is the number of tokens retained with this length as the context limit.
    - Each row covers the context limits from `first_limit` to `n_tokens`; see `truncated_totals`.

    Null and empty texts have length 0, duplicate rows are counted, and empty input returns no rows.
    """
    lengths = docs.select(token_count(col("text"), tokenizer).alias("n_tokens"))
    counts = stored(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    length = col("n_tokens")
    n_docs = col("n_docs")
    total_docs, total_tokens = counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()

    longest_first = OrderedGroups.of(counts.withColumn("place", -length), [], ["place"])
    cumulative = longest_first.scan(
        docs_above=preceding_sum(n_docs),
        tokens_above=preceding_sum(length * n_docs),
        shorter=longest_first.following(length),
    )
    histogram = cumulative.result().select(
        length,
        n_docs,
        (col("docs_above") + n_docs).alias("docs_from"),
        (col("tokens_above") + length * n_docs).alias("tokens_from"),
        lit(total_docs).cast("long").alias("total_docs"),
        lit(total_tokens).cast("long").alias("total_tokens"),
        zeroifnull(col("shorter") + 1).alias("first_limit"),
    )
    return histogram.withColumns(
        {
            "quantile": (_docs_below() + n_docs) / col("total_docs"),
            "truncated_total": _tokens_kept(length),
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of `n_tokens` for each probability in [0, 1]."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares lie between 0 and 1")
    decimal_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities))
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .where(rank.between(_docs_below() + 1, _docs_below() + col("n_docs")))
        .select(col("share").cast("double"), "n_tokens")
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Count truncated documents, retained tokens and lost tokens for each `context_limit`.

    If `limits` is None, return a row for every limit from 0 to the maximum document length.
    """
    limit = col("context_limit")
    length = col("n_tokens")
    if limits is None:
        covered_limits = sequence("first_limit", length)
    else:
        is_longest = col("docs_from") == col("n_docs")
        covered_limits = F.filter(
            lit(list(limits)).cast("array<long>"),
            lambda x: (x >= col("first_limit")) & ((x <= length) | is_longest),
        )
    retained_tokens = _tokens_kept(least(limit, length))
    docs_within_limit = when(limit >= length, col("n_docs")).otherwise(0)
    return histogram.withColumn("context_limit", explode(covered_limits)).select(
        limit,
        (col("docs_from") - docs_within_limit).alias("truncated_docs"),
        retained_tokens.alias("truncated_total"),
        (col("total_tokens") - retained_tokens).alias("lost_tokens"),
    )


def _docs_below() -> Column:
    return col("total_docs") - col("docs_from")


def _tokens_kept(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_from") + limit * col("docs_from")
