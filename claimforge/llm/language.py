"""Language identification by Bayesian fusion of page text, declared language and host.

    posterior(language) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood dominates for long texts, while short or mixed-language texts rely more on the
other two factors. Both are learnt from the corpus by aggregating *votes*, the text-only posteriors:

- The reliability of a declared language is estimated from the votes of the rows that declare it.
- A host's prior comes from the votes of its other rows, smoothed hierarchically towards the rest of
  its domain, then the rest of its domain suffix, then the suffix's country and the corpus.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    exp,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from claimforge.llm.language_model import UNDETERMINED, LanguageModel, log_likelihoods
from claimforge.llm.steps import let, stored
from claimforge.operators.skew import skew_aware_join

# Number of votes at which a level carries the same weight as its parent level.
SMOOTHING_VOTES = 5.0
# Assumed accuracy of a declared language and of a country suffix before any votes are counted.
DECLARED_LANG_CONFIDENCE = 0.9
COUNTRY_SUFFIX_CONFIDENCE = 0.7
# Country suffixes with one main language.
COUNTRY_SUFFIXES = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "zh": ["cn", "tw"],
}

_LEVELS = ["suffix", "domain", "host"]
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = (
    r"((?:^|(?<=\.))[^.]++(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]++)?)$"
)
_DECLARED_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
    r"|<[!/a-z][^<>]*+>|&#?\w++;"
)


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract page_id, text, host and declared from each row of `pages` (page_id, url, html).

    The text is all visible content except navigation, asides and footers.
    """
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    return pages.select(
        "page_id",
        regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        nullif(btrim(host, lit(".")), lit("")).alias("host"),
        nullif(lower(regexp_extract("html", _DECLARED_LANG_PATTERN, 1)), lit("")).alias(
            "declared"
        ),
    )


def identify_languages(
    signals: DataFrame, model: LanguageModel, id_cols: Sequence[str]
) -> DataFrame:
    """Predict the most probable language for each row of `signals` (text, host, declared).

    The output columns are `id_cols`, lang, confidence (its posterior), the prediction from each
    signal alone (text_lang, declared_lang and prior_lang), and host. Null signals, texts without
    letters and declared languages unknown to the model are ignored. Rows with no usable signal get
    ``und`` with confidence 0. Ties go to the first language in model order. Duplicate rows each
    contribute a vote and each produce an output row.
    """
    languages = model.languages
    evidence = stored(
        signals.select(
            struct(*id_cols).alias("ids"),
            substring_index("host", ".", -1).alias("suffix"),
            regexp_extract("host", _DOMAIN_PATTERN, 1).alias("domain"),
            "host",
            "declared",
            log_likelihoods(col("text"), model).alias("scores"),
        )
    )
    text_posterior = _normalize(transform("scores", lambda score: exp(score)))
    evidence = evidence.withColumn(
        "votes", coalesce(text_posterior, lit([0.0] * len(languages)))
    )
    declared = when(col("declared").isin(languages), col("declared"))
    votes_by_declared = dict(
        evidence.groupBy(declared).agg(_sum_votes(languages)).collect()
    )

    df = skew_aware_join(
        evidence, _aggregate_votes_by_level(evidence, languages), ["host"], "left"
    )
    df = _with_prior(df, votes_by_declared, languages)
    uniform = lit([1.0] * len(languages))
    likelihood = _elementwise_product(
        when(isnull("scores"), uniform).otherwise(col("votes")),
        coalesce(
            try_element_at(
                _declared_likelihoods(votes_by_declared, languages), declared
            ),
            uniform,
        ),
    )
    has_evidence = isnotnull("scores") | declared.isNotNull() | isnotnull("host")
    posterior = when(
        has_evidence, _normalize(_elementwise_product(likelihood, col("prior")))
    )
    return df.withColumn("posterior", posterior).select(
        "ids.*",
        _most_likely_language("posterior", languages).alias("lang"),
        zeroifnull(array_max("posterior")).alias("confidence"),
        _most_likely_language("scores", languages).alias("text_lang"),
        col("declared").alias("declared_lang"),
        _most_likely_language("prior", languages).alias("prior_lang"),
        "host",
    )


def _sum_votes(languages: Sequence[str]) -> Column:
    return array(*(F.sum(col("votes")[i]) for i in range(len(languages))))


def _aggregate_votes_by_level(
    evidence: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return host_votes, domain_votes and suffix_votes for each host."""
    rows_with_host = evidence.where(isnotnull("host"))
    host_votes = stored(
        rows_with_host.groupBy(*_LEVELS).agg(_sum_votes(languages).alias("votes"))
    )
    result = host_votes.withColumnRenamed("votes", "host_votes")
    for level in ("suffix", "domain"):
        level_votes = host_votes.groupBy(level).agg(
            _sum_votes(languages).alias(f"{level}_votes")
        )
        result = skew_aware_join(result, level_votes, [level]).drop(level)
    return stored(result)


def _with_prior(
    df: DataFrame, votes_by_declared: dict, languages: Sequence[str]
) -> DataFrame:
    """Add `prior`, smoothed from corpus down to host. Each level excludes its child's votes."""
    corpus_prior = sum(
        map(np.array, votes_by_declared.values()), np.ones(len(languages))
    )
    corpus_prior /= corpus_prior.sum()
    prior = lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if language in COUNTRY_SUFFIXES:
            country_prior = lit(
                (
                    COUNTRY_SUFFIX_CONFIDENCE * one_hot
                    + (1 - COUNTRY_SUFFIX_CONFIDENCE) * corpus_prior
                ).tolist()
            )
            has_country_suffix = col("suffix").isin(COUNTRY_SUFFIXES[language])
            prior = when(has_country_suffix, country_prior).otherwise(prior)

    vote_cols = [*(f"{level}_votes" for level in _LEVELS), "votes"]
    for parent_col, child_col in zip(vote_cols, vote_cols[1:]):
        sibling_votes = zip_with(
            parent_col,
            child_col,
            lambda parent, child: greatest(parent - child, lit(0.0)),
        )
        prior = _normalize(
            zip_with(sibling_votes, prior, lambda n, p: n + SMOOTHING_VOTES * p)
        )
    return df.withColumn("prior", coalesce(prior, lit(corpus_prior.tolist())))


def _declared_likelihoods(votes_by_declared: dict, languages: Sequence[str]) -> Column:
    """Map each declared language to P(declared | language) for every true language."""
    n_languages = len(languages)
    expected = (
        DECLARED_LANG_CONFIDENCE * np.eye(n_languages)
        + (1 - DECLARED_LANG_CONFIDENCE) / n_languages
    )
    counts = np.array(
        [votes_by_declared.get(language, [0.0] * n_languages) for language in languages]
    )
    counts += SMOOTHING_VOTES * expected
    return map_from_arrays(
        lit(list(languages)), lit((counts / counts.sum(axis=0)).tolist())
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalize(weights: Column) -> Column:
    def scale_to_unit_sum(values: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return transform(values, lambda value: value / total)

        return aggregate(
            values, lit(0.0), lambda acc, value: acc + value, divide_by_total
        )

    return let(weights, scale_to_unit_sum)


def _most_likely_language(weights: str, languages: Sequence[str]) -> Column:
    best_index = array_position(weights, array_max(weights)).cast("int") - 1
    return coalesce(get(lit(list(languages)), best_index), lit(UNDETERMINED))
