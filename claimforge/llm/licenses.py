"""Match headers and licence files to templates, then propagate licences down the directory tree.

A *passage* is a line, a paragraph, a comment block, a run of adjacent paragraphs that use the
template vocabulary, or an entire licence file. It can be any length and appear anywhere in a file.

Passages and templates are sparse TF-IDF vectors of unigrams and bigrams. Cosine similarity is
computed by joining on the term, so only shared terms incur any cost. IDF is based on how many
licences use a term, which keeps a file's result independent of the other files' texts. A passage is
pruned only if an upper bound on its similarity proves that it cannot match any template.
All file processing uses built-in Spark SQL functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    map_from_arrays,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from claimforge.llm.license_templates import TEMPLATES
from claimforge.llm.steps import let, stored, hash128, workspace
from claimforge.operators.skew import equi_join, skew_aware_join

# The result for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:-[\w.-]*|\.(?:txt|md|rst|lesser))?$"

# A line with no words, such as a bare comment marker, ends a paragraph just like a blank line.
_PARAGRAPH_SEPARATOR = r"\n[^\p{L}\p{N}]*\n"
_COMMENT_BLOCKS = (
    r"(?m)^[ \t]*+(#|//|--|[;%!'])[^\n]*+(?:\n[ \t]*+\1[^\n]*+)*+",
    r"(?s)/\*.*?(?:\*/|\z)",
    r"(?s)<!--.*?(?:-->|\z)",
    r"(?s)(\"{3}|'{3}).*?(?:\1|\z)",
)

_FILE_KEY = ["repo", "path"]
_DIRECTORY_KEY = ["repo", "directory"]


def scan_licenses(
    files: DataFrame,
    id_cols: Sequence[str] = (),
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Return `id_cols`, repo, path and the licence for each row of `files` (repo, path, text).

    `origin` indicates whether `license` comes from the file's own ``header``, from the file being a
    ``license_file``, or is ``inherited`` from the licence file in the nearest enclosing directory.
    `license_path` is the matched file and `cosine` is its similarity score. All four are null if no
    licence applies. An unmatched licence file gets ``NOASSERTION``, which is also inherited.

    If a file or directory has multiple matches, the one with the highest matching weight is used;
    ties go to the greater licence id and path. Null text is treated as empty, a null path belongs
    to the root directory, and a null repo is treated as a regular key. Rows with the same repo and
    path all get the best match among them.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    n_licenses = len({spdx_id for spdx_id, _ in templates})
    path_parts = F.filter(
        split(coalesce("path", lit("")), "/"), lambda part: ~part.isin("", ".")
    )
    files = files.select(
        struct(*id_cols, *_FILE_KEY).alias("row"),
        *_FILE_KEY,
        "text",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
            "directory"
        ),
        try_element_at(path_parts, lit(-1))
        .rlike(LICENSE_FILE)
        .eqNullSafe(True)
        .alias("is_license"),
    )
    with workspace(files.sparkSession) as store:
        index = store(_build_template_index(files.sparkSession, templates, n_licenses))
        passages = store(
            _extract_candidate_passages(
                files, _max_squared_term_weights(index), min_cosine
            )
        )
        nearest_templates = _match_passages(passages, index, n_licenses)
        matches = store(nearest_templates.where(col("cosine") >= min_cosine))
        match = struct(
            "evidence", "license", col("path").alias("license_path"), "cosine"
        )
        best_matches = (
            skew_aware_join(passages, matches, ["key"])
            .groupBy(*_FILE_KEY)
            .agg(F.max(match).alias("own"))
        )
        unmatched = struct(lit(0.0), lit(UNRECOGNISED), "path", lit(0.0))
        fallback = when(
            col("is_license"), unmatched.cast(best_matches.schema["own"].dataType)
        )
        scanned_files = equi_join(files.drop("text"), best_matches, _FILE_KEY, "left")
        scanned_files = stored(
            scanned_files.withColumn("own", coalesce("own", fallback))
        )

    resolved_files = skew_aware_join(
        scanned_files,
        _resolve_inherited_licenses(scanned_files),
        _DIRECTORY_KEY,
        "left",
        nulls_match=True,
    )
    origin = (
        when(col("is_license"), "license_file")
        .when(isnotnull("own"), "header")
        .when(isnotnull("inherited"), "inherited")
    )
    return resolved_files.withColumn("match", coalesce("own", "inherited")).select(
        "row.*",
        "match.license",
        origin.alias("origin"),
        "match.license_path",
        "match.cosine",
    )


def _max_squared_term_weights(index: DataFrame) -> dict[str, float]:
    """Return each term's maximum squared weight across the templates' unit vectors."""
    return dict(index.select("term", array_max("postings.weight") ** 2).collect())


def _extract_candidate_passages(
    files: DataFrame, squared_weights: dict[str, float], min_cosine: float
) -> DataFrame:
    """Extract the passages whose cosine similarity to a template could reach `min_cosine`.

    By the Cauchy-Schwarz inequality, the squared cosine is at most the sum of `squared_weights`
    over the passage's terms. A file contains all terms of its passages, so the same bound also
    prunes whole files.
    """
    # Spark map lookups are linear scans, so put short terms, which are the most frequent, first.
    vocabulary = sorted(squared_weights, key=len)
    terms_csv = ",".join(vocabulary)
    weights_csv = ",".join(str(squared_weights[term]) for term in vocabulary)
    weight_map = map_from_arrays(
        split(lit(terms_csv), ","),
        split(lit(weights_csv or "0"), ",").cast("array<double>"),
    )

    def may_match(text: Column) -> Column:
        known_terms = array_distinct(
            F.filter(_extract_terms(text), lambda term: term.isin(vocabulary))
        )
        squared_bound = aggregate(
            known_terms, lit(0.0), lambda acc, term: acc + weight_map[term]
        )
        # The tolerance accounts for rounding of the cosine scores.
        return sqrt(squared_bound) >= min_cosine - 1e-8

    segments = concat(
        *(
            split("text", separator)
            for separator in ("\n", r"\n\s*\n", _PARAGRAPH_SEPARATOR)
        ),
        *(regexp_extract_all("text", lit(pattern), 0) for pattern in _COMMENT_BLOCKS),
        _paragraph_runs(split("text", _PARAGRAPH_SEPARATOR), vocabulary),
    )
    full_text = array(when(col("is_license"), col("text")))
    passage = explode(
        array_compact(array_union(F.filter(segments, may_match), full_text))
    )
    candidate_files = files.where(col("is_license") | may_match(col("text")))
    passages = candidate_files.select(*_FILE_KEY, passage.alias("text"))
    return passages.withColumn("key", hash128(col("text")))


def _paragraph_runs(paragraphs: Column, vocabulary: Sequence[str]) -> Column:
    """Return maximal runs of adjacent paragraphs that each have most terms in `vocabulary`."""

    def is_mostly_in_vocabulary(terms: Column) -> Column:
        return 2 * size(F.filter(terms, lambda term: term.isin(vocabulary))) > size(
            terms
        )

    def mask_unrelated(paragraph: Column) -> Column:
        return when(
            let(_extract_terms(paragraph), is_mostly_in_vocabulary), paragraph
        ).otherwise("")

    return split(array_join(transform(paragraphs, mask_unrelated), "\n"), r"\n\n+")


def _extract_terms(text: Column) -> Column:
    """Extract lowercased word unigrams and bigrams from `text`."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return let(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0), append_bigrams
    )


def _term_frequencies(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each text's terms with their log-scaled term frequency `tf`."""
    terms = texts.select(*key_cols, explode(_extract_terms(col("text"))).alias("term"))
    return terms.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], n_licenses: int
) -> DataFrame:
    """Build an inverted index of each term's idf and `postings` of normalised template weights."""
    exploded = posexplode(lit([list(pair) for pair in templates])).alias(
        "template", "pair"
    )
    texts = spark.range(1, numPartitions=1).select(exploded)
    texts = texts.withColumns({"license": col("pair")[0], "text": col("pair")[1]})
    licenses_per_term = size(collect_set("license").over(Window.partitionBy("term")))
    terms = _term_frequencies(texts, ["template", "license"])
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    return (
        terms.withColumn("idf", log(1 + n_licenses / licenses_per_term))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("postings"))
    )


def _match_passages(
    passages: DataFrame, index: DataFrame, n_licenses: int
) -> DataFrame:
    """Return the nearest template's license, cosine and evidence for each distinct passage.

    All aggregations reuse one shuffle by passage key. The size of the broadcast index depends only
    on the templates.
    """
    distinct_passages = passages.groupBy("key").agg(any_value("text").alias("text"))
    terms = _term_frequencies(distinct_passages, ["key"]).join(
        broadcast(index), "term", "left"
    )

    passage_weight = col("tf") * coalesce("idf", lit(math.log(1 + n_licenses)))
    norm = sqrt(F.sum(passage_weight**2).over(Window.partitionBy("key")))
    weighted_terms = terms.select(
        "key", passage_weight.alias("own_weight"), norm.alias("norm"), "postings"
    )
    shared_terms = weighted_terms.select(
        "key", "own_weight", "norm", inline("postings")
    )
    dot_product = F.sum(col("own_weight") * col("weight"))
    # Round so that floating-point summation order cannot affect tie-breaking.
    scores = shared_terms.groupBy("key", "template", "license").agg(
        F.round(dot_product / F.max("norm"), 9).alias("cosine"),
        F.round(dot_product, 9).alias("evidence"),
    )
    best_match = F.max(struct("cosine", "license", "evidence"))
    return (
        scores.groupBy("key")
        .agg(best_match.alias("nearest"))
        .select("key", "nearest.*")
    )


def _resolve_inherited_licenses(scanned_files: DataFrame) -> DataFrame:
    """Resolve each directory's `inherited` licence from itself or its nearest licensed ancestor."""
    licenses_by_directory = scanned_files.where("is_license").groupBy(
        "repo", col("directory").alias("ancestor")
    )
    depths = sequence(lit(0), size("directory"))
    ancestor = explode(transform(depths, lambda depth: F.slice("directory", 1, depth)))
    # Paths compress so well that Spark would broadcast far too many of them if materialised.
    ancestor_licenses = skew_aware_join(
        scanned_files.select(*_DIRECTORY_KEY)
        .distinct()
        .withColumn("ancestor", ancestor),
        licenses_by_directory.agg(F.max("own").alias("offer")),
        ["repo", "ancestor"],
        nulls_match=True,
        sample_from=scanned_files.withColumn("ancestor", ancestor),
    )
    return ancestor_licenses.groupBy(*_DIRECTORY_KEY).agg(
        max_by("offer", size("ancestor")).alias("inherited")
    )
