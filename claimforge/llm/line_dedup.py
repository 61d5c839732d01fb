"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first copy.

Lines are compared exactly. Lines without words are ignored during matching and are deleted only
when they fall inside a run. Occurrences are ordered by doc_id (nulls first), then by position.

Two optimizations shrink the suffix array without changing the result. A unique line ends every
run, so only the sequences between unique lines are indexed. Among identical sequences, only the
first is indexed, since the others are duplicates in their entirety.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    greatest,
    isnotnull,
    lag,
    length,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from claimforge.llm.steps import Store, let, stored, hash128, workspace
from claimforge.llm.suffix_array import (
    build_suffix_array,
    find_longest_previous_matches,
)
from claimforge.llm.words import WORD_PATTERN
from claimforge.operators.skew import equi_join, skew_aware_join

# The text hash distinguishes rows that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_repeated_runs(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Find the maximal runs of lines in `docs` (doc_id, text) that have an earlier occurrence.

    By default, runs of any length are returned. `min_chars` sets a minimum character count per
    run, which is useful for source code, where a closing brace should only be removed as part of
    a longer run. The output columns are doc_id, text_hash, first_line and last_line (zero-based),
    and run_chars. Runs may overlap, but no run is contained in another.
    """
    with workspace(docs.sparkSession) as store:
        sequences = store(_find_duplicate_line_sequences(store(_explode_lines(docs))))
        first_occurrences = sequences.groupBy("digest").agg(
            F.min("sequence").alias("first")
        )
        sequences = store(
            skew_aware_join(sequences, first_occurrences, ["digest"], nulls_match=True)
        )
        is_first = col("sequence") == col("first")
        full_match = {"offset": lit(0), "length": F.size("symbols")}
        runs = _matches_to_runs(
            sequences.where(~is_first).withColumns(full_match)
        ).unionByName(
            _matches_to_runs(_find_maximal_matches(sequences.where(is_first), store))
        )
        return stored(runs.where(col("run_chars") >= min_chars))


def delete_repeated_runs(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Remove repeated runs from `text` as in `line_dedup_report`, preserving all other columns.

    Documents that lose all their words are dropped.
    """
    rewritten = _rewrite_documents(docs, min_chars)
    retained = rewritten.where((F.size("runs") == 0) | col("text").rlike(WORD_PATTERN))
    updated_row = col("row").withField("text", col("text"))
    return retained.select(updated_row.alias("row")).select("row.*")


def line_dedup_report(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Return each row's doc_id, deduplicated `text`, deletion counts and deleted `runs`.

    Null and empty texts are unchanged. Rows with the same id and text are treated as a single
    document rather than as duplicates of each other, and all receive the same result.
    """
    return _rewrite_documents(docs, min_chars).select(
        "doc_id",
        "text",
        "n_lines",
        "n_deleted_lines",
        zeroifnull(length("row.text") - length("text"))
        .cast("long")
        .alias("deleted_chars"),
        array_join(
            transform(
                "runs", lambda run: concat_ws("-", run.first_line, run.last_line)
            ),
            ",",
        ).alias("runs"),
    )


def _select_with_document_key(docs: DataFrame, content: Column) -> DataFrame:
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), content)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode non-blank lines. `line_no` indexes all lines; `place` indexes non-blank ones."""

    def build_line_struct(line: Column, line_no: Column) -> Column:
        fields = {"line_no": line_no, "line_id": hash128(line), "chars": length(line)}
        return when(
            line.rlike(WORD_PATTERN),
            struct(*(v.alias(name) for name, v in fields.items())),
        )

    line_structs = array_compact(transform(split("text", "\n"), build_line_struct))
    lines = _select_with_document_key(docs, line_structs.alias("lines"))
    exploded = lines.select(
        *_DOCUMENT_KEY, posexplode_outer("lines").alias("place", "line")
    )
    return exploded.where(isnotnull("place")).select(*_DOCUMENT_KEY, "place", "line.*")


def _find_duplicate_line_sequences(lines: DataFrame) -> DataFrame:
    """Group consecutive non-unique lines into maximal sequences of line ids."""
    duplicate_ids = (
        lines.groupBy("line_id").count().where(col("count") > 1).drop("count")
    )
    candidates = skew_aware_join(
        lines, duplicate_ids, ["line_id"], "left_semi", nulls_match=True
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("place")
    numbered = candidates.distinct().withColumns(
        {
            "stretch": col("place") - row_number().over(doc_window),
            "chars_so_far": F.sum("chars").over(doc_window),
        }
    )
    line = struct("line_no", "line_id", "chars", "chars_so_far")
    grouped = numbered.groupBy(*_DOCUMENT_KEY, "stretch").agg(
        sort_array(collect_list(line)).alias("lines")
    )
    start_char_offset = col("lines.chars_so_far")[0] - col("lines.chars")[0]
    return grouped.select(
        struct(*_DOCUMENT_KEY, "stretch").alias("sequence"),
        col("lines.line_id").alias("symbols"),
        hash128(col("lines.line_id")).alias("digest"),
        col("lines.line_no").alias("line_numbers"),
        array_prepend("lines.chars_so_far", start_char_offset).alias("char_bounds"),
    )


def _find_maximal_matches(sequences: DataFrame, store: Store) -> DataFrame:
    """Find longest previous matches, excluding suffixes of the preceding line's match."""
    suffix_array = build_suffix_array(sequences.select("sequence", "symbols"), store)
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    prev_length = lag("length", default=0).over(sequence_window)
    matches = find_longest_previous_matches(suffix_array, store).withColumn(
        "length_before", prev_length
    )
    is_maximal = col("length") >= greatest("length_before", lit(1))
    return matches.where(is_maximal).join(sequences, "sequence")


def _matches_to_runs(matches: DataFrame) -> DataFrame:
    start = col("offset")
    stop = col("offset") + col("length")
    line_numbers = col("line_numbers")
    char_bounds = col("char_bounds")
    return matches.select(
        *(f"sequence.{name}" for name in _DOCUMENT_KEY),
        line_numbers[start].alias("first_line"),
        line_numbers[stop - 1].alias("last_line"),
        (char_bounds[stop] - char_bounds[start]).alias("run_chars"),
    )


def _rewrite_documents(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each original `row`, its repeated `runs`, and its `text` with those runs removed."""
    spans = sort_array(collect_list(struct("first_line", "last_line")))
    runs = (
        find_repeated_runs(docs, min_chars)
        .groupBy(*_DOCUMENT_KEY)
        .agg(spans.alias("runs"))
    )
    joined = equi_join(
        _select_with_document_key(docs, struct("*").alias("row")),
        runs,
        _DOCUMENT_KEY,
        "left",
    ).withColumns({"runs": coalesce("runs", array()), "lines": split("row.text", "\n")})

    def slice_between_runs(lines: Column) -> Column:
        starts = array_prepend(transform("runs.last_line", lambda last: last + 1), 0)
        stops = array_append("runs.first_line", F.size(lines))
        sizes = zip_with(
            starts, stops, lambda start, stop: greatest(stop - start, lit(0))
        )
        return zip_with(
            starts, sizes, lambda start, size: F.slice(lines, start + 1, size)
        )

    return joined.withColumn(
        "left", flatten(let(col("lines"), slice_between_runs))
    ).withColumns(
        {
            "text": array_join("left", "\n"),
            "n_lines": zeroifnull(array_size("lines")).cast("long"),
            "n_deleted_lines": zeroifnull(F.size("lines") - F.size("left")).cast(
                "long"
            ),
        }
    )
