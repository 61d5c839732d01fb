"""Chat formatting with round-trip validation: rendered text must parse back to its source.

The grammar is ChatML, in which ``<|`` may only begin a marker::

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

Each turn is rendered unescaped, parsed, and compared with its source. On a mismatch, it is
rendered again at the next escape level, so content that needs no escaping is never altered. The
parser does not need to know which level was used. Only built-in Spark SQL functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    instr,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from claimforge.llm.steps import let
from claimforge.operators.ordered import OrderedGroups, row_number

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MARKER_PREFIX = "<|"

# Escape levels. Each level includes all lower levels.
ESCAPE_NONE = 0
ESCAPE_MARKERS = 1  # "<|" becomes "<\|".
ESCAPE_LOOKALIKES = 2  # Existing "<\|", "<\\|", etc. get one more backslash.
ESCAPE_ROLES = 3  # Percent signs and line breaks in the role are percent-encoded.

MAX_TURNS = 10_000

_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "text"]


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", max_turns: int = MAX_TURNS
) -> DataFrame:
    """Render `turns_df` (conv_id, turn, role, text) as one row per conversation.

    Returns conv_id, part, formatted, loss_spans, n_escaped (the number of escaped turns) and
    round_trips (whether the full text parses back to its turns). `loss_spans` holds the zero-based
    start and the length, in code points, of each `trained_role` message within `formatted`.

    Conversations longer than `max_turns` turns are split into multiple rows, built by separate
    tasks. `part` is zero-based, and concatenating the parts in order gives the full conversation.

    A null role or text is treated as an empty string, and null conv_ids form one conversation.
    Rows are ordered by turn (nulls last), then role, then text. Duplicate rows are all rendered.
    """
    df = turns_df.select(
        "conv_id",
        "turn",
        isnull("turn").alias("is_unnumbered"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    df = _assign_parts(df, max_turns)
    df = df.withColumn("safe", _render_lossless(col("role"), col("text")))

    rendered = col("safe.rendered")
    turn_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_SORT_COLUMNS)
    end = F.sum(F.length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length(rendered) - instr(rendered, "\n") - len(TURN_END)
    span = struct(
        (col("end") - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    turn = struct(
        "end", rendered.alias("rendered"), struct("role", "text").alias("source")
    )
    loss_span = when(col("role") == trained_role, span)
    conversations_df = (
        df.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(turn)).alias("pieces"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
            count_if(col("safe.level") > ESCAPE_NONE).alias("n_escaped"),
        )
        .withColumn("formatted", array_join("pieces.rendered", ""))
    )
    return conversations_df.select(
        "conv_id",
        "part",
        "formatted",
        "loss_spans",
        "n_escaped",
        parse_turns(col("formatted"))
        .eqNullSafe(col("pieces.source"))
        .alias("round_trips"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse ChatML into unescaped (role, text) structs, returning null for malformed input."""
    start, end = (
        marker.removeprefix(MARKER_PREFIX) for marker in (TURN_START, TURN_END)
    )

    def is_valid_token(token: Column, index: Column) -> Column:
        is_turn_start = token.startswith(start) & token.contains("\n")
        expected = when(index == 0, "").otherwise(end)
        return when(index % 2 == 1, is_turn_start).otherwise(token == expected)

    def parse_turn(token: Column) -> Column:
        role = substr(substring_index(token, "\n", 1), lit(len(start) + 1))
        text = substr(token, instr(token, "\n") + 1)
        return struct(
            unescape(_decode_role(role)).alias("role"), unescape(text).alias("text")
        )

    def parse_tokens(tokens: Column) -> Column:
        is_valid = (size(tokens) % 2 == 1) & array_min(
            transform(tokens, is_valid_token)
        )
        return when(
            is_valid, transform(F.filter(tokens, lambda _, i: i % 2 == 1), parse_turn)
        )

    return let(split(formatted, r"<\|"), parse_tokens)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated without a separator."""

    def extract_span(text: Column, span: Column) -> Column:
        return unescape(substr(text, (span["start"] + 1).cast("int"), span["length"]))

    texts = let(
        formatted,
        lambda text: transform(loss_spans, lambda span: extract_span(text, span)),
    )
    return array_join(texts, "")


def unescape(content: Column) -> Column:
    """Unescape markers and marker-like sequences."""
    return regexp_replace(content, r"<\\(\\*+\|)", "<$1")


def _render_lossless(role: Column, text: Column) -> Column:
    """Return (level, rendered) for the lowest escape level that round-trips.

    Spark evaluates the attempts lazily, so higher levels only run for turns that need escaping.
    """
    source = array(struct(role.alias("role"), text.alias("text")))

    def try_render(level: int) -> Column:
        rendered = _render_turn(role, text, level)
        result = struct(lit(level).alias("level"), rendered.alias("rendered"))
        return when(parse_turns(rendered) == source, result)

    attempts = map(
        try_render, (ESCAPE_NONE, ESCAPE_MARKERS, ESCAPE_LOOKALIKES, ESCAPE_ROLES)
    )
    return coalesce(
        *attempts, raise_error(lit("a turn does not survive the round trip"))
    )


def _render_turn(role: Column, text: Column, level: int) -> Column:
    if level >= ESCAPE_MARKERS:
        pattern = r"<(\\*+\|)" if level >= ESCAPE_LOOKALIKES else r"<(\|)"
        role, text = (
            regexp_replace(content, pattern, r"<\\$1") for content in (role, text)
        )
    if level >= ESCAPE_ROLES:
        role = replace(replace(role, lit("%"), lit("%25")), lit("\n"), lit("%0A"))
    return concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))


def _decode_role(role: Column) -> Column:
    return replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%"))


def _assign_parts(df: DataFrame, max_turns: int) -> DataFrame:
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    numbered_df = (
        OrderedGroups.of(df, ["conv_id"], _TURN_SORT_COLUMNS)
        .scan(place=row_number())
        .result()
    )
    return numbered_df.withColumn("part", floor((col("place") - 1) / max_turns)).drop(
        "place"
    )
