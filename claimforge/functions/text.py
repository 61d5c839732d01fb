"""Parse numbers and CSV fields from strings, and format values for display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import DataType

from claimforge.functions.money import round_half_up
from claimforge.schema import BIGINT, DOUBLE, STRING

# Valid number formats in source data. A cast alone would also accept 'NaN', '7F' and ' 7 '.
NUMERAL_PATTERNS = {
    BIGINT: r"\A-?[0-9]{1,18}\z",
    DOUBLE: r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z",
}
# Machine-formatted numbers, which may have any number of digits or use scientific notation.
PRINTED_NUMBER_PATTERNS = {
    BIGINT: r"\A-?[0-9]++\z",
    DOUBLE: r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z",
}

# Matches one CSV field and its trailing comma. Possessive quantifiers keep matching linear.
_CSV_FIELD = r'((?:"[^"]*+")++|[^,]*+),'


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so Spark does not inline it into later filters and lambdas."""
    return explode(array(expr))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def is_numeral(text: Column, data_type: DataType) -> Column:
    """Check whether `text` is a plain decimal number that fits `data_type`."""
    return text.rlike(NUMERAL_PATTERNS[data_type])


def parse_as(text: Column, data_type: DataType, plain_numerals: bool = True) -> Column:
    """Parse `text` as `data_type`, returning null for malformed numbers.

    Disable `plain_numerals` for machine-formatted numbers, which may use scientific notation.
    """
    if data_type == STRING:
        return text
    number = text.try_cast(data_type)
    if plain_numerals:
        return when(is_numeral(text, data_type), number)
    is_finite = (
        ~number.isin(float("inf"), float("-inf")) if data_type == DOUBLE else lit(True)
    )
    return when(text.rlike(PRINTED_NUMBER_PATTERNS[data_type]) & is_finite, number)


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into a variable-length array of fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def truncate_label(label: Column, width: int = 20) -> Column:
    """Truncate a chart label longer than `width` characters and append an ellipsis."""
    truncated = concat(substring(label, 1, width), lit("..."))
    return when(length(label) > width, truncated).otherwise(label)


def format_metric(value: Column, places: int = 4) -> Column:
    """Format a number with fixed decimal places and no thousands separator, preserving nulls."""
    return when(
        value.isNotNull(), format_string(f"%.{places}f", round_half_up(value, places))
    )


def json_object(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object keyed by column name, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
