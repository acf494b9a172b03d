"""Parse raw strings into typed values. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The canonical pattern for numeric strings. Only spaces are allowed as padding.
_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_PLAIN_DECIMAL = r"\A *+[+-]?+\d++\.?+\d*+ *+\z"
_DIGITS = r"\A *+[+-]?+\d++ *+\z"


def is_missing(text: Column) -> Column:
    """Return true if the text is null or a missing-value marker."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def present(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def read_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces.

    A cast alone would also accept `1d` and `0x1p3`, and would ignore control characters.
    """
    value = text.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & text.rlike(_NUMBER), value)


def read_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a number and truncate it toward zero, so `72.0` and `72.9` both give 72. Return null on overflow.

    Values are never converted through a double, which keeps long IDs exact. Plain decimals are truncated at the
    decimal point, and scientific notation is parsed as a decimal unless the value is too small to expand.
    """
    integer_part = F.substring_index(text, ".", 1).try_cast(data_type)
    scaled = F.when(text.cast("double") == 0, 0).otherwise(
        text.try_cast("decimal(38,19)").try_cast(data_type)
    )
    return F.when(text.rlike(_PLAIN_DECIMAL), integer_part).when(
        text.rlike(_NUMBER), scaled
    )


def is_number_text(text: Column) -> Column:
    """Return true if `read_double` can parse the text. The regex runs first to suit mostly non-numeric columns."""
    return F.coalesce(
        text.rlike(_NUMBER) & (F.abs(text.try_cast("double")) < float("inf")),
        F.lit(False),
    )


def is_integer_text(text: Column) -> Column:
    """Return true if the text is a number with no decimal point or exponent that fits in a bigint."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint")).isNotNull()


def year_month(file_name: Column) -> Column:
    """Extract the `YYYYMM` prefix of a file name. Return null if the first six characters are not digits."""
    return F.when(file_name.rlike(r"\A\d{6}"), F.substring(file_name, 1, 6).cast("int"))
