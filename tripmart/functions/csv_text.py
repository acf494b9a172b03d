"""CSV parsing expressions. Fields may be double-quoted, with inner quotes doubled; backslashes are literal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Override Spark's defaults, which escape quotes with a backslash and trim values on write.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_ENCLOSING_QUOTES = r'(?s)\A"(.*)"\z'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines. The final LF is optional."""
    return F.array_remove(
        F.split(
            F.replace(F.concat(text, F.lit("\n")), F.lit("\r\n"), F.lit("\n")), "\n"
        ),
        "",
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, for files whose column count is not known in advance."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a CSV line."""
    return F.regexp_count(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _ENCLOSING_QUOTES, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
