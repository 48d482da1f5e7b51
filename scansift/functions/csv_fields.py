"""Strict CSV field parsing and type validation.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting.
Sensor files differ in column order and must not be repaired, so lines are split and validated with
these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflow on lines of several hundred KB.
_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^,"]*+))'

# Regex for the valid values of each type. Eighteen digits always fit in a bigint.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,18}(?:\.[0-9]+)?",
    "boolean": r"[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    # A line cannot contain a newline, so newlines can safely replace the field-delimiting commas.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), rf"\G,{_FIELD}", "\n$1$2")
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.split(unquoted, "\n")
    )


def matches_type(field: Column, type_name: str) -> Column:
    """Check whether the entire field matches the pattern for the given type."""
    return field.rlike(rf"\A(?:{TYPE_PATTERNS[type_name]})\z")
