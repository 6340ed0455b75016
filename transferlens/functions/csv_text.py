"""Column expressions for CSV field splitting and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
EPOCH_PATTERN = r"\A *[0-9]{1,14} *\z"

# Match a comma and the following field. The capture group is the content of a quoted field (with inner
# quotes escaped by doubling), or otherwise everything up to the next comma.
_QUOTED_TEXT_PATTERN = r'(?<=")[^"]*+(?:""[^"]*+)*+(?="(?:,|\z))'
_UNQUOTED_TEXT_PATTERN = r"(?<=,)[^,]*+"
_FIELD_PATTERN = f',"?({_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})'


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields. Lines without quotes use a plain comma split."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    unescaped_fields = transform(
        raw_fields, lambda field: replace(field, lit('""'), lit('"'))
    )
    return when(line.contains('"'), unescaped_fields).otherwise(split(line, ","))


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would accept ``NaN`` and ``1d``."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_timestamp(text: Column) -> Column:
    """Parse a string of 1 to 14 digits as epoch milliseconds, or return null."""
    return when(text.rlike(EPOCH_PATTERN), text.try_cast("long"))
