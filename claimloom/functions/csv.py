"""Strict parsing of single-line CSV records.

Spark's CSV reader repairs stray quotes and is lenient about numbers and dates. Claim feeds must
reject such lines instead, and each file has its own column order, so lines are split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# Matches a comma followed by a quoted or unquoted field. Possessive quantifiers prevent a JVM
# stack overflow on long fields.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip_byte_order_mark(line: Column | str) -> Column:
    """Remove the byte order mark (BOM) that some editors prepend to a file's first line."""
    return F.regexp_replace(line, "^\ufeff", "")


def extract_raw_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving their quotes. Validate with `is_well_formed`."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def is_well_formed(line: Column | str, fields: Column | str) -> Column:
    """Check that `extract_raw_fields` consumed the whole line. A stray quote fails this check."""
    return F.octet_length(F.array_join(fields, ",")) == F.octet_length(line)


def unquoted(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null unless it is strictly formatted and fits exactly."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegerType):
        pattern = _INTEGER_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = rf"{_INTEGER_PATTERN}(\.[0-9]{{1,{data_type.scale}}})?"
    elif isinstance(data_type, DateType):
        pattern = _DATE_PATTERN
    else:
        raise TypeError(f"no CSV form is defined for {data_type.simpleString()}")
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
