"""Strict parsers for numeric and date strings. Each returns null for invalid input.

Spark's built-in casts are too lenient for source files: they accept ``1e3``, ``2022-03`` and
tabs. A regex therefore validates the format, and the cast only converts and checks the range.

The expressions are deliberately small. Spark inlines a whole row's parsing into one method, and
the JVM does not JIT-compile methods above 8,000 bytes, which makes a scan ten times slower.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+(?:\.0+)? *\z"
ISO_DATE_PATTERN = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
SHORT_MONTH_PATTERN = rf"(?i)^(?:{'|'.join(MONTH_NAMES)})-[0-9][0-9]\z"

# Two-digit years map to the 100-year window starting at this pivot year, as in POSIX strptime.
EARLIEST_SHORT_YEAR = 1969


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a plain decimal, rounding half away from zero to the scale of ``decimal_type``."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(decimal_type))


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse an integer. ``36.0`` is accepted because spreadsheets export integers that way."""
    return F.when(
        text.rlike(INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(integer_type),
    )


def parse_percent(text: Column, decimal_type: str) -> Column:
    """Parse a percentage with an optional percent sign: ``10.65%`` becomes 10.65."""
    return parse_decimal(F.replace(text, F.lit("%")), decimal_type)


def read_first_integer(text: Column) -> Column:
    """Extract the first sequence of digits as an integer: ``' 36 months'`` becomes 36."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("int")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, from the year 1000 onward."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def read_short_month(text: Column) -> Column:
    """Parse a case-insensitive month such as ``Dec-11`` to the first day of that month."""
    month = F.array_position(F.lit(list(MONTH_NAMES)), F.lower(text.substr(1, 3)))
    year = EARLIEST_SHORT_YEAR + F.pmod(
        text.substr(5, 2).cast("int") - EARLIEST_SHORT_YEAR, 100
    )
    return F.when(text.rlike(SHORT_MONTH_PATTERN), F.make_date(year, month, F.lit(1)))


def read_declared(text: Column, declared_type: str) -> Column:
    """Parse text as the declared SQL type, returning null for empty or invalid values."""
    base_type, _, size = declared_type.rstrip(")").partition("(")
    match base_type:
        case "int" | "bigint":
            return parse_integer(text, declared_type)
        case "decimal":
            return parse_decimal(text, declared_type)
        case "date":
            return parse_iso_date(text)
        case "varchar":
            return F.when(F.length(text).between(1, int(size)), text)
    raise ValueError(f"No reader for the type {declared_type}")


def is_blank(text: Column) -> Column:
    """Check whether a field is null or empty. Both represent a missing value."""
    return text.isNull() | (text == "")
