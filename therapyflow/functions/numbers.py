"""Parse numbers from raw strings. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. Anchor with `\z` because `$` would allow a trailing newline.
DECIMAL_PATTERN = r"^ *-?[0-9]+(\.[0-9]+)? *\z"
SUPPLY_DAYS_PATTERN = r"^ *[0-9]{1,3}(\.[0-9]+)? *\z"


def decimal_amount(text: Column | str, kind: str = "double") -> Column:
    """Parse a plain decimal such as ' -12.5'; thousands separators and units are not accepted."""
    return F.when(F.regexp_like(text, F.lit(DECIMAL_PATTERN)), F.trim(text).cast(kind))


def formatted_amount(
    text: Column | str, signed: bool = False, kind: str = "double"
) -> Column:
    """Parse an amount such as '$1,234' by stripping punctuation; return null if it has letters.

    Unless `signed` is set, minus signs and decimal points are stripped too: '-1,234.50' is 123450.
    """
    punctuation = "[^A-Za-z0-9.-]" if signed else "[^A-Za-z0-9]"
    return decimal_amount(F.regexp_replace(text, punctuation, ""), kind)


def supply_days(text: Column | str) -> Column:
    """Parse a days-supply value from 0 to 999, truncating any fractional part."""
    whole_days = F.substring_index(F.trim(text), ".", 1).cast("int")
    return F.when(F.regexp_like(text, F.lit(SUPPLY_DAYS_PATTERN)), whole_days)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)
