"""Column expressions for parsing numeric strings and handling monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign and surrounding spaces. Decimals may also have a fractional part.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def read_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer: `' 007 '` yields 7, while `'7.0'`, `'1e3'` and `''` yield null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def require_integer(text: Column, field_name: str) -> Column:
    """Parse like `read_integer`, but fail the job on invalid non-null input, reporting `field_name` and the value."""
    parse_error = F.raise_error(
        F.format_string(f"Unreadable number in {field_name}: '%s'.", text)
    )
    return F.coalesce(read_integer(text), F.when(text.isNotNull(), parse_error))


def read_decimal(text: Column) -> Column:
    """Parse a string as a double. Invalid input, including exponents, decimal commas and `NaN`, yields null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating toward zero without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_cents(amount: Column) -> Column:
    """Round an amount half up to two decimal places."""
    return F.round(amount, 2).cast("decimal(18,2)")


def exact_sum(amount: Column, decimal_type: str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(decimal_type)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
