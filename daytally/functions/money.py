"""Exact decimal expressions for parsing, summing, comparing and rounding monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.rules import TOLERANCE, Tolerance

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
ROUNDED_AMOUNT_TYPE = "decimal(18,2)"
ROUNDED_TOTAL_TYPE = "decimal(28,2)"

# The auditors' labels, from the platform's perspective: a shortage means the till amount is higher.
SHORTAGE = "FALTANTE"
SURPLUS = "SOBRANTE"
WITHIN_TOLERANCE = "NA"

_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,4})?\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount like ``-1234.56``. Other formats, such as ``$5`` or ``1e3``, return null."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def parse_locale_amount(
    text: Column, thousands_separator: str, decimal_separator: str
) -> Column:
    """Parse a locale-formatted amount like ``1.234,56``.

    Thousands separators are stripped regardless of position, so ``12.50`` parses as 1250.
    """
    stripped_text = F.replace(text, F.lit(thousands_separator))
    return parse_amount(F.replace(stripped_text, F.lit(decimal_separator), F.lit(".")))


def fill_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 if all of them are null."""
    return fill_zero(F.sum(amount)).cast(TOTAL_TYPE)


def total_if(condition: Column, amount_col: str) -> Column:
    """Return the :func:`total` of the rows matching a condition, or 0 if none match."""
    return total(F.when(condition, F.col(amount_col)))


def round_money(value: Column | str, result_type: str = ROUNDED_TOTAL_TYPE) -> Column:
    """Round to cents, half to even."""
    return F.bround(value, 2).cast(result_type)


def amount_difference(
    till_amount: Column | str,
    other_amount: Column | str,
    result_type: str = AMOUNT_TYPE,
) -> Column:
    """Return ``till_amount`` minus ``other_amount``, treating nulls as 0."""
    return (fill_zero(till_amount) - fill_zero(other_amount)).cast(result_type)


def whole_unit_difference(
    till_amount: Column, platform_amount: Column, is_matched: Column
) -> Column:
    """Return the difference truncated to whole currency units.

    The result is 0 for an unmatched row and null for a matched row with a null amount.
    """
    return F.when(is_matched, (till_amount - platform_amount).cast("long")).otherwise(0)


def residual(
    ledger_amount: Column, platform_amount: Column, explained_difference: Column
) -> Column:
    """Return the ledger amount minus the platform amount and the explained difference.

    The result is rounded to cents, and is null if any input is null.
    """
    return round_money(ledger_amount - platform_amount - explained_difference)


def is_shortage(difference: Column, tolerance: Tolerance = TOLERANCE) -> Column:
    """Return whether the till amount exceeds the platform amount by more than the tolerance."""
    return difference > tolerance.high


def is_surplus(difference: Column, tolerance: Tolerance = TOLERANCE) -> Column:
    """Return whether the platform amount exceeds the till amount by more than the tolerance."""
    return difference < tolerance.low


def is_within_tolerance(difference: Column, tolerance: Tolerance = TOLERANCE) -> Column:
    """Return whether a difference is within the tolerance bounds, inclusive."""
    return difference.between(tolerance.low, tolerance.high)


def classify_difference(difference: Column, tolerance: Tolerance = TOLERANCE) -> Column:
    """Label an unrounded till-minus-platform difference as surplus, shortage or within tolerance."""
    return (
        F.when(is_surplus(difference, tolerance), SURPLUS)
        .when(is_shortage(difference, tolerance), SHORTAGE)
        .otherwise(WITHIN_TOLERANCE)
    )
