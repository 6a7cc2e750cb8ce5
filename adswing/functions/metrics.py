"""SQL expressions for sums, ratios and percent changes.

Sums use decimals, so they don't depend on row order. Derived metrics use doubles with a fixed
order of operations, because threshold comparisons are sensitive to the last bit of the result.
"""

from __future__ import annotations


def to_decimal(value: str) -> str:
    """Cast a number to ``DECIMAL(18, 6)``; null if it is NaN, infinite or out of range."""
    return f"try_cast({value} AS DECIMAL(18, 6))"


def sum_or_null(value: str, where: str | None = None) -> str:
    """Sum over the rows matching ``where``; null if there are no non-null values."""
    return f"sum(IF({where}, {value}, NULL))" if where else f"sum({value})"


def total(value: str, where: str | None = None) -> str:
    """Sum over the rows matching ``where``; 0 if there are no non-null values."""
    return f"coalesce({sum_or_null(value, where)}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values as doubles; null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def per_thousand(numerator: str, denominator: str) -> str:
    """Compute a rate per thousand, such as CPM or IPM."""
    return f"({ratio(numerator, denominator)} * 1000)"


def pct_change(previous: str, current: str) -> str:
    """Compute the percent change; null if ``previous`` is zero or null."""
    return f"(({ratio(current, previous)} - 1) * 100)"


def round_half_up(value: str, decimals: int) -> str:
    """Round a double half away from zero, using its binary value rather than its decimal representation."""
    # Spark's round() converts every value through a decimal string; this uses only double arithmetic.
    scaled = f"({value} * {10**decimals})"
    rounded = (
        f"IF(abs({scaled} % 1) = 0.5, {scaled} + {scaled} % 1, rint({scaled}) + 0)"
    )
    return f"({rounded} / {10**decimals})"


def is_finite(value: str) -> str:
    """Check that a double is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < double('inf'), false)"
