"""Display formatting expressions. Numbers use half-even rounding and no thousands separators."""

from __future__ import annotations

from adswing.functions.expressions import first_matching_label, literal

# Characters that need HTML escaping. The ampersand must be replaced first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def fixed_point(value: str, decimals: int) -> str:
    """Format a number with a fixed number of decimal places, treating null as zero."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return f"format_number(coalesce({value} + 0D, 0D), '{pattern}')"


def count(value: str) -> str:
    """Format a count in compact notation, e.g. ``950``, ``1.2K`` or ``1.50M``."""
    return (
        f"CASE WHEN abs({value}) >= 1e6 THEN {fixed_point(f'{value} / 1e6', 2)} || 'M' "
        f"WHEN abs({value}) >= 1e3 THEN {fixed_point(f'{value} / 1e3', 1)} || 'K' "
        f"ELSE {fixed_point(value, 0)} END"
    )


def money(value: str) -> str:
    """Format a spend amount, e.g. ``$1.2K``."""
    return f"concat('$', {count(value)})"


def cost(value: str) -> str:
    """Format a unit cost, e.g. ``$2.67``."""
    return f"concat('$', {fixed_point(value, 2)})"


def rate(value: str) -> str:
    """Format installs per thousand impressions (IPM), e.g. ``3.25``."""
    return fixed_point(value, 2)


def share(value: str) -> str:
    """Format a share of spend, e.g. ``56.2%``."""
    return f"concat({fixed_point(value, 1)}, '%')"


def percent(value: str) -> str:
    """Format a percent change, e.g. ``+12.3%`` or ``0.0%``; null becomes ``-``."""
    return f"IF({value} IS NULL, '-', concat(IF({value} > 0, '+', ''), {fixed_point(value, 1)}, '%'))"


def points(value: str) -> str:
    """Format a percentage-point change for use in a sentence, e.g. ``+3.0pp`` or ``0.0pp``."""
    return f"concat(IF({value} > 0, '+', ''), {fixed_point(value, 1)}, 'pp')"


def signed_points(value: str) -> str:
    """Format a percentage-point change for a table column, always with a sign, e.g. ``+0.0pp``."""
    return f"concat(IF({value} < 0, '', '+'), {fixed_point(value, 1)}, 'pp')"


def change_class(value: str, threshold: float) -> str:
    """Classify a change as ``up``, ``down`` or ``flat`` for colour coding."""
    return first_matching_label(
        {"up": f"{value} >= {threshold}", "down": f"{value} <= {-threshold}"}, "flat"
    )


def named(name: str) -> str:
    """Return a dimension member's display name, using ``(unnamed)`` if it is null or empty."""
    return f"IF({name} != '', {name}, '(unnamed)')"


def replace_line_breaks(text: str) -> str:
    """Replace line breaks with spaces."""
    return rf"regexp_replace({text}, '\\R', ' ')"


def html_text(text: str) -> str:
    """Escape text for use in an HTML element or attribute; null becomes an empty string."""
    escaped = f"coalesce({text}, '')"
    for character, entity in HTML_ENTITIES.items():
        escaped = f"replace({escaped}, {literal(character)}, {literal(entity)})"
    return escaped
