"""SQL expressions for strict parsing of CSV lines.

Spark's built-in CSV reader silently repairs malformed quoting, so a line truncated inside a quoted
field would be loaded as valid data. These expressions detect such lines.
"""

from __future__ import annotations

from adswing.functions.expressions import literal
from adswing.functions.metrics import is_finite

# An RFC 4180 field. Possessive quantifiers keep matching linear in the length of the line.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# As in lenient parsers, only a leading quote opens a quoted field, and anything after the closing quote is literal.
_ENDS_IN_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def is_well_quoted(line: str) -> str:
    """Check that quotes enclose only whole fields and that embedded quotes are escaped by doubling."""
    return f"""(NOT contains({line}, '"') OR {line} RLIKE {literal(_LINE)})"""


def ends_in_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field, so its record continues. A mid-field quote doesn't open one."""
    text = f"""('"' || {line})""" if starts_in_quotes else line
    return f"""IF(contains({line}, '"'), {text} RLIKE {literal(_ENDS_IN_QUOTES)}, {starts_in_quotes})"""


def split_raw_fields(line: str) -> str:
    """Split a correctly quoted line into an array of fields, preserving their quotes."""
    matches = f"regexp_extract_all(',' || {line}, {literal(f',({_FIELD})')}, 1)"
    return f"""IF(contains({line}, '"'), {matches}, split({line}, ','))"""


def unquote_field(field: str, keep_quoted_empty: bool = False) -> str:
    """Unquote a raw field; null if missing or empty. With ``keep_quoted_empty``, ``""`` becomes an empty string."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    null_values = "''" if keep_quoted_empty else """'', '""'"""
    return f"""CASE WHEN {field} IN ({null_values}) THEN NULL WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def parse_date(text: str) -> str:
    """Parse a yyyy-mm-dd date; null if invalid."""
    return f"IF({text} RLIKE {literal(_DATE)}, try_cast({text} AS DATE), NULL)"


def parse_number(text: str) -> str:
    """Parse a finite number with optional sign, decimal point and exponent as a double; null if invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE {literal(_NUMBER)} AND {is_finite(value)}, {value}, NULL)"
