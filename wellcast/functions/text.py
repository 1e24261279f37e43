"""Text and null-handling column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space: ASCII white space,
# the information separators, NEL, no-break space and the Unicode space family.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# Java regex spells code points as \x{...} too, so one pattern serves both Spark and DuckDB.
STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, STRIP_PATTERN, "")


def norm(c: Column | str) -> Column:
    """Strip surrounding white space and upper-case; null stays null."""
    return F.upper(strip_ws(c))


def company_name(c: Column | str) -> Column:
    """One spelling per company: upper case, no commas, single spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.replace(F.upper(col), F.lit(","), F.lit("")), f"{_WS}+", " "))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL, so it behaves as missing everywhere."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)
