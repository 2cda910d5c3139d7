"""Cleaning expressions for text delivered by the feeds.

Blank and junk values become NULL instead of raising; ANSI mode stays on, so
every conversion goes through ``try_cast`` / ``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL when the text is NULL or only white space, else the text unchanged."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def parse_decimal(c, precision: int = 38, scale: int = 10) -> Column:
    """Decimal text (scientific notation accepted) -> decimal; blank or junk -> NULL."""
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def parse_decimal_rounded(c, scale: int = 4, precision: int = 28) -> Column:
    """Decimal text rounded half-even to ``scale`` places, typed decimal(precision, scale)."""
    wide = parse_decimal(c, 38, 10)
    return F.bround(wide, scale).try_cast(f"decimal({precision},{scale})")


def strip_thousands(c) -> Column:
    """Remove thousands separators before parsing ("4,024,928,000" -> "4024928000")."""
    return F.regexp_replace(_col(c), ",", "")


def parse_whole_number(c) -> Column:
    """Decimal text truncated toward zero to a bigint (share counts)."""
    return parse_decimal(c, 38, 10).try_cast("bigint")


def parse_ymd_date(c) -> Column:
    """Compact ``yyyyMMdd`` text -> date; impossible dates such as 20230230 -> NULL."""
    text = F.trim(_col(c))
    # The common form goes through the cast, which is much faster than a pattern.
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(F.length(text) == 8, iso.try_cast("date")).otherwise(F.try_to_date(text, "yyyyMMdd"))


def parse_iso_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` text (single-digit month or day allowed) -> date, else NULL."""
    return F.try_to_date(F.trim(_col(c)), "yyyy-M-d")


def parse_year(year_text, date_text) -> Column:
    """Statement year: a numeric year text ('2023' or '2023.0'), else the text
    before the first dash of the period date; non-positive years are NULL."""
    from_year = F.trim(_col(year_text)).try_cast("double").try_cast("int")
    from_date = F.substring_index(F.trim(_col(date_text)), "-", 1).try_cast("double").try_cast("int")
    y = F.coalesce(from_year, from_date)
    return F.when(y > 0, y)
