"""Column expressions shared by the models and analyses.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_string(c: ColumnOrName) -> Column:
    """An integer id as a decimal string ('42', never '42.0'); NULL stays NULL."""
    return col(c).cast("string")


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month, as a date (not a timestamp)."""
    return F.trunc(col(c), "month")


def month_index(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Calendar months from ``earlier``'s month to ``later``'s month, as an int; may be negative."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    n, d = col(numerator), col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum skipping NULLs, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def normalised_channel(c: ColumnOrName) -> Column:
    """Channel name trimmed and lower-cased, so 'Google Ads' and ' google ads' meet."""
    return F.lower(F.trim(col(c)))


def percent_label(share: ColumnOrName, digits: int = 1) -> Column:
    """100 * share rounded to ``digits`` decimals (halves to even) followed by '%', e.g. '6.2%'."""
    pct = F.bround(col(share).cast("decimal(38,18)") * 100, digits)
    return F.concat(F.format_number(pct, digits), F.lit("%"))
