"""Statistical aggregates that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boutique.functions.columns import ColumnOrName, col


def pair_count(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Number of rows where both x and y are non-NULL."""
    return F.count(F.when(col(x).isNotNull() & col(y).isNotNull(), F.lit(1)))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Pearson correlation over complete pairs; NULL (never NaN, never an error) when there are
    fewer than two pairs or either series is constant.  Clamped to [-1, 1] against rounding.
    """
    both = col(x).isNotNull() & col(y).isNotNull()
    xs, ys = F.when(both, col(x)), F.when(both, col(y))
    defined = ((pair_count(x, y) >= 2) & (F.max(xs) != F.min(xs)) & (F.max(ys) != F.min(ys)))
    r = F.covar_samp(xs, ys) / F.sqrt(F.var_samp(xs) * F.var_samp(ys))
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
