"""Exact global ranks and quantile bins without funnelling rows through one partition.

``Window.orderBy(...)`` with no partition moves every row to a single task.  Here the
rows are range-partitioned on the sort key instead (Spark samples the key to pick
balanced ranges), each range is checkpointed so that the ranges stay fixed if a task
is retried, and a row's position is its position inside its range plus the sizes of
all earlier ranges.  Only one number per range reaches the driver.

Tied ranks ("equal values share the lowest rank") are computed on the table of
distinct values with their counts, so a value held by a third of all rows is one row
there; the rank is then joined back on the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from boutique.session import shared_folder


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def prefix_sums(df: DataFrame, order_cols: list[str], weight: str | None = None, *,
                ranges: int | None = None, out: str = "_before") -> tuple[DataFrame, int, int]:
    """Add column ``out``: the total weight of all rows strictly before each row in the order of
    ``order_cols`` (ascending, NULLs first).  The key must be unique per row.

    Returns (frame, total row count, total weight).  With no weight every row weighs 1, so
    ``out`` is the 0-based position of the row.
    """
    w = F.col(weight) if weight else F.lit(1)
    shared_folder(df.sparkSession)  # makes sure a checkpoint folder is set
    ranged = (df.repartitionByRange(_range_count(df, ranges), *[F.col(c).asc_nulls_first() for c in order_cols])
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_weight", w.cast("long"))
              .checkpoint(eager=True))
    totals = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.sum("_weight").alias("w")).collect()
    offsets, running = {}, 0
    for row in sorted(totals, key=lambda r: r["_range"]):
        offsets[row["_range"]] = running
        running += row["w"] or 0
    rows = sum(r["n"] for r in totals)
    if offsets:
        offset_of = F.create_map(*[F.lit(v) for kv in offsets.items() for v in kv])[F.col("_range")]
    else:
        offset_of = F.lit(0)
    local = (Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
             .rowsBetween(Window.unboundedPreceding, -1))
    result = (ranged.withColumn(out, F.coalesce(F.sum("_weight").over(local), F.lit(0)) + offset_of.cast("long"))
              .drop("_range", "_weight"))
    return result, rows, running


def unique_rank(df: DataFrame, order_cols: list[str], out: str, *, ranges: int | None = None) -> tuple[DataFrame, int]:
    """1-based rank of each row in the order of ``order_cols`` (unique per row); returns (frame, n)."""
    ranked, rows, _ = prefix_sums(df, order_cols, ranges=ranges, out="_pos")
    return ranked.withColumn(out, F.col("_pos") + 1).drop("_pos"), rows


def tied_rank(df: DataFrame, value: Column | str, out: str, *, ranges: int | None = None) -> tuple[DataFrame, int]:
    """1-based rank of each row's value, equal values sharing the lowest rank; NULL values get NULL.

    Returns (frame, number of ranked rows).
    """
    v = F.col(value) if isinstance(value, str) else value
    keyed = df.withColumn("_rank_key", v)
    counts = (keyed.where(F.col("_rank_key").isNotNull())
              .groupBy("_rank_key").agg(F.count(F.lit(1)).alias("_count")))
    ranked, _, rows = prefix_sums(counts, ["_rank_key"], "_count", ranges=ranges, out="_before")
    ranks = ranked.select("_rank_key", (F.col("_before") + 1).alias(out))
    return keyed.join(ranks, "_rank_key", "left").drop("_rank_key"), rows


def quantile_bin(rank: Column | str, n: Column | int, q: int = 4) -> Column:
    """Bin 1..q of a 1-based rank among n values, matching quantile cuts closed on the right.

    bin = max(1, ceil(q * (rank - 1) / (n - 1))), and 1 when n = 1.  A value lies above an
    interpolated quantile edge exactly when its rank lies above that edge's position, so no
    floating-point edge is needed; equal values (equal ranks) always share a bin.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    steps = F.greatest(F.lit(n) - 1, F.lit(1))
    return F.when(r.isNotNull(), F.greatest(F.lit(1), F.ceil(F.lit(q) * (r - 1) / steps))).cast("int")


def _in_sequence(df: DataFrame, group_cols: list[str], order_cols: list[str], lag_cols: list[str],
                 ranges: int | None) -> DataFrame:
    """Add ``_pos``, the row's position in the global (group, order) sequence, and ``_prev_<c>`` for every
    column c of ``group_cols`` and ``lag_cols``: that column on the row just before.

    The rows are range-partitioned on the full key, so a group holding a third of all rows
    spreads over many ranges.  Each range is ordered locally; the size and last row of each
    range (one small record per range) stitch the ranges together.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    carried = group_cols + [c for c in lag_cols if c not in group_cols]
    shared_folder(df.sparkSession)
    ranged = (df.repartitionByRange(_range_count(df, ranges), *keys)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    stats = (ranged.groupBy("_range")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.max_by(F.struct(*[F.col(c) for c in carried]),
                           F.struct(*[F.col(c) for c in group_cols + order_cols])).alias("last"))
             .collect())
    schema = {f.name: f.dataType for f in ranged.schema.fields}
    offsets, previous_last, running, last = {}, {}, 0, None
    for row in sorted(stats, key=lambda r: r["_range"]):
        offsets[row["_range"]] = running
        previous_last[row["_range"]] = last
        running += row["n"]
        last = row["last"]
    local = Window.partitionBy("_range").orderBy(*keys)
    out = ranged.withColumn("_local", F.row_number().over(local) - 1)
    offset_of = (F.create_map(*[F.lit(v) for kv in offsets.items() for v in kv])[F.col("_range")]
                 if offsets else F.lit(0))
    out = out.withColumn("_pos", F.col("_local") + offset_of.cast("long"))
    # Last row of the nearest earlier non-empty range, looked up by range number.
    last_row_type = T.StructType([T.StructField(c, schema[c]) for c in carried])
    entries = [(r, prev) for r, prev in previous_last.items() if prev is not None]
    if entries:
        boundary_of = F.create_map(*[v for r, prev in entries for v in (
            F.lit(r), F.struct(*[F.lit(prev[c]).cast(schema[c]).alias(c) for c in carried]))])[F.col("_range")]
    else:
        boundary_of = F.lit(None).cast(last_row_type)
    out = out.withColumn("_boundary", boundary_of)
    for c in carried:
        out = out.withColumn(f"_prev_{c}",
                             F.when(F.col("_local") > 0, F.lag(c, 1).over(local)).otherwise(F.col(f"_boundary.{c}")))
    return out.drop("_boundary", "_range", "_local")


def previous_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str], lag_cols: list[str], *,
                      ranges: int | None = None) -> DataFrame:
    """Add ``_follows`` (whether a row of the same group comes before this one in the order of ``order_cols``)
    and ``_prev_<c>``, column c of ``lag_cols`` on that row, NULL without one.

    Like ``sequence_positions``, but without numbering the rows, which takes a join.
    """
    out = _in_sequence(df, group_cols, order_cols, lag_cols, ranges)
    follows = F.lit(True)
    for c in group_cols:
        follows = follows & F.col(f"_prev_{c}").eqNullSafe(F.col(c))
    before = out.withColumn("_follows", follows)
    return before.select(*df.columns, "_follows", *[F.when(F.col("_follows"), F.col(f"_prev_{c}")).alias(f"_prev_{c}") for c in lag_cols])


def sequence_positions(df: DataFrame, group_cols: list[str], order_cols: list[str], *,
                       lag_cols: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """Order rows within groups without gathering a group in one task.

    Adds ``_group_pos`` (0-based position of the row within its group in the order of
    ``order_cols``) and, for every column c of ``group_cols`` and ``lag_cols``, ``_prev_<c>``:
    that column on the row just before in the global (group, order) sequence; callers use it
    only where ``_group_pos`` > 0, i.e. where that row is in the same group.  The combined key must be unique per row and the group keys non-NULL.
    """
    out = _in_sequence(df, group_cols, order_cols, list(lag_cols or []), ranges)
    starts = out.groupBy(*group_cols).agg(F.min("_pos").alias("_start"))
    return (out.join(starts, group_cols, "inner")
            .withColumn("_group_pos", F.col("_pos") - F.col("_start"))
            .drop("_pos", "_start"))
