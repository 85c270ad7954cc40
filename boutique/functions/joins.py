"""Left join for keys that are often NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NULL keys are dealt to this many join keys of their own, which match nothing.
NULL_SPREAD = 1 << 20


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` where many left keys may be NULL.

    A NULL key never matches, but a plain left join hashes all such rows to one partition.
    Here a second join column is 0 for real keys and a spread hash of the row for NULL keys,
    so one join reads each side once and no partition gathers the NULLs.  Output: left's
    columns, then right's non-key columns.
    """
    right_cols = [c for c in right.columns if c != key]
    spread = F.pmod(F.xxhash64(*left.columns), F.lit(NULL_SPREAD)) + 1
    keyed = left.withColumn("_spread", F.when(F.col(key).isNull(), spread).otherwise(0).cast("long"))
    matches = right.select(F.col(key).alias("_key"), F.lit(0).cast("long").alias("_zero"), *right_cols)
    same = (F.col(key) == F.col("_key")) & (F.col("_spread") == F.col("_zero"))
    return keyed.join(matches, same, "left").select(*left.columns, *right_cols)
