"""Dense surrogate keys without a single-task window.

A global ``row_number()`` moves every row into one task. Instead the input is
materialised with ``checkpoint()`` (so each partition's rows and order are
fixed), each partition's rows are counted, the running sum of those counts
(one row per partition, so its size is bounded by the partition count) is
broadcast, and each row's id is ``next_id + offset[partition] + position in
partition``. The position comes from ``monotonically_increasing_id``, whose
low 33 bits are the row's index inside its partition.

With ``order`` the input is first range-partitioned and sorted, so ids follow
the global order and do not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchstar.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def dense_index(df: DataFrame, id_col: str, next_id=0, order: list | None = None) -> DataFrame:
    """Add ``id_col`` with values next_id, next_id + 1, ... one per row, without gaps.

    ``next_id`` is an int or a one-row, one-column DataFrame (for example the
    stored maximum id plus one), so it never passes through the driver.
    """
    checkpoint_root(df.sparkSession)
    if order:
        df = df.orderBy(*order)
    fixed = df.checkpoint(eager=True)
    tagged = fixed.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33).cast("int")).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = fixed.groupBy(F.spark_partition_id().alias("_pid")).agg(F.count(F.lit(1)).cast("long").alias("_n"))
    # The first id enters as a pseudo partition -1 whose "row count" is next_id,
    # so the running sum of counts before each partition is already its first id.
    if isinstance(next_id, DataFrame):
        first = next_id.select(F.lit(-1).alias("_pid"), F.col(next_id.columns[0]).cast("long").alias("_n"))
    else:
        first = fixed.sparkSession.range(1).select(F.lit(-1).alias("_pid"), F.lit(int(next_id)).cast("long").alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.unionByName(first)
        .select("_pid", F.sum("_n").over(running).cast("long").alias("_off"))
        .where(F.col("_pid") >= 0)
    )
    # One row per partition of ``fixed``: a bounded table, safe to broadcast. It is
    # materialised too, so a job writing the ids never rereads the table that
    # ``next_id`` was taken from.
    offsets = offsets.checkpoint(eager=True)
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(id_col, (F.col("_off") + F.col("_pos")).cast("long")).drop("_mid", "_pid", "_pos", "_off")


def next_id_after(df: DataFrame, id_col: str) -> DataFrame:
    """One row, one column ``next_id``: max(id) + 1, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(id_col) + 1, F.lit(0)).cast("long").alias("next_id"))
