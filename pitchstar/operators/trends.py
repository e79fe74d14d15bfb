"""Lasting changes in how much is listed: months in which a competition's volume fell or rose for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

YEAR = 12


def change_points(events: DataFrame) -> DataFrame:
    """(competition_id, month, before, after): where the twelve months from ``month`` on depart from the twelve before.

    A fall has less than half the matches, and in none of its months more than
    a year earlier; a rise has more than double, and in none fewer. Both spans
    must lie within the months of the table. Of successive months that all fall,
    or all rise, the one with the largest difference stands, of equals the first.

    Windows hold a row per competition and calendar month, never a match.
    """
    number = F.year("start_time") * YEAR + F.month("start_time") - 1
    counted = events.groupBy("competition_id", number.alias("number")).agg(F.count(F.lit(1)).alias("n"))
    first, last = counted.agg(F.coalesce(F.min("number"), F.lit(0)), F.coalesce(F.max("number"), F.lit(0))).first()
    months = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("number")
    grid = events.select("competition_id").distinct().select("competition_id", months)
    filled = grid.join(counted, ["competition_id", "number"], "left").fillna(0, "n")

    own = Window.partitionBy("competition_id").orderBy("number")
    ahead = own.rowsBetween(0, YEAR - 1)
    measured = filled.withColumn("year_ago", F.lag("n", YEAR).over(own)).select(
        "*", F.sum("n").over(ahead).alias("after"), F.sum("year_ago").over(ahead).alias("before"),
        F.max(F.col("n") - F.col("year_ago")).over(ahead).alias("most"), F.min(F.col("n") - F.col("year_ago")).over(ahead).alias("least"),
    )
    whole = measured.where(F.col("number").between(first + YEAR, last - YEAR + 1))
    kind = F.when((2 * F.col("after") < F.col("before")) & (F.col("most") <= 0), "fall").when(
        (F.col("after") > 2 * F.col("before")) & (F.col("least") >= 0), "rise"
    )
    found = whole.withColumn("kind", kind).where("kind is not null")
    run = F.col("number") - F.row_number().over(Window.partitionBy("competition_id", "kind").orderBy("number"))
    best = F.max(F.struct(F.abs(F.col("after") - F.col("before")), -F.col("number"), "before", "after")).alias("best")
    chosen = found.withColumn("run", run).groupBy("competition_id", "kind", "run").agg(best)
    number = -F.col("best.col2")
    return chosen.select(
        "competition_id",
        F.make_date(F.floor(number / YEAR).cast("int"), (number % YEAR + 1).cast("int"), F.lit(1)).alias("month"),
        "best.before", "best.after",
    )
