"""Stored star tables: the read-only snapshot and the folder a job writes to.

A stored warehouse snapshot (``wh_competitions``, ``wh_teams``,
``wh_matches`` under one folder) is never modified. Jobs that change the star
write to their own folder instead, and :class:`Star` reads each table as the
snapshot's rows plus the rows written there, so an increment costs what the
increment writes, not a copy of the snapshot.

Layout of a written star (all Parquet, fixed schemas):

- ``competitions``, ``teams``, ``times``: append-only dimension tables;
- ``events``: facts partitioned by ``batch_id``; a batch is written with
  dynamic partition overwrite, so rewriting the same batch replaces exactly
  its own facts. Rows are sorted by time and carry their day, whose Parquet
  statistics let a reader skip other days;
- ``file_versions``: which batch holds the current facts of a corrected file;
- ``quarantine``: rejected staged rows with a reason, partitioned by
  ``batch_id``;
- ``staging``: the six-column landing table, with each row's file and line where known;
- ``id_marks``: per fact batch its first id and the id above its largest, so an
  increment finds its first id without scanning the fact table, and a replayed
  batch keeps the ids it was given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from pitchstar.schemas import COMPETITIONS, EVENTS, STAGING, TEAMS, TIMES

COMPETITIONS_TABLE = "wh_competitions"
TEAMS_TABLE = "wh_teams"
MATCHES_TABLE = "wh_matches"

EVENTS_STORED = StructType(EVENTS.fields + [StructField("batch_id", LongType(), False)])
# The file is set for facts that a later delivery of that file may replace.
EVENTS_WRITTEN = StructType(
    EVENTS.fields
    + [
        StructField("start_day", DateType(), True),
        StructField("file_name", StringType(), True),
        StructField("batch_id", LongType(), False),
    ]
)
FILE_VERSIONS = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("arrived_at", TimestampNTZType(), False),
        StructField("batch_id", LongType(), False),
    ]
)
# One row per written fact batch: its first id and the id just above its largest.
# Batch -1 stands for the read-only snapshot the star is built on.
ID_MARKS = StructType([StructField(c, LongType(), False) for c in ("first_id", "next_id", "batch_id")])
SNAPSHOT_BATCH = -1

# Where a staged row came from; NULL for rows that no file delivered.
ORIGIN = [StructField("file_name", StringType(), True), StructField("line_no", IntegerType(), True)]
STAGED = StructType(STAGING.fields + ORIGIN)
QUARANTINE = StructType(
    STAGED.fields + [StructField("reason", StringType(), False), StructField("batch_id", LongType(), False)]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def competitions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COMPETITIONS_TABLE).select(
        F.col("competition_id").cast("bigint"), "name", "country", "alternative_names"
    )


def teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEAMS_TABLE).select(
        F.col("team_id").cast("bigint"), "name", "country", "alternative_names"
    )


def matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MATCHES_TABLE).select(
        F.col("event_id").cast("bigint"),
        F.col("start_time").cast("timestamp_ntz"),
        F.col("home_id").cast("bigint"),
        F.col("away_id").cast("bigint"),
        F.col("competition_id").cast("bigint"),
    )


class Star:
    """A star schema written under ``root``, optionally on top of a read-only snapshot folder."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = snapshot

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def create(self, if_missing: bool = False, replace: bool = False) -> None:
        """Write the empty tables.

        Fails if a table already exists in this folder, unless ``if_missing``,
        which keeps existing tables (a restarted stream reuses its star), or
        ``replace``, which empties them.
        """
        mode = "overwrite" if replace else "ignore" if if_missing else "errorifexists"

        def write(name: str, rows: DataFrame, *partitions: str) -> None:
            # Static, because a session may be set to replace only the partitions that are written.
            writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
            writer.partitionBy(*partitions).parquet(self.path(name))

        def empty(schema: StructType) -> DataFrame:
            return self.spark.createDataFrame([], schema)

        for name, schema in [
            ("staging", STAGED), ("competitions", COMPETITIONS), ("teams", TEAMS), ("times", TIMES), ("file_versions", FILE_VERSIONS)
        ]:
            write(name, empty(schema))
        write("events", empty(EVENTS_WRITTEN), "batch_id")
        write("quarantine", empty(QUARANTINE), "batch_id")
        marks = empty(ID_MARKS)
        if self.snapshot:
            marks = matches(self.spark, self.snapshot).agg(
                F.lit(0).cast("long").alias("first_id"),
                F.coalesce(F.max("event_id") + 1, F.lit(0)).cast("long").alias("next_id"),
            ).withColumn("batch_id", F.lit(SNAPSHOT_BATCH).cast("long"))
        write("id_marks", marks, "batch_id")

    def competitions(self) -> DataFrame:
        own = self._read("competitions", COMPETITIONS)
        return competitions(self.spark, self.snapshot).unionByName(own) if self.snapshot else own

    def teams(self) -> DataFrame:
        own = self._read("teams", TEAMS)
        return teams(self.spark, self.snapshot).unionByName(own) if self.snapshot else own

    def batches(self) -> DataFrame:
        """Written facts with their batch_id, replaced ones too."""
        return self._read("events", EVENTS_WRITTEN).select(*EVENTS_STORED.names)

    def file_versions(self) -> DataFrame:
        return self._read("file_versions", FILE_VERSIONS)

    def events(self, before: int | None = None, first: date | None = None, last: date | None = None) -> DataFrame:
        """The current facts: the snapshot's and those written here.

        ``before`` leaves out batches from that id on. ``first`` and ``last``
        bound the kick-off day; files of other days are then not read.
        """

        def within(facts: DataFrame, day: Column) -> DataFrame:
            facts = facts if first is None else facts.where(day >= F.lit(first))
            return facts if last is None else facts.where(day <= F.lit(last))

        written = within(self._read("events", EVENTS_WRITTEN), F.col("start_day"))
        if before is not None:
            written = written.where(F.col("batch_id") < before)
        current = self.file_versions().groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
        of_files = written.where("file_name IS NOT NULL").join(current, ["file_name", "batch_id"], "left_semi")
        own = written.where("file_name IS NULL").select(*EVENTS.names).unionByName(of_files.select(*EVENTS.names))
        if self.snapshot is None:
            return own
        return within(matches(self.spark, self.snapshot), F.to_date("start_time")).unionByName(own)

    def first_event_id(self, batch_id: int, n_facts: int) -> int:
        """The first id of ``batch_id``: the one it was given before, else the one above all stored ids.

        Read from the small ``id_marks`` table, not from the facts. A replay
        that holds more facts than fit below the next batch's ids is refused.
        A batch whose write failed must be applied again (as a stream does)
        before a later batch is applied.
        """
        marks = self._read("id_marks", ID_MARKS)
        given = marks.where(F.col("batch_id") == batch_id).first()
        if given is None:
            return int(marks.agg(F.coalesce(F.max("next_id"), F.lit(0))).first()[0])
        others = marks.where((F.col("batch_id") != batch_id) & (F.col("next_id") > F.col("first_id")))
        above = others.where(F.col("first_id") >= given["first_id"]).agg(F.min("first_id")).first()[0]
        if above is not None and given["first_id"] + n_facts > above:
            raise ValueError(f"batch {batch_id} has grown to {n_facts} facts and no longer fits below id {above}")
        return given["first_id"]

    def mark_batch(self, batch_id: int, start: int) -> None:
        """Record the first id of ``batch_id`` and the id above its facts (``start`` when the batch is empty)."""
        written = self.batches().where(F.col("batch_id") == batch_id).agg(F.max("event_id").alias("_max"))
        mark = written.select(
            F.lit(start).cast("long").alias("first_id"),
            F.greatest(F.coalesce(F.col("_max") + 1, F.lit(0)), F.lit(start)).cast("long").alias("next_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        self.write_batch("id_marks", mark)

    def next_batch_id(self) -> int:
        """The batch id above all finished ones."""
        return int(self._read("id_marks", ID_MARKS).agg(F.coalesce(F.max("batch_id"), F.lit(SNAPSHOT_BATCH))).first()[0]) + 1

    def times(self) -> DataFrame:
        from pitchstar.operators.analytics import times_dim

        own = self._read("times", TIMES)
        return times_dim(matches(self.spark, self.snapshot)).unionByName(own) if self.snapshot else own

    def staging(self) -> DataFrame:
        return self._read("staging", STAGING)

    def staged_rows(self) -> DataFrame:
        """The staging table with the file and line of each row."""
        return self._read("staging", STAGED)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def write_events(self, facts: DataFrame, batch_id: int) -> None:
        """Replace the facts of ``batch_id``; ``facts`` may name the file that each came from."""
        origin = F.col("file_name") if "file_name" in facts.columns else F.lit(None).cast("string")
        day = F.to_date("start_time").alias("start_day")
        self.write_batch(
            "events",
            facts.select(*EVENTS.names, day, origin.alias("file_name"), F.lit(batch_id).cast("long").alias("batch_id")),
        )

    def write_batch(self, name: str, df: DataFrame) -> None:
        """Replace the ``batch_id`` partitions present in ``df`` and keep all others."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path(name))
        )

    def named_events(self, events: DataFrame | None = None) -> DataFrame:
        """Facts with the names their ids resolve to (smallest-id duplicates do not repeat facts)."""
        from pitchstar.schemas import NAMED_EVENT_COLUMNS

        ev = self.events() if events is None else events
        c = self.competitions().groupBy("competition_id").agg(
            F.min("name").alias("competition"), F.min("country").alias("country")
        )
        t = self.teams().groupBy("team_id").agg(F.min("name").alias("name"))
        h = t.select(F.col("team_id").alias("home_id"), F.col("name").alias("home"))
        a = t.select(F.col("team_id").alias("away_id"), F.col("name").alias("away"))
        return ev.join(c, "competition_id").join(h, "home_id").join(a, "away_id").select(*NAMED_EVENT_COLUMNS)
