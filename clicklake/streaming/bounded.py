"""Streams with bounded lateness: event counts by hour, and sessions inferred
from pauses.

Events arrive in the order of their file date.  One is too late when its time
lies more than ``days`` days before that date, which only depends on the event
itself: neither batch sizes nor a wrong time in the future change it.  Once the
file dates have moved on, an hour or a session can't change any more and is
given out as final.

Each batch reads what the one before it left open and writes what it leaves open
itself, in folders named by batch.  A batch that is repeated after a failure
writes the same folders again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklake.functions.timestamps import file_date, parse_instant
from clicklake.operators import journeys as j

LATE_DAYS = 2


def _write(rows: DataFrame, out: str, name: str, batch: int) -> DataFrame:
    path = f"{out}/{name}/batch={batch}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _start(events: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def _open(spark: SparkSession, out: str, last: int | None = None) -> DataFrame:
    """What batch ``last`` (by default the latest) left open.  Every batch also
    writes one row of nulls, so that one without open rows is found too."""
    stored = spark.read.option("basePath", f"{out}/open").parquet(f"{out}/open" if last is None else f"{out}/open/batch={last}")
    latest = stored.where(F.col("batch") == stored.agg(F.max("batch")).scalar())
    return latest.drop("batch").where(F.col(latest.columns[0]).isNotNull())


def _with_marker(rows: DataFrame) -> DataFrame:
    return rows.unionByName(rows.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]))


def _closed_before(arrived: Column, days: int) -> Column:
    """Events before this instant are too late in a file of that date."""
    return F.date_sub(arrived, days).cast("timestamp")


# ------------------------------------------------------ counts by hour ----

def count_hours(events: DataFrame, out: str, checkpoint: str, days: int = LATE_DAYS, once: bool = True) -> StreamingQuery:
    """Count events by hour and type.

    Writes below ``out``: ``final`` (hours that are over for good), ``open``
    (all other hours so far) and ``late`` (the events that came too late).
    Events without a readable time don't count; those without a file date are
    never too late."""
    def step(batch: DataFrame, number: int) -> None:
        hour = F.date_trunc("hour", parse_instant("timestamp"))
        arrived = file_date("source_file")
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        rows = batch.withColumns({"window_start": hour, "_arrived": arrived}).where("window_start is not null")
        late = F.coalesce(end <= _closed_before(F.col("_arrived"), days), F.lit(False))
        _write(rows.where(late).drop("_arrived"), out, "late", number)
        # One row a type and hour, with the latest file date of the batch.
        counted = rows.groupBy("window_start", "event_type").agg(F.count_if(~late).alias("events"), F.max("_arrived").alias("_arrived"))
        counted = _write(counted, out, "counted", number)
        horizon = _closed_before(counted.agg(F.max("_arrived")).scalar(), days)
        hours = counted.where("events > 0").drop("_arrived")
        if number:
            hours = hours.unionByName(_open(batch.sparkSession, out, number - 1))
        hours = hours.groupBy("window_start", "event_type").agg(F.sum("events").alias("events"))
        over = F.coalesce(end <= horizon, F.lit(False))
        _write(hours.where(over), out, "final", number)
        _write(_with_marker(hours.where(~over)), out, "open", number)

    return _start(events, step, checkpoint, once)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per hour and type: ``events`` in time and ``late_events``, of everything
    that ``count_hours`` has seen so far."""
    keys, none = ["window_start", "event_type"], F.lit(0).cast("long")
    counted = spark.read.parquet(f"{out}/final").select(*keys, "events").unionByName(_open(spark, out))
    late = spark.read.parquet(f"{out}/late").groupBy(*keys).agg(F.count(F.lit(1)).alias("late_events"))
    return (counted.withColumn("late_events", none).unionByName(late.withColumn("events", none)).groupBy(*keys)
            .agg(F.sum("events").alias("events"), F.sum("late_events").alias("late_events")))


# ------------------------------------------------------ live sessions ----

def infer_sessions(events: DataFrame, out: str, checkpoint: str, days: int = LATE_DAYS, once: bool = True) -> StreamingQuery:
    """Infer sessions from pauses as events arrive.

    Writes below ``out``: ``sessions`` (those that no event in time can still
    join), ``open`` (activity of all others, by user and block of time) and
    ``late`` (the events that came too late).  Repeats of an event stand in
    files of its own date, so only the latest date's events are remembered, as
    digests (``seen``)."""
    def step(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        digest = F.concat(*[F.xxhash64(F.lit(seed), *batch.columns, *[F.col(c).isNull() for c in batch.columns]).cast("string") for seed in (1, 2)])
        rows = (batch.withColumns({"_digest": digest, "_arrived": file_date("source_file"), "_time": parse_instant("timestamp")})
                .where("user_id is not null and _time is not null").dropDuplicates(["_digest"]))
        if number:
            seen = spark.read.parquet(f"{out}/seen/batch={number - 1}")
            rows = rows.join(seen.select("_digest"), "_digest", "left_anti")
        rows = _write(rows, out, "new", number)
        late = F.coalesce(F.col("_time") < _closed_before(F.col("_arrived"), days), F.lit(False))
        _write(rows.where(late).select(*batch.columns), out, "late", number)

        known = rows.select("_digest", "_arrived")
        if number:
            known = known.unionByName(seen)
        known = _write(known.where(F.col("_arrived").eqNullSafe(known.agg(F.max("_arrived")).scalar())), out, "seen", number)
        horizon = _closed_before(known.agg(F.max("_arrived")).scalar(), days)

        blocks = j.block_activity(rows.where(~late).select("user_id", "session_id", "event_type", F.col("_time").alias("timestamp")))
        if number:
            blocks = j.merge_blocks(blocks.unionByName(_open(spark, out, number - 1)))
        blocks = j.with_session_start(blocks)
        sessions = j.session_time_windows(blocks)
        pause = F.expr(f"INTERVAL {j.PAUSE_MINUTES} MINUTES")
        over = F.coalesce(F.col("end_time") + pause < horizon, F.lit(False))
        sessions = _write(sessions.withColumn("_over", over), out, "current", number)
        _write(sessions.where("_over").drop("_over"), out, "sessions", number)
        going_on = sessions.where("not _over").select("user_id", "start_time")
        _write(_with_marker(blocks.join(going_on, ["user_id", "start_time"], "left_semi").select(*j.BLOCK_COLUMNS)), out, "open", number)

    return _start(events, step, checkpoint, once)


def live_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions that ``infer_sessions`` has seen so far; those still open
    are given as they stand."""
    final = spark.read.parquet(f"{out}/sessions").drop("batch")
    return final.unionByName(j.session_time_windows(j.with_session_start(_open(spark, out))))
