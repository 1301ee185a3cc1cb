"""Structured Streaming jobs: running metrics over arriving events and the
landing gate over arriving files.

Every job keeps its progress (and any aggregation state) in a checkpoint
folder, so a stopped job restarts where it left off: files already read are
not read again and state is restored, which means nothing is lost or counted
twice.  Sinks are idempotent per micro-batch: a batch that is replayed after a
failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklake.contract import EVENT_COLUMNS, EVENT_SCHEMA, MONTH_NAMES
from clicklake.functions.timestamps import parse_instant
from clicklake.operators import validation as v
from clicklake.sources.events import event_columns
from clicklake.sources.tables import read_table


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of the Parquet files that land for it: every
    ``<name>.parquet`` file or ``<name>/`` folder of part files below
    ``data_dir``.  New files are picked up as they arrive."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ------------------------------------------------------- running metrics ----

def running_event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per exact event type, repeats counted each time."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def running_users_by_event_type(events: DataFrame) -> DataFrame:
    """Distinct non-null users per event type.  The (type, user) pairs
    already seen are kept in the state store, so a returning user adds
    nothing; a type seen only with null users reports 0."""
    return (events.dropDuplicates(["event_type", "user_id"])
            .groupBy("event_type").agg(F.count("user_id").alias("users")))


def _hourly_rows(events: DataFrame) -> DataFrame:
    ts = parse_instant("timestamp")
    return (events.where(F.col("event_type") == "page_view")
            .select(F.date_trunc("hour", ts).alias("window_start"), "user_id")
            .where(F.col("window_start").isNotNull()))


def hourly_page_view_counts(events: DataFrame) -> DataFrame:
    """Page views per event-time hour (repeats counted).  No watermark: a row
    counts however late it arrives, so every hour keeps its count."""
    return _hourly_rows(events).groupBy("window_start").agg(F.count(F.lit(1)).alias("page_views"))


def hourly_page_view_users(events: DataFrame) -> DataFrame:
    """Distinct non-null users per event-time hour, however late rows come."""
    return (_hourly_rows(events).dropDuplicates(["window_start", "user_id"])
            .groupBy("window_start").agg(F.count("user_id").alias("users")))


def run_aggregate(aggregate: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``out`` (Parquet) equal to the complete result of a streaming
    aggregation.  Each micro-batch rewrites the table from the restored
    state, so a replayed batch gives the same table."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def stream_hourly_page_views(events: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run both hourly aggregates to the end of the available input and
    return (window_start, page_views, users)."""
    spark = events.sparkSession
    await_all([run_aggregate(hourly_page_view_counts(events), f"{out}/page_views", f"{checkpoint}/page_views"),
               run_aggregate(hourly_page_view_users(events), f"{out}/users", f"{checkpoint}/users")])
    return (spark.read.parquet(f"{out}/page_views")
            .join(spark.read.parquet(f"{out}/users"), "window_start", "inner")
            .select("window_start", "page_views", "users"))


def stream_to_table(aggregate: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run one streaming aggregate to the end of the available input and
    return its result table."""
    run_aggregate(aggregate, out, checkpoint).awaitTermination()
    return aggregate.sparkSession.read.parquet(out)


# ---------------------------------------------------------- landing gate ----

def ingest_batch(files: DataFrame, out: str, batch_id: int) -> None:
    """Validate one micro-batch of landed files and write its verdicts,
    accepted lines, quarantined lines and counters under
    ``<out>/<dataset>/batch=<id>`` (overwritten if the batch is replayed)."""
    spark = files.sparkSession
    part = f"batch={batch_id}"
    # Each file is validated once; every output is read from the written
    # per-file table, which also survives a lost executor.
    v.validated_files(files).write.mode("overwrite").parquet(f"{out}/checked_files/{part}")
    checked = spark.read.parquet(f"{out}/checked_files/{part}")
    verdicts = v.verdicts_of(checked)
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts/{part}")
    routed = v.route_validated(checked)
    routed.where(F.col("route") == "accepted").write.mode("overwrite").parquet(f"{out}/accepted/{part}")
    routed.where(F.col("route") == "quarantined").write.mode("overwrite").parquet(f"{out}/quarantine/{part}")
    v.ingress_metrics(spark.read.parquet(f"{out}/verdicts/{part}")).write.mode("overwrite").parquet(
        f"{out}/counters/{part}")


def ingest_stream(files: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Validate landed files as they arrive (a stream of landed-file rows).
    Each file is validated whole within its micro-batch; one bad file never
    stops the others."""
    writer = (files.writeStream.foreachBatch(lambda b, i: ingest_batch(b, out, i))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingest_output(spark: SparkSession, out: str, dataset: str) -> DataFrame:
    """One dataset written by ``ingest_stream``, across all batches."""
    return spark.read.parquet(f"{out}/{dataset}").drop("batch")


def ingress_totals(spark: SparkSession, out: str) -> DataFrame:
    """Counter totals over all batches."""
    return (read_ingest_output(spark, out, "counters").groupBy("metric", "unit")
            .agg(F.sum("value").cast("bigint").alias("value")).select("metric", "value", "unit"))


LAKE_FIELDS = EVENT_COLUMNS + ("file_key", "line_no")


def accepted_events(checked: DataFrame) -> DataFrame:
    """Event rows (with file_key and line_no) of the lines of accepted files
    in a ``validated_files`` table, routed by the event's own UTC date and
    type; rows that cannot be routed land under the default (null) partition."""
    lines = v.route_validated(checked.where("valid")).withColumn("_p", v.parsed_line(F.col("line")))
    cols = event_columns(F.col("line"), F.col("_p"))[:-1]
    events = lines.select(*cols, F.col("original_key").alias("file_key"), "line_no")
    ts = parse_instant("timestamp")
    return events.withColumns({
        "year": F.year(ts),
        "month": F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(ts)),
        "day": F.dayofmonth(ts)})


def _append(rows: DataFrame, form: str, path: str, checkpoint: str, once: bool, *by: str) -> StreamingQuery:
    """Start appending a stream to files; the sink's commit log makes every
    batch land exactly once across stops and restarts."""
    writer = (rows.writeStream.format(form).partitionBy(*by).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def stream_clean_to_lake(files: DataFrame, lake: str, quarantine: str, checkpoint: str,
                         once: bool = True) -> list[StreamingQuery]:
    """Turn accepted landed lines into JSON-lines events appended to the lake
    (``year=/month=/day=/event_type=``), and write rejected files' lines to
    ``quarantine``.

    Each file is validated once, into ``<checkpoint>/checked_files``; two
    further streams read that table.  With ``once`` they start when all
    available files are checked."""
    spark, stored = files.sparkSession, f"{checkpoint}/checked_files"
    checked = v.validated_files(files)
    folder = spark._jvm.org.apache.hadoop.fs.Path(stored)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    check = _append(checked, "parquet", stored, f"{checkpoint}/check", once)
    if once:
        check.awaitTermination()
    source = spark.readStream.schema(checked.schema).parquet(stored)
    record = F.to_json(F.struct(*[F.col(c) for c in LAKE_FIELDS]))
    routes = ["year", "month", "day", "event_type"]
    # Lines of one folder come together, so that a batch adds one file to it
    # and not one for each task; adaptive execution splits what is large.
    lines = accepted_events(source).select(record.alias("value"), *routes).hint("rebalance", *routes)
    return [check,
            _append(lines, "text", lake, f"{checkpoint}/lake", once, *routes),
            _append(v.route_validated(source.where(~F.col("valid"))), "parquet", quarantine, f"{checkpoint}/quarantine", once)]


def read_lake_events(spark: SparkSession, lake: str) -> DataFrame:
    """Events written by ``stream_clean_to_lake`` (committed files only)."""
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("file_key", T.StringType()),
                                                 T.StructField("line_no", T.IntegerType())])
    lines = spark.read.text(lake)
    rec = F.from_json(F.col("value"), schema)
    return lines.select(*[rec[c].alias(c) for c in LAKE_FIELDS])

