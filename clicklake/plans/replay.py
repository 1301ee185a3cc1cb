"""Recovering the good events of quarantined files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.contract import EVENT_COLUMNS
from clicklake.functions.text import strip_whitespace
from clicklake.operators import validation as v
from clicklake.sources.events import event_columns, write_event_lake


def replayable_lines(landed: DataFrame, checked: DataFrame) -> DataFrame:
    """What can be told of each rejected file: one row per non-blank line, or a
    single row for a file that is one JSON object spread over several lines.

    ``checked`` is the ``validated_files`` table of ``landed``.  Columns:
    ``file_key``, ``line_no`` (where the event starts), ``line`` (its JSON text),
    ``error_code`` and ``error`` (null for good events)."""
    rejected = checked.where(~F.col("valid")).select("file_key", "lines")
    # Only a file of several lines can be one spread-out object.
    spread = (landed.join(rejected.where(F.size("lines") > 1).select("file_key", F.col("lines")[0]["line_no"].alias("line_no")), "file_key")
              .select("file_key", "line_no", strip_whitespace(F.col("body")).alias("line")).withColumn("_p", v.parsed_line(F.col("line"))).where("_p.ok"))
    documents = v.line_errors(spread.drop("_p"))
    lines = rejected.join(spread.select("file_key"), "file_key", "left_anti").select("file_key", F.inline("lines"))
    return documents.unionByName(lines)


def replay_quarantine(landed: DataFrame, store: str, lake: str) -> DataFrame:
    """Append the good events of rejected files to the event lake at ``lake``
    and keep the rest for repair.

    Each run writes, below ``store``, ``recovered`` (events with their file and
    line; also those that the lake has no folder for), ``unrecovered`` (file, line
    number, line and error) and, last, ``replayed`` (the files it took).  Files
    taken by an earlier run are left out, so a second run appends nothing.  One
    stopped before its end takes its files again.  Returns all events recovered
    so far."""
    spark = landed.sparkSession
    runs = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/replayed")
    run = 0
    if runs.getFileSystem(spark._jsc.hadoopConfiguration()).exists(runs):
        earlier = spark.read.option("basePath", f"{store}/replayed").parquet(f"{store}/replayed")
        run = earlier.agg(F.max("run")).first()[0] + 1
        landed = landed.join(earlier.select("file_key"), "file_key", "left_anti")

    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{store}/{name}/run={run}")
        return spark.read.parquet(f"{store}/{name}/run={run}")

    checked = write(v.validated_files(landed), "checked")
    lines = write(replayable_lines(landed, checked), "lines")
    good = lines.where("error_code is null").withColumn("_p", v.parsed_line(F.col("line")))
    recovered = write(good.select(*event_columns(F.col("line"), F.col("_p"))[:-1], "file_key", "line_no"), "recovered")
    write(lines.where("error_code is not null"), "unrecovered")
    write_event_lake(recovered.select(*EVENT_COLUMNS), lake)
    nobody = checked.limit(0).select("file_key")  # a run without files still has its number
    write(checked.where(~F.col("valid")).select("file_key").unionByName(nobody).unionByName(spark.range(1).select(F.lit(None).cast("string").alias("file_key"))), "replayed")
    return spark.read.parquet(f"{store}/recovered").drop("run")
