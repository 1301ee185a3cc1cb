"""Line-mode reading of landed files straight from storage.

A landed-file table keeps each file whole in one row, which suits many small
objects.  Here files are read line by line with Spark's splittable text
source, so a file of any size is spread over many tasks, and exact line
numbers are rebuilt from per-split counts:

* each line carries its file, the start of its split and a row id that
  increases along the split;
* a window over (file, split) numbers lines inside the split (a split is at
  most ``spark.sql.files.maxPartitionBytes``, so no window group is large);
* a small per-(file, split) count table gives each split's offset in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.functions.text import strip_whitespace


def _key(path_col, root: str):
    decoded = F.try_url_decode(F.regexp_replace(path_col, r"\+", "%2B"))
    return F.substring_index(decoded, root, -1)


def _root(path: str) -> str:
    return path.rstrip("/").split(":", 1)[-1] + "/"


def list_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_key, size_bytes, landed_at) of the non-empty files below
    ``path``; contents are not read.  Spark's file sources skip zero-byte
    files, so empty files must come from the arrival manifest (keys and
    sizes), which ``verdicts_from_lines`` accepts as its file list."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime"))
    return files.select(_key(F.col("path"), _root(path)).alias("file_key"),
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("landed_at"))


def scan_storage_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-blank line of the files below ``path``: file_key,
    line_no (counting blank lines, from 1) and the stripped line.  Lines end
    at CR, LF or CRLF."""
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(_key(F.col("_metadata.file_path"), _root(path)).alias("file_key"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("_raw")))
    local = F.row_number().over(Window.partitionBy("file_key", "_split").orderBy("_id"))
    numbered = raw.withColumn("_local", local)
    counts = numbered.groupBy("file_key", "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_key").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_key", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    lines = numbered.join(offsets, ["file_key", "_split"])
    return (lines.select("file_key", (F.col("_offset") + F.col("_local")).cast("int").alias("line_no"),
                         strip_whitespace(F.col("_raw")).alias("line"))
            .where(F.col("line") != ""))
