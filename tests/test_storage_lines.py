"""Line-mode reading of landed files from storage, with files split into
several small splits, equals the whole-file path."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicklake.operators import validation as v
from clicklake.sources import storage_lines as sl
from clicklake.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def landed_folder(spark):
    landed = tables.landed_files(spark, str(data_root() / "odd"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = landed.select("file_key", "body").collect()
    for r in rows:
        target = os.path.join(root, r.file_key)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(r.body)
    return root, landed


def test_lines_and_verdicts_match_whole_file_path(spark, landed_folder):
    root, landed = landed_folder
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = sl.scan_storage_lines(spark, root)
        want = v.scan_raw_lines(landed).select("file_key", "line_no", "line")
        assert lines.exceptAll(want).count() == 0 and want.exceptAll(lines).count() == 0
        listed = sl.list_landed_files(spark, root)
        non_empty = landed.where("size_bytes > 0").select("file_key", "size_bytes")
        assert listed.select("file_key", "size_bytes").exceptAll(non_empty).count() == 0
        assert non_empty.exceptAll(listed.select("file_key", "size_bytes")).count() == 0
        # Empty files are known from the arrival manifest; its keys and sizes
        # are the file list here.
        files = landed.select("file_key", "size_bytes")
        got = v.verdicts_from_lines(v.line_errors(lines), files).drop("error_code")
        expected = v.file_verdicts(landed)
        assert got.exceptAll(expected.select(*got.columns)).count() == 0
        assert expected.select(*got.columns).exceptAll(got).count() == 0
        routed = v.route_lines(lines, v.verdicts_from_lines(v.line_errors(lines), files).drop("error_code"))
        assert routed.exceptAll(v.route_quarantine(landed)).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_splits_really_split_files(spark, landed_folder):
    root, _ = landed_folder
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = spark.read.option("recursiveFileLookup", "true").text(root)
        splits = raw.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_block_start").alias("b"))
        per_file = splits.distinct().groupBy("f").count()
        assert per_file.where("count > 1").count() > 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
