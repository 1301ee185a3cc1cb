"""Streams with bounded lateness give the same result for any batch sizes and
after a stop; on the sample's events, dealt into files by date."""

import pytest
from pyspark.sql import functions as F

from clicklake.functions.timestamps import file_date
from clicklake.plans import result_sql as sql
from clicklake.sources.tables import web_events
from clicklake.streaming import bounded
from clicklake.streaming.jobs import folder_stream
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.mark.parametrize("job, read, statement", [(bounded.count_hours, bounded.hourly_counts, sql.HOURLY_COUNTS_WITHIN_BOUND),
                                                  (bounded.infer_sessions, bounded.live_sessions, sql.LIVE_SESSIONS)])
def test_batches_and_a_restart_change_nothing(spark, tmp_path, job, read, statement):
    folder = str(data_root() / "sf0.001")
    # A wrong time far in the future; and half of a file again in the next batch.
    events = web_events(spark, folder)
    wrong = events.where(file_date("source_file") == "2020-06-15").limit(1).withColumn("timestamp", F.lit("2021-11-11T11:11:11"))
    events = events.unionByName(wrong).withColumn("_date", file_date("source_file")).cache()
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    edges = [None, "2020-04-20", "2020-09-01", "2021-02-11", "2022-01-01"]
    schema = events.drop("_date").schema
    for part, (after, until) in enumerate(zip(edges, edges[1:])):
        first = F.col("_date").isNull() | (F.col("_date") <= until) if after is None else (F.col("_date") > after) & (F.col("_date") <= until)
        events.where(first).drop("_date").coalesce(1).write.parquet(f"{landing}/{part}")
        if part in (1, 3):  # two runs, each over two new files
            job(folder_stream(spark, f"{landing}/*", schema, 1), out, checkpoint).awaitTermination()
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW web_events AS SELECT * FROM read_parquet('{landing}/*/*.parquet')")
    expected = con.execute(statement)
    columns = [d[0] for d in expected.description]
    assert_same_rows(read(spark, out).select(*columns).collect(), expected.fetchall(), columns)
    final = spark.read.parquet(f"{out}/{'final' if job is bounded.count_hours else 'sessions'}")
    assert final.where("batch = 1").count() > 0 and spark.read.parquet(f"{out}/late").count() > 0
