"""Daily traffic figures kept up to date as lake files arrive.

The store holds the events' few needed columns by day and file date, and the
figures by day.  A run replaces the events of the file dates it is given and
recomputes only the days they touch, so repeating a file date changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.timestamps import file_date, parse_instant, utc_date

#: Stands for events whose file has no date in its path.
NO_FILE_DATE = "none"


def _replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    (rows.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def daily_figures(stored: DataFrame) -> DataFrame:
    """The figures of each day from its stored events.

    Users and sessions are each reduced to one row a day before they are
    counted: a task holds the distinct ids of its part, not every event once
    for each figure."""
    filed = F.when(F.col("file_date") != NO_FILE_DATE, F.col("file_date")).cast("date")
    users = (stored.groupBy("event_date", "user_id")
             .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "page_view").alias("page_views"),
                  F.max(filed).alias("refreshed_by"))
             .groupBy("event_date")
             .agg(F.sum("events").alias("events"), F.sum("page_views").alias("page_views"), F.count("user_id").alias("users"),
                  F.max("refreshed_by").alias("refreshed_by")))
    sessions = stored.select("event_date", "session_id").distinct().groupBy("event_date").agg(F.count("session_id").alias("sessions"))
    return users.join(sessions, "event_date").select("event_date", "events", "page_views", "users", "sessions", "refreshed_by")


def refresh_daily_kpis(events: DataFrame, store: str) -> DataFrame:
    """Bring the figures in ``store`` up to date with all ``events`` of one or
    more file dates; returns the figures of every day.

    Events without a readable time count for no day.  Distinct users and
    sessions can't be added up, so a touched day is computed from all of its
    stored events."""
    spark = events.sparkSession
    named_date = F.coalesce(file_date("source_file").cast("string"), F.lit(NO_FILE_DATE))
    new = (events.dropDuplicates()
           .select(utc_date(parse_instant("timestamp")).cast("string").alias("event_date"), named_date.alias("file_date"),
                   "event_type", "user_id", "session_id")
           .where(F.col("event_date").isNotNull()).checkpoint())
    _replace_partitions(new, f"{store}/events", "event_date", "file_date")
    types = "event_type string, user_id string, session_id string, event_date string, file_date string"
    stored = spark.read.schema(types).parquet(f"{store}/events")
    days = daily_figures(stored.join(new.select("event_date").distinct(), "event_date", "left_semi"))
    _replace_partitions(days, f"{store}/days", "event_date")
    columns = "events long, page_views long, users long, sessions long, refreshed_by date, event_date date"
    return (spark.read.schema(columns).parquet(f"{store}/days")
            .select("event_date", "events", "page_views", "users", "sessions", "refreshed_by"))


def refresh_by_year(events: DataFrame, store: str) -> DataFrame:
    """The figures of a whole table, built in one run per year of file dates;
    files without a date belong to the first run."""
    year = F.year(file_date("source_file"))
    years = sorted(r[0] for r in events.select(year).distinct().collect() if r[0] is not None)
    days = refresh_daily_kpis(events.where(year.isNull() | (year == years[0]) if years else year.isNull()), store)
    for later in years[1:]:
        days = refresh_daily_kpis(events.where(year == later), store)
    return days
