"""Session-level behaviour: late rows, segments and purchase propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.timestamps import file_date, parse_instant, utc_date
from clicklake.operators.commerce import purchase_attribution
from clicklake.session import ensure_checkpoint_dir


def split_late_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(on_time, late) rows of the raw table.  A row is late when the UTC
    date of its time is before the date of the lake file it came from; all
    other rows (including unparseable ones) pass on unchanged."""
    fdate = file_date("source_file")
    edate = utc_date(parse_instant("timestamp"))
    late_flag = F.coalesce(edate < fdate, F.lit(False))
    late = events.where(late_flag).select(
        "source_file", fdate.alias("file_date"), edate.alias("event_date"),
        F.datediff(fdate, edate).alias("lateness_days"),
        "event_type", "user_id", "session_id", "timestamp")
    return events.where(~late_flag), late


def write_late_split(events: DataFrame, out: str) -> DataFrame:
    """Write late rows to ``<out>/late`` and on-time rows to ``<out>/on_time``
    (Parquet); return the late rows read back."""
    on_time, late = split_late_events(events)
    late.write.mode("overwrite").parquet(f"{out}/late")
    on_time.write.mode("overwrite").parquet(f"{out}/on_time")
    return events.sparkSession.read.parquet(f"{out}/late")


def session_features(clean: DataFrame) -> DataFrame:
    """Per non-null session: owner, activity counts and duration.  Counts
    are partial aggregates, so a very long session costs one row per task."""
    et = F.col("event_type")
    out = (clean.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.mode("user_id", deterministic=True).alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == "page_view").alias("page_views"),
        F.count_if(et == "search").alias("searches"),
        F.count_if(et == "click").alias("clicks"),
        F.count_if(et == "product_view").alias("product_views"),
        F.count_if((et == "cart_event") & (F.col("action") == "add")).alias("cart_adds"),
        F.count_if((et == "cart_event") & (F.col("action") == "remove")).alias("cart_removes"),
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time")))
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double") / 1e6
    return out.withColumn("duration_seconds", F.coalesce(duration, F.lit(0.0)))


def session_segments(clean: DataFrame) -> DataFrame:
    """Label each session with one behaviour segment, in priority order:
    ``cart_builder`` (added to cart), ``product_researcher`` (viewed
    products), ``searcher`` (searched), ``bounce`` (a single page view and
    nothing else) and ``browser`` (everything else)."""
    f = session_features(clean)
    segment = (F.when(F.col("cart_adds") > 0, "cart_builder")
               .when(F.col("product_views") > 0, "product_researcher")
               .when(F.col("searches") > 0, "searcher")
               .when((F.col("events") == 1) & (F.col("page_views") == 1), "bounce")
               .otherwise("browser"))
    return f.withColumn("segment", segment)


PROPENSITY_FEATURES = ("page_views", "searches", "clicks", "product_views", "cart_adds",
                       "cart_removes", "duration_seconds")


def purchase_labels(clean: DataFrame, current: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sessions whose cart add a completed purchase is attributed to."""
    attributed = purchase_attribution(current, transactions, clean)
    return (attributed.where(F.col("session_id").isNotNull())
            .groupBy("session_id").agg(F.lit(1.0).alias("label")))


def purchase_propensity(clean: DataFrame, current: DataFrame, transactions: DataFrame | None = None,
                        max_iter: int = 20) -> DataFrame:
    """Score every session by its probability of ending in a completed
    purchase, from a logistic regression (Spark ML, distributed L-BFGS) on
    log-scaled activity features.  The label is whether a completed purchase
    was attributed to one of the session's cart adds."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    if transactions is None:
        raise ValueError("purchase_propensity needs the transaction log")
    feats = session_features(clean)
    labels = purchase_labels(clean, current, transactions)
    # Fitting reads its input several times (scaling, training, scoring):
    # checkpoint it once so the cleaning and labelling run once.
    ensure_checkpoint_dir(clean.sparkSession)
    data = (feats.join(labels, "session_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0)))
            .withColumns({f"_l_{c}": F.log1p(F.col(c).cast("double")) for c in PROPENSITY_FEATURES})
            .checkpoint())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in PROPENSITY_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=max_iter, regParam=0.01),
    ]).fit(data)
    scored = model.transform(data)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select("session_id", "user_id", *PROPENSITY_FEATURES, "label", prob.alias("propensity"))
