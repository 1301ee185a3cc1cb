"""clicklake: a Spark-native clickstream analytics library for an online shop.

It validates landed JSON-lines event files (in batch or as a stream),
quarantines bad files, cleans page views, clicks, searches, product views and
cart events, and computes web-analytics metrics that are exported as Parquet
partitioned by event date.  Every step is a lazy DataFrame transformation;
only sinks and streams start Spark jobs.
"""

__all__ = ["contract"]
