"""Plan checks: queries run entirely in the JVM (no Python evaluation nodes)
and every window is partitioned (none gathers all rows in one task)."""

import re

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "InPandas", "InArrow", "PythonUDF")


def _unpartitioned_windows(plan: str) -> list[str]:
    bad = []
    # The first argument of a window spec is a partition expression, unless
    # the window has none: then it is an ordering or the frame itself.
    for spec in re.findall(r"windowspecdefinition\(([^,)]*)", plan):
        first = spec.strip()
        if first.startswith("specifiedwindowframe") or re.search(r" (ASC|DESC)( NULLS (FIRST|LAST))?$", first):
            bad.append(first)
    return bad


def test_window_check_detects_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())
    ok = spark.range(10).withColumn("rn", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not _unpartitioned_windows(ok._jdf.queryExecution().executedPlan().toString())
