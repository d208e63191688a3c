"""Plan properties of every query: no Python evaluation and no unpartitioned window."""

from __future__ import annotations

import contextlib
import io
import inspect

import pytest

from aguacero import entrypoints
from aguacero.session import recommended_conf

QUERIES = sorted(
    name for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == entrypoints.__name__
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_stays_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(entrypoints, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    for line in plan.splitlines():
        if line.strip().startswith("Arguments:") and "windowspecdefinition(" in line:
            assert "windowspecdefinition(specifiedwindowframe" not in line, line


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(entrypoints.date_gaps(spark, sf0001))
    assert "ReadSchema: struct<location_id:bigint,date:date>" in plan
    assert "PushedFilters: [IsNotNull(date)]" in plan


def test_recommended_conf_scales_partitions():
    small = recommended_conf(10 * 1024**3)
    large = recommended_conf(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) > 100_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


@pytest.mark.parametrize("name", ["monthly_summary", "latest_months", "rainy_day_count", "month_of_year_mean", "yearly_precipitation", "first_days", "temperature_series",
                                  "climatology_anomaly", "monthly_anomaly"])
def test_dated_summaries_read_their_input_once(spark, sf0001, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        frame = getattr(entrypoints, name)(spark, sf0001)
        frame.collect()
        plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan parquet") == 1
