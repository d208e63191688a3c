"""Jobs: merges, replay, refreshes, exports and streams, on tables written by the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aguacero import entrypoints
from aguacero.operators import cleaning, exploration, history
from aguacero.plans import etl, merge, refresh
from aguacero.plans.storage import CommitLog, latest_version
from aguacero.sources.sinks import TableMismatch, create_table, table_refresh
from aguacero.sources.tables import STORED_MEASURES, daily_rows, read_table
from aguacero.streaming import jobs as streams
from tests.frames import assert_same_rows


def _obs(spark, root):
    return read_table(spark, root, "observations")


def test_merge_in_batches_in_any_order_and_twice(spark, sf0001, scratch):
    obs = _obs(spark, sf0001)
    whole = merge.incremental_merge(spark, obs, os.path.join(scratch, "one"))
    parts = obs.randomSplit([0.3, 0.3, 0.4], seed=7)
    folder = os.path.join(scratch, "many")
    for i, part in enumerate(reversed(parts)):
        merge.merge_batch(spark, part, folder, f"b{i}")
    merge.merge_batch(spark, parts[0], folder, "again")
    assert_same_rows(merge.current_table(spark, folder).toPandas(), whole.toPandas())
    assert merge.undated_count(spark, os.path.join(scratch, "one")) == obs.where(F.col("date").isNull()).count()


def test_replay_resumes_after_a_stop(spark, sf0001, scratch):
    obs = _obs(spark, sf0001)
    runs = read_table(spark, sf0001, "fetch_runs")
    full = merge.run_replay(spark, obs, runs, os.path.join(scratch, "full"))
    folder = os.path.join(scratch, "stopped")
    merge.run_replay(spark, obs, runs, folder, stop_after=1)
    resumed = merge.run_replay(spark, obs, runs, folder)
    assert_same_rows(resumed.toPandas(), full.toPandas())
    again = merge.run_replay(spark, obs, runs, folder)
    assert_same_rows(again.toPandas(), full.toPandas())
    applied = [r["run_id"] for r in CommitLog(spark, os.path.join(folder, "replay", "_commits")).records()]
    assert applied == [r.run_id for r in merge.successful_runs(runs).orderBy("as_of", "run_id").collect()]


def test_replay_takes_up_late_runs_and_late_rows(spark, scratch):
    def rows(*found):
        full = [(1, run, dt.date(2024, 1, day), value, *[0.0] * 5, dt.datetime(2024, 2, run)) for run, day, value in found]
        return spark.createDataFrame(full, "location_id BIGINT, run_id BIGINT, date DATE, " + ", ".join(f"{m} DOUBLE" for m in STORED_MEASURES) + ", loaded_at TIMESTAMP")

    def runs(*states):
        return spark.createDataFrame([(i + 1, dt.date(2024, 1, 9), s) for i, s in enumerate(states)], "run_id BIGINT, as_of DATE, state STRING")

    def table(found):
        return sorted((r.date.day, r.temperature_2m_max, r.run_id) for r in found.collect())

    assert table(merge.run_replay(spark, rows((1, 1, 1.0), (2, 1, 2.0)), runs("success", "failed"), scratch)) == [(1, 1.0, 1)]
    later = rows((1, 1, 1.0), (2, 1, 2.0), (1, 2, 3.0))
    want = [(1, 2.0, 2), (2, 3.0, 1)]
    assert table(merge.run_replay(spark, later, runs("success", "success"), scratch)) == want
    assert table(merge.run_replay(spark, later, runs("success", "success"), os.path.join(scratch, "fresh"))) == want


def test_table_refresh_is_idempotent_and_checks_columns(spark, sf0001, scratch):
    daily = daily_rows(_obs(spark, sf0001))
    create_table(spark, "t_refresh_test", daily.schema, os.path.join(scratch, "t"))
    out = refresh.refresh_table(spark, daily, "t_refresh_test", scratch)
    assert [r.rows_loaded for r in spark.read.json(latest_version(spark, os.path.join(scratch, "loads"))).collect()] == [daily.count()] * 2
    assert out.columns == [c.upper() for c in daily.columns]
    assert out.count() == daily.count()
    with pytest.raises(TableMismatch):
        table_refresh(spark, daily.drop("date"), "t_refresh_test")
    with pytest.raises(TableMismatch):
        table_refresh(spark, daily, "t_refresh_missing")


def test_etl_run_twice_leaves_the_same_tables(spark, sf0001, scratch):
    pl = read_table(spark, sf0001, "payloads")
    run_id = pl.where("http_status = 200").groupBy("run_id").count().orderBy(F.desc("count")).first().run_id
    first = etl.etl_run(spark, pl, run_id, scratch).toPandas()
    second = etl.etl_run(spark, pl, run_id, scratch).toPandas()
    assert_same_rows(second, first)
    assert spark.table("etl_raw.daily_weather").count() > 0


def test_etl_run_without_accepted_payload_publishes_empty_tables(spark, sf0001, scratch):
    pl = read_table(spark, sf0001, "payloads")
    assert etl.etl_run(spark, pl, -1, scratch).count() == 0


def test_processed_export_reads_back_seasonal_summary(spark, sf0001, scratch):
    got = entrypoints.processed_export(spark, sf0001)
    expected = entrypoints.seasonal_summary(spark, sf0001)
    assert_same_rows(got.toPandas(), expected.toPandas())


def _split_table(spark, sf_dir, name, folder, parts=3):
    """Copy a table into a folder of ``parts`` Parquet files, as large tables are stored."""
    import pyarrow.parquet as pq

    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    table = pq.read_table(os.path.join(sf_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet"))
    return read_table(spark, sf_dir, name).schema


def test_stream_parse_equals_batch_and_survives_restart(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    schema = _split_table(spark, sf0001, "payloads", src)
    out = os.path.join(scratch, "out")
    first = streams.file_stream(spark, src, "payloads", schema, max_files=1)
    streams.stream_payload_parse(spark, first, out)
    again = streams.file_stream(spark, src, "payloads", schema, max_files=1)
    got = streams.stream_payload_parse(spark, again, out)
    expected = entrypoints.payload_to_rows(spark, sf0001)
    assert_same_rows(got.select(*expected.columns).toPandas(), expected.toPandas())


def test_stream_monthly_summary_equals_mart(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    schema = _split_table(spark, sf0001, "observations", src, parts=4)
    got = streams.stream_monthly_summary(spark, streams.file_stream(spark, src, "observations", schema, 1),
                                         os.path.join(scratch, "out"))
    expected = entrypoints.monthly_mart(spark, sf0001)
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_stream_latest_daily_equals_merge(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    schema = _split_table(spark, sf0001, "observations", src, parts=3)
    got = streams.stream_latest_daily(spark, streams.file_stream(spark, src, "observations", schema, 1),
                                      os.path.join(scratch, "out"))
    expected = merge.incremental_merge(spark, _obs(spark, sf0001), os.path.join(scratch, "batch"))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_stream_csv_ingest_equals_scan(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    schema = _split_table(spark, sf0001, "csv_files", src, parts=2)
    got = streams.stream_csv_ingest(spark, streams.file_stream(spark, src, "csv_files", schema, 1),
                                    os.path.join(scratch, "out"))
    expected = entrypoints.csv_scan(spark, sf0001)
    assert_same_rows(got.select(*expected.columns).toPandas(), expected.toPandas())


def test_approximate_quartiles_within_rank_error(spark, sf001):
    enr = entrypoints.enrich_daily(spark, sf001)
    approx = {(r.location_id, r.season): r for r in exploration.approx_season_quartiles(enr).collect()}
    values = enr.where(F.col("temperature_2m_mean").isNotNull()).groupBy("location_id", "season") \
        .agg(F.collect_list("temperature_2m_mean").alias("v")).collect()
    for r in values:
        vals, a = r.v, approx[(r.location_id, r.season)]
        n = len(vals)
        for p, q in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            assert q in vals
            assert sum(v < q for v in vals) <= p * n + 0.01 * n
            assert sum(v <= q for v in vals) >= p * n - 0.01 * n


def test_approximate_fill_within_rank_error(spark, sf001):
    daily = daily_rows(_obs(spark, sf001))
    exact = cleaning.clean_daily(daily)
    approx = cleaning.approx_clean_daily(daily)
    assert approx.count() == exact.count()
    dedup = cleaning.drop_exact_duplicates(daily)
    vals = dedup.groupBy("location_id").agg(F.collect_list("temperature_2m_mean").alias("v"))
    gaps = dedup.groupBy("location_id", "date").agg(F.count("temperature_2m_mean").alias("n")).where("n = 0 and date is not null")
    fills = approx.join(gaps, ["location_id", "date"]).groupBy("location_id").agg(F.collect_set("temperature_2m_mean").alias("f"))
    checked = vals.where(F.size("v") > 0).join(fills, "location_id").collect()
    assert checked
    for r in checked:
        n = len(r.v)
        assert r.f
        for f in r.f:
            assert f in r.v
            assert sum(v < f for v in r.v) <= n / 2 + 0.01 * n
            assert sum(v <= f for v in r.v) >= n / 2 - 0.01 * n


def test_approximate_station_days(spark, sf001):
    obs = _obs(spark, sf001)
    approx = {(r.location_id, r.year): r for r in history.approx_station_days(obs).collect()}
    exact = obs.where(F.col("date").isNotNull()).groupBy("location_id", F.year("date").alias("year")) \
        .agg(F.count_distinct("date").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        a = approx[(r.location_id, r.year)]
        assert a.rows == r.n
        assert abs(a.distinct_days - r.d) <= 0.05 * r.d
        assert a.distinct_days <= (366 if r.year % 4 == 0 else 365)


def test_station_freshness_lag(spark):
    locs = spark.createDataFrame([(1, True), (2, False)], "location_id BIGINT, active BOOLEAN")
    obs = spark.createDataFrame([(1, dt.date(2024, 1, 10)), (1, None)], "location_id BIGINT, date DATE")
    got = {r.location_id: r for r in history.station_freshness(locs, obs, "2024-01-12").collect()}
    assert (got[1].last_date, got[1].rows, got[1].lag_days) == (dt.date(2024, 1, 10), 2, 1)
    assert (got[2].last_date, got[2].rows, got[2].lag_days) == (None, 0, None)


def test_date_gaps(spark):
    obs = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in (1, 2, 5, 9, 9)] + [(1, None)],
                                "location_id BIGINT, date DATE")
    got = [(r.gap_start.day, r.gap_end.day, r.days) for r in history.date_gaps(obs).orderBy("gap_start").collect()]
    assert got == [(3, 4, 2), (6, 8, 3)]


def test_create_table_then_refresh(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "x BIGINT, y STRING")
    create_table(spark, "t_small_test", df.schema, os.path.join(scratch, "small"))
    assert table_refresh(spark, df, "t_small_test") == 1
    assert table_refresh(spark, df, "t_small_test") == 1
    assert spark.table("t_small_test").count() == 1


def test_commit_records_come_back_in_order(spark, scratch):
    log = CommitLog(spark, os.path.join(scratch, "log"))
    assert log.records() == []
    log.append({"kind": "delta", "path": "a"})
    stale = CommitLog(spark, os.path.join(scratch, "log"))
    assert stale.records() == log.records()
    log.append({"kind": "base", "path": "b"})
    assert [(r["seq"], r["kind"]) for r in CommitLog(spark, os.path.join(scratch, "log")).records()] == [(1, "delta"), (2, "base")]
    with pytest.raises(RuntimeError):
        stale.append({"kind": "base", "path": "c"})


def test_failed_refresh_keeps_the_old_rows(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x BIGINT, y STRING")
    create_table(spark, "t_failed_refresh", df.schema, os.path.join(scratch, "t"))
    table_refresh(spark, df, "t_failed_refresh")
    with pytest.raises(Exception, match="stopped on purpose"):
        table_refresh(spark, df.withColumn("x", F.when(F.col("x") == 1, F.raise_error(F.lit("stopped on purpose")).cast("long")).otherwise(F.col("x"))), "t_failed_refresh")
    assert spark.table("t_failed_refresh").count() == 2


def test_streams_resume_from_checkpoint_as_files_arrive(spark, sf0001, scratch):
    """First run sees one file, a restart sees the rest: nothing lost, nothing repeated."""
    import shutil

    full_src = os.path.join(scratch, "all")
    schema = _split_table(spark, sf0001, "payloads", full_src, parts=3)
    src = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(src, "payloads.parquet"))
    shutil.copy(os.path.join(full_src, "payloads.parquet", "part-0.parquet"), os.path.join(src, "payloads.parquet"))
    out = os.path.join(scratch, "out")
    streams.stream_payload_parse(spark, streams.file_stream(spark, src, "payloads", schema, 1), out)
    for i in (1, 2):
        shutil.copy(os.path.join(full_src, "payloads.parquet", f"part-{i}.parquet"), os.path.join(src, "payloads.parquet"))
    got = streams.stream_payload_parse(spark, streams.file_stream(spark, src, "payloads", schema, 1), out)
    expected = entrypoints.payload_to_rows(spark, sf0001)
    assert_same_rows(got.select(*expected.columns).toPandas(), expected.toPandas())


def test_monthly_stream_resumes_with_late_rows(spark, sf0001, scratch):
    import shutil

    full_src = os.path.join(scratch, "all")
    schema = _split_table(spark, sf0001, "observations", full_src, parts=2)
    src = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(src, "observations.parquet"))
    shutil.copy(os.path.join(full_src, "observations.parquet", "part-1.parquet"), os.path.join(src, "observations.parquet"))
    out = os.path.join(scratch, "out")
    streams.stream_monthly_summary(spark, streams.file_stream(spark, src, "observations", schema, 1), out)
    shutil.copy(os.path.join(full_src, "observations.parquet", "part-0.parquet"), os.path.join(src, "observations.parquet"))
    got = streams.stream_monthly_summary(spark, streams.file_stream(spark, src, "observations", schema, 1), out)
    assert_same_rows(got.toPandas(), entrypoints.monthly_mart(spark, sf0001).toPandas())


def test_monthly_stream_writes_only_changed_months(spark, sf0001, scratch):
    obs = _obs(spark, sf0001).where("date is not null")
    place = obs.agg(F.min("location_id")).first()[0]
    src, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    table = os.path.join(src, "observations.parquet")
    obs.where(F.col("location_id") != place).coalesce(1).write.parquet(table)
    first = streams.stream_monthly_summary(spark, streams.file_stream(spark, src, "observations", obs.schema), out)
    before = first.toPandas()
    obs.where(F.col("location_id") == place).coalesce(1).write.mode("append").parquet(table)
    got = streams.stream_monthly_summary(spark, streams.file_stream(spark, src, "observations", obs.schema), out)
    changed = spark.read.parquet(os.path.join(out, "changes")).where("batch = 1")
    assert [r.location_id for r in changed.select("location_id").distinct().collect()] == [place]
    assert_same_rows(first.toPandas(), before)
    assert_same_rows(got.toPandas(), entrypoints.monthly_mart(spark, sf0001).toPandas())
    again = streams.stream_monthly_summary(spark, streams.file_stream(spark, src, "observations", obs.schema), out)
    assert_same_rows(again.toPandas(), got.toPandas())


def test_scheduled_refresh_twice_gives_the_same_report(spark, sf0001, scratch):
    pl = read_table(spark, sf0001, "payloads")
    rules = read_table(spark, sf0001, "quality_rules")
    run_id = pl.where("http_status = 200").groupBy("run_id").count().orderBy(F.desc("count")).first().run_id
    first = refresh.scheduled_refresh(spark, pl, rules, run_id, scratch).toPandas()
    second = refresh.scheduled_refresh(spark, pl, rules, run_id, scratch).toPandas()
    assert_same_rows(second, first)
    assert len(first) == rules.count()
    status = spark.read.json(latest_version(spark, os.path.join(scratch, "run_status"))).first().status
    assert status == ("failed" if (~first.passed).any() else "success")


def test_publish_stops_at_the_first_failed_load(spark, sf0001, scratch):
    tables = etl.Tables(os.path.join(scratch, "wh"), raw_db="raw_stop", analytics_db="analytics_stop")
    tables.create(spark)
    daily_name, monthly_name, seasonal_name = tables.names()
    spark.sql(f"DROP TABLE {monthly_name}")
    create_table(spark, monthly_name, spark.createDataFrame([], "other BIGINT").schema,
                 os.path.join(scratch, "wrong"))
    with pytest.raises(TableMismatch):
        refresh.publish(spark, daily_rows(_obs(spark, sf0001)), tables)
    assert spark.table(daily_name).count() > 0
    assert spark.table(seasonal_name).count() == 0


def test_repeated_jobs_keep_earlier_results_readable(spark, sf0001):
    for name in ("payload_to_rows", "payload_validation", "quality_report", "processed_export", "raw_csv_export", "incremental_merge", "stream_quality_counts"):
        first = getattr(entrypoints, name)(spark, sf0001)
        again = getattr(entrypoints, name)(spark, sf0001)
        assert_same_rows(first.toPandas(), again.toPandas())


def test_failed_rerun_leaves_the_earlier_output(spark, sf0001, scratch):
    obs = _obs(spark, sf0001)
    whole = merge.incremental_merge(spark, obs, scratch).toPandas()
    stopped = obs.withColumn("loaded_at", F.raise_error(F.lit("stopped on purpose")).cast("timestamp"))
    with pytest.raises(Exception, match="stopped on purpose"):
        merge.incremental_merge(spark, stopped, scratch)
    assert_same_rows(merge.current_table(spark, scratch).toPandas(), whole)


def test_command_line_runner_writes_a_query(spark, sf0001, scratch):
    from aguacero.__main__ import main

    out = os.path.join(scratch, "monthly")
    main(["monthly_summary", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == entrypoints.monthly_summary(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["monthly_summary", sf0001, "--out", out])
