"""Every query of the library as a function of ``(spark, sf_dir)``.

``sf_dir`` is a folder holding the landed tables as ``<name>.parquet``
(observations, locations, fetch_runs, payloads, csv_files, quality_rules).
Queries that store results write them under the folder that the session's
``spark.aguacero.outputFolder`` names, else in its warehouse; both are shared. Parameters that
a scheduler would pass (a run, a run date) default to values derived from the
tables: the run with the most successful responses and the latest run date.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.operators import chats, cleaning, enrichment, exploration, history, models, quality, summaries
from aguacero.plans import archive, etl, load_files, merge, refresh
from aguacero.plans.storage import join_path, output_folder, write_version
from aguacero.sources import csv_text, payloads, requests, sinks, tables
from aguacero.sources.fetch import recorded_transport
from aguacero.sources.tables import daily_rows, read_table, spread
from aguacero.streaming import jobs as streams

BASE_URL = "https://archive.meteo-provider.test/v1/archive"


def _obs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "observations")


def _daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_rows(_obs(spark, sf_dir))


def _clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_daily(_daily(spark, sf_dir))


def _enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrichment.enrich_daily(_clean(spark, sf_dir))


def _models(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return models.build_all(_daily(spark, sf_dir))


def _payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "payloads"))


def _csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "csv_files"))


def _rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "quality_rules")


def _folder(spark: SparkSession, sf_dir: str, name: str) -> str:
    """The output folder of one query over one input folder, the same in every session with the same settings."""
    tag = hashlib.sha1(os.path.abspath(sf_dir).encode()).hexdigest()[:10]
    return join_path(output_folder(spark), f"{name}-{tag}")


def _latest_as_of(spark: SparkSession, sf_dir: str):
    return read_table(spark, sf_dir, "fetch_runs").agg(F.max("as_of")).first()[0]


def _busiest_run(spark: SparkSession, sf_dir: str) -> int:
    """The run with the most successful responses (latest run on a tie)."""
    row = (
        read_table(spark, sf_dir, "payloads").where(F.col("http_status") == 200)
        .groupBy("run_id").count().orderBy(F.col("count").desc(), F.col("run_id").desc()).first()
    )
    return int(row["run_id"])


def _schema(spark: SparkSession, sf_dir: str, name: str):
    return read_table(spark, sf_dir, name).schema


def sunshine_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct stored sunshine duration with its value in hours (two decimals, ties to even)."""
    return tables.distinct_sunshine_hours(_obs(spark, sf_dir))


def normalize_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Header fields of every raw CSV file with their normalised names, flagging names that collide."""
    return csv_text.normalize_names(_csv_files(spark, sf_dir))


def drop_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily rows with exact repeats removed (NULL equal to NULL)."""
    return cleaning.drop_exact_duplicates(_daily(spark, sf_dir))


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily rows, repeats kept, with gaps filled by the location's median of each numeric column."""
    return cleaning.impute_median(_daily(spark, sf_dir))


def clean_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned daily rows: exact repeats removed, then gaps filled with the location's medians."""
    return _clean(spark, sf_dir)


def enrich_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned daily rows with calendar parts, season, thermal range and rain category (frame profile)."""
    return _enriched(spark, sf_dir)


def staging_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staging layer: short measure names, zero-filled copies, undated rows dropped, repeats kept."""
    return models.staging_model(_daily(spark, sf_dir))


def enriched_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Intermediate layer: staging rows with calendar parts, season, range and rain category (model profile)."""
    return _models(spark, sf_dir)[models.INTERMEDIATE]


def calendar_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar attributes of every observed date under both profiles."""
    return enrichment.calendar_parts(_obs(spark, sf_dir))


def day_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Season and both profiles' rain categories of every landed row."""
    return enrichment.day_labels(_obs(spark, sf_dir))


def rain_category_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned days per location and rain category, most frequent first."""
    return summaries.rain_category_frequency(_enriched(spark, sf_dir))


def season_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Box-plot statistics of daily mean temperature per location and season."""
    return exploration.season_box_stats(_enriched(spark, sf_dir))


def season_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned days whose mean temperature lies beyond their location's and season's whiskers."""
    return exploration.season_outliers(_enriched(spark, sf_dir))


def first_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first ten cleaned, dated days of each location."""
    return exploration.first_days(_clean(spark, sf_dir))


def latest_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six most recent monthly summary rows of each location, in ascending order."""
    return exploration.latest_months(summaries.monthly_summary(_enriched(spark, sf_dir), ordered=False))


def season_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seasonal summary rows with a calendar rank, in calendar season order."""
    return exploration.season_order(summaries.seasonal_summary(_enriched(spark, sf_dir), ordered=False))


def temperature_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily mean temperature of each location over time, filled values included."""
    return exploration.temperature_series(_clean(spark, sf_dir))


def climatology_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cleaned day's departure from its location's mean for that calendar month."""
    return summaries.climatology_anomaly(_enriched(spark, sf_dir))


def seasonal_rain_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned days per location, season and rain category."""
    return summaries.seasonal_rain_mix(_enriched(spark, sf_dir))


def profile_diff_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Months where the frame-profile summary and the model-profile mart disagree."""
    frame = summaries.monthly_summary(_enriched(spark, sf_dir), ordered=False)
    return summaries.profile_diff_monthly(frame, _models(spark, sf_dir)[models.MONTHLY_MART])


def etl_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One run's responses parsed, cleaned, enriched, summarised and published; returns the monthly table."""
    return etl.etl_run(spark, read_table(spark, sf_dir, "payloads"), _busiest_run(spark, sf_dir),
                       _folder(spark, sf_dir, "etl_run"))


def scheduled_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nightly refresh for one run: ETL, models over the published table, then all checks; returns the report."""
    return refresh.scheduled_refresh(spark, read_table(spark, sf_dir, "payloads"), _rules(spark, sf_dir),
                                     _busiest_run(spark, sf_dir), _folder(spark, sf_dir, "scheduled_refresh"))


def standalone_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw CSV files cleaned, enriched, summarised and exported as CSV folders; returns the monthly export."""
    return etl.standalone_transform(spark, _csv_files(spark, sf_dir),
                                    _folder(spark, sf_dir, "standalone_transform"))


def extract_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One run's accepted responses landed as the raw CSV dataset; returns what it reads back as."""
    return etl.extract_landing(spark, read_table(spark, sf_dir, "payloads"), _busiest_run(spark, sf_dir),
                               _folder(spark, sf_dir, "extract_landing"))


def build_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The layered models built from landed rows; returns the stored monthly mart."""
    return refresh.build_models(spark, _daily(spark, sf_dir), _folder(spark, sf_dir, "build_models"))


def incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed rows upserted into the current daily table (latest landed value per location and day)."""
    return merge.incremental_merge(spark, _obs(spark, sf_dir), _folder(spark, sf_dir, "incremental_merge"))


def run_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Successful runs applied in order to the current daily table, resumable after a stop."""
    return merge.run_replay(spark, _obs(spark, sf_dir), read_table(spark, sf_dir, "fetch_runs"),
                            _folder(spark, sf_dir, "run_replay"))


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per not-null rule and location, the model rows where the column is NULL."""
    return quality.check(_models(spark, sf_dir), _rules(spark, sf_dir), quality.NOT_NULL, aligned=models.ROW_ALIGNED)


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per uniqueness rule and location, the values that occur more than once."""
    return quality.check(_models(spark, sf_dir), _rules(spark, sf_dir), quality.UNIQUE, aligned=models.ROW_ALIGNED)


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per accepted-values rule and location, the distinct values outside the allowed labels."""
    return quality.check(_models(spark, sf_dir), _rules(spark, sf_dir), quality.ACCEPTED_VALUES, aligned=models.ROW_ALIGNED)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every declared check on the four models, failures summed per rule; the report and the run's status are stored."""
    report = quality.quality_report(_models(spark, sf_dir), _rules(spark, sf_dir), aligned=models.ROW_ALIGNED)
    return refresh.store_report(spark, report, _folder(spark, sf_dir, "quality_report"))


def imputation_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location, the columns with gaps after deduplication, how many were filled and with which median."""
    return cleaning.imputation_log(_daily(spark, sf_dir))


def revision_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Location-days whose landed values changed between fetches, with the spread of the values."""
    return history.revision_report(_obs(spark, sf_dir))


def station_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per registered location, its latest observed day and the lag behind the latest run date."""
    return history.station_freshness(read_table(spark, sf_dir, "locations"), _obs(spark, sf_dir),
                                     _latest_as_of(spark, sf_dir))


def date_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location, the runs of missing days between its first and last observed day."""
    return history.date_gaps(_obs(spark, sf_dir))


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per scheduled run, its state with response, rejection and landed-row counts."""
    pl = _payloads(spark, sf_dir)
    return history.run_summary(read_table(spark, sf_dir, "fetch_runs"), pl, payloads.payload_validation(pl),
                               _obs(spark, sf_dir))


def fetch_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests of a run and location that never got a successful response."""
    return history.fetch_failures(read_table(spark, sf_dir, "payloads"))


def csv_header_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw CSV file: normalised header, missing columns, line counts, repeated lines, line endings."""
    return csv_text.csv_header_audit(_csv_files(spark, sf_dir))


def request_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One archive request per active, located place, for the latest run date."""
    return requests.request_plan(read_table(spark, sf_dir, "locations"), _latest_as_of(spark, sf_dir), BASE_URL)


def payload_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Successful responses whose body cannot become daily rows, with the first failing reason."""
    return etl.quarantine(spark, payloads.payload_validation(_payloads(spark, sf_dir)), _folder(spark, sf_dir, "payload_validation"))


def payload_to_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily rows zipped from the arrays of every accepted response, sunshine in hours."""
    return etl.accepted_rows(spark, _payloads(spark, sf_dir), _folder(spark, sf_dir, "payload_to_rows"))


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed daily rows of every raw CSV file that carries the required columns, bound by header name."""
    files = _csv_files(spark, sf_dir)
    etl.quarantine(spark, csv_text.rejected_files(files), _folder(spark, sf_dir, "csv_scan"))
    return csv_text.csv_scan(files)


def raw_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw daily rows written as a CSV folder and read back by header name."""
    return etl.raw_csv_export(spark, _daily(spark, sf_dir), _folder(spark, sf_dir, "raw_csv_export"))


def processed_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily, monthly and seasonal CSV exports from one cleaned frame; returns the seasonal export."""
    return etl.processed_export(spark, _daily(spark, sf_dir), _folder(spark, sf_dir, "processed_export"))


def table_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily rows loaded twice into a table with upper-cased columns; returns the table."""
    folder = _folder(spark, sf_dir, "table_refresh")
    daily = _daily(spark, sf_dir)
    sinks.create_table(spark, "daily_weather_refresh", daily.schema, join_path(folder, "daily_weather_refresh"))
    return refresh.refresh_table(spark, daily, "daily_weather_refresh", folder)


def publish_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily, monthly and seasonal results loaded into their tables in order; returns rows loaded."""
    folder = _folder(spark, sf_dir, "publish_tables")
    return refresh.publish(spark, _daily(spark, sf_dir), etl.Tables(folder))


def materialize_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staging and intermediate views and the two mart tables, with each object's row count."""
    return refresh.materialize_layers(spark, _daily(spark, sf_dir), _folder(spark, sf_dir, "materialize_layers"), "layers")


def stream_payload_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses parsed as a stream into daily rows, rejections quarantined; returns all parsed rows."""
    src = streams.file_stream(spark, sf_dir, "payloads", _schema(spark, sf_dir, "payloads"))
    return streams.stream_payload_parse(spark, src, _folder(spark, sf_dir, "stream_payload_parse"))


def stream_monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The model-profile monthly mart kept current from a stream of landed rows."""
    src = streams.file_stream(spark, sf_dir, "observations", _schema(spark, sf_dir, "observations"))
    return streams.stream_monthly_summary(spark, src, _folder(spark, sf_dir, "stream_monthly_summary"))


def stream_latest_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current daily table maintained from a stream of landed rows."""
    src = streams.file_stream(spark, sf_dir, "observations", _schema(spark, sf_dir, "observations"))
    return streams.stream_latest_daily(spark, src, _folder(spark, sf_dir, "stream_latest_daily"))


def stream_quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running counts of rows, undated rows and missing or NaN values per location."""
    src = streams.file_stream(spark, sf_dir, "observations", _schema(spark, sf_dir, "observations"))
    return streams.stream_quality_counts(spark, src, _folder(spark, sf_dir, "stream_quality_counts"))


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw CSV files ingested as a stream into typed rows; returns all ingested rows."""
    src = streams.file_stream(spark, sf_dir, "csv_files", _schema(spark, sf_dir, "csv_files"))
    return streams.stream_csv_ingest(spark, src, _folder(spark, sf_dir, "stream_csv_ingest"))


def approx_season_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quartiles of daily mean temperature per location and season."""
    return exploration.approx_season_quartiles(_enriched(spark, sf_dir))


def approx_impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned daily rows with gaps filled by an approximate median."""
    return cleaning.approx_clean_daily(_daily(spark, sf_dir))


def approx_station_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and an approximate count of distinct observed days per location and year."""
    return history.approx_station_days(_obs(spark, sf_dir))


def monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location and month: mean temperature, extremes, rain, rainy days and sunshine (frame profile)."""
    return summaries.monthly_summary(_enriched(spark, sf_dir))


def seasonal_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location and season, all years pooled: the monthly summary's measures without sunshine."""
    return summaries.seasonal_summary(_enriched(spark, sf_dir))


def monthly_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location and month, the summary measures under the model profile's rules."""
    return _models(spark, sf_dir)[models.MONTHLY_MART]


def seasonal_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location and season, the mart measures pooled over years."""
    return _models(spark, sf_dir)[models.SEASONAL_MART]


def rainy_day_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location and year, the cleaned days with any rain and all cleaned days."""
    return summaries.rainy_day_count(_enriched(spark, sf_dir))


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing values per location and numeric column after duplicate removal."""
    return cleaning.null_counts(_daily(spark, sf_dir))


def column_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact median and count of values per location and numeric column after duplicate removal."""
    return cleaning.column_medians(_daily(spark, sf_dir))


def row_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location, rows read, kept and removed by cleaning, and rows of each summary."""
    return summaries.row_audit(_daily(spark, sf_dir))


def month_of_year_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location and calendar month, years pooled, the mean daily mean temperature."""
    return summaries.month_of_year_mean(_enriched(spark, sf_dir))


def yearly_precipitation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location and year, the total rain of cleaned days."""
    return summaries.yearly_precipitation(_enriched(spark, sf_dir))


def monthly_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location and month, the days' departures from the calendar-month climatology."""
    return summaries.monthly_anomaly(_enriched(spark, sf_dir))


def payload_rejections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run and reason, the rejected responses and the locations they concern."""
    return history.payload_rejections(payloads.payload_validation(_payloads(spark, sf_dir)))


def csv_rejections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw CSV files rejected for lacking a required column, with the missing names."""
    return csv_text.rejected_files(_csv_files(spark, sf_dir))


def revision_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much fetched values still change, by days since the observed day."""
    return history.revision_lag(_obs(spark, sf_dir), read_table(spark, sf_dir, "fetch_runs"))


def duplicate_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places registered more than once, with the id to keep and the stored rows that would move."""
    return history.duplicate_places(read_table(spark, sf_dir, "locations"), _obs(spark, sf_dir))


def backfill_plan(spark: SparkSession, sf_dir: str, as_of: str = "2026-01-01", base_url: str = BASE_URL) -> DataFrame:
    """The archive requests that would close every hole in the landed history before a run date."""
    return requests.backfill_plan(read_table(spark, sf_dir, "locations"), _obs(spark, sf_dir), as_of, base_url)


def _run_date(spark: SparkSession, sf_dir: str, run_id: int | None) -> tuple[int, object]:
    """A scheduled run, by default the first one, with its date."""
    runs = read_table(spark, sf_dir, "fetch_runs")
    found = (runs if run_id is None else runs.where(F.col("run_id") == run_id)).orderBy("run_id").first()
    if found is None:
        raise ValueError(f"no scheduled run {run_id}")
    return found.run_id, found.as_of


def fetch_payloads(spark: SparkSession, sf_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's archive requests answered from recorded responses, one landed row per request."""
    run_id, as_of = _run_date(spark, sf_dir, run_id)
    return archive.fetch_payloads(spark, read_table(spark, sf_dir, "locations"), run_id, as_of, BASE_URL,
                                  recorded_transport(read_table(spark, sf_dir, "recorded_responses")), _folder(spark, sf_dir, "fetch_payloads"))


def archive_refresh(spark: SparkSession, sf_dir: str, run_id: int | None = None) -> DataFrame:
    """The whole daily run from requests to published tables; returns the monthly table."""
    run_id, as_of = _run_date(spark, sf_dir, run_id)
    folder = _folder(spark, sf_dir, "archive_refresh")
    own = folder.rpartition("-")[2]  # each input folder has tables of its own, as earlier rows stay in them
    tables = etl.Tables(join_path(folder, "warehouse"), f"archive_raw_{own}", f"archive_analytics_{own}")
    return archive.archive_refresh(spark, read_table(spark, sf_dir, "locations"), run_id, as_of, BASE_URL,
                                   recorded_transport(read_table(spark, sf_dir, "recorded_responses")), folder, tables)


def consolidated_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One daily history from landed rows, provider responses and raw CSV files, the latest value winning."""
    folder = _folder(spark, sf_dir, "consolidated_history")
    responses, files = _payloads(spark, sf_dir), _csv_files(spark, sf_dir)
    landed = daily_rows(_obs(spark, sf_dir), ("location_id", "loaded_at")).withColumnRenamed("loaded_at", "landed_at")
    parsed = etl.accepted_rows(spark, responses, folder).join(responses.select("payload_id", F.col("requested_at").alias("landed_at")), "payload_id")
    etl.quarantine(spark, csv_text.rejected_files(files), join_path(folder, "csv_files"))
    scanned = csv_text.csv_scan(files).join(files.select("file_id", F.col("written_at").alias("landed_at")), "file_id")
    return write_version(history.consolidated_history(landed, parsed, scanned), join_path(folder, "history"))


def warehouse_load_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily, monthly and seasonal results as load files for an outside warehouse; returns the daily files."""
    folder = _folder(spark, sf_dir, "warehouse_load_files")
    daily = write_version(_enriched(spark, sf_dir), join_path(folder, "_enriched"))
    results = {"daily": daily, "monthly": summaries.monthly_summary(daily, ordered=False), "seasonal": summaries.seasonal_summary(daily, ordered=False)}
    load_files.write_load_files(spark, results, join_path(folder, "load"))
    return load_files.read_load_files(spark, join_path(folder, "load"), "daily")


def dry_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per location, the spells of consecutive days without rain, after the latest landed values."""
    return history.dry_spells(_obs(spark, sf_dir))


def value_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each location-day's values with the time it was valid, stored as a table."""
    return write_version(history.value_history(_obs(spark, sf_dir)), _folder(spark, sf_dir, "value_history"))


def warehouse_changes(spark: SparkSession, sf_dir: str, run_id: int | None = None) -> DataFrame:
    """The inserts and updates that one run, by default the last, brings to the daily table; written as load files too."""
    folder, obs = _folder(spark, sf_dir, "warehouse_changes"), _obs(spark, sf_dir)
    run_id = obs.agg(F.max("run_id")).first()[0] if run_id is None else run_id
    changes = write_version(history.changes_of_run(obs, run_id), join_path(folder, "changes"))
    load_files.write_load_files(spark, {"changes": changes}, join_path(folder, "load"))
    return changes


def tool_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every tool call of the assistant's chats with the results that answer it."""
    return chats.tool_calls(read_table(spark, sf_dir, "chat_messages"))
