"""aguacero: daily weather observations processed with Spark.

Ingests provider JSON responses and raw CSV files, removes duplicates, fills
gaps with per-location medians, adds calendar, season and rain attributes,
summarises by month and season, checks data quality and publishes the results as
repeatable table refreshes, in batch or as streams.
"""

__version__ = "0.1.0"
