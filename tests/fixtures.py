"""Small daily tables built by the tests, with duplicates, gaps and edge dates.

The values are made up for the tests; they are not real observations.
"""

from __future__ import annotations

import datetime as dt

DAILY_SCHEMA = (
    "location_id BIGINT, date DATE, temperature_2m_max DOUBLE, temperature_2m_min DOUBLE, "
    "temperature_2m_mean DOUBLE, precipitation_sum DOUBLE, wind_speed_10m_max DOUBLE, sunshine_hours DOUBLE"
)

D = dt.date

# One exact duplicate, three gaps, a leap day, a year boundary, every season and rain category.
DIRTY = [
    (1, D(2023, 12, 31), 16.0, 6.0, 11.0, 0.0, 10.0, 8.0),
    (1, D(2024, 1, 1), 15.0, 5.0, 10.0, 0.5, 12.0, 7.0),
    (1, D(2024, 1, 1), 15.0, 5.0, 10.0, 0.5, 12.0, 7.0),
    (1, D(2024, 1, 7), 14.0, -1.0, None, 1.0, 20.0, 6.0),
    (1, D(2024, 2, 29), 18.0, 8.0, 13.0, None, 15.0, 5.0),
    (1, D(2024, 3, 1), 20.0, 10.0, 15.0, 10.0, 30.0, None),
    (1, D(2024, 6, 1), 30.0, 18.0, 24.0, 0.0, 8.0, 13.0),
    (1, D(2024, 9, 1), 28.0, 17.0, 22.0, 30.0, 40.0, 2.0),
    (1, D(2024, 11, 30), 19.0, 9.0, 14.0, 9.9, 25.0, 4.0),
]


def dirty_daily(spark, location_id: int = 1):
    rows = [(location_id, *r[1:]) for r in DIRTY]
    return spark.createDataFrame(rows, DAILY_SCHEMA)
