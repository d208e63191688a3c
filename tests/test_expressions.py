"""Scalar rules: sunshine hours, rounding, labels and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aguacero.functions import (
    month_name_full,
    month_name_short,
    rain_category,
    round2_even,
    season,
    season_rank,
    sunshine_hours,
    weekday_from_monday,
    weekday_from_sunday,
)
from aguacero.functions.rounding import HALF_AWAY, HALF_EVEN, exact, round_ratio


def test_sunshine_hours_ties_to_even(spark):
    df = spark.createDataFrame([(450.0,), (1962.0,), (2070.0,), (3654.0,), (None,), (float("nan"),)], "s double")
    got = [r[0] for r in df.select(sunshine_hours("s")).collect()]
    assert got == [0.12, 0.55, 0.57, 1.01, None, None]


def test_sunshine_hours_matches_numpy_on_every_second_of_a_day(spark):
    import numpy as np

    secs = np.arange(0, 86401, dtype=float)
    expected = np.round(secs / 3600 * 100) / 100
    df = spark.range(0, 86401).select(F.col("id").cast("double").alias("s"))
    got = np.array([r[0] for r in df.select(sunshine_hours("s")).orderBy(F.col("s")).collect()])
    assert (got == expected).all()


def test_round2_even_and_negative_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.001,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round2_even("x")).collect()]
    assert got[0] == 0.12
    assert str(got[1]) == "0.0"


def test_round_ratio_modes(spark):
    df = spark.createDataFrame([("12.125", 1), ("-12.125", 1), ("12.135", 1), ("25", 2), ("0.03", 4)], "t string, n int")
    total = F.col("t").cast("decimal(38,18)")
    rows = df.select(round_ratio(total, F.col("n"), HALF_EVEN).alias("e"),
                     round_ratio(total, F.col("n"), HALF_AWAY).alias("a")).collect()
    assert [r.e for r in rows] == [12.12, -12.12, 12.14, 12.5, 0.01]
    assert [r.a for r in rows] == [12.13, -12.13, 12.14, 12.5, 0.01]


def test_exact_reads_shortest_text(spark):
    v = spark.createDataFrame([(0.1 + 0.2,)], "x double").select(exact("x").cast("string")).first()[0]
    assert v.startswith("0.30000000000000004")


def test_rain_category_thresholds(spark):
    vals = [-0.1, 0.0, 0.99, 1.0, 9.99, 10.0, 29.99, 30.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r[0] for r in df.select(rain_category(F.col("p"))).collect()]
    assert got == ["Inapreciable", "Sin lluvia", "Inapreciable", "Lluvia débil", "Lluvia débil",
                   "Lluvia moderada", "Lluvia moderada", "Lluvia intensa", "Lluvia intensa"]


def test_season_of_month(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12, None]
    df = spark.createDataFrame([(m,) for m in months], "m int")
    got = [r[0] for r in df.select(season(F.col("m"))).collect()]
    assert got == ["Invierno", "Primavera", "Primavera", "Verano", "Verano", "Otoño", "Otoño", "Invierno", "Otoño"]


def test_season_rank_is_exact(spark):
    df = spark.createDataFrame([("Invierno",), ("Otoño",), ("otoño",), ("Otono",), (None,)], "s string")
    assert [r[0] for r in df.select(season_rank(F.col("s"))).collect()] == [1, 4, None, None, None]


def test_calendar_profiles_on_a_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (None,)], "d date")
    d = F.col("d")
    row, empty = df.select(month_name_full(d), weekday_from_monday(d), month_name_short(d),
                           weekday_from_sunday(d)).collect()
    assert tuple(row) == ("January", 6, "Jan", 0)
    assert tuple(empty) == (None, None, None, None)


def test_round_ratio_matches_python_decimal_on_random_values(spark):
    import random
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

    rng = random.Random(20240107)
    rows = []
    for _ in range(3000):
        count = rng.choice([1, 2, 3, 4, 6, 7, 8, 31, 365, 1000])
        # sums whose mean often lands exactly on a tie at the third decimal
        hundredths = rng.randint(-200000, 200000)
        total = Decimal(hundredths * 2 + rng.choice([0, 1])) * count / 2000
        rows.append((str(total), count))
    df = spark.createDataFrame(rows, "t string, n int")
    total = F.col("t").cast("decimal(38,18)")
    got = df.select("t", "n", round_ratio(total, F.col("n"), HALF_EVEN).alias("e"),
                    round_ratio(total, F.col("n"), HALF_AWAY).alias("a")).collect()
    with localcontext() as ctx:
        ctx.prec = 60
        for r in got:
            mean = Decimal(r.t) / r.n
            assert r.e == float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) + 0.0, (r.t, r.n)
            assert r.a == float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + 0.0, (r.t, r.n)
