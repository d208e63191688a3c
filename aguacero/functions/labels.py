"""Season and rain-category labels.

The labels are Spanish and part of the published tables, so they are kept as
written (NFC UTF-8).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels in calendar order: winter, spring, summer, autumn.
SEASONS = ("Invierno", "Primavera", "Verano", "Otoño")

# Months of the first three seasons; every other month, NULL included, is autumn.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)

# Rain categories: none, trace, light, moderate, heavy.
RAIN_CATEGORIES = ("Sin lluvia", "Inapreciable", "Lluvia débil", "Lluvia moderada", "Lluvia intensa")

# Upper bounds (exclusive) in mm of the trace, light and moderate categories.
RAIN_THRESHOLDS = (1.0, 10.0, 30.0)


def season(month: Column) -> Column:
    """Season of a month number; NULL or any other value falls into autumn."""
    return (
        F.when(month.isin(*WINTER_MONTHS), F.lit(SEASONS[0]))
        .when(month.isin(*SPRING_MONTHS), F.lit(SEASONS[1]))
        .when(month.isin(*SUMMER_MONTHS), F.lit(SEASONS[2]))
        .otherwise(F.lit(SEASONS[3]))
    )


def rain_category(mm: Column) -> Column:
    """Rain category, first match wins; NULL falls into the heaviest category."""
    trace, light, moderate = RAIN_THRESHOLDS
    return (
        F.when(mm == 0, F.lit(RAIN_CATEGORIES[0]))
        .when(mm < trace, F.lit(RAIN_CATEGORIES[1]))
        .when(mm < light, F.lit(RAIN_CATEGORIES[2]))
        .when(mm < moderate, F.lit(RAIN_CATEGORIES[3]))
        .otherwise(F.lit(RAIN_CATEGORIES[4]))
    )


def season_rank(label: Column) -> Column:
    """1 to 4 in calendar order for an exact season label, NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), label)
    return F.when(pos > 0, pos.cast("int"))
