"""Column expressions: rounding, calendar attributes and labels."""

from aguacero.functions.calendar import (
    MONTH_NAMES,
    date_parts,
    date_text,
    month_name_full,
    month_name_short,
    weekday_from_monday,
    weekday_from_sunday,
)
from aguacero.functions.labels import (
    RAIN_CATEGORIES,
    SEASONS,
    rain_category,
    season,
    season_rank,
)
from aguacero.functions.rounding import (
    EXACT,
    HALF_AWAY,
    HALF_EVEN,
    exact,
    exact_extreme,
    exact_mean,
    exact_sum,
    nan_to_null,
    positive_zero,
    round2_even,
    round2_half_away,
    round_ratio,
    sunshine_hours,
)

__all__ = [
    "EXACT", "HALF_AWAY", "HALF_EVEN", "MONTH_NAMES", "RAIN_CATEGORIES", "SEASONS",
    "date_parts", "date_text", "exact", "exact_extreme", "exact_mean", "exact_sum", "month_name_full",
    "month_name_short", "nan_to_null", "positive_zero", "rain_category", "round2_even",
    "round2_half_away", "round_ratio", "season", "season_rank", "sunshine_hours",
    "weekday_from_monday", "weekday_from_sunday",
]
