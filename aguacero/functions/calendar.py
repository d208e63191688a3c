"""Calendar attributes of a date under the two profiles.

The *frame* profile names months in full (``January``) and numbers weekdays from
Monday 0; the *model* profile uses three-letter names (``Jan``) and numbers
weekdays from Sunday 0. All functions return NULL for a NULL date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December (locale-independent).
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _month_lookup(month: Column, names: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), month)


def month_name_full(d: Column) -> Column:
    return F.when(d.isNotNull(), _month_lookup(F.month(d), MONTH_NAMES))


def month_name_short(d: Column) -> Column:
    return F.when(d.isNotNull(), _month_lookup(F.month(d), tuple(n[:3] for n in MONTH_NAMES)))


def weekday_from_monday(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d).cast("int")


def weekday_from_sunday(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def date_parts(d: Column) -> dict[str, Column]:
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
    }


def date_text(d: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text of a date, for loading into text-typed targets; NULL stays NULL."""
    return F.date_format(d, "yyyy-MM-dd")
