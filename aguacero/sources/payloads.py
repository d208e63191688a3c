"""Provider responses: validation with a rejection reason, and daily rows.

A response body is a JSON object whose ``daily`` member holds seven parallel
arrays. Parsing stays in the JVM (``from_json`` and higher-order functions for
lengths, dates and numbers); no Python runs per row, and one parse serves both
validation and rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero.functions.rounding import nan_to_null, sunshine_hours
from aguacero.sources.tables import MEASURES, STORED_MEASURES

# Arrays a valid ``daily`` member must hold, in provider order.
DAILY_ARRAYS = ("time", *STORED_MEASURES)

# Rejection reasons, in the order they are tested; the first failing one is reported.
REASONS = ("body_null", "not_json", "no_daily", "missing_array", "length_mismatch", "bad_date", "bad_value")

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _arr(name: str) -> str:
    return f"__a_{name}"


def _bad_date(t: Column) -> Column:
    """Not a ``yyyy-MM-dd`` text naming a real calendar day (the pattern makes the cast strict)."""
    return t.isNull() | ~t.rlike(_DATE_TEXT) | t.try_cast("date").isNull()


def _bad_number(e: Column) -> Column:
    return e.isNotNull() & F.coalesce(F.abs(e.try_cast("double")) == float("inf"), F.lit(True))


# A body is parsed as the first of two elements; the second holds a mark that no body can know. So it comes out in
# its place only if the body is one whole JSON value with nothing after it.
_MARK = f"m{uuid.uuid4().hex}"
_END = f',{{"{_MARK}":"1"}}]'
_FAST_SCHEMA = (
    f"struct<{_MARK}: array<struct<daily: struct<time: array<string>, "
    + ", ".join(f"{m}: array<double>" for m in STORED_MEASURES)
    + f">, {_MARK}: string>>, __corrupt: string>"
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _slow_path(body: Column) -> Column:
    """Reason and arrays of a body the typed parse could not accept, member by member.

    The body is read as a map of member texts and ``daily`` again as a map, so
    each failure can be named. Measure arrays are read as element texts: a JSON
    string element keeps its quotes in the member text, so any quote in a
    measure array marks a non-number (a NaN token is written back quoted too).
    """
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(_END)), "array<map<string,string>>", _STRICT)
    top = F.when((F.size(parts) == 2) & F.try_element_at(parts, F.lit(2)).getItem(_MARK).isNotNull(), F.try_element_at(parts, F.lit(1)))
    daily = F.from_json(top.getItem("daily"), "map<string,string>")
    raw = {n: daily.getItem(n) for n in DAILY_ARRAYS}
    arrays = {n: F.from_json(raw[n], "array<string>") for n in DAILY_ARRAYS}
    missing = F.lit(False)
    for a in arrays.values():
        missing = missing | a.isNull()
    sizes = [F.size(arrays[n]) for n in DAILY_ARRAYS]
    mismatch = F.lit(False)
    for size in sizes[1:]:
        mismatch = mismatch | (size != sizes[0])
    bad_value = F.lit(False)
    for n in STORED_MEASURES:
        bad_value = bad_value | raw[n].contains('"') | F.exists(arrays[n], _bad_number)
    reason = (
        F.when(body.isNull(), F.lit(REASONS[0]))
        .when(top.isNull(), F.lit(REASONS[1]))
        .when(daily.isNull(), F.lit(REASONS[2]))
        .when(missing, F.lit(REASONS[3]))
        .when(mismatch, F.lit(REASONS[4]))
        .when(F.exists(arrays["time"], _bad_date), F.lit(REASONS[5]))
        .when(bad_value, F.lit(REASONS[6]))
    )
    return F.struct(
        reason.alias("reason"),
        arrays["time"].alias("time"),
        *[F.transform(arrays[m], lambda e: e.try_cast("double")).alias(m) for m in STORED_MEASURES],
    )


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and the parsed arrays to each response.

    Only responses with HTTP status 200 are considered. Each body is parsed once
    with the expected types; a body that parses cleanly, holds all seven arrays
    with equal lengths, real dates and no NaN is accepted at once. Only the
    others (a few percent) take the slower member-by-member path that names the
    first failing reason, so the cost is one typed parse per response.
    """
    ok = payloads.where(F.col("http_status") == 200)
    marked = F.concat(F.lit(f'{{"{_MARK}":['), "body", F.lit(_END + "}"))
    fast = F.from_json(marked, _FAST_SCHEMA, {"columnNameOfCorruptRecord": "__corrupt", **_STRICT})
    staged = ok.select("payload_id", "run_id", "location_id", "body", fast.alias("__w")).select(
        "*", F.struct(F.when((F.size(f"__w.{_MARK}") == 2) & F.try_element_at(f"__w.{_MARK}", F.lit(2)).getField(_MARK).isNotNull(),
                        F.try_element_at(f"__w.{_MARK}", F.lit(1))).getField("daily").alias("daily"),
                      F.col("__w.__corrupt").alias("__corrupt")).alias("__f"))
    arrays = {n: F.col(f"__f.daily.{n}") for n in DAILY_ARRAYS}
    accepted = F.col("body").isNotNull() & F.col("__f.__corrupt").isNull() & F.col("__f.daily").isNotNull()
    for a in arrays.values():
        accepted = accepted & a.isNotNull()
    for n in STORED_MEASURES:
        has_nan = F.exists(arrays[n], lambda e: F.coalesce(F.isnan(e) | (F.abs(e) == float("inf")), F.lit(False)))
        accepted = accepted & (F.size(arrays[n]) == F.size(arrays["time"])) & ~has_nan
    accepted = F.coalesce(accepted & ~F.exists(arrays["time"], _bad_date), F.lit(False))
    checked = staged.select(
        "payload_id", "run_id", "location_id", "__f", accepted.alias("__fast"), "body",
    ).select(
        "payload_id", "run_id", "location_id", "__f", "__fast",
        F.when(~F.col("__fast"), _slow_path(F.col("body"))).alias("__s"),
    )
    pick = {n: F.when(F.col("__fast"), F.col(f"__f.daily.{n}")).otherwise(F.col(f"__s.{n}")) for n in DAILY_ARRAYS}
    return checked.select(
        "payload_id", "run_id", "location_id",
        F.when(F.col("__fast"), F.lit(None).cast("string")).otherwise(F.col("__s.reason")).alias("reason"),
        *[pick[n].alias(_arr(n)) for n in DAILY_ARRAYS],
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected responses with their first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select("payload_id", "run_id", "location_id", "reason")


def payload_validation(payloads: DataFrame) -> DataFrame:
    """Responses with status 200 whose body cannot become daily rows, one reason each."""
    return rejected(parse_bodies(payloads))


def rows_from_parsed(parsed: DataFrame) -> DataFrame:
    """Zip the arrays of accepted responses into daily rows, sunshine in hours."""
    zipped = F.arrays_zip(*[F.col(_arr(n)).alias(n) for n in DAILY_ARRAYS])
    accepted = parsed.where(F.col("reason").isNull()).select("payload_id", "location_id", F.inline(zipped))
    return accepted.select(
        "payload_id",
        "location_id",
        F.to_date("time", "yyyy-MM-dd").alias("date"),
        *[nan_to_null(m).alias(m) for m in MEASURES],
        sunshine_hours("sunshine_duration").alias("sunshine_hours"),
    )


def payload_to_rows(payloads: DataFrame) -> DataFrame:
    """Daily rows of every accepted response; empty arrays give no rows."""
    return rows_from_parsed(parse_bodies(payloads))
