"""Raw CSV files held as text: header normalisation, typed rows and an audit.

Each file's text is split into lines inside the JVM; columns bind by the
normalised header name, never by position, so files with reordered, renamed
(case, spaces) or missing columns are read correctly or rejected whole.
Everything is built from array and string functions, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero.functions.rounding import sunshine_hours
from aguacero.sources.tables import MEASURES

# Columns every file must carry, besides one of the two sunshine columns.
REQUIRED = ("date", *MEASURES)
SUNSHINE_COLUMNS = ("sunshine_hours", "sunshine_duration")
# Cell texts read as missing.
MISSING_MARKERS = ("", "NA", "NaN")


def normalize_name(name: Column) -> Column:
    """Lower-case and turn every single space into ``_``; nothing is trimmed."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def file_lines(content: Column) -> Column:
    """Lines of a file text without line endings; a final empty line is dropped."""
    lines = F.transform(F.split(content, "\n"), lambda s: F.regexp_replace(s, "\r$", ""))
    last_empty = F.element_at(lines, -1) == F.lit("")
    return F.when(last_empty, F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)


def _with_header(csv_files: DataFrame) -> DataFrame:
    lines = file_lines(F.col("content"))
    return csv_files.select(
        "file_id",
        "location_id",
        F.col("content"),
        lines.alias("__lines"),
    ).select(
        "*",
        F.split(F.coalesce(F.try_element_at("__lines", F.lit(1)), F.lit("")), ",").alias("__names"),
    ).select(
        "*",
        F.transform("__names", normalize_name).alias("__header"),
    )


def normalize_names(csv_files: DataFrame) -> DataFrame:
    """One row per file and header field with its normalised name and a collision flag."""
    h = _with_header(csv_files)
    fields = h.select("file_id", "__header", F.posexplode("__names").alias("position", "original"))
    norm = normalize_name(F.col("original"))
    return fields.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "original",
        norm.alias("normalized"),
        (F.size(F.filter("__header", lambda x: x == norm)) > 1).alias("collides"),
    )


def _missing_required(header: Column) -> Column:
    needed = [F.when(~F.array_contains(header, F.lit(c)), F.lit(c)) for c in REQUIRED]
    has_sun = F.array_contains(header, F.lit(SUNSHINE_COLUMNS[0])) | F.array_contains(
        header, F.lit(SUNSHINE_COLUMNS[1]))
    needed.append(F.when(~has_sun, F.lit("sunshine")))
    return F.array_sort(F.filter(F.array(*needed), lambda x: x.isNotNull()))


def csv_header_audit(csv_files: DataFrame) -> DataFrame:
    """Per file: normalised header, missing required columns, line counts and line endings."""
    h = _with_header(csv_files)
    data = F.slice("__lines", 2, F.greatest(F.size("__lines") - 1, F.lit(0)))
    return h.select(
        "file_id",
        "location_id",
        F.col("__header").alias("header"),
        _missing_required(F.col("__header")).alias("missing"),
        F.array_contains("__header", F.lit("sunshine_duration")).alias("sunshine_seconds"),
        F.size(data).cast("long").alias("lines"),
        (F.size(data) - F.size(F.array_distinct(data))).cast("long").alias("repeated_lines"),
        F.col("content").contains("\r\n").alias("crlf"),
    )


def _cell(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    text = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    return F.when(~text.isin(*MISSING_MARKERS), text)


def _number(fields: Column, header: Column, name: str) -> Column:
    return _cell(fields, header, name).try_cast("double")


def scan_files(csv_files: DataFrame) -> DataFrame:
    """One row per file with its lines, normalised header and missing required columns.

    ``missing`` is empty for files that can be read; :func:`csv_scan` reads those
    and :func:`rejected_files` reports the others.
    """
    h = _with_header(csv_files).select(
        "file_id", "location_id", "__lines", "__header",
        _missing_required(F.col("__header")).alias("missing"),
    )
    return h


def csv_scan(csv_files: DataFrame) -> DataFrame:
    """Typed daily rows of every file carrying all required columns, repeated lines kept."""
    h = scan_files(csv_files).where(F.size("missing") == 0)
    lines = h.select(
        "file_id", "location_id", "__header",
        F.explode(F.slice("__lines", 2, F.greatest(F.size("__lines") - 1, F.lit(0)))).alias("__line"),
    )
    fields = F.split(F.col("__line"), ",")
    header = F.col("__header")
    hours = F.coalesce(
        F.when(F.array_contains(header, F.lit("sunshine_hours")), _number(fields, header, "sunshine_hours")),
        F.when(~F.array_contains(header, F.lit("sunshine_hours")),
               sunshine_hours(_number(fields, header, "sunshine_duration"))),
    )
    return lines.select(
        "file_id",
        "location_id",
        F.try_to_date(_cell(fields, header, "date"), "yyyy-MM-dd").alias("date"),
        *[_number(fields, header, m).alias(m) for m in MEASURES],
        hours.alias("sunshine_hours"),
        _number(fields, header, "snowfall_sum").alias("snowfall_sum"),
    )


def rejected_files(csv_files: DataFrame) -> DataFrame:
    """Files lacking a required column, with the missing names."""
    return scan_files(csv_files).where(F.size("missing") > 0).select("file_id", "location_id", "missing")
