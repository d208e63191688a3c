"""Queries without reference SQL against plain-Python versions over the landed test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from aguacero import entrypoints
from tests.frames import assert_same_rows

NAMES = ["time", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum",
         "wind_speed_10m_max", "sunshine_duration"]
MEASURES = NAMES[1:6]
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _hours(seconds):
    if seconds is None or seconds != seconds:
        return None
    import numpy as np

    return float(np.rint(seconds / 3600 * 100) / 100) + 0.0


def _real_date(t):
    if not isinstance(t, str) or not DATE.match(t):
        return False
    try:
        dt.date.fromisoformat(t)
        return True
    except ValueError:
        return False


def _is_number(v):
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == v)


def py_reason(body):
    if body is None:
        return "body_null"
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    daily = obj.get("daily")
    if not isinstance(daily, dict):
        return "no_daily"
    if any(not isinstance(daily.get(n), list) for n in NAMES):
        return "missing_array"
    if len({len(daily[n]) for n in NAMES}) > 1:
        return "length_mismatch"
    if not all(_real_date(t) for t in daily["time"]):
        return "bad_date"
    if not all(_is_number(v) for n in NAMES[1:] for v in daily[n]):
        return "bad_value"
    return None


def _payloads(root):
    return pq.read_table(os.path.join(root, "payloads.parquet")).to_pandas()


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_payload_validation_matches_python(spark, root):
    pl = _payloads(root)
    ok = pl[pl.http_status == 200]
    expected = pd.DataFrame(
        [(r.payload_id, r.run_id, r.location_id, py_reason(r.body)) for r in ok.itertuples()],
        columns=["payload_id", "run_id", "location_id", "reason"])
    expected = expected[expected.reason.notna()]
    assert_same_rows(entrypoints.payload_validation(spark, root).toPandas(), expected.reset_index(drop=True))


def test_payload_rows_match_python(spark, root):
    rows = []
    for r in _payloads(root).itertuples():
        if r.http_status != 200 or py_reason(r.body) is not None:
            continue
        daily = json.loads(r.body)["daily"]
        for i, t in enumerate(daily["time"]):
            vals = [None if daily[m][i] is None else float(daily[m][i]) for m in MEASURES]
            rows.append((r.payload_id, r.location_id, dt.date.fromisoformat(t), *vals,
                         _hours(daily["sunshine_duration"][i])))
    expected = pd.DataFrame(rows, columns=["payload_id", "location_id", "date", *MEASURES, "sunshine_hours"])
    assert_same_rows(entrypoints.payload_to_rows(spark, root).toPandas(), expected)


def _py_csv_rows(content):
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in content.split("\n")]
    if lines and lines[-1] == "":
        lines = lines[:-1]
    header = [h.lower().replace(" ", "_") for h in lines[0].split(",")]
    need = ["date", *MEASURES]
    if any(c not in header for c in need) or not ({"sunshine_hours", "sunshine_duration"} & set(header)):
        return None
    out = []
    for line in lines[1:]:
        cells = line.split(",")

        def cell(name):
            if name not in header:
                return None
            i = header.index(name)
            v = cells[i] if i < len(cells) else None
            return None if v in (None, "", "NA", "NaN") else v

        def num(name):
            v = cell(name)
            try:
                return None if v is None else float(v)
            except ValueError:
                return None

        d = cell("date")
        try:
            day = dt.date.fromisoformat(d) if d else None
        except ValueError:
            day = None
        hours = num("sunshine_hours") if "sunshine_hours" in header else _hours(num("sunshine_duration"))
        out.append((day, *[num(m) for m in MEASURES], hours, num("snowfall_sum")))
    return out


def test_csv_scan_matches_python(spark, root):
    files = pq.read_table(os.path.join(root, "csv_files.parquet")).to_pandas()
    rows = []
    for f in files.itertuples():
        parsed = _py_csv_rows(f.content)
        if parsed is not None:
            rows += [(f.file_id, f.location_id, *r) for r in parsed]
    expected = pd.DataFrame(rows, columns=["file_id", "location_id", "date", *MEASURES, "sunshine_hours",
                                           "snowfall_sum"])
    assert_same_rows(entrypoints.csv_scan(spark, root).toPandas(), expected)


def test_csv_header_audit_matches_python(spark, root):
    files = pq.read_table(os.path.join(root, "csv_files.parquet")).to_pandas()
    got = {r.file_id: r for r in entrypoints.csv_header_audit(spark, root).collect()}
    for f in files.itertuples():
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in f.content.split("\n")]
        if lines[-1] == "":
            lines = lines[:-1]
        header = [h.lower().replace(" ", "_") for h in lines[0].split(",")]
        data = lines[1:]
        seen, repeated = set(), 0
        for ln in data:
            repeated += ln in seen
            seen.add(ln)
        g = got[f.file_id]
        assert list(g.header) == header
        assert (g.lines, g.repeated_lines, g.crlf) == (len(data), repeated, "\r\n" in f.content)
        assert g.sunshine_seconds == ("sunshine_duration" in header)


def test_payload_rejections_match_python(spark, root):
    from collections import defaultdict

    pl = _payloads(root)
    groups = defaultdict(list)
    for r in pl[pl.http_status == 200].itertuples():
        reason = py_reason(r.body)
        if reason is not None:
            groups[(r.run_id, reason)].append(r.location_id)
    expected = pd.DataFrame([(run, reason, len(locs), len(set(locs))) for (run, reason), locs in groups.items()],
                            columns=["run_id", "reason", "payloads", "locations"])
    assert_same_rows(entrypoints.payload_rejections(spark, root).toPandas(), expected)


def test_csv_rejections_match_python(spark, root):
    files = pq.read_table(os.path.join(root, "csv_files.parquet")).to_pandas()
    rows = []
    for f in files.itertuples():
        if _py_csv_rows(f.content) is None:
            lines = [ln[:-1] if ln.endswith("\r") else ln for ln in f.content.split("\n")]
            header = [h.lower().replace(" ", "_") for h in lines[0].split(",")]
            missing = [c for c in ["date", *MEASURES] if c not in header]
            if not ({"sunshine_hours", "sunshine_duration"} & set(header)):
                missing.append("sunshine")
            rows.append((f.file_id, f.location_id, sorted(missing)))
    expected = pd.DataFrame(rows, columns=["file_id", "location_id", "missing"])
    assert_same_rows(entrypoints.csv_rejections(spark, root).toPandas(), expected)
