"""Render generated rows as landed payloads, ingest them, get the same rows back."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from seastate.schemas import BUOY_FEEDS, FORECAST_PULLS, FORECAST_VARIABLES
from seastate.sources import buoy_text, forecast_json

PULL = dt.datetime(2024, 5, 2, 12, 30, 11)
MET_FIELDS = ["WDIR", "WSPD", "GST", "PRES", "ATMP", "WTMP", "DEWP", "VIS", "PTDY", "TIDE"]
WAVE_FIELDS = ["WVHT", "SwH", "SwP", "WWH", "WWP", "SwD", "WWD", "STEEPNESS", "APD", "MWD"]
LABELS = ["N", "SW", "WNW", "SWELL", "STEEP"]

measure = st.one_of(st.none(), st.integers(min_value=-9999, max_value=99999).map(
    lambda i: i / 100))
label = st.one_of(st.none(), st.sampled_from(LABELS))


def _row(draw_values, minute):
    return {"t": dt.datetime(2024, 5, 1, minute // 60, minute % 60), **draw_values}


@st.composite
def observation_rows(draw):
    minutes = draw(st.lists(st.integers(min_value=0, max_value=1439), min_size=1,
                            max_size=30, unique=True))
    rows = []
    for m in minutes:
        values = {f: draw(label if f in ("SwD", "WWD", "STEEPNESS") else measure)
                  for f in MET_FIELDS + WAVE_FIELDS}
        rows.append(_row(values, m))
    return rows


def _token(v):
    if v is None:
        return "MM"
    return v if isinstance(v, str) else f"{v:.2f}"


def _body(rows, fields, crlf):
    end = "\r\n" if crlf else "\n"
    lines = ["#YY  MM DD hh mm " + " ".join(fields), "#yr  mo dy hr mn units"]
    for r in rows:
        t = r["t"]
        lines.append(f"{t.year} {t.month:02d} {t.day:02d} {t.hour:02d} {t.minute:02d} "
                     + " ".join(_token(r[f]) for f in fields))
    return end.join(lines) + end


@settings(max_examples=4, deadline=None)
@given(observation_rows(), st.booleans())
def test_text_feeds_round_trip(spark, rows, crlf):
    # Made-up readings rendered as the two landed feeds of one pull.
    met = _body(rows, MET_FIELDS, crlf)
    wave = _body(list(reversed(rows)), WAVE_FIELDS, crlf)
    df = spark.createDataFrame([(1, "S1", "txt", PULL, met), (2, "S1", "spec", PULL, wave)],
                               BUOY_FEEDS)
    got = {r["timestamp"]: r for r in buoy_text.ingest_buoy_feeds(df).collect()}
    assert len(got) == len(rows)
    names = dict(buoy_text.FEED_FIELD_TO_COLUMN)
    for r in rows:
        out = got[r["t"]]
        for f in MET_FIELDS + WAVE_FIELDS:
            assert out[names[f]] == r[f], (f, out[names[f]], r[f])


forecast_value = st.one_of(st.none(), st.integers(min_value=0, max_value=40000).map(
    lambda i: i / 100), st.integers(min_value=0, max_value=360))


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=72), st.data(), st.booleans())
def test_forecast_json_round_trip(spark, hours, data, pretty):
    start = dt.datetime(2024, 5, 1)
    times = [start + dt.timedelta(hours=h) for h in range(hours)]
    present = data.draw(st.lists(st.sampled_from(FORECAST_VARIABLES), unique=True))
    arrays = {v: data.draw(st.lists(forecast_value, min_size=hours, max_size=hours))
              for v in present}
    body = json.dumps({"latitude": 1.23, "hourly_units": {"time": "iso8601"},
                       "hourly": {"time": [t.strftime("%Y-%m-%dT%H:%M") for t in times],
                                  **arrays}}, indent=2 if pretty else None)
    df = spark.createDataFrame([(7, 33.4, -118.0, PULL, body)], FORECAST_PULLS)
    got = sorted(forecast_json.ingest_forecast_pulls(df).collect(),
                 key=lambda r: r["valid_time"])
    assert [r["valid_time"] for r in got] == times
    for i, r in enumerate(got):
        assert (r["latitude"], r["longitude"], r["forecast_issued_at"]) == (33.4, -118.0, PULL)
        for v in FORECAST_VARIABLES:
            want = arrays[v][i] if v in arrays else None
            assert r[v] == (None if want is None else float(want)), v
