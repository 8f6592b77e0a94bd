"""Builders for small hand-made rows used across tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seastate.schemas import (
    OBSERVATION_MEASURES, RAW_BUOY_OBSERVATIONS, RAW_MARINE_FORECASTS, STATIONS,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def raw_obs(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Bronze observation rows; unspecified measures are NULL."""
    out = []
    for r in rows:
        out.append(tuple(r.get(f.name) for f in RAW_BUOY_OBSERVATIONS.fields))
    return spark.createDataFrame(out, RAW_BUOY_OBSERVATIONS)


def raw_fc(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = []
    for r in rows:
        out.append(tuple(r.get(f.name) for f in RAW_MARINE_FORECASTS.fields))
    return spark.createDataFrame(out, RAW_MARINE_FORECASTS)


def stations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Stations from (station_id, latitude, longitude[, time_zone])."""
    full = [(r[0], None, r[1], r[2], r[3] if len(r) > 3 else None, None, None) for r in rows]
    return spark.createDataFrame(full, STATIONS)


def obs_row(station: str, when: str, loaded: str, source: str = "f", row: int = 0,
            **measures) -> dict:
    d = {"station_id": station, "timestamp": ts(when) if when else None,
         "_loaded_at": ts(loaded), "_source_file": source, "_source_row": row}
    for m in OBSERVATION_MEASURES:
        if m in measures:
            d[m] = measures[m]
    return d


def fc_row(lat: float, lon: float, issued: str, valid: str, loaded: str, source: str = "f",
           row: int = 0, **values) -> dict:
    d = {"latitude": lat, "longitude": lon, "forecast_issued_at": ts(issued),
         "valid_time": ts(valid) if valid else None, "_loaded_at": ts(loaded),
         "_source_file": source, "_source_row": row}
    d.update(values)
    return d


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
