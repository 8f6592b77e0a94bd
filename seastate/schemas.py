"""Table schemas, keys and column names shared by every layer.

Schemas are declared once here and never inferred, so a snapshot with a
missing or extra column cannot silently change a bronze table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty observation measures, in bronze column order.
OBSERVATION_MEASURES = (
    "wdir", "wspd", "gst", "pres", "atmp", "wtmp", "dewp", "vis", "ptdy", "tide",
    "wvht", "swh", "swp", "wwh", "wwp", "swd", "wwd", "steepness", "apd", "mwd",
)
# Measures that hold compass labels or class names rather than numbers.
OBSERVATION_TEXT_MEASURES = ("swd", "wwd", "steepness")

# Feed field name -> bronze column name, for both text feeds and snapshots.
FEED_FIELD_TO_COLUMN = {
    "WDIR": "wdir", "WSPD": "wspd", "GST": "gst", "PRES": "pres", "ATMP": "atmp",
    "WTMP": "wtmp", "DEWP": "dewp", "VIS": "vis", "PTDY": "ptdy", "TIDE": "tide",
    "WVHT": "wvht", "SwH": "swh", "SwP": "swp", "WWH": "wwh", "WWP": "wwp",
    "SwD": "swd", "WWD": "wwd", "STEEPNESS": "steepness", "APD": "apd", "MWD": "mwd",
}
# Fields whose values are labels, so they are never parsed as numbers.
TEXT_FEED_FIELDS = ("SwD", "WWD", "STEEPNESS")
# Fields the wave (spec) feed owns; the met (txt) feed's copies are ignored.
WAVE_FEED_OWNED_FIELDS = ("WVHT", "APD", "MWD")

# The nine hourly forecast variables, in bronze column order.
FORECAST_VARIABLES = (
    "wave_height", "wave_direction", "wave_period",
    "swell_wave_height", "swell_wave_period", "swell_wave_direction",
    "wind_wave_height", "wind_wave_period", "wind_wave_direction",
)

OBSERVATION_KEY = ("station_id", "timestamp")
FORECAST_KEY = ("latitude", "longitude", "forecast_issued_at", "valid_time")
# Version order of bronze rows: the greatest tuple is the latest load.
LOAD_ORDER = ("_loaded_at", "_source_file", "_source_row")

# Steepness classes a silver observation may carry (NULL is also accepted).
STEEPNESS_CLASSES = ("SWELL", "VERY_STEEP", "STEEP", "AVERAGE")


def _measure_type(name: str) -> T.DataType:
    return T.StringType() if name in OBSERVATION_TEXT_MEASURES else T.DoubleType()


OBSERVATION_FIELDS = [T.StructField("station_id", T.StringType()),
                      T.StructField("timestamp", T.TimestampNTZType())] + [
    T.StructField(m, _measure_type(m)) for m in OBSERVATION_MEASURES]

LOAD_FIELDS = [T.StructField("_loaded_at", T.TimestampNTZType()),
               T.StructField("_source_file", T.StringType()),
               T.StructField("_source_row", T.LongType())]

SILVER_OBSERVATIONS = T.StructType(OBSERVATION_FIELDS)
RAW_BUOY_OBSERVATIONS = T.StructType(OBSERVATION_FIELDS + LOAD_FIELDS)

FORECAST_FIELDS = [T.StructField("latitude", T.DoubleType()),
                   T.StructField("longitude", T.DoubleType()),
                   T.StructField("forecast_issued_at", T.TimestampNTZType()),
                   T.StructField("valid_time", T.TimestampNTZType())] + [
    T.StructField(v, T.DoubleType()) for v in FORECAST_VARIABLES]

SILVER_FORECASTS = T.StructType(FORECAST_FIELDS)
RAW_MARINE_FORECASTS = T.StructType(FORECAST_FIELDS + LOAD_FIELDS)

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("water_depth_m", T.DoubleType()),
    T.StructField("deployed_on", T.DateType()),
])

BUOY_FEEDS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("pulled_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

FORECAST_PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("pulled_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# Landed observation snapshot rows: feed-case names, zone-aware time.
BUOY_SNAPSHOTS = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(f, T.StringType() if f in TEXT_FEED_FIELDS else T.DoubleType())
       for f in ("WDIR", "WSPD", "GST", "PRES", "ATMP", "WTMP", "DEWP", "VIS", "PTDY",
                 "TIDE", "WVHT", "SwH", "SwP", "WWH", "WWP", "SwD", "WWD", "STEEPNESS",
                 "APD", "MWD", "DPD")])

FORECAST_SNAPSHOTS = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("latitude", T.DoubleType()),
     T.StructField("longitude", T.DoubleType()),
     T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(v, T.DoubleType()) for v in FORECAST_VARIABLES])

# Parsed-feed rows, before the load columns are stamped.
INGESTED_OBSERVATIONS = T.StructType(
    [T.StructField("station_id", T.StringType()),
     T.StructField("pulled_at", T.TimestampNTZType()),
     T.StructField("timestamp", T.TimestampNTZType())]
    + [T.StructField(m, _measure_type(m)) for m in OBSERVATION_MEASURES])

TABLE_SCHEMAS = {
    "stations": STATIONS,
    "buoy_feeds": BUOY_FEEDS,
    "forecast_pulls": FORECAST_PULLS,
    "buoy_snapshots": BUOY_SNAPSHOTS,
    "forecast_snapshots": FORECAST_SNAPSHOTS,
    "raw_buoy_observations": RAW_BUOY_OBSERVATIONS,
    "raw_marine_forecasts": RAW_MARINE_FORECASTS,
}
