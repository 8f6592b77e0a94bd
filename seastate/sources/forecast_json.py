"""Landed forecast JSON responses: validate, flatten, quarantine.

A response holds parallel arrays under ``hourly``: ``time`` plus up to nine
variables. Bodies are parsed once into Spark's VARIANT type, so invalid JSON
is told apart from valid JSON of the wrong shape without a Python parser,
and each array is read with ``try_variant_get`` (integers become doubles,
absent arrays NULL). Rows come from ``posexplode`` over ``time`` and
positional ``get`` on every variable, never from ``arrays_zip``, which would
hide a missing or short array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators.payloads import first_landed_copy
from seastate.schemas import FORECAST_VARIABLES

# Reject reasons, in the order a pull is tested.
NULL_BODY = "null_body"
BAD_JSON = "bad_json"
NO_HOURLY = "no_hourly"
LENGTH_MISMATCH = "length_mismatch"

# Marks the end of a body while it is parsed.
_END = "~end~"


def dedupe_pulls(pulls: DataFrame) -> DataFrame:
    """One pull per distinct (latitude, longitude, pulled_at, body), keeping the
    smallest ``pull_id``."""
    return first_landed_copy(pulls, ["latitude", "longitude", "pulled_at", "body"], "pull_id")


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Each pull with its ``time`` array, variable arrays and reject ``reason``."""
    ident = ["pull_id", "latitude", "longitude", "pulled_at"]
    # A response may repeat a key, which JSON allows.
    pulls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. As the first of exactly two array
    # elements, a body with anything behind its value is told from a valid one.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END}"]')))
    docs = pulls.select(*ident, F.col("body").isNull().alias("_null"), wrapped.alias("_doc"))
    whole = (F.coalesce(F.try_variant_get("_doc", "$[1]", "string") == _END, F.lit(False))
             & F.try_variant_get("_doc", "$[2]", "variant").isNull())
    parsed = docs.select(
        *ident, "_null", (~whole).alias("_bad"),
        F.try_variant_get("_doc", "$[0].hourly.time", "array<string>").alias("_time"),
        *[F.try_variant_get("_doc", f"$[0].hourly.{v}", "array<double>").alias(v)
          for v in FORECAST_VARIABLES])
    n = F.size("_time")
    mismatch = F.exists(
        F.array(*[F.coalesce(F.size(v) != n, F.lit(False)) for v in FORECAST_VARIABLES]),
        lambda x: x)
    reason = (F.when(F.col("_null"), F.lit(NULL_BODY))
              .when(F.col("_bad"), F.lit(BAD_JSON))
              .when(F.col("_time").isNull(), F.lit(NO_HOURLY))
              .when(mismatch, F.lit(LENGTH_MISMATCH)))
    # The arrays and reason come out of a one-row generator, so a filter on
    # the reason stays above it: pushed below the projections with aliases
    # inlined, it would parse the JSON body once per reference.
    checked = F.inline(F.array(F.struct(
        "_time", *FORECAST_VARIABLES, reason.alias("reason"))))
    return parsed.select(*ident, checked)


def pull_rejects(pulls: DataFrame) -> DataFrame:
    """Every pull whose body cannot be flattened, with the reason."""
    return (parse_pulls(pulls).where(F.col("reason").isNotNull())
            .select("pull_id", "latitude", "longitude", "pulled_at", "reason"))


FLAT_COLUMNS = ["latitude", "longitude", "forecast_issued_at", "valid_time",
                *FORECAST_VARIABLES]


def flatten_pulls(parsed: DataFrame) -> DataFrame:
    """One row per hour of every accepted pull.

    Location is the requested location of the pull row, never the
    response's own coordinates; the issue time is the pull time.
    """
    ok = parsed.where(F.col("reason").isNull())
    hours = ok.select("*", F.posexplode("_time").alias("_i", "_t"))
    return hours.select(
        "latitude", "longitude", F.col("pulled_at").alias("forecast_issued_at"),
        F.col("_t").try_cast("timestamp_ntz").alias("valid_time"),
        *[F.get(F.col(v), F.col("_i")).alias(v) for v in FORECAST_VARIABLES])


def pull_row_counts(parsed: DataFrame) -> DataFrame:
    """Hourly rows each pull yields (0 for a rejected pull), with its reason."""
    return parsed.select("pull_id", "latitude", "longitude", "pulled_at", "reason",
                         F.when(F.col("reason").isNull(), F.size("_time"))
                         .otherwise(F.lit(0)).cast("bigint").alias("rows"))


def ingest_forecast_pulls(pulls: DataFrame) -> DataFrame:
    """Landed forecast responses to one row per location, issue and valid hour."""
    return flatten_pulls(parse_pulls(dedupe_pulls(pulls))).select(*FLAT_COLUMNS)


# --- The same results in SQL over the tables registered under their names. ---

_PARSED_PULLS_SQL = """
SELECT *, CASE
    WHEN body IS NULL THEN 'null_body'
    WHEN NOT json_valid(body) THEN 'bad_json'
    WHEN coalesce(json_type(body, '$.hourly'), '') <> 'OBJECT'
      OR coalesce(json_type(body, '$.hourly.time'), '') <> 'ARRAY' THEN 'no_hourly'
    WHEN """ + " OR ".join(
    f"(json_type(body, '$.hourly.{v}') = 'ARRAY' AND json_array_length(body, '$.hourly.{v}')"
    f" <> json_array_length(body, '$.hourly.time'))" for v in FORECAST_VARIABLES) + """
      THEN 'length_mismatch' END AS reason
FROM {pulls}
"""

FORECAST_PULL_REJECTS_SQL = ("SELECT pull_id, latitude, longitude, pulled_at, reason FROM ("
                             + _PARSED_PULLS_SQL.format(pulls="forecast_pulls")
                             + ") r WHERE reason IS NOT NULL")

FORECAST_FEED_INGEST_SQL = """
WITH d AS (
  SELECT min(pull_id) AS pull_id, latitude, longitude, pulled_at, body
  FROM forecast_pulls GROUP BY latitude, longitude, pulled_at, body),
ok AS (SELECT * FROM (""" + _PARSED_PULLS_SQL.format(pulls="d") + """) r
       WHERE reason IS NULL),
hours AS (
  SELECT *, unnest(range(0, CAST(json_array_length(body, '$.hourly.time') AS BIGINT))) AS i FROM ok)
SELECT latitude, longitude, pulled_at AS forecast_issued_at,
  TRY_CAST(json_extract_string(body, '$.hourly.time[' || i || ']') AS TIMESTAMP)
    AS valid_time,
  """ + ",\n  ".join(
    f"CASE WHEN json_type(body, '$.hourly.{v}') = 'ARRAY' THEN TRY_CAST("
    f"json_extract_string(body, '$.hourly.{v}[' || i || ']') AS DOUBLE) END AS {v}"
    for v in FORECAST_VARIABLES) + """
FROM hours
"""
