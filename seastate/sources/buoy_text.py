"""Landed buoy text feeds: parse, quarantine, merge the two feeds of a pull.

A payload is a whitespace table: line 1 is the header (``#YY MM DD hh mm``
then field names), line 2 a units line to skip, then data lines. Each
payload row is split into lines with ``posexplode``, so a payload is parsed
inside one task and nothing passes through Python: fields are found by
their position in the header array (case-sensitive, which keeps month
``MM`` and minute ``mm`` apart), checked, and cast with ``try_`` functions
so a bad line is quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.operators.payloads import first_landed_copy
from seastate.schemas import (
    FEED_FIELD_TO_COLUMN, OBSERVATION_MEASURES, TEXT_FEED_FIELDS, WAVE_FEED_OWNED_FIELDS,
)

MET_FEED = "txt"
WAVE_FEED = "spec"
# Tokens that mean "no value" in a data line.
MISSING_TOKENS = ("MM", "N/A")
# Header names of the five time fields: year, month, day, hour, minute (UTC).
TIME_FIELDS = ("YY", "MM", "DD", "hh", "mm")
# A decimal number: optional sign, digits with an optional fraction.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_TOKEN = r"\S+"
# One field of a line that must be numeric: a decimal number or a missing marker.
_NUMERIC_FIELD = r"(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)|MM|N/A)"

# Reject reasons, in the order lines are tested.
EMPTY_PAYLOAD = "empty_payload"
BAD_TOKEN_COUNT = "bad_token_count"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"


def dedupe_payloads(feeds: DataFrame) -> DataFrame:
    """One payload per distinct (station_id, feed, pulled_at, body), keeping the
    smallest ``payload_id``."""
    return first_landed_copy(feeds, ["station_id", "feed", "pulled_at", "body"], "payload_id")


def header_tokens(body: Column) -> Column:
    """Field names of line 1, without its leading ``#``, in order and case."""
    first = F.regexp_extract(body, r"^([^\n]*)", 1)
    return F.regexp_extract_all(F.regexp_replace(first, r"^#", ""), F.lit(_TOKEN), 0)


# Every field looked up by name. Position columns are named by index, not by
# field name: column names are case-insensitive, and month ``MM`` and minute
# ``mm`` would collide.
_LOOKUP_FIELDS = (*TIME_FIELDS, *FEED_FIELD_TO_COLUMN)


def _position_column(name: str) -> str:
    return f"_at{_LOOKUP_FIELDS.index(name)}"


def _field(tokens: Column, name: str) -> Column:
    """The token under header field ``name``, using the field's 0-based index,
    computed once per payload; ``get`` gives NULL when the header lacks it."""
    return F.get(tokens, F.col(_position_column(name)))


def _value(tokens: Column, numbers: Column, name: str) -> Column:
    """A measure under its field: text fields with missing markers nulled;
    numbers from the line's tokens cast once to ``array<double>`` by
    ``try_cast``, which also turns a missing marker into NULL.

    Each line evaluates about thirty of these in one generated method, so
    each is one array lookup: a method over the JIT's size limit would run
    as interpreted bytecode.
    """
    if name in TEXT_FEED_FIELDS:
        tok = _field(tokens, name)
        return F.when(~tok.isin(*MISSING_TOKENS), tok)
    return _field(numbers, name)


def parse_feed_lines(payloads: DataFrame) -> DataFrame:
    """Every data line of every payload, checked, with its values by field.

    Output: payload identity, ``line_no`` (1-based, split on LF), ``reason``
    (NULL when accepted), ``header``, ``timestamp`` and the twenty measures
    under their bronze names (NULL when missing or absent). A payload with a
    NULL body or no data line gives one row with ``line_no`` NULL and reason
    ``empty_payload``.
    """
    ident = ["payload_id", "station_id", "feed", "pulled_at"]
    all_lines = F.split(F.col("body"), "\n")
    data_lines = F.filter(F.slice(all_lines, 3, F.greatest(F.size(all_lines), F.lit(0))),
                          lambda line: ~line.rlike(r"^\s*$"))
    with_header = payloads.withColumns({
        "header": header_tokens(F.col("body")),
        "_empty": F.col("body").isNull() | (F.coalesce(F.size(data_lines), F.lit(0)) == 0),
    })
    # One pattern per payload for a whole well-formed line: each field is a
    # number (or missing marker) except the label fields, which are free text.
    # It is built once per payload; lines then need a single regex match, and
    # the compiled pattern is reused across a payload's consecutive lines.
    line_shape = F.concat(
        F.lit(r"^\s*"),
        F.array_join(F.transform(F.col("header"), lambda h: F.when(
            h.isin(*TEXT_FEED_FIELDS), F.lit(_TOKEN)).otherwise(F.lit(_NUMERIC_FIELD))),
            r"\s+"),
        F.lit(r"\s*$"))
    fields = _LOOKUP_FIELDS
    positions = [(F.array_position(F.col("header"), F.lit(f)).cast("int") - 1)
                 .alias(_position_column(f)) for f in fields]
    # Positions and shape are columns of the payload row before the explode, so
    # they are computed once per payload rather than inside the generator.
    lines = (with_header.where(~F.col("_empty")).select(*ident, "body", "header",
                                                         line_shape.alias("_shape"), *positions)
             .select(*ident, "header", "_shape", *[_position_column(f) for f in fields],
                     F.posexplode(F.split(F.col("body"), "\n")).alias("_pos", "_line"))
             .where((F.col("_pos") >= 2) & ~F.col("_line").rlike(r"^\s*$")))

    tokens = F.regexp_extract_all(F.col("_line"), F.lit(_TOKEN), 0)
    lines = lines.select(*ident, "header", *[_position_column(f) for f in fields],
                         (F.col("_pos") + 1).cast("int").alias("line_no"),
                         tokens.alias("tokens"),
                         tokens.try_cast("array<double>").alias("_numbers"),
                         # Keeps the compiled pattern until it changes; RLIKE would not.
                         (F.expr("regexp_extract(_line, _shape, 0)") != "")
                         .alias("_well_formed"))
    t, h = F.col("tokens"), F.col("header")
    y, mo, d, hh, mi = [_field(t, f).try_cast("int") for f in TIME_FIELDS]
    ts = F.try_make_timestamp_ntz(y, mo, d, hh, mi, F.lit(0))
    # With the token count already equal to the header's, a line that fails
    # its payload's shape has a field that is neither a number nor a marker.
    numeric_ok = F.col("_well_formed")
    reason = (F.when(F.size(t) != F.size(h), F.lit(BAD_TOKEN_COUNT))
              .when(ts.isNull(), F.lit(BAD_DATE))
              .when(~numeric_ok, F.lit(BAD_NUMBER)))
    measures = []
    for field, column in FEED_FIELD_TO_COLUMN.items():
        measures.append(_value(t, F.col("_numbers"), field).alias(column))
    # The checked values come out of a one-row generator. A filter on them
    # (accepted or rejected lines) then stays above it instead of being pushed
    # below the projections with every alias inlined, which would repeat the
    # line tokenisation once per reference (about seven times per line).
    checked = F.inline(F.array(F.struct(reason.alias("reason"), ts.alias("timestamp"),
                                        *measures)))
    parsed = lines.select(*ident, "line_no", "header", checked).select(
        *ident, "line_no", "reason", "header", "timestamp", *OBSERVATION_MEASURES)

    # Payloads that yield no data line at all: decided per payload row, no join.
    empty = (with_header.where(F.col("_empty"))
             .select(*ident, F.lit(None).cast("int").alias("line_no"),
                     F.lit(EMPTY_PAYLOAD).alias("reason"), "header",
                     F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                     *[F.lit(None).cast(parsed.schema[c].dataType).alias(c)
                       for c in OBSERVATION_MEASURES]))
    return parsed.unionByName(empty)


def feed_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected payloads and lines with their reasons."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("payload_id", "station_id", "feed", "line_no", "reason"))


def merge_feeds(parsed: DataFrame) -> DataFrame:
    """Join the accepted met and wave lines of each pull on equal time.

    The wave feed alone supplies WVHT, APD and MWD. For any other field the
    met feed's value wins when the met header carries the field, and the
    wave feed's otherwise. Unmatched times drop; repeated lines multiply.
    """
    ok = parsed.where(F.col("reason").isNull())
    return merge_sides(ok.where(F.col("feed") == MET_FEED), ok.where(F.col("feed") == WAVE_FEED))


def merge_sides(met_lines: DataFrame, wave_lines: DataFrame) -> DataFrame:
    """Join accepted met lines with accepted wave lines of the same pull and time.

    Which fields the met header carries travels through the join as one
    ``long`` bit mask per met line instead of the header array, so the join
    shuffles a few bytes per line for it, and each merged field tests a bit.
    """
    keys = ["station_id", "pulled_at", "timestamp"]
    wave_only = {FEED_FIELD_TO_COLUMN[f] for f in WAVE_FEED_OWNED_FIELDS}
    field_of = {c: f for f, c in FEED_FIELD_TO_COLUMN.items()}
    shared = [c for c in OBSERVATION_MEASURES if c not in wave_only]
    present = sum(F.when(F.array_contains(F.col("header"), F.lit(field_of[c])),
                         F.lit(1 << bit)).otherwise(F.lit(0))
                  for bit, c in enumerate(shared)).cast("long")

    met = met_lines.select(*keys, present.alias("m_fields"),
                           *[F.col(c).alias(f"m_{c}") for c in shared])
    wave = wave_lines.select(*keys, *[F.col(c).alias(f"w_{c}") for c in OBSERVATION_MEASURES])
    joined = met.join(wave, keys)
    cols = []
    for c in OBSERVATION_MEASURES:
        if c in wave_only:
            cols.append(F.col(f"w_{c}").alias(c))
        else:
            met_has = F.shiftright(F.col("m_fields"), shared.index(c)).bitwiseAND(1) == 1
            cols.append(F.when(met_has, F.col(f"m_{c}")).otherwise(F.col(f"w_{c}")).alias(c))
    return joined.select(*keys, *cols)


def merged_keys(parsed: DataFrame) -> DataFrame:
    """The keys of the rows ``merge_feeds`` would produce (same inner join, same
    multiplicity), without building the measures: enough to count them."""
    keys = ["station_id", "pulled_at", "timestamp"]
    ok = parsed.where(F.col("reason").isNull())
    return (ok.where(F.col("feed") == MET_FEED).select(*keys)
            .join(ok.where(F.col("feed") == WAVE_FEED).select(*keys), keys))


def pull_row_counts(payloads: DataFrame, parsed: DataFrame, merged: DataFrame) -> DataFrame:
    """Accepted met lines, accepted wave lines and merged rows per pull."""
    pull = ["station_id", "pulled_at"]
    lines = (parsed.where(F.col("reason").isNull()).groupBy(*pull)
             .agg(F.count_if(F.col("feed") == MET_FEED).alias("met_rows"),
                  F.count_if(F.col("feed") == WAVE_FEED).alias("wave_rows")))
    rows = merged.groupBy(*pull).agg(F.count(F.lit(1)).alias("merged_rows"))
    pulls = payloads.select(*pull).distinct()
    return (pulls.join(lines, pull, "left").join(rows, pull, "left")
            .select(*pull, *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                             for c in ("met_rows", "wave_rows", "merged_rows")]))


def header_variants(feeds: DataFrame) -> DataFrame:
    """Header layouts per station and feed, with how often and when they were used."""
    return (feeds.where(F.col("body").isNotNull())
            .withColumn("header", header_tokens(F.col("body")))
            .groupBy("station_id", "feed", "header")
            .agg(F.count(F.lit(1)).alias("payloads"),
                 F.min("pulled_at").alias("first_pulled"),
                 F.max("pulled_at").alias("last_pulled")))


INGEST_COLUMNS = ["station_id", "pulled_at", "timestamp", *OBSERVATION_MEASURES]


def ingest_buoy_feeds(feeds: DataFrame) -> DataFrame:
    """Landed text payloads to bronze-shaped observation rows."""
    return merge_feeds(parse_feed_lines(dedupe_payloads(feeds))).select(*INGEST_COLUMNS)


# --- The same results in SQL over the tables registered under their names. ---

_FIELDS = [("wdir", "WDIR"), ("wspd", "WSPD"), ("gst", "GST"), ("pres", "PRES"),
           ("atmp", "ATMP"), ("wtmp", "WTMP"), ("dewp", "DEWP"), ("vis", "VIS"),
           ("ptdy", "PTDY"), ("tide", "TIDE"), ("wvht", "WVHT"), ("swh", "SwH"),
           ("swp", "SwP"), ("wwh", "WWH"), ("wwp", "WWP"), ("swd", "SwD"), ("wwd", "WWD"),
           ("steepness", "STEEPNESS"), ("apd", "APD"), ("mwd", "MWD")]


def _tok_sql(name: str) -> str:
    return f"tokens[list_position(header, '{name}')]"


def _val_sql(col: str, name: str) -> str:
    raw = f"CASE WHEN {_tok_sql(name)} IN ('MM', 'N/A') THEN NULL ELSE {_tok_sql(name)} END"
    return raw if name in TEXT_FEED_FIELDS else f"TRY_CAST({raw} AS DOUBLE)"


PARSED_FEED_LINES_SQL = r"""
WITH p AS (
  SELECT min(payload_id) AS payload_id, station_id, feed, pulled_at, body
  FROM buoy_feeds GROUP BY station_id, feed, pulled_at, body),
h AS (
  SELECT *, regexp_extract_all(regexp_replace(split_part(body, chr(10), 1), '^#', ''),
                               '\S+') AS header,
    string_split(body, chr(10)) AS lines
  FROM p),
e AS (
  SELECT *, body IS NULL OR len(list_filter(lines[3:], lambda x: NOT regexp_matches(x, '^\s*$')))
    = 0 AS empty FROM h),
l0 AS (SELECT *, unnest(generate_series(3, len(lines))) AS i FROM e WHERE NOT empty),
l AS (
  SELECT payload_id, station_id, feed, pulled_at, header, CAST(i AS INTEGER) AS line_no,
    regexp_extract_all(lines[i], '\S+') AS tokens
  FROM l0 WHERE NOT regexp_matches(lines[i], '^\s*$')),
t AS (
  SELECT *, try(make_timestamp(TRY_CAST(""" + _tok_sql("YY") + r""" AS BIGINT),
      TRY_CAST(""" + _tok_sql("MM") + r""" AS BIGINT), TRY_CAST(""" + _tok_sql("DD") + r"""
      AS BIGINT), TRY_CAST(""" + _tok_sql("hh") + r""" AS BIGINT),
      TRY_CAST(""" + _tok_sql("mm") + r""" AS BIGINT), 0)) AS ts
  FROM l),
c AS (
  SELECT *, CASE
    WHEN len(tokens) <> len(header) THEN 'bad_token_count'
    WHEN ts IS NULL THEN 'bad_date'
    WHEN NOT list_bool_and(list_transform(range(1, len(tokens) + 1), lambda k:
      header[k] IN ('SwD', 'WWD', 'STEEPNESS') OR tokens[k] IN ('MM', 'N/A')
      OR regexp_full_match(tokens[k], '[+-]?(\d+(\.\d*)?|\.\d+)'))) THEN 'bad_number'
    END AS reason
  FROM t)
SELECT payload_id, station_id, feed, pulled_at, line_no, reason, header, ts AS "timestamp",
  """ + ",\n  ".join(f"{_val_sql(c, n)} AS {c}" for c, n in _FIELDS) + r"""
FROM c
UNION ALL
SELECT payload_id, station_id, feed, pulled_at, NULL, 'empty_payload', header, NULL,
  """ + ", ".join("NULL" for _ in _FIELDS) + r"""
FROM e WHERE empty
"""

FEED_REJECTS_SQL = f"WITH parsed AS ({PARSED_FEED_LINES_SQL})\n" + """
SELECT payload_id, station_id, feed, line_no, reason FROM parsed WHERE reason IS NOT NULL
"""


def _merge_sql() -> str:
    cols = []
    for c, n in _FIELDS:
        if n in WAVE_FEED_OWNED_FIELDS:
            cols.append(f"w.{c} AS {c}")
        else:
            cols.append(f"CASE WHEN list_contains(m.header, '{n}') THEN m.{c} ELSE w.{c} END"
                        f" AS {c}")
    return ("SELECT m.station_id, m.pulled_at, m.\"timestamp\", " + ", ".join(cols)
            + " FROM parsed m JOIN parsed w ON m.station_id = w.station_id"
            " AND m.pulled_at = w.pulled_at AND m.\"timestamp\" = w.\"timestamp\""
            " WHERE m.feed = 'txt' AND w.feed = 'spec' AND m.reason IS NULL"
            " AND w.reason IS NULL")


BUOY_FEED_INGEST_SQL = f"WITH parsed AS ({PARSED_FEED_LINES_SQL})\n" + _merge_sql()

FEED_ROW_COUNTS_SQL = (f"WITH parsed AS ({PARSED_FEED_LINES_SQL}),\nmerged AS ({_merge_sql()})\n"
                       + """
SELECT p.station_id, p.pulled_at,
  (SELECT count(*) FROM parsed x WHERE x.station_id = p.station_id
     AND x.pulled_at = p.pulled_at AND x.feed = 'txt' AND x.reason IS NULL) AS met_rows,
  (SELECT count(*) FROM parsed x WHERE x.station_id = p.station_id
     AND x.pulled_at = p.pulled_at AND x.feed = 'spec' AND x.reason IS NULL) AS wave_rows,
  (SELECT count(*) FROM merged x WHERE x.station_id = p.station_id
     AND x.pulled_at = p.pulled_at) AS merged_rows
FROM (SELECT DISTINCT station_id, pulled_at FROM buoy_feeds) p
""")

FEED_HEADER_VARIANTS_SQL = r"""
SELECT station_id, feed,
  regexp_extract_all(regexp_replace(split_part(body, chr(10), 1), '^#', ''), '\S+') AS header,
  count(*) AS payloads, min(pulled_at) AS first_pulled, max(pulled_at) AS last_pulled
FROM buoy_feeds WHERE body IS NOT NULL GROUP BY 1, 2, 3
"""
