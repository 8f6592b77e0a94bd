"""Parse landed payloads continuously as they arrive.

Landed payload rows stream in from Parquet files in any order. The two
feeds of a buoy pull may land arbitrarily far apart, so no watermark can
bound how long a line must wait for its partner; instead of holding every
line in executor state, the buoy stream keeps its lines in a stored table
partitioned by pull date and merges each micro-batch against the dates it
touches. Forecast pulls need no pairing: repeats are dropped with streaming
deduplication (its state holds one small identity per pull) and rows go to
file sinks whose commit logs, with the checkpoints, make restarts neither
lose nor repeat rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.schemas import BUOY_FEEDS, FORECAST_PULLS
from seastate.sources import buoy_text, forecast_json
from seastate.storage import cut_lineage
from seastate.streaming.dated import DatedTable


def _stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None
            ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _sink(df: DataFrame, path: str, checkpoint: str) -> None:
    query = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


# Reason value of the one marker row stored per registered payload.
REGISTERED = "registered"
# Identity of a landed payload: repeats under a new payload_id share it.
_PAYLOAD_IDENTITY = ["station_id", "feed", "pulled_at", "_digest"]


def _stored_lines_schema(spark: SparkSession):
    probe = spark.createDataFrame([], BUOY_FEEDS)
    parsed = buoy_text.parse_feed_lines(probe)
    return T.StructType(parsed.schema.fields + [
        T.StructField("_digest", T.StringType()), T.StructField("_batch", T.LongType())])


def stream_buoy_feeds(spark: SparkSession, landing: str, out_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Process every newly landed payload file: merged rows and quarantined rejects.

    State lives in storage, not in executor memory: a table of every
    registered payload's accepted lines (plus one marker row per payload),
    partitioned by pull date. Each micro-batch reads only the pull dates it
    touches, drops payloads already registered (repeats under a new id add
    nothing), parses the rest and pairs their lines with the stored lines of
    the same pulls, so the two feeds of a pull meet however far apart they
    land. Outputs go to the batch's own folders before the state commits; a
    replayed batch whose state was already committed is recognised and
    skipped, and one whose state was not is recomputed identically.
    Writes ``observations`` and ``rejects`` under ``out_dir``.
    """
    state = DatedTable(spark, os.path.join(out_dir, "_state_lines"),
                           _stored_lines_schema(spark),
                           lambda df: F.col("pulled_at").cast("date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("_digest", F.coalesce(F.sha2(F.col("body"), 256), F.lit("")))
        parts = state.dates_of(landed)
        stored = state.read(parts)
        if not stored.where(F.col("_batch") == batch_id).isEmpty():
            return
        payloads = buoy_text.dedupe_payloads(landed).withColumn(
            "_digest", F.coalesce(F.sha2(F.col("body"), 256), F.lit("")))
        known = stored.select(*_PAYLOAD_IDENTITY).distinct()
        fresh = payloads.join(known, _PAYLOAD_IDENTITY, "left_anti")
        parsed = buoy_text.parse_feed_lines(fresh.drop("_digest")).join(
            fresh.select("payload_id", "_digest"), "payload_id").withColumn(
            "_batch", F.lit(batch_id).cast("long"))
        parsed = cut_lineage(parsed)

        tag = f"batch={batch_id:012d}"
        buoy_text.feed_rejects(parsed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "rejects", tag))
        new_ok = parsed.where(F.col("reason").isNull())
        old_ok = stored.where(F.col("reason").isNull()).join(
            fresh.select("station_id", "pulled_at").distinct(), ["station_id", "pulled_at"],
            "left_semi")

        def feed(df: DataFrame, name: str) -> DataFrame:
            return df.where(F.col("feed") == name)

        pairs = buoy_text.merge_sides(
            feed(new_ok, buoy_text.MET_FEED),
            feed(old_ok, buoy_text.WAVE_FEED).unionByName(feed(new_ok, buoy_text.WAVE_FEED)))
        pairs = pairs.unionByName(buoy_text.merge_sides(feed(old_ok, buoy_text.MET_FEED),
                                                        feed(new_ok, buoy_text.WAVE_FEED)))
        pairs.select(*buoy_text.INGEST_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(out_dir, "observations", tag))

        # Keep accepted lines and one marker row per payload (line_no NULL),
        # so a payload whose lines were all rejected is still recognised.
        markers = (parsed.groupBy(*_PAYLOAD_IDENTITY, "_batch")
                   .agg(F.min("payload_id").alias("payload_id"))
                   .withColumn("reason", F.lit(REGISTERED)))
        keep = new_ok.unionByName(markers, allowMissingColumns=True)
        state.replace(stored.unionByName(keep.select(*stored.columns)), parts)

    stream = _stream(spark, landing, BUOY_FEEDS, files_per_batch)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_forecast_pulls(spark: SparkSession, landing: str, out_dir: str,
                          files_per_batch: int | None = None) -> None:
    """Process every newly landed forecast pull file: hourly rows and rejects."""
    def parsed() -> DataFrame:
        src = _stream(spark, landing, FORECAST_PULLS, files_per_batch)
        deduped = (src.withColumn("_digest", F.coalesce(F.sha2(F.col("body"), 256), F.lit("")))
                   .dropDuplicates(["latitude", "longitude", "pulled_at", "_digest"])
                   .drop("_digest"))
        return forecast_json.parse_pulls(deduped)

    _sink(forecast_json.flatten_pulls(parsed()).select(*forecast_json.FLAT_COLUMNS),
          os.path.join(out_dir, "forecasts"), os.path.join(out_dir, "_ck_forecasts"))
    _sink(parsed().where(F.col("reason").isNotNull())
          .select("pull_id", "latitude", "longitude", "pulled_at", "reason"),
          os.path.join(out_dir, "rejects"), os.path.join(out_dir, "_ck_rejects"))


def read_stream_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Rows committed so far by an output of ``stream_*``."""
    df = spark.read.parquet(os.path.join(out_dir, name))
    return df.drop("batch") if "batch" in df.columns else df
