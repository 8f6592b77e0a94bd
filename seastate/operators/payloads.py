"""Landed payloads: keep one copy of each payload landed more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.storage import cut_lineage

#: Up to this many surplus ids (8 bytes each) are sent to every executor.
BROADCAST_IDS = 4_000_000
#: Payloads of fewer bytes in all often lie in one file block, which one task would parse alone.
SPREAD_BELOW_BYTES = 1 << 30


def surplus_copies(digests: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """The ids of all payloads that repeat one with a smaller id, by a digest of the body."""
    same = [*keys, "_digest"]
    first = (digests.groupBy(*same).agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_copies"))
             .where("_copies > 1").select(*[F.col(c).alias(f"_{c}") for c in same], "_first"))
    matches = F.col(id_col) > F.col("_first")
    for c in same:
        matches &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return digests.join(first, matches, "left_semi").select(id_col)


def first_landed_copy(landed: DataFrame, keys: Sequence[str], id_col: str,
                      body: str = "body") -> DataFrame:
    """One row per distinct ``keys`` (which include ``body``), keeping the smallest
    ``id_col``; columns in the order ``id_col, *keys``.

    Repeats are found by digest, in a narrow table stored once, and only their
    ids are then taken out of the payloads. So bodies are parsed where they are
    read and never shuffled, unless there are more than ``BROADCAST_IDS``
    repeats, or so few bytes that spreading them is what keeps all tasks busy.
    ``id_col`` must be unique and not NULL; NULL bodies count as equal.
    """
    keys = list(keys)
    others = [k for k in keys if k != body]
    digests = cut_lineage(landed.select(
        id_col, *others, F.sha2(F.col(body).cast("binary"), 256).alias("_digest"),
        F.octet_length(body).alias("_bytes")))
    surplus = cut_lineage(surplus_copies(digests, others, id_col))
    kept = landed.select(id_col, *keys)
    if (digests.agg(F.sum("_bytes")).first()[0] or 0) < SPREAD_BELOW_BYTES:
        parts = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        kept = kept.repartition(parts, id_col)
    return kept.join(F.broadcast(surplus) if surplus.count() <= BROADCAST_IDS else surplus,
                     id_col, "left_anti")
