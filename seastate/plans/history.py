"""Every version of an observation with the time for which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.plans.silver import OBSERVATION_COLUMNS
from seastate.schemas import LOAD_ORDER, OBSERVATION_KEY, OBSERVATION_MEASURES


def observation_history(raw_obs: DataFrame) -> DataFrame:
    """Versions of each observation, ``valid_from`` their load until ``valid_to``.

    A load's last row for a key is its version; a version that repeats the one
    before it is dropped. The rows current at a time are those that silver held
    then, and those without ``valid_to`` are silver as it is now.

    All three steps look at neighbours in one window, so bronze is shuffled and
    sorted once. Neighbours are read in passing: a key with many versions is
    never held in memory.
    """
    versions = Window.partitionBy(*OBSERVATION_KEY).orderBy(*LOAD_ORDER)
    measures = F.struct(*OBSERVATION_MEASURES)
    loaded = F.col("_loaded_at")
    return (raw_obs.withColumn("_next_load", F.lead(loaded).over(versions))
            .where(F.col("_next_load").isNull() | (F.col("_next_load") != loaded))
            .withColumn("_before", F.lag(F.struct(measures.alias("m"))).over(versions))
            .where(F.col("_before").isNull() | ~F.col("_before.m").eqNullSafe(measures))
            .select(*OBSERVATION_COLUMNS, loaded.alias("valid_from"),
                    F.lead(loaded).over(versions).alias("valid_to")))
