"""Were forecasts right about high waves, and would correcting their bias help?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions import hour_floor, month_start
from seastate.operators.stats import exact_mean
from seastate.plans.accuracy import lead_day
from seastate.storage import cut_lineage


def big_wave_forecast_verification(forecasts: DataFrame, conditions: DataFrame, stations: DataFrame,
                                   threshold_m: float = 4.0) -> DataFrame:
    """Hits, misses and false alarms of large-wave forecasts per forecast day.

    Each forecast of an observed hour is one case: it announced waves of
    ``threshold_m`` or more, or not, and the hour's highest observation reached
    that, or not. Observations are reduced to hours before they meet the
    forecasts, so sub-hourly reports never multiply the cases.
    """
    observed = (conditions.where(F.col("wave_height_m").isNotNull())
                .groupBy("station_id", hour_floor("timestamp").alias("valid_time"))
                .agg(F.max("wave_height_m").alias("_highest")))
    cases = (forecasts.where((F.col("lead_time_hours") >= 0) & F.col("wave_height_m").isNotNull())
             .select("latitude", "longitude", "valid_time", "lead_time_hours", "wave_height_m")
             .join(stations.select("station_id", "latitude", "longitude"), ["latitude", "longitude"])
             .join(observed, ["station_id", "valid_time"]))
    announced, occurred = F.col("wave_height_m") >= threshold_m, F.col("_highest") >= threshold_m
    counts = cases.groupBy(lead_day(F.col("lead_time_hours")).alias("lead_day")).agg(
        F.count_if(announced & occurred).alias("hits"), F.count_if(~announced & occurred).alias("misses"),
        F.count_if(announced & ~occurred).alias("false_alarms"),
        F.count_if(~announced & ~occurred).alias("correct_negatives"))
    share = lambda part, other: F.try_divide(F.col(part), F.col(part) + F.col(other))
    return counts.withColumns({"hit_rate": share("hits", "misses"),
                               "false_alarm_ratio": share("false_alarms", "hits")})


def bias_correction_backtest(pairs: DataFrame) -> DataFrame:
    """Forecast error per month of issue and forecast day, as it was and with bias corrected.

    The correction of a month is the least-squares line through what had been
    observed before it began. Sums per month of observation are enough to fit
    the lines of all later months, so the pairs are read once for the fits and
    once to apply them; they are stored narrow in between.
    """
    x, y = F.col("forecast_wave_height_m"), F.col("observed_wave_height_m")
    pairs = cut_lineage(
        pairs.where(x.isNotNull() & y.isNotNull() & (F.col("lead_time_hours") >= 0))
        .select(month_start("forecast_issued_at").alias("month"), month_start("observed_at").alias("_seen"),
                lead_day(F.col("lead_time_hours")).alias("lead_day"), x.alias("x"), y.alias("y")))
    sums = pairs.groupBy("lead_day", "_seen").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("x").alias("sx"),
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"))
    months = pairs.select("month", "lead_day").distinct()
    n, sx, sy = F.sum("n"), F.sum("sx"), F.sum("sy")
    slope = F.when(F.min("lo") < F.max("hi"), (F.sum("sxy") - sx * sy / n) / (F.sum("sxx") - sx * sx / n))
    fits = (months.join(sums, "lead_day").where(F.col("_seen") < F.col("month")).groupBy("month", "lead_day")
            .agg(n.alias("training_pairs"), slope.alias("slope"), (sy / n).alias("_my"), (sx / n).alias("_mx")))
    corrected = F.col("_my") + F.col("slope") * (F.col("x") - F.col("_mx"))
    return (pairs.join(fits, ["month", "lead_day"], "left").groupBy("month", "lead_day")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.coalesce(F.max("training_pairs"), F.lit(0)).alias("training_pairs"),
                 exact_mean(F.abs(F.col("y") - F.col("x"))).alias("mae_m"),
                 F.avg(F.abs(F.col("y") - corrected)).alias("mae_corrected_m"))
            .withColumn("improvement", F.when(F.col("mae_m") != 0, 1 - F.col("mae_corrected_m") / F.col("mae_m"))))
