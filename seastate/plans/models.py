"""Learned models over the marts, trained with Spark MLlib (distributed fits)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions import hour_floor
from seastate.operators.stats import exact_mean
from seastate.storage import cut_lineage

MONTHS = list(range(1, 13))


def station_climate_features(conditions: DataFrame) -> DataFrame:
    """Per station: mean wave height of each calendar month (years combined).

    Months a station never observed take the station's overall mean, so
    every station has twelve comparable features. The pivot lists its
    twelve values up front, so Spark needs no extra pass to find them.
    """
    rows = conditions.where(F.col("timestamp").isNotNull()
                            & F.col("wave_height_m").isNotNull())
    monthly = (rows.withColumn("month", F.month("timestamp")).groupBy("station_id")
               .pivot("month", MONTHS).agg(exact_mean(F.col("wave_height_m"))))
    overall = rows.groupBy("station_id").agg(
        exact_mean(F.col("wave_height_m")).alias("mean_wave_height_m"),
        F.count_distinct(F.month("timestamp")).alias("months_observed"))
    feats = monthly.join(overall, "station_id")
    return feats.select(
        "station_id", "months_observed", "mean_wave_height_m",
        *[F.coalesce(F.col(str(m)), F.col("mean_wave_height_m")).alias(f"m{m:02d}")
          for m in MONTHS])


def station_climate_clusters(conditions: DataFrame, k: int = 3, seed: int = 42,
                             max_iter: int = 50) -> DataFrame:
    """Group stations by the shape and level of their monthly wave climate.

    Features are standardised, then k-means (Lloyd iterations in MLlib,
    each a distributed pass) assigns every station a cluster; ``k`` shrinks
    to the number of stations when there are fewer.
    """
    # One row per station, read by the count, every pass of the fit and the result.
    feats = cut_lineage(station_climate_features(conditions))
    n = feats.count()
    if n == 0:
        return feats.select("station_id", F.lit(None).cast("int").alias("cluster"),
                            "months_observed", "mean_wave_height_m",
                            F.lit(None).cast("double").alias("distance_to_centre"))
    cols = [f"m{m:02d}" for m in MONTHS]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter, featuresCol="_x",
               predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(feats)

    from pyspark.ml.functions import vector_to_array

    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    diff = F.zip_with(vector_to_array("_x"), F.element_at(centre_col, F.col("cluster") + 1),
                      lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    return out.select("station_id", F.col("cluster").cast("int"), "months_observed",
                      "mean_wave_height_m", dist.alias("distance_to_centre"))


def nowcast_features(conditions: DataFrame, silver_fc: DataFrame,
                     stations: DataFrame) -> DataFrame:
    """One row per station and UTC hour with a known next-hour mean height.

    Features: the hour's mean wave height, the three previous hours', and
    the newest forecast for the next hour issued no later than this hour at
    the station's exact location. Each hour's mean is sent to the five hours
    that need it and grouped there, so the observations are read once and no
    task ever holds a whole station's series.
    """
    hourly = (conditions.where(F.col("timestamp").isNotNull()
                               & F.col("wave_height_m").isNotNull())
              .withColumn("hour", hour_floor("timestamp"))
              .groupBy("station_id", "hour")
              .agg(exact_mean(F.col("wave_height_m")).alias("h0")))

    later = {"h0": 0, "h1": 1, "h2": 2, "h3": 3, "label": -1}
    wanted = (hourly.select("station_id", F.explode(F.array(*[
                  F.struct(F.lit(name).alias("name"),
                           F.timestamp_add("HOUR", F.lit(hours), F.col("hour")).alias("hour"),
                           F.col("h0").alias("height")) for name, hours in later.items()])).alias("sent"))
              .groupBy("station_id", F.col("sent.hour").alias("hour"))
              .agg(*[F.max(F.when(F.col("sent.name") == name, F.col("sent.height"))).alias(name)
                     for name in later])
              .dropna())

    sites = stations.select("station_id", "latitude", "longitude")
    fc = (silver_fc.where(F.col("wave_height").isNotNull()
                          & (F.col("forecast_issued_at")
                             <= F.timestamp_add("HOUR", F.lit(-1), F.col("valid_time"))))
          .join(sites, ["latitude", "longitude"])
          .groupBy("station_id", "valid_time")
          .agg(F.max_by("wave_height", "forecast_issued_at").alias("fc_next"))
          .select("station_id", F.timestamp_add("HOUR", F.lit(-1), F.col("valid_time"))
                  .alias("hour"), "fc_next"))
    return wanted.join(fc, ["station_id", "hour"])


def wave_height_nowcast(conditions: DataFrame, silver_fc: DataFrame, stations: DataFrame,
                        holdout_fraction: float = 0.2) -> DataFrame:
    """Fit next-hour wave height on recent observations and the latest forecast,
    and score it on the most recent hours, held out in time.

    Returns one row per (model, split): the linear model, persistence (next
    hour equals this hour) and the raw forecast, with rows, RMSE and MAE.
    """
    data = nowcast_features(conditions, silver_fc, stations)
    data = cut_lineage(data)
    cutoff = data.select(F.percentile_approx("hour", 1 - holdout_fraction)).scalar()
    data = data.withColumn("split", F.when(F.col("hour") < cutoff, "train").otherwise("test"))
    train = data.where(F.col("split") == "train")
    assembler = VectorAssembler(inputCols=["h0", "h1", "h2", "h3", "fc_next"],
                                outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", predictionCol="pred",
                          regParam=0.0, solver="normal")
    model = Pipeline(stages=[assembler, lr]).fit(train)
    scored = model.transform(data)

    def metrics(pred_col: str, name: str) -> DataFrame:
        err = F.col(pred_col) - F.col("label")
        return scored.groupBy("split").agg(
            F.lit(name).alias("model"), F.count(F.lit(1)).alias("rows"),
            F.sqrt(exact_mean(err * err)).alias("rmse_m"),
            exact_mean(F.abs(err)).alias("mae_m"))

    out = (metrics("pred", "linear_regression")
           .unionByName(metrics("h0", "persistence"))
           .unionByName(metrics("fc_next", "forecast")))
    return out.select("model", "split", "rows", "rmse_m", "mae_m")
