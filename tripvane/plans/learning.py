"""Learned estimators on trips: fare, trip time, shared-ride match and tip
chances, an hourly zone demand forecast, and clusters of zone demand profiles.

Models are Spark ML pipelines (indexing, one-hot encoding, vector assembly and
a linear or logistic model), fitted with distributed passes over the training
rows and applied to the test rows as a plain projection. Training uses trips
picked up before March 2023 and scoring uses the March trips, so every score
is on later, unseen trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.functions.trips import (
    calendar_date, finite, flag_set, hour_of_day, hour_start, iso_weekday, ntz_literal,
)
from tripvane.operators.enrich import with_borough
from tripvane.operators.lineage import materialize, stored
from tripvane.plans.common import valid, zones

TRAIN_BEFORE = dt.date(2023, 3, 1)
TEST_FROM = dt.date(2023, 3, 1)
TEST_TO = dt.date(2023, 3, 31)
MAX_MODEL_MILES = 200.0

FORECAST_START = dt.datetime(2023, 3, 25, 0, 0)
FORECAST_HOURS = 168

_CATEGORICAL = ["hvfhs_license_num", "hour", "weekday", "pu_zone", "do_zone", "pu_borough", "do_borough"]
# Classifiers see boroughs rather than single zones: per-zone indicators
# overfit the few requests of small zones.
_CLASSIFIER_CATEGORICAL = ["hvfhs_license_num", "hour", "weekday", "pu_borough", "do_borough"]


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    day = calendar_date("pickup_datetime")
    train = df.where(day < F.lit(TRAIN_BEFORE))
    test = df.where((day >= F.lit(TEST_FROM)) & (day <= F.lit(TEST_TO)))
    return train, test


def _with_features(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trip columns plus categorical features of time, company and both zones."""
    with_b = (with_borough(trips, zone_lookup, "PULocationID", "pu_borough")
              .transform(lambda t: with_borough(t, zone_lookup, "DOLocationID", "do_borough")))
    return (with_b
            .withColumn("hour", hour_of_day("pickup_datetime").cast("string"))
            .withColumn("weekday", iso_weekday("pickup_datetime").cast("string"))
            .withColumn("pu_zone", F.col("PULocationID").cast("string"))
            .withColumn("do_zone", F.col("DOLocationID").cast("string")))


def _pipeline(numeric: list[str], categorical: list[str], model) -> Pipeline:
    """Index all categorical columns in one pass, one-hot encode them, assemble, fit ``model``."""
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}__i" for c in categorical],
                        handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}__i" for c in categorical],
                        outputCols=[f"{c}__v" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=numeric + [f"{c}__v" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    return Pipeline(stages=[idx, enc, vec, model])


def _score(trips: DataFrame, zone_lookup: DataFrame, numeric: dict[str, Column], categorical: list[str],
           label: Column, model, output: str, prediction: Column, rows: Column | None = None) -> DataFrame:
    base_cols = trips.columns
    feats = _with_features(trips if rows is None else trips.where(rows), zone_lookup)
    for name, expr in numeric.items():
        feats = feats.withColumn(name, expr)
    feats = feats.withColumn("label", label)
    train, test = _split(feats)
    # Indexing and fitting both read the training rows; this way neither reads the trips again.
    narrow = stored(train.select(*numeric, *categorical, "label"), "training-rows")
    fitted = _pipeline(list(numeric), categorical, model).fit(narrow)
    return fitted.transform(test).select(*base_cols, prediction.alias(output))


def _model_rows() -> Column:
    return finite("trip_miles") & (F.col("trip_miles") <= MAX_MODEL_MILES)


def fare_estimate_model(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Predicted base fare of each March trip from distance, time, zones, hour and company."""
    numeric = {"f_miles": F.col("trip_miles"), "f_minutes": F.col("trip_time") / 60.0}
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0)
    return _score(valid_trips, zone_lookup, numeric, _CATEGORICAL, F.col("base_passenger_fare"), model,
                  "predicted_fare", F.col("prediction"), rows=_model_rows())


def trip_time_model(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Predicted trip time in seconds of each March trip from distance, zones, pickup time and company."""
    numeric = {"f_miles": F.col("trip_miles"), "f_sqrt_miles": F.sqrt("trip_miles")}
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0)
    return _score(valid_trips, zone_lookup, numeric, _CATEGORICAL, F.col("trip_time").cast("double"), model,
                  "predicted_time", F.col("prediction"), rows=_model_rows())


def _probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def _score_grouped_logistic(trips: DataFrame, zone_lookup: DataFrame, derived: dict[str, Column],
                            categorical: list[str], label: Column, output: str,
                            rows: Column | None = None) -> DataFrame:
    """Fit a logistic model on label counts per feature combination, score every test row.

    With only categorical features, the weighted likelihood of the
    (combination, label) counts equals the likelihood over the rows, so the
    model is the same as one fitted row by row, while each optimizer pass
    reads a table bounded by the number of feature combinations instead of
    every training trip.
    """
    base_cols = trips.columns
    feats = _with_features(trips if rows is None else trips.where(rows), zone_lookup)
    for name, expr in derived.items():
        feats = feats.withColumn(name, expr)
    feats = feats.withColumn("label", label)
    train, test = _split(feats)
    counts = train.groupBy(*categorical).agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
    weighted = counts.select(*categorical, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("pos").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("pos")).cast("double").alias("weight")),
    )).alias("e")).select(*categorical, "e.label", "e.weight").where(F.col("weight") > 0)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               maxIter=100, regParam=0.001)
    fitted = _pipeline([], categorical, model).fit(materialize(weighted))
    return fitted.transform(test).select(*base_cols, _probability().alias(output))


def _band(col: Column, edges: list[float]) -> Column:
    """The index of the band of ``edges`` holding the value, as text (NULL and NaN: 'none')."""
    band = F.lit(len(edges))
    for i, edge in reversed(list(enumerate(edges))):
        band = F.when(col < F.lit(edge), F.lit(i)).otherwise(band)
    return F.when(col.isNull() | F.isnan(col), F.lit("none")).otherwise(band.cast("string"))


# Band edges for the tip model's distance (miles), time (minutes) and fare (dollars).
MILE_BANDS = [1.0, 2.0, 3.0, 5.0, 8.0, 12.0, 20.0, 30.0]
MINUTE_BANDS = [5.0, 10.0, 15.0, 20.0, 30.0, 45.0, 60.0]
FARE_BANDS = [8.0, 12.0, 16.0, 20.0, 30.0, 45.0, 70.0]


def shared_match_model(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Chance that each March shared-ride request is matched, from time, zones and company."""
    return _score_grouped_logistic(valid_trips, zone_lookup, {}, _CLASSIFIER_CATEGORICAL,
                                   F.when(flag_set("shared_match_flag"), 1.0).otherwise(0.0),
                                   "match_probability", rows=flag_set("shared_request_flag"))


def tip_model(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Chance that the rider of each March trip tips, from company, zones, time, distance and fare.

    Distance, time and fare enter as bands, so training rows aggregate to
    label counts per feature combination.
    """
    derived = {
        "miles_band": _band(F.col("trip_miles"), MILE_BANDS),
        "minutes_band": _band(F.col("trip_time") / 60.0, MINUTE_BANDS),
        "fare_band": _band(F.col("base_passenger_fare"), FARE_BANDS),
    }
    return _score_grouped_logistic(valid_trips, zone_lookup, derived,
                                   _CLASSIFIER_CATEGORICAL + list(derived),
                                   F.when(F.col("tips") > 0, 1.0).otherwise(0.0), "tip_probability")


def zone_demand_forecast(valid_trips: DataFrame, start: dt.datetime = FORECAST_START,
                         hours: int = FORECAST_HOURS) -> DataFrame:
    """Hourly pickups per zone for the ``hours`` from ``start``: the median of the
    same hour of the week over all weeks before ``start``.

    The median minimises the absolute error and ignores one-off spikes. Weeks
    without trips in a zone count as 0. Every week counts by its number of trips, so
    weeks that hold only stray records, such as those with clock errors, hardly
    matter. Every zone with a training trip gets every forecast hour. A forecast
    cell gathers one value per week at most.
    """
    begin = ntz_literal(start)
    train = valid_trips.where(F.col("PULocationID").isNotNull() & (F.col("pickup_datetime") < begin))
    hour = hour_start("pickup_datetime")
    weeks_back = F.ceil(F.timestamp_diff("HOUR", hour, begin) / F.lit(168.0)).cast("int")
    hourly = materialize(train.groupBy("PULocationID", hour.alias("h"), weeks_back.alias("k"))
                         .agg(F.count(F.lit(1)).alias("n")))
    grid = hourly.select("PULocationID").distinct().select(
        "PULocationID", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead"))
    weeks = hourly.groupBy("k").agg(F.sum("n").alias("weight"))
    half = (weeks.agg(F.sum("weight")).first()[0] or 0) / 2
    cells = (hourly.join(weeks, "k")
             .groupBy("PULocationID", (F.col("k") * 168 - F.timestamp_diff("HOUR", F.col("h"), begin)).alias("slot"))
             .agg(F.sort_array(F.collect_list(F.struct("n", "weight")), asc=False).alias("largest")))
    # From the largest value down, the median is where half of the weight is reached. Weeks without trips are the
    # zeros that would follow.
    start_at = F.struct(F.lit(0).cast("long").alias("weight"), F.lit(None).cast("long").alias("n"))
    median = F.aggregate("largest", start_at, lambda so_far, week: F.struct(
        (so_far["weight"] + week["weight"]).alias("weight"),
        F.coalesce(so_far["n"], F.when(so_far["weight"] + week["weight"] > half, week["n"])).alias("n")))["n"].cast("double")
    return (grid.join(cells.select("PULocationID", "slot", median.alias("v")),
                      (F.col("ahead") % 168 == F.col("slot")) & grid["PULocationID"].eqNullSafe(cells["PULocationID"]), "left")
            .select(grid["PULocationID"], F.timestamp_add("HOUR", F.col("ahead"), begin).alias("pickup_hour"),
                    F.coalesce("v", F.lit(0.0)).alias("predicted")))


def zone_demand_clusters(valid_trips: DataFrame, k: int | None = None, seed: int = 7,
                         k_range: tuple[int, int] = (3, 6)) -> DataFrame:
    """Cluster pickup zones by the shape of their 24-hour pickup profile (k-means).

    A zone's profile is its share of pickups in each hour of the day, so
    zones group by when they are busy rather than by how busy they are.
    Without ``k`` the number of clusters in ``k_range`` with the best
    silhouette is used. The profiles are one row per zone, so every fit runs
    on a table bounded by the number of zones.
    """
    per_hour = (valid_trips.where(F.col("PULocationID").isNotNull())
                .withColumn("hour", hour_of_day("pickup_datetime"))
                .groupBy("PULocationID").pivot("hour", list(range(24))).agg(F.count(F.lit(1))).fillna(0))
    hour_cols = [str(h) for h in range(24)]
    total = sum((F.col(c) for c in hour_cols[1:]), F.col(hour_cols[0]))
    shares = per_hour.select("PULocationID", total.alias("trips"),
                             *[(F.col(c) / total).alias(f"h{c}") for c in hour_cols])
    vec = materialize(VectorAssembler(inputCols=[f"h{c}" for c in hour_cols], outputCol="features")
                      .transform(shares))
    candidates = [k] if k is not None else list(range(k_range[0], k_range[1] + 1))
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
    fitted, best = None, None
    for candidate in candidates:
        model = KMeans(k=candidate, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
        score = evaluator.evaluate(model.transform(vec)) if len(candidates) > 1 else 0.0
        if best is None or score > best:
            fitted, best = model, score
    return fitted.transform(vec).select("PULocationID", F.col("cluster").cast("int"), F.col("trips").cast("long"))


def fare_estimate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted base fare of each March trip from distance, time, zones, hour and company;
    reads the tables of ``data_dir``.
    """
    return fare_estimate_model(valid(spark, data_dir), zones(spark, data_dir))


def trip_time_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted trip time in seconds of each March trip from distance, zones, pickup time and company;
    reads the tables of ``data_dir``.
    """
    return trip_time_model(valid(spark, data_dir), zones(spark, data_dir))


def shared_match_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each March shared-ride request is matched, from time, zones and company;
    reads the tables of ``data_dir``.
    """
    return shared_match_model(valid(spark, data_dir), zones(spark, data_dir))


def tip_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that the rider of each March trip tips, from company, zones, time, distance and fare;
    reads the tables of ``data_dir``.
    """
    return tip_model(valid(spark, data_dir), zones(spark, data_dir))


def zone_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone for the last week of March, from the same hour in earlier weeks."""
    return zone_demand_forecast(valid(spark, data_dir))


def zone_demand_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by the shape of their 24-hour pickup profile (k-means);
    reads the tables of ``data_dir``.
    """
    return zone_demand_clusters(valid(spark, data_dir))
