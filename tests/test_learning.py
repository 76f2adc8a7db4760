"""Learned estimators meet their quality bars on later, unseen trips."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripvane.plans import learning
from tripvane.plans.common import valid, zones


def _auc(y, p):
    r = pd.Series(p).rank().values
    y = np.asarray(y)
    n1 = y.sum()
    n0 = len(y) - n1
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def _train_mean(trips, col):
    rows = trips.where((F.to_date("pickup_datetime") < F.lit("2023-03-01").cast("date"))
                       & ~F.isnan("trip_miles") & (F.col("trip_miles") <= 200))
    return rows.agg(F.avg(col)).first()[0]


@pytest.fixture(scope="module")
def sf01_trips(spark, sf01):
    return valid(spark, sf01), zones(spark, sf01)


def test_fare_model_halves_the_error_of_the_mean(sf01_trips):
    trips, lookup = sf01_trips
    out = learning.fare_estimate_model(trips, lookup).toPandas()
    mean = _train_mean(trips, "base_passenger_fare")
    rmse = np.sqrt(((out.predicted_fare - out.base_passenger_fare) ** 2).mean())
    base = np.sqrt(((mean - out.base_passenger_fare) ** 2).mean())
    assert len(out) > 0 and rmse <= 0.5 * base
    assert out.pickup_datetime.min() >= pd.Timestamp("2023-03-01")


def test_trip_time_model_beats_the_mean(sf01_trips):
    trips, lookup = sf01_trips
    out = learning.trip_time_model(trips, lookup).toPandas()
    mean = _train_mean(trips, "trip_time")
    rmse = np.sqrt(((out.predicted_time - out.trip_time) ** 2).mean())
    base = np.sqrt(((mean - out.trip_time) ** 2).mean())
    assert rmse <= 0.8 * base


def test_match_and_tip_models_rank_positives_higher(sf01_trips):
    trips, lookup = sf01_trips
    match = learning.shared_match_model(trips, lookup).toPandas()
    assert len(match) >= 2000 and (match.shared_request_flag == "Y").all()
    assert match.match_probability.between(0, 1).all()
    assert _auc((match.shared_match_flag == "Y").astype(int).values, match.match_probability.values) >= 0.58
    tip = learning.tip_model(trips, lookup).toPandas()
    assert tip.tip_probability.between(0, 1).all()
    assert _auc((tip.tips > 0).astype(int).values, tip.tip_probability.values) >= 0.58


def test_forecast_beats_same_hour_last_week(spark, sf001):
    trips = valid(spark, sf001)
    fc = learning.zone_demand_forecast(trips).toPandas()
    assert fc.pickup_hour.nunique() == 168 and (fc.predicted >= 0).all()
    hour = F.make_timestamp_ntz(F.year("pickup_datetime"), F.month("pickup_datetime"),
                                F.dayofmonth("pickup_datetime"), F.hour("pickup_datetime"), F.lit(0), F.lit(0))
    actual = (trips.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID", hour.alias("pickup_hour"))
              .count().toPandas())
    lagged = actual.assign(pickup_hour=actual.pickup_hour + pd.Timedelta(hours=168)).rename(columns={"count": "naive"})
    m = fc.merge(actual, on=["PULocationID", "pickup_hour"], how="left").merge(
        lagged, on=["PULocationID", "pickup_hour"], how="left").fillna({"count": 0, "naive": 0})
    err = (m.predicted - m["count"]).abs().sum() / m["count"].sum()
    naive = (m.naive - m["count"]).abs().sum() / m["count"].sum()
    assert err <= naive


def test_clusters_cover_every_pickup_zone(spark, sf001):
    trips = valid(spark, sf001)
    out = learning.zone_demand_clusters(trips).toPandas()
    zones_seen = trips.where(F.col("PULocationID").isNotNull()).select("PULocationID").distinct().count()
    assert len(out) == zones_seen and out.PULocationID.is_unique
    assert out.cluster.between(0, 5).all() and out.cluster.nunique() >= 3


def test_clusters_explain_profile_variance(spark, sf001):
    trips = valid(spark, sf001)
    out = learning.zone_demand_clusters(trips).toPandas().set_index("PULocationID")
    rows = trips.where(F.col("PULocationID").isNotNull()).select(
        "PULocationID", F.hour("pickup_datetime").alias("h")).toPandas()
    shares = pd.crosstab(rows.PULocationID, rows.h, normalize="index").reindex(columns=range(24), fill_value=0)
    shares = shares.loc[out.index]
    total = ((shares - shares.mean()) ** 2).to_numpy().sum()
    within = sum(((g - g.mean()) ** 2).to_numpy().sum() for _, g in shares.groupby(out.cluster))
    assert within < total
