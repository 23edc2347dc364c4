"""Graph and model reports against brute-force numpy versions and held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tripstack.operators import graph, models
from tripstack.plans import graphs, jobs
from tripstack.plans import models as model_jobs
from tripstack.plans.environment import Environment


def test_pagerank_matches_power_iteration(spark, odd):
    got = graphs.zip_flow_pagerank(spark, odd).toPandas()
    e = graph.flow_edges(jobs.silver_from_source(spark, odd)).toPandas()
    nodes = sorted(set(e.src) | set(e.dst))
    ix = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in e.itertuples():
        w[ix[r.src], ix[r.dst]] += r.w
    out = w.sum(1)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        nz = out > 0
        r = 0.15 / len(nodes) + 0.85 * ((r[nz] / out[nz]) @ w[nz] + r[~nz].sum() / len(nodes))
    want = dict(zip(nodes, r))
    assert len(got) == len(nodes)
    assert abs(got["rank"].sum() - 1) < 1e-9
    assert max(abs(want[z] - v) for z, v in zip(got.zip, got["rank"])) < 1e-9


def test_pagerank_dangling_node(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (2, 1, 1.0)], "src int, dst int, w double")
    got = {r.node: r.rank for r in graph.pagerank(edges).collect()}
    assert set(got) == {1, 2, 3} and abs(sum(got.values()) - 1) < 1e-9
    assert got[2] > got[1] and got[3] > 0


def test_components_match_union_find(spark, odd):
    got = graphs.zip_flow_components(spark, odd).toPandas()
    e = jobs.silver_from_source(spark, odd).select("pickup_zip", "dropoff_zip").dropna().distinct().toPandas()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(e.pickup_zip, e.dropoff_zip):
        ra, rb = find(int(a)), find(int(b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for z in parent:
        groups.setdefault(find(z), []).append(z)
    want = {z: (min(g), len(g)) for g in groups.values() for z in g}
    assert {int(r.zip): (int(r.component_id), int(r.component_size)) for r in got.itertuples()} == want


def test_components_on_small_graph(spark):
    edges = spark.createDataFrame([(5, 3, 1.0), (3, 9, 1.0), (7, 8, 1.0), (4, 4, 1.0)], "src int, dst int, w double")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7, 4: 4}


def test_fare_model_is_least_squares(spark, odd):
    terms = {r.term: r.coefficient for r in model_jobs.fare_regression_model(spark, odd).collect()}
    s = jobs.silver_from_source(spark, odd).toPandas().dropna(subset=["trip_duration_minutes"])
    x = np.c_[np.ones(len(s)), s.trip_distance, s.trip_duration_minutes]
    b, *_ = np.linalg.lstsq(x, s.fare_amount, rcond=None)
    pred = x @ b
    r2 = 1 - ((s.fare_amount - pred) ** 2).sum() / ((s.fare_amount - s.fare_amount.mean()) ** 2).sum()
    assert np.allclose([terms["intercept"], terms["trip_distance"], terms["trip_duration_minutes"]], b, rtol=1e-6, atol=1e-9)
    assert abs(terms["r2"] - r2) < 1e-6


def test_tip_model_scores_every_silver_trip(spark, sf001):
    scored = model_jobs.tip_propensity_model(spark, sf001).toPandas()
    silver = jobs.silver_from_source(spark, sf001).toPandas()
    labelled = silver[(silver.payment_type == 1) & silver.tip_amount.notna()]
    assert len(scored) == len(silver)
    assert scored.tipped.notna().sum() == len(labelled)
    assert scored.tip_probability.between(0, 1).all()
    held = scored[scored.held_out & scored.tipped.notna()]
    assert 0.1 * len(labelled) < len(held) < 0.3 * len(labelled)


def test_forecast_covers_next_day(spark):
    # Made-up history: zip 1 has 2 trips at 08:00 every day for five weeks.
    days = pd.date_range("2026-01-01", periods=35)
    rows = [(1, d + pd.Timedelta(hours=8, minutes=m)) for d in days for m in (5, 40)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["pickup_zip", "tpep_pickup_datetime"])).selectExpr(
        "cast(pickup_zip as int) pickup_zip", "cast(tpep_pickup_datetime as timestamp_ntz) tpep_pickup_datetime"
    )
    got = models.demand_forecast(df).collect()
    assert len(got) == 1
    assert got[0].forecast_hour == pd.Timestamp("2026-02-05 08:00:00").to_pydatetime()
    assert abs(got[0].expected_trips - 2.0) < 1e-9


def test_forecast_beats_naive_on_held_out_day(spark, sf001):
    from pyspark.sql import functions as F

    silver = jobs.silver_from_source(spark, sf001).filter(F.col("tpep_pickup_datetime").isNotNull())
    last = silver.agg(F.max(F.to_date("tpep_pickup_datetime"))).first()[0]
    history = silver.filter(F.to_date("tpep_pickup_datetime") < F.lit(last))
    forecast = models.demand_forecast(history).toPandas()
    actual = (
        models.hourly_counts(silver).filter(F.col("day") == F.lit(last)).toPandas().assign(
            forecast_hour=lambda d: pd.to_datetime(d["day"]) + pd.to_timedelta(d["hour"], unit="h")
        )
    )
    merged = forecast.merge(actual[["pickup_zip", "forecast_hour", "trips"]], on=["pickup_zip", "forecast_hour"], how="outer").fillna(0)
    # The forecast is an expected count, so it is judged by squared error
    # against an all-zero forecast and against one constant mean.
    model_error = ((merged["expected_trips"] - merged["trips"]) ** 2).mean()
    zero_error = (merged["trips"] ** 2).mean()
    constant_error = ((merged["trips"].mean() - merged["trips"]) ** 2).mean()
    assert len(forecast) > 0 and model_error < zero_error and model_error < constant_error


def test_stored_fare_model_scores_new_trips(spark, odd):
    env = Environment.scratch(spark)
    terms = {r.term: r.coefficient for r in model_jobs.fare_regression_model(spark, odd, env).collect()}
    trips = spark.createDataFrame([(2.0, 10.0), (3.0, None)], "trip_distance double, trip_duration_minutes double")
    got = [r.predicted_fare for r in model_jobs.predicted_fares(spark, env, trips).orderBy("trip_distance").collect()]
    assert got[0] == pytest.approx(terms["intercept"] + 2 * terms["trip_distance"] + 10 * terms["trip_duration_minutes"])
    assert got[1] is None
