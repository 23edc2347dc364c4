"""Reports without a SQL statement, checked against brute-force pandas versions
or against their stated bounds, on the odd (dirty) tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tripstack.operators import timeseries
from tripstack.plans import jobs, reports


@pytest.fixture(scope="module")
def silver_pd(spark, odd):
    return jobs.silver_from_source(spark, odd).toPandas()


def test_sessions_match_brute_force(spark, odd, silver_pd):
    got = reports.zip_activity_sessions(spark, odd).toPandas()
    rows = silver_pd.dropna(subset=["tpep_pickup_datetime", "pickup_zip"])
    want = []
    for zip_, g in rows.groupby("pickup_zip"):
        times = sorted(g["tpep_pickup_datetime"])
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > pd.Timedelta(minutes=15):
                want.append((int(zip_), start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((int(zip_), start, prev, n))
    got_set = sorted((int(r.pickup_zip), r.session_start, r.session_end, int(r.trips)) for r in got.itertuples())
    assert got_set == sorted(want)


def test_sessions_chain_across_hours(spark):
    # Pickups 10 minutes apart across several hour boundaries form one session.
    base = pd.Timestamp("2026-01-01 09:55:00")
    rows = [(1, base + pd.Timedelta(minutes=10 * i)) for i in range(20)] + [(1, base + pd.Timedelta(hours=10))]
    df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["pickup_zip", "tpep_pickup_datetime"])
    ).selectExpr("cast(pickup_zip as int) pickup_zip", "cast(tpep_pickup_datetime as timestamp_ntz) tpep_pickup_datetime")
    out = sorted(timeseries.activity_sessions(df).collect(), key=lambda r: r.session_start)
    assert [r.trips for r in out] == [20, 1]


def test_anomalies_match_brute_force(spark, odd, silver_pd):
    got = reports.daily_revenue_anomalies(spark, odd).toPandas().set_index("trip_date")
    s = silver_pd.dropna(subset=["tpep_pickup_datetime"]).copy()
    s["d"] = s["tpep_pickup_datetime"].dt.date
    daily = s.groupby("d")["fare_amount"].sum()
    first = min(daily.index)
    days = pd.date_range(first, max(daily.index)).date
    full = daily.reindex(days, fill_value=0.0)
    count = 0
    for d in daily.index:
        if (d - first).days < 28:
            continue
        window = np.array([full.get(d - pd.Timedelta(days=k).to_pytimedelta(), 0.0) for k in range(1, 29)])
        mean, std = window.mean(), window.std()
        row = got.loc[d]
        assert math.isclose(row.trailing_mean, mean, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(row.trailing_std, std, rel_tol=1e-7, abs_tol=1e-6)
        z = None if std == 0 else (daily[d] - mean) / std
        assert bool(row.flagged) == (z is not None and abs(z) > 3)
        count += 1
    assert count == len(got)


def test_percentiles_approx_within_rank_error(spark, odd, silver_pd):
    approx = reports.duration_percentiles_approx(spark, odd).toPandas()
    s = silver_pd.copy()
    s["d"] = s["tpep_pickup_datetime"].dt.date
    for r in approx.itertuples():
        vals = np.sort(s[(s["d"] == r.trip_date) if r.trip_date is not None else s["d"].isna()]["trip_duration_minutes"].dropna().to_numpy())
        assert r.n == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            if len(vals) == 0:
                assert v is None or (isinstance(v, float) and math.isnan(v))
                continue
            target = math.ceil(p * len(vals))
            ranks = np.nonzero(vals == v)[0] + 1
            assert ranks.size and min(abs(ranks - target)) <= 0.01 * len(vals)


def test_distinct_routes_within_five_percent(spark, odd, silver_pd):
    got = reports.approx_distinct_routes_per_day(spark, odd).toPandas()
    s = silver_pd.dropna(subset=["pickup_zip", "dropoff_zip"]).copy()
    s["d"] = s["tpep_pickup_datetime"].dt.date
    exact = s.groupby(s["d"].astype(object).where(s["d"].notna(), None), dropna=False).apply(
        lambda g: len(set(zip(g.pickup_zip, g.dropoff_zip)))
    )
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact[r.trip_date] if r.trip_date is not None else exact[exact.index.isna()].iloc[0]
        assert abs(r.routes - e) <= 0.05 * e


def test_heavy_hitters_bounds(spark, odd, silver_pd):
    got = {int(r.pickup_zip): r.est_trips for r in reports.heavy_hitter_pickup_zips(spark, odd).collect()}
    counts = silver_pd["pickup_zip"].dropna().astype(int).value_counts()
    n = counts.sum()
    for z, c in counts.items():
        if c >= 0.05 * n:
            assert z in got
        if c < 0.04 * n:
            assert z not in got
    for z, est in got.items():
        assert abs(est - counts[z]) <= 0.001 * n


def test_sample_is_reproducible_and_balanced(spark, sf001):
    a = reports.stratified_trip_sample(spark, sf001)
    b = reports.stratified_trip_sample(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    silver = jobs.silver_from_source(spark, sf001).toPandas()
    sample = a.toPandas()
    m = silver["tpep_pickup_datetime"].dt.date.value_counts(dropna=False)
    k = sample["tpep_pickup_datetime"].dt.date.value_counts(dropna=False)
    for day, mm in m.items():
        kk = k.get(day, 0)
        assert abs(kk - 0.01 * mm) <= 4 * math.sqrt(0.0099 * mm) + 1
    other = reports.stratified_trip_sample(spark, sf001, seed=8)
    assert other.exceptAll(a).count() > 0


def test_dedup_latest_keeps_latest_landing(spark, odd):
    got = reports.trip_dedup_latest(spark, odd).toPandas()
    src = jobs.source_trips(spark, odd).toPandas()
    assert len(got) == src["trip_id"].nunique() == got["trip_id"].nunique()
    latest = src.groupby("trip_id")["landed_at"].max()
    assert (got.set_index("trip_id")["landed_at"] == latest.reindex(got["trip_id"]).values).all()


def test_schema_check_flags_problems(spark, odd):
    rows = {r.column_name: r.status for r in reports.source_schema_check(spark, odd).collect()}
    assert set(rows.values()) == {"ok"}
    from tripstack.operators.checks import SchemaError, require_schema, schema_check

    bad = jobs.source_trips(spark, odd).drop("fare_amount").withColumn("trip_distance", jobs.F.col("trip_distance").cast("string")).withColumn("extra_col", jobs.F.lit(1))
    report = {r.column_name: r.status for r in schema_check(spark, bad.schema).collect()}
    assert report["fare_amount"] == "missing"
    assert report["trip_distance"] == "type_mismatch"
    assert report["extra_col"] == "unexpected"
    with pytest.raises(SchemaError):
        require_schema(bad.schema)
