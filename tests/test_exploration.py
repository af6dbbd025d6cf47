"""Sketches within their promised error, reproducible sampling, zone flow rank against a plain
power iteration, and a tip model that beats the mean on held-out trips."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, PICKUP, TRIP_COLUMN_NAMES
from ridelake.functions.expressions import duration_minutes
from ridelake.jobs import analytics
from ridelake.jobs import exploration as jobs
from ridelake.jobs.common import flat_rows, silver_rows
from ridelake.plans import tip_model
from ridelake.plans.quality import TRIP_KEY


def test_distinct_zone_estimates_within_five_percent(spark, small_dir):
    flat = flat_rows(spark, small_dir)
    exact = {(r[0], r[1], r[2]): r[3] for r in flat.groupBy("year", "month", "day").agg(
        F.count_distinct("pickup_location_id")).collect()}
    for r in jobs.approx_distinct_pickup_zones_by_day(spark, small_dir).collect():
        assert abs(r["pickup_zones"] - exact[(r["year"], r["month"], r["day"])]) <= \
            0.05 * exact[(r["year"], r["month"], r["day"])]


def test_quantiles_within_rank_tolerance(spark, small_dir):
    flat = flat_rows(spark, small_dir)
    durations = {}
    for r in flat.select("hour", duration_minutes(PICKUP, DROPOFF).alias("d")).collect():
        if r["d"] is not None:
            durations.setdefault(r["hour"], []).append(r["d"])
    for r in jobs.approx_duration_quantiles_by_hour(spark, small_dir).collect():
        values = sorted(durations[r["hour"]])
        n = len(values)
        assert r["trips"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_trip_estimate_within_two_percent(spark, small_dir):
    r = jobs.approx_distinct_trips(spark, small_dir).collect()[0]
    exact = silver_rows(spark, small_dir).count()
    assert abs(r["distinct_trips"] - exact) <= 0.02 * exact


def test_sample_is_reproducible_and_within_bounds(spark, small_dir):
    a = jobs.sample_trips_by_month(spark, small_dir, fraction=0.2, seed=3)
    b = jobs.sample_trips_by_month(spark, small_dir, fraction=0.2, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    silver = silver_rows(spark, small_dir).checkpoint()
    assert a.exceptAll(silver).count() == 0
    sizes = {(r[0], r[1]): r[2] for r in silver.groupBy("year", "month").count().collect()}
    got = {(r[0], r[1]): r[2] for r in a.groupBy("year", "month").count().collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_zone_flow_rank_matches_plain_power_iteration(spark, small_dir):
    flat = flat_rows(spark, small_dir)
    pairs = [(r[0], r[1]) for r in flat.select("pickup_location_id", "dropoff_location_id")
             .where(F.col("pickup_location_id").isNotNull() &
                    F.col("dropoff_location_id").isNotNull()).collect()]
    nodes = sorted({v for r in flat.select("pickup_location_id", "dropoff_location_id").collect()
                    for v in r if v is not None})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in pairs:
        w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        rank = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r["location_id"]: r["rank"] for r in jobs.zone_flow_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - rank[idx[v]]) < 1e-9


def test_tip_model_beats_the_mean_on_held_out_trips(spark):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.tip_amount_model(spark, source)
    m = tip_model.holdout_metrics(scored).collect()[0]
    assert m["rows"] > 100 and m["r2"] > 0.2


def test_month_estimates_from_day_sketches(spark, small_dir):
    flat = flat_rows(spark, small_dir)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in flat.groupBy("year", "month").agg(
        F.count(F.lit(1)), F.count_distinct("pickup_location_id")).collect()}
    for r in jobs.monthly_pickup_zones_from_day_sketches(spark, small_dir).collect():
        trips, zones = exact[(r["year"], r["month"])]
        assert r["trips"] == trips
        assert abs(r["pickup_zones"] - zones) <= 0.05 * zones


def test_stationary_rank_with_dangling_node_and_self_loop(spark):
    from ridelake.operators.graph import stationary_rank

    # Made-up graph: node 4 has no outgoing edge, node 2 loops to itself.
    edges = [(1, 2, 3.0), (2, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 1.0)]
    nodes = [1, 2, 3, 4]
    got = {r["id"]: r["rank"] for r in stationary_rank(
        spark.createDataFrame(edges, "src bigint, dst bigint, weight double"),
        spark.createDataFrame([(n,) for n in nodes], "id bigint")).collect()}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[u - 1, v - 1] += x
    out = w.sum(axis=1)
    google = np.zeros((n, n))
    for i in range(n):
        row = w[i] / out[i] if out[i] > 0 else np.full(n, 1.0 / n)
        google[i] = 0.85 * row + 0.15 / n
    # The stationary vector solves r = r G with ranks summing to 1.
    a = np.vstack([google.T - np.eye(n), np.ones(n)])
    b = np.concatenate([np.zeros(n), [1.0]])
    want = np.linalg.lstsq(a, b, rcond=None)[0]
    assert abs(sum(got.values()) - 1.0) < 1e-12
    for v in nodes:
        assert abs(got[v] - want[v - 1]) < 1e-10


def test_tip_error_of_zone_pairs_covers_every_held_out_trip(spark, small_dir):
    flat = flat_rows(spark, small_dir)
    scored = tip_model.fit_and_score(flat, complete=False).collect()
    got = {(r[0], r[1]): (r["trips"], r["mean_abs_error"])
           for r in jobs.tip_model_by_zone_pair_error(spark, small_dir).collect()}
    expected = {}
    for r in scored:
        expected.setdefault((r["pickup_location_id"], r["dropoff_location_id"]), []).append(
            abs(r["tip_amount"] - r["predicted_tip"]))
    assert {k: n for k, (n, _) in got.items()} == {k: len(v) for k, v in expected.items()}
    assert all(abs(got[k][1] - sum(v) / len(v)) < 1e-6 for k, v in expected.items())
    card = tip_model.card_trips(flat, complete=False).count()
    assert 0.1 * card < len(scored) < 0.4 * card


def test_conflicting_versions_name_the_differing_columns(spark, small_dir):
    groups = {}
    for r in silver_rows(spark, small_dir).collect():
        key = tuple(r[c] for c in TRIP_KEY)
        if None not in key:
            groups.setdefault(key, []).append(r.asDict())
    expected = {k: (len(v), [c for c in TRIP_COLUMN_NAMES if len({r[c] for r in v}) > 1])
                for k, v in groups.items() if len(v) > 1}
    got = {tuple(r[c] for c in TRIP_KEY): (r["versions"], r["differing_columns"])
           for r in analytics.conflicting_trip_versions(spark, small_dir).collect()}
    assert got == expected
