"""File version history and restatements against their definitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.contract import TRIP_COLUMN_NAMES
from ridelake.jobs import redelivery as jobs
from ridelake.plans import history
from ridelake.plans.redelivery import APPLIED_SILVER_SQL, latest_versions
from ridelake.operators.conform import conform
from ridelake.plans.silver import SILVER_TRIPS_SQL
from tests.helpers import assert_same_rows, duck, duck_rows


def test_history_matches_reference_sql(spark, small_dir):
    assert_same_rows(jobs.trip_version_history(spark, small_dir), duck_rows(small_dir, history.VERSION_HISTORY_SQL))


def test_row_withdrawn_and_sent_again_has_two_runs(spark):
    """Made-up trips: one is in versions 1, 3 and 4 of its file, one only in the second."""
    day = [dt.datetime(2023, 4, d) for d in range(1, 5)]
    schema = "VendorID bigint, tpep_pickup_datetime timestamp_ntz, source_file string"
    current = spark.createDataFrame([(1, day[0], "f"), (1, day[0], "f"), (7, None, "g")], schema)
    resent = spark.createDataFrame([(2, day[0], "f", day[1]), (1, day[0], "f", day[2]), (1, day[0], "f", day[3]),
                                    (5, None, "h", day[1])], schema + ", delivered_at timestamp_ntz")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    found = history.version_history(current, resent)
    got = {tuple(r) for r in found.select("source_file", "vendorid", "valid_from", "valid_to").collect()}
    assert got == {("f", 1, None, day[1]), ("f", 2, day[1], day[2]), ("f", 1, day[2], None),
                   ("g", 7, None, None), ("h", 5, day[1], None)}
    at = history.as_of(found, F.lit(day[1]).cast("timestamp"))
    assert {r["vendorid"] for r in at.collect()} == {2, 7, 5}


def test_open_rows_are_the_latest_versions(spark, small_dir):
    _, _, redeliveries = jobs._inputs(spark, small_dir)
    resent = redeliveries.select("source_file").distinct()
    open_rows = (jobs.trip_version_history(spark, small_dir).where("valid_to IS NULL")
                 .join(resent, "source_file", "left_semi").select("source_file", *TRIP_COLUMN_NAMES))
    latest = conform(latest_versions(redeliveries), keep=["source_file"]).select("source_file", *TRIP_COLUMN_NAMES).distinct()
    assert open_rows.exceptAll(latest).count() == latest.exceptAll(open_rows).count() == 0


def test_restatements_compare_silver_around_each_delivery(spark, small_dir):
    con = duck(small_dir)
    times = [r[0] for r in con.execute("SELECT DISTINCT delivered_at FROM trip_redeliveries ORDER BY 1").fetchall()]

    def months(sql):
        found = {}
        for row in con.execute(sql).fetchall():
            found.setdefault((row[-3], row[-2]), set()).add(row)
        return found

    def figures(rows):
        amounts = [r[15] for r in rows if r[15] is not None]
        return len(rows), sum(amounts) if amounts else None

    expected, before = [], months(SILVER_TRIPS_SQL)
    con.execute("ALTER VIEW trip_redeliveries RENAME TO every_redelivery")
    for time in times:
        con.execute(f"CREATE OR REPLACE VIEW trip_redeliveries AS SELECT * FROM every_redelivery WHERE delivered_at <= '{time}'")
        after = months(APPLIED_SILVER_SQL)
        for month in sorted(before.keys() | after.keys()):
            old, new = before.get(month, set()), after.get(month, set())
            if old != new:
                (n, revenue), (n2, revenue2) = figures(old), figures(new)
                expected.append((time, *month, n, n2, revenue, revenue2))
        before = after
    got = [tuple(r) for r in jobs.monthly_revenue_restatements(spark, small_dir).collect()]
    assert len(expected) > 0 and len(got) == len(expected)
    for g, e in zip(sorted(got, key=lambda r: r[:3]), expected, strict=True):
        assert g[:5] == e[:5] and all((a is None) == (b is None) and (a is None or abs(a - b) < 1e-6)
                                      for a, b in zip(g[5:], e[5:], strict=True)), (g, e)
