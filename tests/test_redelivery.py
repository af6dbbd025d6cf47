"""Re-sent files: change report against a plain Python count, application against its
definition, and partition-level rewrites."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ridelake.contract import SILVER_COLUMN_NAMES
from ridelake.jobs import redelivery as jobs
from ridelake.jobs.common import silver_rows
from ridelake.operators.conform import conform
from ridelake.plans import redelivery as rd
from ridelake.session import lake_root
from ridelake.sinks import tables


def test_change_report_matches_python_sets(spark, small_dir):
    current, _, redeliveries = jobs._inputs(spark, small_dir)
    conformed_cur = conform(current, keep=["source_file"]).collect()
    conformed_red = conform(redeliveries, keep=["source_file", "delivered_at"]).collect()
    versions = defaultdict(set)
    for r in conformed_red:
        versions[r["source_file"]].add(r["delivered_at"])
    expected = {}
    for f, stamps in versions.items():
        latest = max(stamps)
        original = {tuple(r)[:18] for r in conformed_cur if r["source_file"] == f}
        newest = {tuple(r)[:18] for r in conformed_red
                  if r["source_file"] == f and r["delivered_at"] == latest}
        expected[f] = (len(stamps), latest, len(original & newest), len(original - newest),
                       len(newest - original))
    actual = {r["source_file"]: tuple(r)[1:] for r in
              jobs.redelivery_change_report(spark, small_dir).collect()}
    assert actual == expected


def test_apply_and_reprocess_follow_their_definitions(spark, small_dir):
    current, legacy, redeliveries = jobs._inputs(spark, small_dir)
    expected = rd.applied_silver(current, legacy, redeliveries)
    applied = jobs.apply_redeliveries(spark, small_dir).select(*SILVER_COLUMN_NAMES)
    assert applied.exceptAll(expected).count() == 0 and expected.exceptAll(applied).count() == 0

    root = lake_root(spark, small_dir)
    def held():
        table = os.path.join(root, "silver", "yellow_taxi")
        return {os.path.join(folder, f) for folder, _, found in os.walk(table) for f in found}

    before = held()
    again = jobs.apply_to_published_silver(spark, root, current, legacy, redeliveries)
    assert again.count() == expected.count() and held() == before

    month = jobs.reprocess_month(spark, small_dir, 2023, 3).select(*SILVER_COLUMN_NAMES)
    base = silver_rows(spark, small_dir)
    in_march = (F.col("year") == 2023) & (F.col("month") == 3)
    want = rd.in_month(expected, 2023, 3).unionByName(base.where(~in_march))
    assert month.exceptAll(want).count() == 0 and want.exceptAll(month).count() == 0


def test_latest_version_rows_share_the_largest_stamp(spark, small_dir):
    red = pq.read_table(os.path.join(small_dir, "trip_redeliveries.parquet")).to_pylist()
    latest = defaultdict(lambda: None)
    for r in red:
        if latest[r["source_file"]] is None or r["delivered_at"] > latest[r["source_file"]]:
            latest[r["source_file"]] = r["delivered_at"]
    want = sum(1 for r in red if r["delivered_at"] == latest[r["source_file"]])
    _, _, redeliveries = jobs._inputs(spark, small_dir)
    assert rd.latest_versions(redeliveries).count() == want


def test_withdrawing_every_row_of_a_day_empties_that_day(spark, scratch_dir):
    import datetime as dt

    from ridelake.jobs.redelivery import apply_to_published_silver
    from ridelake.plans.silver import silver_trips

    # Made-up rows: one file with two trips on 3 March, re-sent with one trip on 4 March only.
    schema = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, total_amount double, "
              "source_file string")
    current = spark.createDataFrame(
        [(1, dt.datetime(2023, 3, 3, 8, 0), 10.0, "yellow_taxi/2023/03/f.parquet"),
         (2, dt.datetime(2023, 3, 3, 9, 0), 12.0, "yellow_taxi/2023/03/f.parquet"),
         (1, dt.datetime(2023, 3, 9, 9, 0), 7.0, "yellow_taxi/2023/03/g.parquet")], schema)
    redeliveries = spark.createDataFrame(
        [(1, dt.datetime(2023, 3, 4, 8, 0), 11.0, "yellow_taxi/2023/03/f.parquet",
          dt.datetime(2023, 4, 1, 0, 0))], schema + ", delivered_at timestamp_ntz")
    legacy = current.where("false")
    tables.publish(silver_trips(current, legacy), scratch_dir, "t9.silver", ["year", "month", "day"])
    out = apply_to_published_silver(spark, scratch_dir, current, legacy, redeliveries,
                                    table="t9.silver")
    days = sorted((r["day"], r["total_amount"]) for r in out.collect())
    assert days == [(4, 11.0), (9, 7.0)]
    assert {r["day"] for r in spark.table("t9.silver").select("day").collect()} == {4, 9}


def test_a_value_that_moves_to_an_empty_column_is_a_change(spark):
    rows = spark.createDataFrame([(0.5, None, 1), (None, 2.0, 2)], "extra double, mta_tax double, day int")
    moved = spark.createDataFrame([(None, 0.5, 1), (None, 2.0, 2)], "extra double, mta_tax double, day int")
    assert [tuple(r) for r in rd.changed_partitions(rows, moved, ["day"]).collect()] == [(1,)]


def test_recomputed_days_come_laid_out_for_writing(spark, small_dir):
    """Every day is in one task already, so writing them needs no further shuffle."""
    delivered = [spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
                 for name in ("trip_records", "trip_records_legacy", "trip_redeliveries")]
    rows = rd.silver_of_days(*delivered, rd.touched_days(delivered[0], delivered[2]))
    tasks = rows.select("year", "month", "day", F.spark_partition_id().alias("task")).distinct()
    assert rows.count() > 0 and tasks.count() == tasks.drop("task").distinct().count()


def test_only_rows_that_differ_between_versions_are_derived_again(spark, scratch_dir):
    """Made-up trips: one file's first delivery and two later versions, told apart by their totals."""
    import datetime as dt

    schema = "VendorID bigint, tpep_pickup_datetime timestamp_ntz, total_amount double, source_file string"

    def rows(file, *totals):
        return [(1, dt.datetime(2023, 3, 3, 8, 0), float(t), file) for t in totals]

    current = spark.createDataFrame(rows("f", 1, 2, 3) + rows("g", 2, 9), schema)
    sent = [(*r, dt.datetime(2023, 4, day)) for day, totals in ((1, (1, 2)), (2, (1, 3, 4))) for r in rows("f", *totals)]
    redeliveries = spark.createDataFrame(sent, schema + ", delivered_at timestamp_ntz")
    moved = rd.moved_rows(current, redeliveries)
    assert sorted(r["total_amount"] for r in rd.among(conform(current), moved).collect()) == [2, 2, 3]
    assert sorted(r["total_amount"] for r in rd.among(conform(redeliveries), moved).collect()) == [2, 3, 4]

    # Whichever version silver has taken, the latest comes out, and trips of other files stay.
    legacy = current.where("false")
    for i, held in enumerate((current, rd.replace_resent_files(current, redeliveries.where("day(delivered_at) = 1")))):
        tables.publish(rd.silver_trips(held, legacy), scratch_dir, f"t10.silver{i}", ["year", "month", "day"])
        out = jobs.apply_to_published_silver(spark, scratch_dir, current, legacy, redeliveries, table=f"t10.silver{i}")
        assert sorted(r["total_amount"] for r in out.collect()) == [1, 2, 3, 4, 9]
