"""Publishing: whole-table swaps, fresh registration, partition rewrites and clustering."""

from __future__ import annotations

import os
from datetime import timedelta
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ridelake import session
from ridelake.jobs import lake
from ridelake.operators.zorder import clustered
from ridelake.sinks import tables


def test_republish_replaces_rows_schema_and_partitions(spark, scratch_dir):
    first = spark.createDataFrame([(1, 2023, "a"), (2, 2024, "b")], "id int, year int, tag string")
    tables.publish(first, scratch_dir, "t1.things", ["year"])
    assert spark.table("t1.things").count() == 2
    second = spark.createDataFrame([(3, 2025, 1.5)], "id int, year int, score double")
    out = tables.publish(second, scratch_dir, "t1.things", ["year"])
    assert sorted(out.columns) == ["id", "score", "year"]
    assert [tuple(r) for r in spark.table("t1.things").collect()] == [(3, 1.5, 2025)]


def test_failed_write_leaves_published_table(spark, scratch_dir):
    good = spark.createDataFrame([(1,)], "id int")
    tables.publish(good, scratch_dir, "t2.things")

    def broken(df):
        return df.withColumn("id", F.raise_error(F.lit("boom")))

    with pytest.raises(Exception):
        tables.publish(good, scratch_dir, "t2.things", layout=broken)
    assert [r["id"] for r in spark.table("t2.things").collect()] == [1]
    assert tables.read_current(spark, scratch_dir, "t2.things").count() == 1


def test_changed_partitions_make_a_version_and_older_ones_expire(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "v int, p int")
    first = tables.publish_version(rows, scratch_dir, "t3.parts", ["p"])
    reader = tables.read_version(spark, first, rows.schema, ["p"])
    second = tables.publish_changes(spark.createDataFrame([(20, 2)], "v int, p int"), [(2,), (3,)], first,
                                    scratch_dir, "t3.parts", ["p"])
    expected = [(1, 1), (20, 2)]
    for current in (spark.table("t3.parts"), tables.read_current(spark, scratch_dir, "t3.parts"),
                    tables.read_version(spark, second, rows.schema, ["p"])):
        assert sorted(tuple(r) for r in current.select("v", "p").collect()) == expected
    assert [r["v"] for r in spark.table("t3.parts").where("p = 2").collect()] == [20]
    # A reader that began before keeps its own rows.
    assert sorted(r["v"] for r in reader.collect()) == [1, 2, 3]
    assert tables.own_parts(spark, second) == [os.path.join(os.path.basename(second), "p=2")]
    assert tables.publish_changes(rows, [], second, scratch_dir, "t3.parts", ["p"]) == second

    assert tables.expire_versions(spark, scratch_dir, "t3.parts", timedelta(days=1)) == 0
    assert sorted(r["v"] for r in reader.collect()) == [1, 2, 3]
    assert tables.expire_versions(spark, scratch_dir, "t3.parts") == 2
    assert tables.expire_versions(spark, scratch_dir, "t3.parts") == 0
    assert sorted(tuple(r) for r in spark.table("t3.parts").select("v", "p").collect()) == expected
    none = tables.publish_changes(rows.where("false"), [(1,), (2,)], second, scratch_dir, "t3.parts", ["p"])
    assert tables.read_version(spark, none, rows.schema, ["p"]).count() == spark.table("t3.parts").count() == 0


def test_files_being_written_do_not_expire(spark, scratch_dir):
    tables.publish(spark.range(3), scratch_dir, "t5.things")
    unfinished = os.path.join(scratch_dir, "t5", "things", "version=abc")
    spark.range(5).write.parquet(unfinished)
    assert tables.expire_versions(spark, scratch_dir, "t5.things") == 0
    assert spark.read.parquet(unfinished).count() == 5


def test_clustering_keeps_rows_and_narrows_key_ranges(spark):
    keys = ["k1", "k2", "k3"]
    rows = (spark.range(40_000)
            .select(F.sha2((F.col("id") % 263).cast("string"), 256).alias("k1"),
                    F.sha2((F.col("id") * 7 % 251).cast("string"), 256).alias("k2"),
                    F.sha2((F.col("id") % 5).cast("string"), 256).alias("k3"),
                    F.lit(2023).alias("year"), F.lit(1).alias("month"), "id"))
    laid = clustered(rows, keys, ["year", "month"], files=16)
    assert laid.exceptAll(rows).count() == 0 and rows.exceptAll(laid).count() == 0

    def mean_overlap(df, key):
        ranges = (df.withColumn("__p", F.spark_partition_id()).groupBy("__p")
                  .agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect())
        values = [r[0] for r in df.select(key).distinct().collect()]
        hits = [sum(1 for r in ranges if r["lo"] <= v <= r["hi"]) / len(ranges) for v in values]
        return sum(hits) / len(hits)

    shuffled = rows.repartition(16)
    clustered_share = [mean_overlap(laid, k) for k in keys]
    shuffled_share = [mean_overlap(shuffled, k) for k in keys]
    # Every key narrows; with 16 files over three interleaved keys each key is cut in about
    # 16 ** (1/3) pieces, so on average well under the whole range is admitted.
    assert all(c < s for c, s in zip(clustered_share, shuffled_share))
    assert sum(clustered_share) / len(keys) < 0.75


def test_full_refresh_reruns_to_the_same_tables(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = sorted(tuple(r) for r in lake.full_refresh(spark, small).collect())
    snapshot = spark.table("gold.fact_trips").collect()
    second = sorted(tuple(r) for r in lake.full_refresh(spark, small).collect())
    assert first == second
    again = spark.table("gold.fact_trips")
    assert again.exceptAll(spark.createDataFrame(snapshot, again.schema)).count() == 0
    assert dict(first)["silver.yellow_taxi"] == dict(first)["gold.fact_trips"]


def test_refresh_of_empty_deliveries_fails_and_keeps_tables(spark, scratch_dir):
    import pyarrow.parquet as pq

    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    empty = os.path.join(scratch_dir, "deliveries")
    os.makedirs(empty)
    for name in ["trip_records", "trip_records_legacy"]:
        table = pq.read_table(os.path.join(small, f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(empty, f"{name}.parquet"))
    lake.silver_trips(spark, small)
    before = spark.table("silver.yellow_taxi").count()
    with pytest.raises(lake.EmptyInput):
        lake.full_refresh(spark, empty)
    assert spark.table("silver.yellow_taxi").count() == before


def test_file_skipping_share_matches_a_direct_count(spark):
    from ridelake.plans.checks import file_skipping_share

    keys = ["k1", "k2"]
    rows = (spark.range(5_000)
            .select(F.sha2((F.col("id") % 97).cast("string"), 256).alias("k1"),
                    F.sha2((F.col("id") % 13).cast("string"), 256).alias("k2"),
                    F.lit(2023).alias("year"), F.lit(1).alias("month")))
    laid = clustered(rows, keys, ["year", "month"], files=6)
    files = (laid.withColumn("file_path", F.spark_partition_id().cast("string"))
             .groupBy("file_path").agg(*[x for k in keys for x in
                                         (F.min(k).alias(f"min_{k}"), F.max(k).alias(f"max_{k}"))]))
    # Range partitioning samples afresh on every evaluation, so fix one layout's ranges.
    files = spark.createDataFrame(files.collect(), files.schema)
    got = {r["key_column"]: r["mean_file_share"] for r in
           file_skipping_share(files, laid, keys).collect()}
    ranges = files.collect()
    for k in keys:
        values = [r[0] for r in laid.select(k).distinct().collect()]
        want = sum(sum(1 for f in ranges if f[f"min_{k}"] <= v <= f[f"max_{k}"]) / len(ranges)
                   for v in values) / len(values)
        assert abs(got[k] - want) < 1e-12


def test_jobs_that_publish_at_once_get_their_own_rows(spark, scratch_dir):
    def job(i):
        rows = spark.range(i * 1000, i * 1000 + 500).withColumn("part", F.col("id") % 3)
        return {r["id"] for r in tables.publish(rows, scratch_dir, "t4.shared", ["part"]).collect()}

    with ThreadPoolExecutor(max_workers=6) as pool:
        got = list(pool.map(job, range(6)))
    assert got == [set(range(i * 1000, i * 1000 + 500)) for i in range(6)]
    assert {r["id"] for r in tables.read_current(spark, scratch_dir, "t4.shared").collect()} in got
    assert {r["id"] for r in spark.table("t4.shared").collect()} in got


def test_clustered_fact_narrows_every_key_within_full_months(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ranges = lake.fact_file_key_ranges(spark, folder).collect()
    for month in range(1, 6):
        files = [r for r in ranges if (r["year"], r["month"]) == (2023, month)]
        assert len(files) >= 8
        for key in lake.CLUSTER_KEYS:
            low, high = min(r[f"min_{key}"] for r in files), max(r[f"max_{key}"] for r in files)
            assert any((r[f"min_{key}"], r[f"max_{key}"]) != (low, high) for r in files)


def test_layer_check_shows_a_missing_dimension_key(spark):
    from ridelake.plans import checks, gold

    silver = lake.silver_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    places = gold.dim_location(silver)
    lost = places.limit(1).collect()[0][0]
    report = checks.dimension_key_integrity(
        gold.fact_trips(silver), places.where(F.col(places.columns[0]) != lost),
        gold.dim_datetime(silver), gold.dim_payment(silver)).collect()
    assert any(v for r in report for k, v in r.asDict().items() if "orphan" in k)


def test_clustering_moves_short_codes_and_gives_every_key_back(spark):
    from ridelake.plans import gold

    silver = lake.silver_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    fact = gold.fact_trips(silver)
    alike = "0123456789abcde"  # keys that begin alike have no code of their own
    for rows in (fact, fact.withColumn("payment_sk", F.concat(F.lit(alike), F.col("vendor_id").cast("string")))):
        laid = lake.cluster_layout(rows)(rows)
        assert laid.columns == rows.columns
        assert laid.exceptAll(rows).count() == 0 and rows.exceptAll(laid).count() == 0
    plan = lake.cluster_layout(fact)(fact)._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression"):]
    assert "AS pickup_datetime_sk" not in moved


def test_tasks_stay_small(spark):
    assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= 200
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"


def test_shuffles_are_cut_by_the_size_of_the_delivered_trips(spark, scratch_dir, monkeypatch):
    spark.range(1000).write.parquet(os.path.join(scratch_dir, "trip_records.parquet"))
    monkeypatch.setattr(session, "BYTES_A_PART", 10)
    try:
        session.prepare(spark, scratch_dir)
        parts = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
        assert parts >= session.delivered_bytes(spark, scratch_dir) / 10 > 200
    finally:
        session.prepare(spark)
