"""An updated lake against a full rebuild, and the removal of outdated versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ridelake.contract import DIM_DATETIME_TABLE, FACT_TABLE, FLAT_TABLE, SILVER_TABLE
from ridelake.jobs import lake, redelivery, upkeep
from ridelake.plans import gold
from ridelake.plans import redelivery as rd
from ridelake.sinks import tables


def files_of(root):
    return {os.path.join(folder, f) for folder, _, found in os.walk(root) for f in found if f.endswith(".parquet")}


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def rebuilt(spark, folder):
    """Every table as a full rebuild from the latest file versions gives it."""
    silver = rd.applied_silver(*redelivery._inputs(spark, folder)).checkpoint()
    plans = upkeep.FACTS | {name: plan for name, (plan, _, _) in upkeep.DIMENSIONS.items()}
    return {SILVER_TABLE: silver} | {name: plan(silver) for name, plan in plans.items()}


def test_updated_lake_equals_a_full_rebuild(spark, small_dir, scratch_dir):
    first = upkeep.build_lake(spark, small_dir, scratch_dir)
    before = {name: tables.read_version(spark, at, None).checkpoint() for name, at in first.items()}
    done = upkeep.refresh_lake(spark, small_dir, scratch_dir, first)
    keys = {SILVER_TABLE: ["year", "month", "day"], FACT_TABLE: ["year", "month"], FLAT_TABLE: ["year", "month"]}
    for name, table in rebuilt(spark, small_dir).items():
        current = tables.read_current(spark, scratch_dir, name)
        assert same(table, current), name
        assert same(table, spark.table(name)), name
        old, by = before[name].select(*table.columns), keys.get(name)
        parts = [table, old] if by is None else [t.groupBy(*by).agg(F.sort_array(F.collect_list(F.to_json(
            F.struct(*t.columns), {"ignoreNullFields": "false"}))).alias("rows")) for t in (table, old)]
        differ = parts[0].exceptAll(parts[1]).unionByName(parts[1].exceptAll(parts[0]))
        assert done[name][1] == (min(differ.count(), 1) if by is None else differ.select(*by).distinct().count())

    held = files_of(scratch_dir)
    again = upkeep.refresh_lake(spark, small_dir, scratch_dir, {name: at for name, (at, _) in done.items()})
    assert {name: n for name, (_, n) in again.items()} == dict.fromkeys(done, 0) and files_of(scratch_dir) == held

    counts = {name: upkeep.rows_of(spark, name, at) for name, (at, _) in done.items()}
    removed = {name: tables.expire_versions(spark, scratch_dir, name) for name in done}
    assert all(removed[name] >= (changed > 0) for name, (_, changed) in done.items())
    used = set()
    for name in done:
        used |= {f.split(":", 1)[-1].replace("///", "/") for f in tables.read_current(spark, scratch_dir, name).inputFiles()}
    assert files_of(scratch_dir) == used
    assert counts == {name: upkeep.rows_of(spark, name, at) for name, (at, _) in done.items()}
    assert sum(tables.expire_versions(spark, scratch_dir, name) for name in done) == 0


def test_dimension_loses_and_gains_values(spark, scratch_dir):
    """Made-up trips: one day loses its only trip at noon, and another zone appears."""
    schema = "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp"
    old = spark.sql(f"SELECT * FROM VALUES (timestamp'2023-01-01 12:00', timestamp'2023-01-01 13:00') AS t({schema.replace(' timestamp', '')})")
    rest = spark.sql("SELECT timestamp'2023-01-02 01:00' AS tpep_pickup_datetime, timestamp'2023-01-01 13:00' AS tpep_dropoff_datetime")
    new = spark.sql("SELECT timestamp'2023-01-01 14:00' AS tpep_pickup_datetime, CAST(NULL AS timestamp) AS tpep_dropoff_datetime")
    at = tables.publish_version(gold.dim_datetime(old.unionByName(rest)), scratch_dir, DIM_DATETIME_TABLE)
    after, changed = upkeep.update_dimension(scratch_dir, DIM_DATETIME_TABLE, at, rest.unionByName(new), old, new)
    assert changed == 1 and same(gold.dim_datetime(rest.unionByName(new)), lake.read_gold(spark, DIM_DATETIME_TABLE, after))
    assert upkeep.update_dimension(scratch_dir, DIM_DATETIME_TABLE, after, rest.unionByName(new), new, new) == (after, 0)
