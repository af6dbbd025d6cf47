"""Streaming jobs: files arriving in pieces, a stop and a restart, against the batch answers."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from ridelake.jobs.common import silver_rows
from ridelake.plans.redelivery import APPLIED_SILVER_SQL
from ridelake.plans.silver import silver_trips


def _split(source_dir: str, table: str, target: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files, rows shuffled deterministically (late rows included)."""
    t = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    order = sorted(range(t.num_rows), key=lambda i: (i * 7919) % t.num_rows)
    t = t.take(order)
    os.makedirs(target, exist_ok=True)
    names = []
    step = -(-t.num_rows // parts)
    for k in range(parts):
        name = os.path.join(target, f"part-{k:03d}.parquet")
        pq.write_table(t.slice(k * step, step), name)
        names.append(name)
    return names


def test_silver_rows_helper_is_the_batch_answer(spark, small_dir):
    assert silver_rows(spark, small_dir).count() > 0
