"""Apply re-sent file versions to silver as they arrive, newest delivery winning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelake.streaming.common import overwrite_batch, read_or_none, run_available


def apply_arriving_versions(version_stream: DataFrame, versions_store: str, checkpoint: str,
                            apply) -> None:
    """Keep every arriving version row in a version store, then let ``apply`` rewrite silver for
    the files the batch touched.

    ``apply(all_versions, touched_files)`` recomputes the affected silver day partitions from the
    base deliveries and, per file, the version with the largest ``delivered_at`` among all
    versions seen so far, so an older version arriving late changes nothing and whole versions
    replace whole files. The version rows of a batch form its own ``batch_id`` partition, so a
    replay neither loses nor repeats them.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        overwrite_batch(batch, versions_store, batch_id)
        versions = read_or_none(spark, versions_store).drop("batch_id")
        touched = batch.select("source_file").distinct()
        apply(versions, touched)

    run_available(version_stream.writeStream.foreachBatch(merge), checkpoint)
