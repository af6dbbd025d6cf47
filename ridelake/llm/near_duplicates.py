"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning of signature
batches, exact verification on whole shingle sets, and connected components of the links.

Texts with equal shingle sets are one node from the start, so a group of copies costs one node
however large it is. Documents meet in a bucket for every band of their signature that agrees. In a
bucket, signatures are compared batch by batch; a pair is dropped once the posterior probability of
its similarity reaching the threshold falls below the chosen miss probability. Survivors are
verified on their full sets unless they are linked already. Large buckets are split into blocks
whose pairs spread over tasks, so no bucket is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import components
from ridelake.llm.shared import broadcast_if_small, named
from ridelake.llm.words import CASELESS_CODES, U64, Words, mix, shingles, slices

BAND_ROWS = 5
BATCH = 25
BLOCK_ROWS = 1_000


def band_count(percent: int, miss: float, band_rows: int = BAND_ROWS) -> int:
    """Bands that let a pair at the threshold share none with at most the given probability."""
    hit = (percent / 100) ** band_rows
    return 1 if hit == 1 else math.ceil(math.log(miss) / math.log(1 - hit))


def least_matches(n: int, percent: int, miss: float) -> int:
    """Matches among n signature values from which a pair may still reach the threshold.

    With a uniform prior, the posterior probability of a similarity of t or more after m matches of
    n equals that of at most m successes in n + 1 trials of chance t.
    """
    t, below = percent / 100, 0.0
    for m in range(n + 1):
        below += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        if below >= miss:
            return m
    return n


def sketcher(size: int, bands: int, band_rows: int):
    """An Arrow task that sketches each text: set size, set hash, band keys, signature."""
    factors = mix(np.arange(1, bands * band_rows + 1, dtype=U64)) | U64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch.column("text")):
                at, hashes = shingles(Words(data, bounds, CASELESS_CODES), size)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                least = np.zeros((len(sizes), len(factors)), U64)
                sets = np.zeros(len(sizes), U64)
                if len(full):
                    for i, factor in enumerate(factors):
                        least[full, i] = np.minimum.reduceat(hashes * factor, at[full])
                    sets[full] = mix(np.add.reduceat(mix(hashes), at[full]) + sizes[full].astype(U64))
                by_band = least.reshape(len(sizes), bands, band_rows) * factors[:band_rows]
                keys = mix(by_band.sum(axis=2, dtype=U64) + factors[:bands] * U64(3))
                signature = ((least >> U64(20)) & U64(0xFFFF)).astype("<u2")
                rows = batch.slice(first, len(sizes))
                width = 2 * len(factors)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("text_hash"), pa.array(sizes, pa.int64()),
                    pa.array(sets.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sizes) + 1) * bands, pa.int32()),
                        pa.array(keys.reshape(-1).view(np.int64))),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer((np.arange(len(sizes) + 1) * width).astype(np.int32)),
                        pa.py_buffer(signature.tobytes())]),
                ], ["doc_id", "text_hash", "n_shingles", "set_id", "bands", "signature"])

    return sketch


def linked_rows(signatures: np.ndarray, at: np.ndarray, hashes: np.ndarray, side: np.ndarray | None,
                percent: int, needed: list[int]) -> np.ndarray:
    """Labels the rows of one bucket; rows joined by a chain of verified links share a label.

    ``side`` (0 or 1) restricts the comparison to pairs across two blocks; None compares all pairs.
    """
    n = len(signatures)
    label, sizes = np.arange(n), np.diff(at)
    codes = np.unique(hashes, return_inverse=True)[1]
    mark = np.zeros(len(codes) + 1, np.int64)
    for x in range(n):
        others = np.arange(x + 1, n) if side is None else (
            np.flatnonzero(side == 1) if side[x] == 0 else np.zeros(0, np.int64))
        others = others[label[others] != label[x]]
        matches = 0
        for i, least in enumerate(needed):
            if not len(others):
                break
            part = slice(i * BATCH, (i + 1) * BATCH)
            matches = matches + (signatures[others, part] == signatures[x, part]).sum(axis=1)
            stay = matches >= least
            others, matches = others[stay], matches[stay]
        if not len(others):
            continue
        own = codes[at[x]:at[x + 1]]
        mark[own] = 1
        theirs = np.concatenate([codes[at[y]:at[y + 1]] for y in others])
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        shared = np.add.reduceat(mark[theirs], starts)
        mark[own] = 0
        alike = others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]
        if len(alike):
            label[np.isin(label, label[alike])] = label[x]
    return label


def verifier(size: int, values: int, percent: int, miss: float):
    """An Arrow task over rows sorted by bucket that returns each bucket's links as stars."""
    needed = [least_matches(n, percent, miss)
              for n in range(BATCH, values + 1, BATCH)]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            sets = table.column("set_id").to_numpy()
            bucket = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
            block = table.column("block").to_numpy()
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2")
            signatures = signatures.reshape(len(sets), -1)
            edges = np.flatnonzero((bucket[:, 1:] != bucket[:, :-1]).any(axis=0)) + 1
            edges = np.concatenate([[0], edges, [len(sets)]])
            at, hashes = [np.zeros(1, np.int64)], []
            for _, data, bounds in slices(table.column("text").combine_chunks()):
                own, found = shingles(Words(data, bounds, CASELESS_CODES), size)
                at.append(own[1:] + at[-1][-1])
                hashes.append(found)
            at, hashes = np.concatenate(at), np.concatenate(hashes)
            a, b = [], []
            for lo, hi in zip(edges[:-1], edges[1:], strict=True):
                if hi - lo < 2:
                    continue
                across = bucket[1, lo] != bucket[2, lo]
                label = linked_rows(signatures[lo:hi], at[lo:hi + 1] - at[lo],
                                    hashes[at[lo]:at[hi]],
                                    (block[lo:hi] == bucket[2, lo]).astype(int) if across else None,
                                    percent, needed)
                hub = np.flatnonzero(label != np.arange(hi - lo))
                a.append(sets[lo:hi][hub])
                b.append(sets[lo:hi][label[hub]])
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return verify


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroups sorted batches so that no bucket is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "low", "high")])
        last = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1
        if held:
            before = tuple(held[-1].column(c)[-1].as_py() for c in ("bucket", "low", "high"))
            if last == 0 and before == tuple(keys[:, -1]):
                held.append(batch)
                continue
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5,
                    miss: float = 1e-5, band_rows: int = BAND_ROWS) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles overlap by ``percent`` or more.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns a row per input
    row: doc_id, text_hash, n_shingles, component_id (the smallest doc_id of its group), kept
    (doc_id equals component_id) and keeper (true for the one text of a group that represents it).
    A-Z count as a-z. A text with fewer words than ``size`` is one shingle; null, empty and blank
    texts have none, and each of their rows is a group of its own. Rows with equal text and id are
    the same document and get equal results. A null doc_id is never a component_id unless its whole
    group has null ids. An empty table gives an empty result.

    ``miss`` is the chance that a pair just at the threshold is overlooked, and ``band_rows`` the signature
    values that must agree for two texts to be compared. Fewer of them need fewer bands, which pays at
    low thresholds, but bring more unlike texts together.
    """
    docs = named(docs, "doc_id", "text")
    bands = 5 * math.ceil(band_count(percent, miss, band_rows) / 5)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("text_hash"))
    sketches = texts.mapInArrow(
        sketcher(size, bands, band_rows),
        "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint, "
        "bands array<bigint>, signature binary").checkpoint()
    found = sketches.where("set_id is not null")

    keyed = found.select("set_id", F.explode("bands").alias("bucket"))
    shared = (keyed.groupBy("bucket").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
              .where("a <> b").select("bucket").checkpoint())
    members = keyed.join(broadcast_if_small(shared), "bucket").distinct().checkpoint()
    # Bands often gather the same documents again; one bucket of each membership is enough.
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.bit_xor("set_id").alias("who"),
                    F.bit_xor(F.xxhash64("set_id")).alias("again"))
               .groupBy("n", "who", "again").agg(F.min("bucket").alias("bucket")))
    copies = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    sets = (found.groupBy("set_id").agg(F.min(copies).alias("first"), F.count("*").alias("copies"))
            .checkpoint())

    wanted = (sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
              .select("set_id", "first.doc_id", "first.text_hash").checkpoint())
    bodies = (texts.join(broadcast_if_small(wanted),
                         texts["doc_id"].eqNullSafe(wanted["doc_id"])
                         & (texts["text_hash"] == wanted["text_hash"]))
              .select("set_id", "text").dropDuplicates(["set_id"]))
    signatures = found.join(broadcast_if_small(wanted), ["set_id", "text_hash"], "left_semi") \
        .select("set_id", "signature").dropDuplicates(["set_id"])
    pool = bodies.join(signatures, "set_id").checkpoint()

    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    placed = (members.join(buckets, "bucket")
              .withColumn("block", F.pmod(F.xxhash64("set_id", F.lit(1)), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("bucket", "set_id", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    links = (placed.join(pool, "set_id").repartition("bucket", "low", "high")
             .sortWithinPartitions("bucket", "low", "high", "set_id")
             .select("bucket", "low", "high", "block", "set_id", "signature", "text")
             .mapInArrow(verifier(size, bands * band_rows, percent, miss), "a bigint, b bigint"))

    joined = components(links)
    grouped = joined.union(joined.select("component", "component").distinct())
    grouped = grouped.join(sets, F.col("node") == F.col("set_id")).select(
        "set_id", "component", "first")
    roots = grouped.groupBy("component").agg(F.min("first").alias("root"))
    moved = grouped.join(roots, "component").select("set_id", "root").unionByName(
        sets.join(grouped, "set_id", "left_anti").where("copies > 1")
        .select("set_id", F.col("first").alias("root"))).checkpoint()
    root = F.coalesce("root", copies)
    return (sketches.join(broadcast_if_small(moved), "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles", root["doc_id"].alias("component_id"),
                    F.col("doc_id").eqNullSafe(root["doc_id"]).alias("kept"),
                    root.eqNullSafe(copies).alias("keeper")))


def first_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: one row of each group stays, in its own columns."""
    names, docs = docs.columns, named(docs, "doc_id", "text")
    decided = near_duplicates(docs, percent)
    out = (decided.where("not keeper").select("doc_id", "text_hash").distinct().checkpoint())
    again = (decided.where("keeper").groupBy("doc_id", "text_hash").agg(F.count("*").alias("n"))
             .where("n > 1").select("doc_id", "text_hash").checkpoint())

    def within(rows: DataFrame, how: str) -> DataFrame:
        listed = broadcast_if_small(rows.select(F.col("doc_id").alias("_id"),
                                                F.col("text_hash").alias("_hash")))
        return docs.join(listed, docs["doc_id"].eqNullSafe(F.col("_id"))
                         & (F.xxhash64(docs["text"]) == F.col("_hash")), how)

    kept = within(out, "left_anti")
    if again.isEmpty():
        return kept.toDF(*names)
    listed = within(out.unionByName(again), "left_anti")
    return listed.unionByName(
        within(again, "left_semi").dropDuplicates(["doc_id", "text"])).toDF(*names)
