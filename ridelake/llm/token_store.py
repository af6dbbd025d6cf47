"""Token ids in directly addressable codes: any token can be read without decoding a block.

An id is split into chunks of eight bits, lowest first. Level k of a segment holds the k-th chunk of
every id that has one, and a bitmap that says whether a further chunk follows. A rank directory
counts the bitmap's ones before every 512th bit, so the place of an id's next chunk is one lookup
and a short bit count away. A segment holds the ids of consecutive documents.
"""

from __future__ import annotations

import functools
import itertools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.shared import named
from ridelake.llm.words import BYTE_CODES, CASELESS_CODES, U64, Words, slices
from ridelake.session import checkpoint_root

RANK_BITS = 512
SLICE_BYTES = 1 << 21
END_ID = 1


def encode_ids(ids: np.ndarray) -> bytes:
    """The segment of some ids: the level count and each level's length, then the levels."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >= 256
        bits = np.packbits(more, bitorder="little")
        ones = np.concatenate([[0], np.cumsum(more)])[:-1:RANK_BITS]
        levels.append((len(rest), (rest & 255).astype(np.uint8), bits, ones.astype("<u4")))
        rest = rest[more] >> 8
    head = np.array([len(levels), *(level[0] for level in levels)], "<u4")
    return b"".join([head.tobytes(), *(part.tobytes() for level in levels for part in level[1:])])


class TokenSegment:
    """Read access to a segment's ids: ``segment[i]``, ``len(segment)`` and ``segment.all()``."""

    def __init__(self, data: bytes):
        count = int(np.frombuffer(data, "<u4", 1)[0])
        at, self.levels = 4 * (count + 1), []
        for n in np.frombuffer(data, "<u4", count, 4).tolist():
            parts = []
            for kind, size in ((np.uint8, n), (np.uint8, -(-n // 8)), ("<u4", -(-n // RANK_BITS))):
                parts.append(np.frombuffer(data, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        value = shift = 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            before = np.unpackbits(bits[block * RANK_BITS // 8:(i >> 3) + 1], bitorder="little")
            i = int(ranks[block]) + int(before[:i - block * RANK_BITS].sum())
            shift += 8
        return value

    def all(self) -> np.ndarray:
        """All ids, as unsigned 32-bit integers."""
        ids = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            longer, ids = ids, chunks.astype("<u4")
            ids[more] |= longer << np.uint32(8)
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer that treats words on their own, each distinct word seldom.

    Words are cut further between letters a-z and punctuation, where the tokenizer cuts too, and
    compare with A-Z as a-z. Ids of recent words stay in a table with a fixed number of slots, one
    word in each, so memory is bounded and a word that lost its slot is encoded again.
    """

    SLOTS, POOL, BATCH = 1 << 20, 1 << 23, 1 << 14
    KINDS = np.zeros(256, np.uint8)
    KINDS[[*range(65, 91), *range(97, 123)]] = 1
    KINDS[[ord(c) for c in ".,;:!?\"()[]{}#*$%&+-/=@\\^_`~"]] = 2

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Words of a-z may go straight to the model if nothing before it changes them.
        self.plain = False
        probe = ["the", "tokenizers", "zqxj"]
        whole, self.plain = self._encode(probe), True
        self.plain = whole == self._encode(probe)
        self._clear()

    def _encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        ids, others, model = [], [], self.tokenizer.model
        for i, word in enumerate(words):
            if self.plain and word.isascii() and word.isalpha():
                ids.append([token.id for token in model.tokenize(word.lower())])
            else:
                ids.append([])
                others.append(i)
        coded = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, word in zip(others, coded, strict=True):
            ids[i] = word.ids
        return ids

    def _clear(self) -> None:
        self.keys = np.zeros(self.SLOTS, U64)
        self.begin = np.zeros(self.SLOTS, np.int32)
        self.size = np.zeros(self.SLOTS, np.int32)
        self.pool, self.used = np.full(self.POOL, END_ID, np.int32), 1

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts, each with the end id after it, and the bounds of each text's ids."""
        raw = data.tobytes()
        special = b"<|" in raw  # special tokens are told apart by case
        words = Words(data, bounds, BYTE_CODES if special else CASELESS_CODES, self.KINDS)
        if special or self.used > self.POOL // 2:
            self._clear()
        hashes = words.hashes
        slot = (hashes >> U64(44)).astype(np.int32)
        begin, size = self.begin[slot], self.size[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            keys, where, kind = np.unique(hashes[new], return_index=True, return_inverse=True)
            where = new[where]
            starts, ends = words.starts[where].tolist(), words.ends[where].tolist()
            counts = []
            for at in range(0, len(where), self.BATCH):
                part = [raw[a:b].decode() for a, b in zip(
                    starts[at:at + self.BATCH], ends[at:at + self.BATCH], strict=True)]
                ids = self._encode(part)
                counts += map(len, ids)
                ids = np.array(list(itertools.chain.from_iterable(ids)), np.int32)
                if self.used + len(ids) > len(self.pool):
                    self.pool = np.concatenate([self.pool, np.zeros(len(ids) + self.POOL, np.int32)])
                self.pool[self.used:self.used + len(ids)] = ids
                self.used += len(ids)
            counts = np.array(counts, np.int32)
            first = (self.used - np.cumsum(counts[::-1])[::-1]).astype(np.int32)
            begin[new], size[new] = first[kind], counts[kind]
            slot = (keys >> U64(44)).astype(np.int32)
            self.keys[slot], self.begin[slot], self.size[slot] = keys, first, counts
        if special:
            self.keys[:] = 0
        # The end id stands at the pool's start, as a word after each text's last.
        begin = np.insert(begin, words.first[1:], 0)
        size = np.insert(size, words.first[1:], 1)
        ends = np.cumsum(size, dtype=np.int32)
        source = np.repeat(begin - ends + size, size)
        source += np.arange(len(source), dtype=np.int32)
        last = words.first[1:] + np.arange(len(bounds) - 1)
        return self.pool[source], np.concatenate([[0], ends[last]]).astype(np.int64)


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_file)


def segment_writer(tokenizer_file: str):
    """An Arrow task over sorted documents that returns their segments."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, nth = word_encoder(tokenizer_file), 0
        task = TaskContext.get().partitionId()
        for batch in batches:
            for first, data, bounds in slices(batch.column("text"), SLICE_BYTES):
                ids, ends = encode(data, bounds)
                docs = batch.column("doc_id").slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([task], pa.int32()), pa.array([nth], pa.int32()),
                    pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                    pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()),
                                             pa.array(np.diff(ends))),
                    pa.array([encode_ids(ids)], pa.binary()),
                ], ["part", "nth", "n_ids", "doc_ids", "lengths", "ids"])
                nth += 1
    return write


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Writes the token ids of documents, in ascending doc_id order, to a new folder.

    ``docs`` needs doc_id and text; other columns are ignored. Null ids come first; rows that share an id are
    in the order of their texts' hashes. A null or empty text has the end id alone. Each row of the
    Parquet files is a segment with the ids and lengths of its documents; (part, nth) orders the
    segments. The tokenizer's file must be at the same path on every machine.
    """
    docs = named(docs, "doc_id", "text")
    (docs.select("doc_id", "text").withColumn("_tie", F.xxhash64("text"))
     .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
     .select("doc_id", "text")
     .mapInArrow(segment_writer(tokenizer_file),
                 f"part int, nth int, n_ids bigint, doc_ids array<{dict(docs.dtypes)['doc_id']}>, "
                 "lengths array<bigint>, ids binary")
     .write.option("compression", "none").parquet(path))


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An Arrow task that decodes segments and returns each document's place and checksum."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids = TokenSegment(batch.column("ids")[row].as_py()).all()
            sizes = batch.column("lengths")[row].values.to_numpy()
            ends = np.cumsum(sizes)
            raw = memoryview(ids.tobytes())
            sums = [zlib.crc32(raw[4 * a:4 * b])
                    for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_ids")[row].values,
                pa.array(batch.column("start")[row].as_py() + ends - sizes), pa.array(sizes),
                pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's doc_id, start (ids of all before it), n_tokens and ids_crc32.

    Places come from the segments' sizes: sums over a part, and over the parts before it.
    """
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "nth", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("part").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("before", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
              .join(parts, "part").select("part", "nth", (F.col("base") + F.col("before")).alias("start")))
    kind = dict(stored.dtypes)["doc_ids"].removeprefix("array<").removesuffix(">")
    return (stored.join(F.broadcast(starts), ["part", "nth"])
            .select("doc_ids", "lengths", "ids", "start")
            .mapInArrow(summarize,
                        f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"))


def new_folder(spark: SparkSession) -> str:
    """A folder of its own below the shared checkpoint folder, not made yet."""
    return os.path.join(checkpoint_root(spark), f"tokens-{uuid.uuid4().hex}")
