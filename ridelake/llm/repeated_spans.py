"""Removal of passages that other documents hold already, by runs of sentences and parts of them.

Long sentences are divided at places that depend only on the words around them, so copies are divided
alike wherever they begin. Every shortest run of parts with enough words is hashed, hashes are counted
over the whole corpus, and each part that lies in a run seen earlier is covered. Covered stretches of
enough words are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.shared import named, restored
from ridelake.llm.words import CASELESS_CODES, Words, mix, run_hashes, slices

#: A sentence is divided after a word whose hash is the least among so many words on either side.
NEIGHBOURS = 4

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def sentence_starts(words: Words, data: np.ndarray) -> np.ndarray:
    """The first word of every sentence, and the word count as the last bound.

    A sentence ends after a word ending in . ! or ?, at a line end, and at the end of its text.
    """
    if not len(words.starts):
        return np.zeros(1, np.int64)
    lines = np.flatnonzero(data == 10)
    after = np.searchsorted(lines, words.starts)
    last = _ENDS[data[words.ends - 1]]
    last[:-1] |= (after[1:] != after[:-1]) | (words.text[1:] != words.text[:-1])
    last[-1] = True
    return np.concatenate([[0], np.flatnonzero(last) + 1])


def part_starts(words: Words, data: np.ndarray) -> np.ndarray:
    """The first word of every sentence and of every part of a long one, and the word count.

    ``words`` must have caseless hashes.
    """
    starts, n = sentence_starts(words, data), len(words.starts)
    if n <= 2 * NEIGHBOURS:
        return starts
    # Hashes are mixed again, as their order must not follow that of the runs' hashes.
    order, sentence = mix(words.hashes), np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    middle = slice(NEIGHBOURS, n - NEIGHBOURS)
    least = sentence[2 * NEIGHBOURS:] == sentence[:n - 2 * NEIGHBOURS]
    for i in range(2 * NEIGHBOURS + 1):
        if i != NEIGHBOURS:
            least &= order[middle] < order[i:n - 2 * NEIGHBOURS + i]
    return np.union1d(starts, np.flatnonzero(least) + NEIGHBOURS + 1)


def part_runs(starts: np.ndarray, words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First part and end of the shortest runs of ``least`` words from each part on and up to each.

    Together they cover every part of a passage of so many words. A text of fewer words is one run.
    """
    text = words.text[starts[:-1]]
    first, last = words.first[text], words.first[text + 1]
    part = np.arange(len(text))
    stop = np.searchsorted(starts, np.minimum(starts[:-1] + least, last))
    begin = np.searchsorted(starts, np.maximum(starts[1:] - least, first), "right") - 1
    ahead = (starts[:-1] + least <= last) | (starts[:-1] == first)
    back = starts[1:] - least >= first
    runs = np.unique(np.concatenate([part[ahead] << 32 | stop[ahead], begin[back] << 32 | part[back] + 1]))
    return runs >> 32, runs & 0xFFFFFFFF


def span_hasher(run_words: int):
    """An Arrow task that returns the hash of every run; ``run`` holds its first part and its end."""
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch.column("text")):
                words = Words(data, bounds, CASELESS_CODES)
                if not len(words.starts):
                    continue
                starts = part_starts(words, data)
                at, stop = part_runs(starts, words, run_words)
                text = words.text[starts[at]]
                begin = np.searchsorted(starts, words.first[text])
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays([
                    pa.array(run_hashes(words.hashes, starts[at], starts[stop]).view(np.int64)),
                    batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                    pa.array(at - begin << 32 | stop - begin),
                ], ["span", "doc_id", "text_hash", "run"])
    return spans


def cutter(least_words: int):
    """An Arrow task that cuts covered stretches from the column text."""
    def cut_text(data: np.ndarray, runs: np.ndarray) -> tuple[bytes, int]:
        words = Words(data, np.array([0, len(data)]), CASELESS_CODES)
        starts = part_starts(words, data)
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, runs >> 32, 1)
        np.add.at(depth, runs & 0xFFFFFFFF, -1)
        covered = np.cumsum(depth) > 0
        edges = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
        kept, at, removed = [], 0, 0
        for a, b in edges:
            n = int(starts[b] - starts[a])
            if n >= least_words:
                kept.append(data[at:words.starts[starts[a]]].tobytes())
                at = words.starts[starts[b]] if starts[b] < len(words.starts) else len(data)
                removed += n
        kept.append(data[at:].tobytes())
        text = b"".join(kept)
        return (text.rstrip(b" \t\n\r\x0b\x0c") if removed else text), removed

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column("text"), np.zeros(batch.num_rows, np.int64)
            runs = batch.column("_runs")
            changed = np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False))
            if len(changed):
                new = texts.to_pylist()
                for i in changed:
                    data = np.frombuffer(new[i].encode(), np.uint8)
                    text, removed[i] = cut_text(data, runs[int(i)].values.to_numpy())
                    new[i] = text.decode()
                texts = pa.array(new, texts.type)
            names = [n for n in batch.schema.names if n != "_runs"]
            yield pa.RecordBatch.from_arrays(
                [texts if n == "text" else batch.column(n) for n in names] + [pa.array(removed)],
                [*names, "removed_words"])
    return cut


def without_repeated_spans(docs: DataFrame, run_words: int = 15, least_words: int = 30) -> DataFrame:
    """Cuts passages that stand earlier in the corpus, found by runs of ``run_words`` words or more.

    Returns all rows and columns of ``docs`` with text changed and removed_words added. Earlier
    means a smaller doc_id (null last), then an earlier place in the text; words compare with A-Z as
    a-z. Runs are made of whole sentences and of parts of long ones, so a passage that begins or ends
    within a sentence can leave a few words there. Covered stretches under ``least_words`` words
    stay, so stock phrases don't count as passages. A text of fewer words than a run is one run. A
    text that is covered as a whole becomes empty. Rows with equal doc_id and text are one document
    and are treated alike; null, empty and blank texts stay as they are.
    """
    given, docs = docs, named(docs, "doc_id", "text")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    spans = texts.where("text is not null").mapInArrow(
        span_hasher(run_words), f"span bigint, doc_id {kind}, text_hash bigint, run bigint")
    repeated = (spans.groupBy("span").agg(F.count("*").alias("n")).where("n > 1")
                .select("span").checkpoint())
    found = spans.join(repeated, "span", "left_semi").checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "run")
    firsts = found.groupBy("span").agg(F.min(place).alias("first")).checkpoint()
    runs = (found.join(firsts, "span").where(place != F.col("first"))
            .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
            .agg(F.collect_set("run").alias("_runs")))
    marked = docs.join(runs, docs["doc_id"].eqNullSafe(runs["_id"])
                       & (F.xxhash64(docs["text"]) == runs["_hash"]), "left")
    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    cut = (marked.select(*[docs[c] for c in docs.columns], "_runs")
           .mapInArrow(cutter(least_words), f"{fields}, removed_words bigint"))
    return restored(cut, given, "removed_words")
