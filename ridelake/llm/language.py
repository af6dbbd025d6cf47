"""Language identification by rank-order profiles of letter sequences.

Every text's most frequent sequences of one to three letters, by rank, are compared with those of
each language: the distance is the sum of how far each is out of place.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.shared import named, restored
from ridelake.llm.words import U64, mix, slices

PROFILE_SIZE = 300
_SEQUENCE_BITS = 46  # of a sequence's hash; the rest of a key holds the text's place in its slice
_SLICE = 1 << 18


@functools.cache
def _letters() -> np.ndarray:
    """Each code point as a lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def frequent_sequences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct sequences of each text: text, hash and count, by text and hash."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    letters = np.zeros(len(points) + 2, U64)
    letters[:-2] = _letters()[points]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(begins)).astype(U64)
    n, parts = len(points), []
    same = np.zeros(n + 1, bool)
    same[:max(n - 1, 0)] = text[1:] == text[:-1]
    one, two, three = letters[:n], letters[1:n + 1] * same[:n], letters[2:] * (same[:n] & same[1:])
    # A non-letter stands for a word's edge; runs of edges and sequences across words don't count.
    for use, code in ((one > 0, one), ((one > 0) | (two > 0), one | two << U64(21)),
                      (two > 0, one | two << U64(21) | three << U64(42))):
        parts.append((text[use] << U64(_SEQUENCE_BITS)) | mix(code[use]) >> U64(64 - _SEQUENCE_BITS))
    keys = np.sort(np.concatenate(parts))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys.astype(int)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return ((keys >> U64(_SEQUENCE_BITS)).astype(np.int64),
            keys & U64((1 << _SEQUENCE_BITS) - 1), counts)


def count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An Arrow task that counts letter sequences for each language of its texts."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy().astype(U64)
        for first, data, bounds in slices(batch.column("text"), _SLICE):
            text, sequence, counts = frequent_sequences(data, bounds)
            key = codes[first + text] << U64(_SEQUENCE_BITS) | sequence
            order = np.argsort(key, kind="stable")
            key, counts = key[order], counts[order]
            if not len(key):
                continue
            at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array((key[at] >> U64(_SEQUENCE_BITS)).astype(np.int64))),
                pa.array((key[at] & U64((1 << _SEQUENCE_BITS) - 1)).astype(np.int64)),
                pa.array(np.add.reduceat(counts, at)),
            ], ["lang", "sequence", "n"])


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Each language's most frequent sequences, most frequent first.

    ``labelled`` has lang and text, neither null. All its texts count; what comes to the driver has
    PROFILE_SIZE numbers for each language.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "sequence")
    top = (labelled.mapInArrow(count_by_language, "lang string, sequence bigint, n bigint")
           .groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE)
           .orderBy("lang", "rank").toArrow())
    langs, sequences = np.array(top["lang"].to_pylist()), top["sequence"].to_numpy()
    return {str(lang): sequences[langs == lang] for lang in np.unique(langs)}


def identifier(profiles: dict[str, np.ndarray]):
    """An Arrow task that adds the nearest language and a score to its rows."""
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[k] for k in langs])) if langs else np.zeros(0, int)
    ranks = np.full((len(langs), len(known) + 1), -1)
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(batch.num_rows, len(langs))
            score = np.zeros(batch.num_rows)
            for first, data, bounds in slices(batch.column("text"), _SLICE) if langs else ():
                text, sequence, counts = frequent_sequences(data, bounds)
                if not len(text):
                    continue
                # By text, then most frequent first; equal counts in the order of their hashes.
                key = (text.astype(U64) << U64(48)
                       | ((1 << 22) - 1 - np.minimum(counts, (1 << 22) - 1)).astype(U64) << U64(26)
                       | (np.arange(len(text)) - np.searchsorted(text, text)).astype(U64))
                order = np.argsort(key)
                text, sequence = text[order], sequence[order].astype(np.int64)
                place = np.arange(len(text)) - np.searchsorted(text, text)
                top = place < PROFILE_SIZE
                text, sequence, place = text[top], sequence[top], place[top]
                at = np.searchsorted(known, sequence)
                at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != sequence)] = len(known)
                begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
                apart = np.stack([np.add.reduceat(
                    np.where(r[at] < 0, PROFILE_SIZE, np.abs(r[at] - place)), begin) for r in ranks])
                rows = first + text[begin]
                best[rows] = apart.argmin(axis=0)
                used = np.diff(np.concatenate([begin, [len(text)]]))
                score[rows] = 1 - apart.min(axis=0) / (used * PROFILE_SIZE)
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names),
                 pa.array([*langs, "und"]).take(pa.array(best)), pa.array(score)],
                [*names, "lang_pred", "score"])
    return identify


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Adds lang_pred and score (0 to 1, higher is nearer) to documents.

    Profiles are learned from the rows of ``docs`` with text and lang for which ``learn_from``
    holds (null: all); predictions use the text alone. ``learn_from`` may use doc_id, lang and
    text. ``docs`` needs text and lang; other columns pass through, but for those that bear a new
    name. A text that is null or has no letter gets
    'und' and 0, as does every text if nothing can be learned. Languages at equal distance go to
    the first in code-point order. Equal texts get equal results.
    """
    given, docs = docs, named(docs, "doc_id", "lang", "text")
    labelled = docs.where("text is not null and lang is not null")
    if learn_from is not None:
        labelled = labelled.where(learn_from)
    profiles = learn_profiles(labelled.select(F.col("lang").cast("string").alias("lang"), "text"))
    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    found = docs.mapInArrow(identifier(profiles), f"{fields}, lang_pred string, score double")
    return restored(found, given, "lang_pred", "score")
