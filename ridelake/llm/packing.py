"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best fit: pieces go in descending length to the open sequence with the least room
that holds them; if none does, the sequence length with the least cost for each word it is expected
to hold is opened. In the end every sequence shrinks to the shortest permitted length that holds its
contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.shared import named
from ridelake.llm.words import Words, slices

#: Texts are packed in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 1 << 22
#: Length at which attention costs as much as everything else.
ATTENTION_LENGTH = 16_384


def cost(length):
    """Relative cost of training on one sequence: a linear and a quadratic part."""
    return length * (1 + length / ATTENTION_LENGTH)


def best_fit(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence, and each sequence's permitted length after shrinking.

    No piece may exceed the largest capacity. Equal pieces keep their order. The pieces are packed
    once for every choice of the shortest length that may be opened, as short sequences leave later
    pieces less room; the packing with the least total cost counts.
    """
    capacities = sorted(capacities)
    tries = [_fit(lengths, capacities[i:]) for i in range(len(capacities))]
    shrunk = [np.array(capacities)[np.searchsorted(capacities, filled)] for _, filled in tries]
    best = min(range(len(tries)), key=lambda i: cost(shrunk[i]).sum())
    return tries[best][0], shrunk[best]


def _fit(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, list[int]]:
    """Each piece's sequence, and the words in each sequence, if these lengths may be opened."""
    order = np.argsort(-lengths, kind="stable")
    # Words in pieces up to each length, to foresee how far a new sequence will fill.
    volume = np.cumsum(np.bincount(lengths, minlength=capacities[-1] + 1)
                       * np.arange(max(capacities[-1], lengths.max(initial=0)) + 1))
    place = np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    room: dict[int, list[int]] = {}  # open sequences by free words
    rooms = 0  # bit i is set if some open sequence has i free words
    for piece in order.tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            free = min((c for c in capacities if c >= length),
                       key=lambda c: cost(c) / (length + min(c - length, volume[min(c - length, length)])))
            at = len(filled)
            filled.append(0)
        filled[at] += length
        place[piece] = at
        free -= length
        if free:
            room.setdefault(free, []).append(at)
            rooms |= 1 << free
    return place, filled


def packer(capacities: Sequence[int]):
    """An Arrow task that returns the packed sequences of its texts."""
    longest = max(capacities)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column("text"), GROUP_BYTES):
                words = Words(data, bounds)
                pieces = -(-words.counts // longest)
                text = np.repeat(np.arange(len(pieces)), pieces)
                if not len(text):
                    continue
                nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = nth * longest
                size = np.minimum(words.counts[text] - first, longest)
                place, length = best_fit(size, capacities)
                order = np.argsort(place, kind="stable")
                edge = np.searchsorted(place[order], np.arange(len(length) + 1))
                text, first, size = text[order], first[order], size[order]
                begin = words.starts[words.first[text] + first]
                end = words.ends[words.first[text] + first + size - 1]
                raw = data.tobytes()
                bodies = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                at = edge.tolist()
                parts = pa.StructArray.from_arrays([
                    batch.column("doc_id").take(pa.array(row + text)), pa.array(first),
                    pa.array(size)], ["doc_id", "first_word", "n_words"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(length.astype(np.int64)), pa.array(np.add.reduceat(size, edge[:-1])),
                    pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), parts),
                    pa.array([b"\n\n".join(bodies[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)],
                             pa.binary()).cast(pa.string()),
                ], ["capacity", "n_words", "parts", "text"])
    return pack


def packed(docs: DataFrame, capacities: Sequence[int] = (1024, 2048, 4096)) -> DataFrame:
    """Training sequences made of whole documents, and of pieces of those beyond the largest length.

    ``docs`` needs doc_id and text; other columns are ignored. Returns sequence_id, capacity (a
    permitted length in words), n_words (its contents), parts (doc_id, first_word and n_words of
    each piece, in order) and text (the pieces, with a blank line between them). Every word of every
    row is in exactly one sequence, so repeated rows are packed as often as they occur. Null, empty
    and blank texts have nothing to pack. Sequences are made within each task's input, without a
    shuffle; a rerun of a task gives the same ones.
    """
    docs = named(docs, "doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        packer(capacities),
        f"capacity bigint, n_words bigint, parts array<struct<doc_id: {kind}, first_word: bigint, "
        "n_words: bigint>>, text string").select(
            F.monotonically_increasing_id().alias("sequence_id"), "*")
