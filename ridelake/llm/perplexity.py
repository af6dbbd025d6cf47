"""Quality rules: text statistics, and perplexity bands from a modified Kneser-Ney letter model.

Texts are read as letters of a 64-letter alphabet: a-z (A-Z count as a-z), space, digit, closing
punctuation, each other ASCII sign, control characters, and twelve letters for the bytes of all further
characters. Spark counts the five-letter sequences of the whole corpus and derives their
probabilities, so the model grows with the corpus. To score texts, it goes out in parts of bounded size, each a sorted array of sequence
codes with their log-probabilities; every text meets every part.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.shared import broadcast_if_small, named
from ridelake.llm.words import BYTE_CODES, IS_SPACE, Words, repeated, run_hashes, slices

ORDER, BITS = 5, 6
#: Sequences that a task holds at most before it passes their counts on.
HELD_SEQUENCES = 1 << 21
#: Sequences in a part of the model; a part takes 8 bytes for each in every task.
PART_SEQUENCES = 1 << 24
#: Different texts from which on a language's own spread counts, and the least spread of ordinary prose
#: (the distance between the quartiles of the logarithm of perplexity).
FEW_TEXTS, LEAST_SPREAD = 30, 0.03
COUNT_BITS = 63 - ORDER * BITS
SLOT_BITS = 20

_CLOSING = ".,;:!?'\"()"
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in _CLOSING]

LETTERS = np.full(256, 29, np.uint8)
LETTERS[IS_SPACE] = 0
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
LETTERS[48:58] = 27
LETTERS[[ord(c) for c in _CLOSING]] = 28
LETTERS[_SIGNS] = 30 + np.arange(len(_SIGNS))
LETTERS[128:192] = 52 + np.arange(64) % 11
LETTERS[192:] = 63
#: Letters of words: a-z, digits and further characters.
IN_WORDS = np.zeros(1 << BITS, bool)
IN_WORDS[1:28] = IN_WORDS[52:] = True

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def sequences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ORDER letters within a text, and the bounds of each text's codes."""
    letters = LETTERS[data].astype(np.uint32)
    n = max(len(letters) - ORDER + 1, 0)
    codes = np.zeros(n, np.uint32)
    for i in range(ORDER):
        codes = (codes << np.uint32(BITS)) | letters[i:i + n]
    inside = np.ones(n, bool)
    for i in range(1, ORDER):
        cut = bounds[1:-1] - i
        inside[cut[(cut >= 0) & (cut < n)]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return codes[inside], kept[np.clip(bounds, 0, n)]


def _summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Adds up the counts of equal codes."""
    # A code and its count share one number, as plain numbers sort fastest.
    both = np.sort(np.concatenate(codes) << COUNT_BITS | np.concatenate(counts))
    every, n = both >> COUNT_BITS, both & ((1 << COUNT_BITS) - 1)
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(n, first)


def count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An Arrow task that counts the letter sequences of its texts."""
    codes, counts = [], []

    def passed_on() -> Iterator[pa.RecordBatch]:
        for at in range(0, len(codes[0]) if codes else 0, 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[0][part].astype(np.int32)), pa.array(counts[0][part])],
                ["sequence", "n"])

    for batch in batches:
        for _, data, bounds in slices(batch.column("text")):
            found, n = np.unique(sequences(data, bounds)[0], return_counts=True)
            if not len(found):
                continue
            codes.append(found.astype(np.int64))
            counts.append(n.astype(np.int64))
            if sum(map(len, codes)) > 2 * HELD_SEQUENCES:
                summed = _summed(codes, counts)
                codes, counts = [summed[0]], [summed[1]]
                if len(codes[0]) > HELD_SEQUENCES:
                    yield from passed_on()
                    codes, counts = [], []
    if codes:
        summed = _summed(codes, counts)
        codes, counts = [summed[0]], [summed[1]]
        yield from passed_on()


def discounts(of: list[int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more.

    ``of`` tells how many sequences have a count of 1, 2, 3 and 4.
    """
    one, two, three, four = (max(n or 0, 1) for n in of)
    y = one / (one + 2 * two)
    cuts = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
    return [0.0, *(min(max(cut, 0.1), most) for cut, most in zip(cuts, (0.95, 1.9, 2.9), strict=True))]


def sequence_chances(counts: DataFrame) -> DataFrame:
    """Log-probability of each sequence's last letter after the others: (sequence, chance).

    ``counts`` has sequence and n. Texts are scored by the corpus that they are part of, so each
    probability leaves out the one occurrence that it is for: what was seen once only counts as
    unseen, and the next shorter context decides. Shorter sequences count by the number of different
    letters seen before them.
    """
    levels = [counts.checkpoint()]
    for n in range(ORDER - 1, 0, -1):
        ending = F.col("sequence").bitwiseAND((1 << (n * BITS)) - 1)
        levels.append(levels[-1].groupBy(ending.alias("sequence")).agg(F.count("*").alias("n"))
                      .checkpoint())
    context = Window.partitionBy(F.shiftright("sequence", BITS))
    known = None
    for length, level in enumerate(reversed(levels), 1):
        cuts = discounts(list(level.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()))

        def cut(n: Column, cuts: list[float] = cuts) -> Column:
            return F.get(F.array(*map(F.lit, cuts)), F.least(n, F.lit(3)).cast("int"))

        n, total, left = F.col("n"), F.col("total"), F.col("left_over")
        level = (level.withColumn("total", F.sum("n").over(context))
                 .withColumn("left_over", F.sum(cut(n)).over(context)))
        if known is None:
            level = level.withColumns(dict.fromkeys(("below", "below_without"), F.lit(2.0 ** -BITS)))
        else:
            level = level.withColumn("ending", F.col("sequence").bitwiseAND(
                (1 << ((length - 1) * BITS)) - 1)).join(known, "ending")
        shorter = F.when(n > 1, F.col("below")).otherwise(F.col("below_without"))
        without = (n - 1 - cut(n - 1) + (left - cut(n) + cut(n - 1)) * shorter) / (total - 1)
        known = level.select(
            F.col("sequence").alias("ending"),
            ((n - cut(n) + left * F.col("below")) / total).alias("below"),
            F.when(total > 1, without).otherwise(shorter).alias("below_without"))
    return known.select(F.col("ending").alias("sequence"),
                        F.log("below_without").cast("float").alias("chance"))


class Chances:
    """Finds log-probabilities in a part of the model; 0 for sequences of other parts.

    ``keys`` are the part's sequence codes in ascending order. Codes found lately are kept in slots,
    which answer most of a text without a search.
    """

    def __init__(self, keys: np.ndarray, chances: np.ndarray):
        self.keys, self.chances = keys, chances
        self._code = np.full(1 << SLOT_BITS, 0xFFFFFFFF, np.uint32)
        self._chance = np.zeros(1 << SLOT_BITS, np.float32)

    def find(self, codes: np.ndarray) -> np.ndarray:
        slots = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
        result = self._chance[slots]
        missed = np.flatnonzero(self._code[slots] != codes)
        if len(missed):
            new, back = np.unique(codes[missed], return_inverse=True)
            at = np.minimum(np.searchsorted(self.keys, new), len(self.keys) - 1)
            found = np.where(self.keys[at] == new, self.chances[at], np.float32(0))
            result[missed] = found[back]
            slots = slots[missed]
            self._code[slots], self._chance[slots] = codes[missed], result[missed]
        return result


def scorer(part):
    """An Arrow task that adds up each text's log-probabilities in a broadcast part of the model."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = Chances(*part.value)
        for batch in batches:
            for first, data, bounds in slices(batch.column("text")):
                codes, parts = sequences(data, bounds)
                found = chances.find(codes)
                in_word = IN_WORDS[codes & np.uint32((1 << BITS) - 1)]
                sums = np.concatenate([[0], np.cumsum(found, dtype=np.float64)])
                rows = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("text_hash"), pa.array(np.diff(sums[parts])),
                    pa.array(_count((found < 0) & in_word, parts)),
                ], ["doc_id", "text_hash", "total", "letters"])
    return score


def surprises(texts: DataFrame) -> DataFrame:
    """Each document's negative log-probability for each letter of its words.

    ``texts`` has doc_id, text_hash and text; returns doc_id, text_hash and surprise. Signs and spaces
    add to the sum but not to the letters it is shared out among, so that easily guessed rows of signs
    can't make a text look ordinary. Texts under ORDER bytes or without letters in words get null.
    """
    counts = (texts.select("text").mapInArrow(count_sequences, "sequence int, n bigint")
              .groupBy("sequence").agg(F.sum("n").alias("n")))
    model = sequence_chances(counts).checkpoint()
    parts = max(math.ceil(model.count() / PART_SEQUENCES), 1)
    kind = dict(texts.dtypes)["doc_id"]
    scored = []
    for i in range(parts):
        part = model.where(F.pmod(F.hash("sequence"), F.lit(parts)) == i).sort("sequence").toArrow()
        if not len(part):
            continue
        # A chance below 0 marks a letter as found.
        sent = texts.sparkSession.sparkContext.broadcast(
            (part["sequence"].to_numpy().astype(np.uint32),
             np.minimum(part["chance"].to_numpy(), np.float32(-1e-6))))
        scored.append(texts.mapInArrow(
            scorer(sent), f"doc_id {kind}, text_hash bigint, total double, letters bigint"))
    if not scored:
        return (texts.select("doc_id", "text_hash").distinct()
                .withColumn("surprise", F.lit(None).cast("double")))
    return (functools.reduce(DataFrame.unionAll, scored).groupBy("doc_id", "text_hash")
            .agg((-F.sum("total") / F.nullif(F.sum("letters"), F.lit(0))).alias("surprise")))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An Arrow task that returns each text's statistics."""
    for batch in batches:
        for first, data, bounds in slices(batch.column("text")):
            n = len(bounds) - 1
            words = Words(data, bounds)
            at, windows = words.windows(3)
            twice = at[repeated(windows, words.text[at])]
            covered = np.zeros(len(words.text) + 3, bool)
            for i in range(3):
                covered[twice + i] = True
            covered = covered[:len(words.text)]
            rows = batch.slice(first, n)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("lang"), rows.column("text_hash"),
                pa.array(words.counts.astype(np.int64)),
                pa.array(_count(~IS_SPACE[data] & ((data & 0xC0) != 0x80), bounds)),
                pa.array(_count(_SYMBOL[data], bounds)),
                pa.array(_repeated_lines(data, bounds, words)),
                pa.array(np.bincount(words.text[covered], minlength=n).astype(np.int64)),
            ], ["doc_id", "lang", "text_hash", *MEASURES])


def _count(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    text = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], bounds[text + 1])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[full], ends[full], text[full]
    lines = run_hashes(BYTE_CODES[data], starts, ends)
    _, kinds = np.unique(np.stack([text.astype(np.uint64), lines]), axis=1, return_index=True)
    first = np.zeros(len(lines), bool)
    first[kinds] = True
    return np.bincount(text[~first], minlength=len(bounds) - 1).astype(np.int64)


def perplexity_bands(measured: DataFrame, lower_width: float, upper_width: float) -> DataFrame:
    """Each language's perplexity band: _lang, lower and upper.

    Every different text counts once, however many copies it has. A language of under FEW_TEXTS
    texts, or one whose texts differ by less than half as much as those of all languages do on average,
    takes that average for its spread.
    """
    q = F.percentile_approx("surprise", [0.25, 0.75], 10_000)
    languages = (measured.where("not base_failed").dropDuplicates(["lang", "text_hash"])
                 .groupBy("lang").agg(q.alias("q"), F.count("surprise").alias("texts"))
                 .withColumn("spread", F.col("q")[1] - F.col("q")[0]).checkpoint())
    usual = languages.where(F.col("texts") >= FEW_TEXTS).agg(
        F.sum(F.col("texts") * F.col("spread")) / F.sum("texts")).first()[0]
    usual = max(usual or 0.0, LEAST_SPREAD)
    sure = (F.col("texts") >= FEW_TEXTS) & (F.col("spread") >= usual / 2)
    spread = F.when(sure, F.col("spread")).otherwise(F.greatest("spread", F.lit(usual)))
    return languages.select(F.col("lang").alias("_lang"), F.exp(F.col("q")[0] - lower_width * spread).alias("lower"),
                            F.exp(F.col("q")[1] + upper_width * spread).alias("upper"))


def quality_rules(docs: DataFrame, lower_width: float = 8.0,
                  upper_width: float = 3.5) -> DataFrame:
    """Text statistics, perplexity and verdict of every document.

    ``docs`` needs doc_id, text and lang. Returns doc_id, lang, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, perplexity (for each letter of its words), lower, upper
    and kept.
    base_failed: under 50 words, or over half of them in three-word runs found twice or more. The
    other documents of a language set its band: the quartiles of the logarithm of their perplexity,
    widened by ``lower_width`` and ``upper_width`` times the distance between them (see
    ``perplexity_bands``). Endlessly predictable wording lies below, junk above. A text whose copies
    make up most of the corpus is as predictable. kept: not base_failed, and within the
    band. A null lang is a language
    of its own. A null, empty or blank text has no words and fails; perplexity is null under five
    bytes and without letters or digits. Equal rows get equal results; an empty table gives an empty one.
    """
    texts = named(docs, "doc_id", "lang", "text").select(
        "doc_id", "lang", F.xxhash64("text").alias("text_hash"), "text")
    kinds = dict(texts.dtypes)
    fields = [f"{name} {kinds.get(name, 'bigint')}"
              for name in ("doc_id", "lang", "text_hash", *MEASURES)]
    scores = surprises(texts.drop("lang")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "surprise")
    measured = texts.mapInArrow(measure, ", ".join(fields))
    measured = (measured.join(scores, F.col("doc_id").eqNullSafe(F.col("_id"))
                              & (F.col("text_hash") == F.col("_hash")), "left")
                .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
                .checkpoint())
    bands = perplexity_bands(measured, lower_width, upper_width).checkpoint()
    perplexity = F.exp("surprise")
    return (measured.join(broadcast_if_small(bands), F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", *MEASURES, "base_failed", perplexity.alias("perplexity"), "lower", "upper",
                    F.coalesce(~F.col("base_failed") & perplexity.between(
                        F.col("lower"), F.col("upper")), F.lit(False)).alias("kept")))
