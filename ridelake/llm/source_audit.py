"""Which sources of a language differ in their wording, and by which terms.

A term is a run of ASCII letters and further characters, with A-Z read as a-z. Each task counts its
terms by text and stores them; then only 64-bit digests are shuffled to add up the counts. The least and
the greatest text of every digest that is kept show whether it stands for one term; a digest of several is
counted again by text. Otherwise texts join again just for the terms that are reported.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.shared import broadcast_if_small, named
from ridelake.llm.words import slices
from ridelake.session import checkpoint_root
from ridelake.sinks.files import remove

#: Counted terms that a task holds before it adds up equal ones, and passes them on if too many are left.
HELD_TERMS = 1 << 21
#: Counts of one language that are compared in one task.
ROWS_A_BUCKET = 1 << 20
#: Shares that a comparison holds at once.
CELLS = 1 << 20
SCALE = 1_000_000_000

IN_TERM = np.zeros(256, bool)
IN_TERM[65:91] = IN_TERM[97:123] = IN_TERM[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def terms_of(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of consecutive texts, and the number of each one's text."""
    inside = IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    full = bounds[:-1][bounds[1:] > bounds[:-1]]
    begins[full] = inside[full]
    starts = np.flatnonzero(begins)
    kept = LOWER[data[inside]]
    # With all other bytes left out, terms stand one after the other.
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(kept)).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    return terms.dictionary_encode(), np.searchsorted(bounds, starts, "right") - 1


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An Arrow task over (lang, source, text): occurrences and documents of each group's terms."""
    groups: dict[tuple[str, str], int] = {}
    held: list[pa.Table] = []

    def summed() -> pa.Table:
        table = pa.concat_tables(held).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return table.select(["group", "term", "n_sum", "docs_sum"]).rename_columns(["group", "term", "n", "docs"])

    def passed_on(table: pa.Table) -> Iterator[pa.RecordBatch]:
        langs, sources = (pa.array([g[i] for g in groups], pa.string()) for i in range(2))
        for part in table.to_batches(max_chunksize=1 << 16):
            yield pa.RecordBatch.from_arrays(
                [langs.take(part.column("group")), sources.take(part.column("group")),
                 *part.columns[1:]], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs], np.int64)
        for first, data, bounds in slices(batch.column("text")):
            terms, text = terms_of(data, bounds)
            size = len(terms.dictionary)
            if not size:
                continue
            # First each text's distinct terms, then those of each group.
            once, n = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
            both, back = np.unique(group[first + once // size] * size + once % size, return_inverse=True)
            held.append(pa.table({
                "group": both // size, "term": terms.dictionary.take(pa.array(both % size)),
                "n": np.bincount(back, n).astype(np.int64), "docs": np.bincount(back)}))
            if sum(map(len, held)) > 2 * HELD_TERMS:
                held[:] = [summed()]
                if len(held[0]) > HELD_TERMS:
                    yield from passed_on(held.pop())
    if held:
        yield from passed_on(summed())


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)) in whole numbers; null without terms."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return F.call_function("div", above, F.nullif(total + 2 * terms, F.lit(0)).cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """(p - q)^2 / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(table: pa.Table) -> pa.Table:
    """Adds up the distances of every two sources over one bucket's terms of a language.

    Rows without a digest name every source, with its share for a term that it lacks; the others have
    the share of a source for a term that it knows.
    """
    basis = table.filter(pc.is_valid(table["source"])).sort_by("place")
    names, rare = basis["source"].combine_chunks(), basis["share"].to_numpy()
    terms = table.filter(pc.is_null(table["source"]))
    digest, place, shares = (terms[c].to_numpy() for c in ("digest", "place", "share"))
    apart = pc.fill_null(terms["apart"].combine_chunks().dictionary_encode().indices, -1).to_numpy()
    order = np.lexsort((apart, digest))
    digest, apart, place, shares = digest[order], apart[order], place[order], shares[order]
    new = np.ones(len(order), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (apart[1:] != apart[:-1])
    firsts, term = np.append(np.flatnonzero(new), len(order)), np.cumsum(new) - 1
    totals = np.zeros((len(names), len(names)), np.int64)
    step = max(CELLS // len(names), 1)
    for at in range(0, len(firsts) - 1, step):
        end = min(at + step, len(firsts) - 1)
        rows = slice(firsts[at], firsts[end])
        known = np.tile(rare[:, None], (1, end - at))
        known[place[rows], term[rows] - at] = shares[rows]
        for i in range(1, len(names)):
            gap = known[:i] - known[i]
            totals[i, :i] += (gap * gap // (known[:i] + known[i])).sum(axis=1)
    totals += totals.T
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = table["lang"].combine_chunks().take(pa.array(np.zeros(len(one), np.int64)))
    return pa.table({"lang": lang, "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": totals[one, other]})


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10,
                      digest_bits: int = 64) -> DataFrame:
    """How far each source's wording lies from the other sources of its language, and why.

    ``docs`` needs text, lang and source; nulls count as empty. Each language keeps the terms in at
    least ``least_docs`` of its documents. Returns lang, source, part, item, value and rank, in two
    parts: ``pair`` has the distance to every other source over all kept terms; ``term`` has the
    ``top_terms`` terms that the source uses more than its language does. Ranks go by value, greatest
    first, then by item. A language without kept terms has distances of 0; a source alone in its
    language has no pairs; an empty table gives no rows. Shares are whole billionths, so the results
    don't depend on the order of rows. ``digest_bits`` narrows the digests.
    """
    empty, spark = F.lit(""), docs.sparkSession
    folder = os.path.join(checkpoint_root(spark), f"terms-{uuid.uuid4().hex}")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = named(docs, "lang", "source", "text").select(
        *[F.coalesce(F.col(c).cast("string"), empty).alias(c) for c in ("lang", "source", "text")])
    digest = F.shiftright(F.xxhash64("term"), 64 - digest_bits) if digest_bits < 64 else F.xxhash64("term")
    counted = stored(texts.mapInArrow(
        count_terms, "lang string, source string, term string, n bigint, docs bigint"), "counted"
        ).withColumn("digest", digest)

    def frequent(rows: DataFrame, term: str) -> DataFrame:
        """Counts by language, term and source of the terms in enough documents."""
        every = Window.partitionBy("lang", term)
        return (rows.select("lang", term, "source", "n", "docs").repartition("lang", term)
                .groupBy("lang", term, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                .withColumns({"docs": F.sum("docs").over(every), "lang_n": F.sum("n").over(every)})
                .where(F.col("docs") >= least_docs).drop("docs"))

    by_digest = stored(frequent(counted, "digest"), "by_digest")
    kept = broadcast_if_small(by_digest.select("digest").distinct().checkpoint())
    spelled = stored(counted.join(kept, "digest", "left_semi").select("digest", "term").distinct()
                     .groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("greatest")),
                     "spelled")
    several = broadcast_if_small(spelled.where("least <> greatest").select("digest").checkpoint())
    split = frequent(counted.join(several, "digest", "left_semi"), "term")
    counts = stored(by_digest.join(several, "digest", "left_anti").withColumn("apart", F.lit(None).cast("string"))
                    .unionByName(split.select("lang", F.lit(0).cast("bigint").alias("digest"), "source", "n",
                                              "lang_n", F.col("term").alias("apart"))), "counts")

    of_lang = Window.partitionBy("lang")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = (counts.select("lang", "digest", "apart").distinct().groupBy("lang")
             .agg(F.count("*").alias("terms")))
    groups = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(terms, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                      F.coalesce(F.sum("total").over(of_lang), F.lit(0)).alias("lang_total"),
                      F.coalesce("terms", F.lit(0)).alias("terms"),
                      (F.row_number().over(of_lang.orderBy("source")) - 1).alias("place")).checkpoint())
    shares = counts.join(broadcast_if_small(groups), ["lang", "source"]).withColumn(
        "share", share(F.col("n"), F.col("total"), F.col("terms")))

    usual = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = (shares.withColumn("usual", usual).where("share > usual")
               .withColumn("value", distance(F.col("share"), F.col("usual")))
               .withColumn("at", F.rank().over(best)).where(F.col("at") <= top_terms)
               .join(spelled, "digest", "left")
               .select("lang", "source", F.lit("term").alias("part"),
                       F.coalesce("apart", "least").alias("item"), "value"))

    buckets = 1 + counts.count() // ROWS_A_BUCKET
    basis = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"),
        F.lit(None).cast("bigint").alias("digest"), F.lit(None).cast("string").alias("apart"), "place",
        F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)).alias("share"), "source")
    known = shares.select(
        "lang", F.pmod(F.xxhash64("digest", "apart"), F.lit(buckets)).cast("int").alias("bucket"),
        "digest", "apart", "place", "share", F.lit(None).cast("string").alias("source"))
    pairs = (basis.unionByName(known).groupBy("lang", "bucket")
             .applyInArrow(compare_sources, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    result = (pairs.unionByName(leading).withColumn("rank", F.row_number().over(ranked))
              .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)).checkpoint())
    remove(spark, folder)
    return result
