"""Corpus jobs over the delivered tables, each of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (
    language,
    licenses,
    mixing,
    near_duplicates,
    packing,
    perplexity,
    personal_data,
    repeated_spans,
    sharding,
    source_audit,
    threshold_profile,
    token_store,
    vector_graph,
)
from ridelake.llm.shared import read_table


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the language's perplexity band for each document."""
    return perplexity.quality_rules(read_table(spark, folder, "documents")).drop("lang")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_graph.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.repeats(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of them; the others are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                          F.lit(False))
    return language.identify_languages(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 1,024, 2,048 or 4,096 words made of all documents."""
    return packing.packed(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share 85% of their five-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.near_duplicates(docs, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def profile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups and kept documents at similarities of 0.5 to 0.9, to choose a threshold."""
    return threshold_profile.threshold_profile(read_table(spark, folder, "documents"))


def store_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Each document's place, length and checksum, read back from its stored token ids.

    The tokenizer's folder is that in TOKENIZER_DIR unless given.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents")
    path = token_store.new_folder(spark)
    token_store.write_tokens(docs, tokenizer, path)
    return token_store.read_summaries(spark, path)


def cut_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents hold already."""
    return repeated_spans.without_repeated_spans(read_table(spark, folder, "documents"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that stand in documents."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, split by source, language and length."""
    docs = read_table(spark, folder, "documents")
    return sharding.kd_tree_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of each document's personal data; a digest covers those in plain form."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda span: span["plain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [counted(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in wording, and by which terms."""
    return source_audit.source_divergence(read_table(spark, folder, "documents"))
