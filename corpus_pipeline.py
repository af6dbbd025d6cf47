"""From raw documents to training sequences, in five stages.

Each stage is a function of (session, documents, delivered folder). ``run`` writes every stage's
result as Parquet below the shared checkpoint folder and reads it back for the next one, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.language import identify_languages
from ridelake.llm.mixing import mixed
from ridelake.llm.near_duplicates import first_of_each_group
from ridelake.llm.packing import packed
from ridelake.llm.repeated_spans import without_repeated_spans
from ridelake.llm.shared import named
from ridelake.session import checkpoint_root

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
#: A text this far from every known language is in none of them.
LEAST_LANGUAGE_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those unlike every language of the corpus."""
    checkpoint_root(spark)
    plain = named(docs, *DOCUMENT)
    kept = (F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return identify_languages(plain).where(kept).select(*plain.columns).toDF(*docs.columns)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles."""
    checkpoint_root(spark)
    return first_of_each_group(docs, percent=80)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that earlier documents hold already; n_chars follows the new text."""
    checkpoint_root(spark)
    plain = named(docs, *DOCUMENT)
    chars = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (without_repeated_spans(plain).withColumn("n_chars", chars.cast("bigint"))
            .select(*plain.columns).toDF(*docs.columns))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out documents so that sources reach their target weights."""
    checkpoint_root(spark)
    return mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mix into sequences of 1,024, 2,048 or 4,096 words."""
    return packed(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", no_near_duplicates),
    ("repeated_passages", no_repeated_passages),
    ("mix", weighted_mix),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the delivered documents and returns the training sequences."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
