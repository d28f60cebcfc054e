"""From raw documents to packed training sequences, one written table after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last return the
columns of ``docs``; the last returns the place of every piece in a sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.mixing import mix_sources, take_mix, word_count
from tablelens.llm.near_duplicates import keep_one_of_each
from tablelens.llm.packing import pack_documents
from tablelens.llm.passages import remove_repeated_passages
from tablelens.llm.quality_rules import keep_good_documents
from tablelens.session import work_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds.

    One that loses passages goes only if no word is left; short remains may stand nowhere else.
    ``n_chars``, where there is one, follows the text.
    """
    cleaned = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return cleaned.where((F.col("n_removed") == 0) | (word_count() > 0)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more."""
    return keep_one_of_each(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources come near their target weights."""
    return take_mix(docs, mix_sources(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the stored documents; each stage's table is written and read again."""
    folder = work_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
