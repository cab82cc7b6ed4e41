"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is stored before the
next stage reads it. All stages but the last return documents with their columns as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import jobs
from feedrecon.llm.decontamination import drop_leaking
from feedrecon.llm.near_dedup import drop_near_duplicates
from feedrecon.llm.packing import pack_documents
from feedrecon.llm.secrets import mask_secrets
from feedrecon.llm.shared import stored
from feedrecon.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted on the folder's labels finds toxic."""
    return drop_toxic(docs, jobs.toxicity_model(spark, folder))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; ``n_chars`` follows the new text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("test items", without_test_items),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
