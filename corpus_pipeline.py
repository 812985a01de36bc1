"""Prepares a training corpus: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is stored before the
next stage reads it. All stages but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tendero.llm.common import short_batches, stored
from tendero.llm.mixing import mix_documents
from tendero.llm.near_copies import drop_near_copies
from tendero.llm.packing import pack_documents
from tendero.llm.pii import remove_personal_data
from tendero.llm.queries import PACK_END, PACK_TOKENIZER
from tendero.llm.tokens import tokenizer_json
from tendero.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that read as toxic, as the folder's labels teach."""
    short_batches(spark)
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    short_batches(spark)
    return drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return remove_personal_data(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's weight asks for."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 tokens."""
    short_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], PACK_TOKENIZER)
    return pack_documents(docs, tokenizer_json(path), PACK_END)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
