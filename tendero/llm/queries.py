"""Corpus jobs over a data folder: read the tables, run one operator, return its result.

The tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import alignment, languages, licenses, mixing, near_copies, packing, pii, quality, topk, toxicity, vector_codes
from tendero.llm.common import short_batches, stored
from tendero.llm.pieces import with_ids, with_text
from tendero.llm.token_store import read_token_store, write_token_store
from tendero.llm.tokens import tokenizer_json
from tendero.session import fresh_folder

STORE_TOKENIZER, STORE_END = "word_bpe_49k.json", 1
PACK_TOKENIZER, PACK_END = "byte_bpe_50k.json", 0
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return tokenizer_json(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def _piece_model(folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to a token store, read it back, and report each document's ids."""
    short_batches(spark)
    store = fresh_folder(spark, "token-store")
    write_token_store(_table(spark, folder, "documents"), _tokenizer(STORE_TOKENIZER, tokenizers), store, STORE_END)
    return read_token_store(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction for every document."""
    short_batches(spark)
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    short_batches(spark)
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs, _tokenizer(PACK_TOKENIZER, tokenizers), PACK_END).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text."""
    short_batches(spark)
    return languages.language_report(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, with positions."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    short_batches(spark)
    return near_copies.near_copy_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth vector."""
    vectors = topk.whole_vectors(_table(spark, folder, "embeddings"))
    return topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and verdict for every document."""
    return quality.quality_verdicts(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common their links are."""
    short_batches(spark)
    docs = _table(spark, folder, "documents")
    return alignment.align_documents(docs, _tokenizer(PACK_TOKENIZER, tokenizers), _piece_model(tokenizers))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into pieces and decode it again; digests of the ids and the text."""
    short_batches(spark)
    model = _piece_model(tokenizers)
    tokens = with_ids(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return with_text(tokens, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes for all vectors, with their errors, also summed by label."""
    vectors = _table(spark, folder, "embeddings")
    codes, books = vector_codes.vector_codes(vectors, vector="embedding", kept=("label",))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))
