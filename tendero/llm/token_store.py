"""A compact store of token ids with quick access to single documents.

Each document is compressed by itself with a zstandard dictionary that all documents share.
The dictionary is trained on the id arrays of a bounded sample, so that even documents of a
few words compress well and can be read without their neighbours. A store is a folder with

* ``dictionary``: one row with the dictionary's content and hash, and the ids' width;
* ``blocks``: rows of consecutive documents in ascending ``doc_id`` order. A row holds the
  compressed documents back to back (``data``), their byte ``offsets``, ``doc_ids`` and
  ``n_tokens``, the hash of the dictionary they need, the range of their ids, and where the
  block starts within its shard.

Rows with a null ``doc_id`` come first. Null texts are empty documents of one end id. Repeated
rows are all kept. An empty table makes an empty store. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tendero.llm.common import bounded_sample
from tendero.llm.tokens import encoder

#: Documents whose ids train the dictionary, the bytes of theirs that are used, its size.
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10
#: Compressed bytes after which a block is closed.
BLOCK_BYTES = 1 << 20

BLOCKS = (
    "shard int, shard_start long, first_id long, last_id long, dictionary_hash string, "
    "doc_ids array<long>, n_tokens array<long>, offsets array<long>, data binary"
)
DOCUMENTS = "shard int, doc_id long, shard_start long, n_tokens long, ids binary"


def train_dictionary(docs: DataFrame, spec: str) -> bytes:
    """A dictionary for the id arrays of ``docs``; empty if there is nothing to learn from."""

    def ids_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = encoder(spec).encode(batch["text"])
            # Parts of a long document are samples too; each is a run of whole ids.
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [x[: 1 << 16] for x in ids]})

    sample = bounded_sample(docs, "doc_id", SAMPLE_DOCUMENTS)
    rows = sample.mapInPandas(ids_of, "doc_id long, ids binary").toLocalIterator()
    found, size = [], 0
    for row in rows:
        if row.ids and size < SAMPLE_BYTES:
            found.append(bytes(row.ids))
            size += len(row.ids)
    found.sort()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, found).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too short samples to train on
        return b"".join(found)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_store(docs: DataFrame, spec: str, folder: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the store to ``folder``.

    ``spec`` is the tokenizer's JSON text. Rows are dealt out by ranges of ``doc_id`` and text
    hash, so that many rows of one id don't meet in one task.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    content = train_dictionary(rows, spec)
    name = hashlib.sha256(content).hexdigest()
    id_bytes = encoder(spec).id_bytes
    spark.createDataFrame(
        [(name, bytearray(content), id_bytes)],
        "dictionary_hash string, content binary, id_bytes int",
    ).coalesce(1).write.parquet(f"{folder}/dictionary")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(spec)
        end = np.array([end_id], own.dtype).tobytes()
        known = _dictionary(content)
        press = zstandard.ZstdCompressor(level=3, dict_data=known) if known else zstandard.ZstdCompressor(level=3)
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids, counts, offsets, data, size = [], [], [], [], 0

        def block() -> pd.DataFrame:
            full = [x for x in doc_ids if x is not None]
            return pd.DataFrame(
                {
                    "shard": [shard], "shard_start": [start],
                    "first_id": pd.array([min(full, default=None)], "Int64"),
                    "last_id": pd.array([max(full, default=None)], "Int64"),
                    "dictionary_hash": [name], "doc_ids": [list(doc_ids)], "n_tokens": [list(counts)],
                    "offsets": [list(offsets)], "data": [b"".join(data)],
                }
            )

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], own.encode(batch["text"])):
                ids = ids + end
                frame = press.compress(ids)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                counts.append(len(ids) // own.id_bytes)
                offsets.append(size)
                data.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    start += sum(counts)
                    doc_ids, counts, offsets, data, size = [], [], [], [], 0
        if doc_ids:
            yield block()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        # As text, since pandas rounds large whole numbers that stand beside a null.
        .select(F.col("doc_id").cast("string"), "text")
        .mapInPandas(blocks, BLOCKS)
        .write.parquet(f"{folder}/blocks")
    )


def read_token_store(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one, ``ids`` are little-endian
    unsigned 32-bit integers. With ``doc_ids``, only blocks whose range holds one of them are
    read, and only those documents are decompressed.
    """
    head = spark.read.parquet(f"{folder}/dictionary").first()
    content, name, width = bytes(head.content), head.dictionary_hash, head.id_bytes
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    wanted = None if doc_ids is None else frozenset(doc_ids)

    # One row per shard: the ids in the shards before it.
    own = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    sums = blocks.groupBy("shard").agg(F.sum(own).alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _dictionary(content)
        press = zstandard.ZstdDecompressor(dict_data=known) if known else zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.dictionary_hash != name:
                    raise ValueError(f"block needs dictionary {row.dictionary_hash}, the store has {name}")
                counts = np.asarray(row.n_tokens, "i8")
                starts_here = row.shard_start + np.concatenate([[0], np.cumsum(counts)[:-1]])
                ends = [*row.offsets[1:], len(row.data)]
                keep = [
                    i for i, doc_id in enumerate(row.doc_ids)
                    if wanted is None or (not pd.isna(doc_id) and int(doc_id) in wanted)
                ]
                for at in range(0, len(keep), 500):
                    some = keep[at : at + 500]
                    ids = [press.decompress(row.data[row.offsets[i] : ends[i]]) for i in some]
                    yield pd.DataFrame(
                        {
                            "shard": row.shard,
                            "doc_id": pd.array([None if pd.isna(row.doc_ids[i]) else int(row.doc_ids[i]) for i in some], "Int64"),
                            "shard_start": starts_here[some],
                            "n_tokens": counts[some],
                            "ids": [np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in ids],
                        }
                    )

    if wanted is not None:
        inside = F.lit(False)
        for doc_id in sorted(wanted):
            inside |= (F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)
        blocks = blocks.where(inside)
    return (
        blocks.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
        .mapInPandas(documents, DOCUMENTS)
        .join(starts, "shard")
        .select("doc_id", (F.col("first") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
    )
