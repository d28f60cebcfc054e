"""Packed files of token ids in document order.

A file set is a Parquet folder with one row per document, in ascending ``doc_id`` order within a
file and from one file to the next (``shard``). A row holds the ids packed by
:mod:`tablelens.llm.simple8b`: ``words`` (64-bit words), ``blocks`` (where each block of ids
starts in ``words``, 32 bits each) and ``escapes`` (ids wider than 60 bits).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.simple8b import BLOCK, block_starts, pack, unpack
from tablelens.llm.tokens import encode_texts, with_end_token
from tablelens.llm.words import text_slices
from tablelens.session import work_path

END_ID = 2
_PACKED = "doc_id long, shard int, n_tokens long, words binary, blocks binary, escapes binary"


def _pieces(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary array with the bytes of data[starts[i]:starts[i + 1]] as its i-th value."""
    raw = np.ascontiguousarray(data)
    offsets = (starts * raw.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(raw)])


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int, bounds: list[float]) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, starts = with_end_token(*encode_texts(batch["text"], tokenizer_path), end_id)
            blocks = block_starts(starts)
            words, word_starts, escaped = pack(ids, blocks)
            first = np.searchsorted(blocks, starts)  # of each document's blocks
            inner = word_starts[:-1] - np.repeat(word_starts[first[:-1]], np.diff(first))
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.float64)
            shard = np.where(np.isnan(doc_ids), 0, np.searchsorted(bounds, doc_ids, side="right"))
            assert not len(escaped)  # ids have 32 bits
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(shard.astype(np.int32)),
                    pa.array(np.diff(starts)),
                    _pieces(words, word_starts[first]),
                    _pieces(inner.astype("<u4"), first),
                    pa.array([b""] * len(batch), pa.binary()),
                ],
                names=["doc_id", "shard", "n_tokens", "words", "blocks", "escapes"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, _PACKED)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every document, append ``end_id`` and write the ids as packed files under ``path``.

    Texts are encoded where they are read; only the packed ids are shuffled, into ranges of
    ``doc_id`` of about equal document counts. Reads ``doc_id`` and ``text`` and ignores other
    columns. A null text counts as empty and holds just the end id; null ids sort first; repeated
    rows are written each; an empty table gives files without rows.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [i / shards for i in range(1, shards)], 0.1 / shards
    )
    packed = _encoded(docs, tokenizer_path, end_id, sorted(set(cuts)))
    packed.repartitionById(shards, "shard").sortWithinPartitions("doc_id").write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = batch["n_tokens"].to_numpy()
            starts = np.concatenate([[0], np.cumsum(sizes)])
            ids = decode_rows(batch, starts).astype("<u4")
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["shard"], batch["n_tokens"], pa.array(checks, pa.int64())],
                names=["doc_id", "shard", "n_tokens", "ids_crc32"],
            )

    files = spark.read.schema(_PACKED).parquet(path)
    decoded = files.mapInArrow(decode, "doc_id long, shard int, n_tokens long, ids_crc32 long")
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        decoded.withColumn("inner", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(F.broadcast(offsets), "shard")
        .select("doc_id", (F.col("shard_start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
    )


def decode_rows(batch: pa.RecordBatch, starts: np.ndarray) -> np.ndarray:
    """The ids of all documents of a batch read from packed files, in one array."""

    def joined(name: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
        parts = batch[name].to_pylist()
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // np.dtype(kind).itemsize
        return np.frombuffer(b"".join(parts), dtype=kind), np.concatenate([[0], np.cumsum(sizes)])

    words, word_firsts = joined("words", "<u8")
    blocks, block_firsts = joined("blocks", "<u4")
    escapes, _ = joined("escapes", "<u8")
    word_starts = np.append(blocks + np.repeat(word_firsts[:-1], np.diff(block_firsts)), len(words)).astype(np.int64)
    return unpack(words, word_starts, block_starts(starts), escapes)


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored documents as packed token files and read back each one's place and checksum."""
    path = work_path(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path)
