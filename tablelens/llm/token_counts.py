"""Token counts of documents without building their ids."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.tokens import distinct_words, word_encoder
from tablelens.llm.words import text_slices

MAX_TOKENS = 2048


def token_counts(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``max_tokens``.

    The pieces of a pre-token (a word between white space) are counted once per distinct
    pre-token of a Python worker. The counts are joined to the frequencies of the pre-tokens in
    each document and summed, all within the task that read the texts: nothing is shuffled, and
    a hot word costs one look-up per batch.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null text counts as empty: 0 bytes,
    0 tokens. Repeated rows are counted each; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in text_slices(batches):
            codes, firsts, words = distinct_words(batch["text"])
            pieces = np.fromiter(map(len, encoder.encode(words)), dtype=np.int64, count=len(words)) // 4
            owner = np.repeat(np.arange(len(batch)), np.diff(firsts))
            pairs, frequency = np.unique(owner * max(1, len(words)) + codes, return_counts=True)
            owner, code = np.divmod(pairs, max(1, len(words)))
            tokens = np.zeros(len(batch), dtype=np.int64)
            np.add.at(tokens, owner, frequency * pieces[code])
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], size, pa.array(tokens), pa.array(tokens > max_tokens)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every stored document, with documents beyond the training window marked."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
