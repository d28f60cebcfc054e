"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.tokens import encode_texts, with_end_token
from tablelens.llm.words import text_slices

CAPACITY = 2048
END_ID = 0
DOCS_PER_TASK = 10_000
PIECES_PER_ROUND = 20_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Sizes:
    """Pieces by size, with the largest size up to a limit found by one bit operation."""

    def __init__(self, capacity: int):
        self.by_size: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.present = 0

    def add(self, size: int, piece: int) -> None:
        self.by_size[size].add(piece)
        self.present |= 1 << size

    def remove(self, size: int, piece: int) -> None:
        self.by_size[size].discard(piece)
        if not self.by_size[size]:
            self.present &= ~(1 << size)

    def largest(self, limit: int) -> int:
        """The largest size present that is at most ``limit``; 0 if there is none."""
        return max(0, (self.present & ((2 << limit) - 1)).bit_length() - 1)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of pieces: largest piece first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[piece]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[target].append(piece)
        else:
            room, target = capacity, len(bins)
            bins.append([piece])
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def improve(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Exchange pieces between underfull bins until a pass over them empties none.

    Bins are visited from the fullest. Each takes the piece from emptier bins that fills it
    best: moved there, or exchanged for one or two smaller ones. Every exchange raises the sum
    of squared fills, so the emptiest bins run empty and are dropped.
    """
    fill = [sum(sizes[p] for p in b) for b in bins]
    home = {p: i for i, b in enumerate(bins) for p in b}
    while True:
        open_bins = sorted((i for i in range(len(bins)) if 0 < fill[i] < capacity), key=lambda i: -fill[i])
        pool = _Sizes(capacity)
        for i in open_bins:
            for piece in bins[i]:
                pool.add(sizes[piece], piece)
        emptied = 0
        for target in open_bins:
            for piece in bins[target]:
                pool.remove(sizes[piece], piece)
            while 0 < fill[target] < capacity:
                room, own = capacity - fill[target], bins[target]
                best, out = pool.largest(room), ()
                gain = best
                for k, a in enumerate(own):
                    if gain == room:
                        break
                    for group in ((a,), *((a, b) for b in own[k + 1 :])):
                        given = sum(sizes[p] for p in group)
                        size = pool.largest(room + given)
                        if size - given > gain:
                            gain, best, out = size - given, size, group
                if gain <= 0:
                    break
                piece = next(iter(pool.by_size[best]))
                donor = home[piece]
                if fill[target] + gain <= fill[donor]:
                    break
                pool.remove(best, piece)
                bins[donor].remove(piece)
                own.append(piece)
                home[piece] = target
                for given in out:
                    own.remove(given)
                    bins[donor].append(given)
                    home[given] = donor
                    pool.add(sizes[given], given)
                fill[target] += gain
                fill[donor] -= gain
                emptied += not fill[donor]
        if not emptied:
            return [b for b in bins if b]


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every piece and its offset there; sizes are from 1 to ``capacity``."""
    values = sizes.tolist()
    sequence, offset = np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=np.int64)
    for number, content in enumerate(improve(best_fit(values, capacity), values, capacity)):
        at = 0
        for piece in content:
            sequence[piece], offset[piece] = number, at
            at += values[piece]
    return sequence, offset


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The tokens of every document with ``end_id``, cut into pieces only if longer than ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, firsts = with_end_token(*encode_texts(batch["text"], tokenizer_path), end_id)
            ids = ids.astype("<u4")
            counts = -(-np.diff(firsts) // capacity)
            owner = np.repeat(np.arange(len(batch)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(firsts)[owner] - start)
            begin = firsts[:-1][owner] + start
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(checks, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the search finds.

    Texts are encoded where they are read. Only the pieces' sizes and checksums are shuffled,
    dealt evenly over tasks of about ``DOCS_PER_TASK`` documents, and each task packs up to
    ``PIECES_PER_ROUND`` pieces at a time; so memory is bounded at any input size, and at most a
    few bins in some thousand stay underfull because they can't exchange with other tasks.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null text counts as empty: one
    piece that holds the end id. Repeated rows are packed each; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            nonlocal first
            rows = pa.Table.from_batches(held).combine_chunks()
            sequence, offset = pack_sizes(rows["length"].to_numpy(), capacity)
            columns = [c.combine_chunks() for c in rows.columns] + [pa.array(sequence + first), pa.array(offset)]
            first += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(columns, names=[*rows.column_names, "sequence_id", "offset"])

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= PIECES_PER_ROUND:
                yield packed()
                held = []
        if held:
            yield packed()

    tasks = max(1, round(docs.count() / DOCS_PER_TASK))
    pieces = document_pieces(docs, tokenizer_path, capacity, end_id).repartition(tasks)
    return pieces.mapInArrow(pack, f"{_PIECES}, sequence_id long, offset long")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every stored document in training sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
