"""Aligns the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.tokens import _byte_alphabet
from tablelens.session import work_path

# Texts are worked on in bags of about so many bytes; each holds its distinct pieces of text once.
BAG_BYTES = 3_000_000

# No token of either kind reaches from a word over the space after it, so texts are cut there.
CUT = re.compile(r"(?<=\S)(?= [\s\S])")

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = [";", "|", ","]

BAG_SCHEMA = "bag long, packed binary, pair_a array<int>, pair_b array<int>, pair_docs array<int>"
ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class TokenizerPair:
    """A byte-level vocabulary (A) and a SentencePiece model with byte fallback (B)."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            stored = json.load(file)
        model, split = stored["model"], stored["pre_tokenizer"] or {}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if stored["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or merged != sorted(merged):
            raise ValueError(f"{byte_level}: not a plain byte-level vocabulary in merge order")
        special, value = {t["content"] for t in stored["added_tokens"]}, {c: b for b, c in _byte_alphabet().items()}
        ranks = {bytes(value[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        if len({token for token in ranks if len(token) == 1}) < 256:
            raise ValueError(f"{byte_level}: can't encode every byte")
        self.a_sizes = np.zeros(1 + max(ranks.values()), dtype=np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{pieces}: has pieces that reach over a space")
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """A's and B's ids of every piece, which starts with a space, and which pieces B gives back byte by byte.

        A always does, as it has a token for every byte.
        """
        a, b = [self.a.encode_ordinary(p) for p in pieces], self.b.encode([p[1:] for p in pieces], num_threads=1)
        back = lambda ids: b"".join([self.b_bytes[i] for i in ids])
        if back(chain.from_iterable(b)) == "".join(pieces).encode():
            return a, b, np.ones(len(pieces), dtype=bool)
        return a, b, np.array([back(y) == p.encode() for p, y in zip(pieces, b)], dtype=bool)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of every interval: groups part where no interval reaches over."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(starts), dtype=np.int64)
    groups[order] = np.cumsum(np.concatenate([[True], starts[order][1:] >= reach[:-1]])[: len(starts)]) - 1
    return groups


def overlaps(starts: np.ndarray, ends: np.ndarray, other_starts: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping pairs of two sides, each in order and without overlaps of its own."""
    first = np.searchsorted(other_ends, starts, side="right")
    counts = np.searchsorted(other_starts, ends, side="left") - first
    left = np.repeat(np.arange(len(starts)), counts)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts - first, counts)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; runs may be empty."""
    ends, total = np.cumsum(counts), np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - counts]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values of 0 or more, each once; faster here than by hashing."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


class Pieces:
    """The aligned tokens of distinct pieces of text, given each side's ids and how many each piece has.

    ``tokens`` lists the ids group by group, A before B, with the ``marks`` before them. ``pairs``
    are the distinct id pairs linked, ``links`` their places, link by link.
    """

    def __init__(self, tokenizers: TokenizerPair, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray):
        (a_starts, a_ends), (b_starts, b_ends) = spans = [(np.cumsum(x) - x, np.cumsum(x)) for x in (tokenizers.a_sizes[a], tokenizers.b_sizes[b])]
        group = coalesce(*map(np.concatenate, zip(*spans)))
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))  # stable, so tokens stay in text order
        group, side = group[order], side[order]
        self.tokens = np.concatenate([a, b])[order]
        self.marks = np.where(np.diff(group, prepend=-1) > 0, 0, np.where(np.diff(side, prepend=0) > 0, 1, 2))
        self.token_counts = n_a + n_b
        linked_a, linked_b = overlaps(a_starts, a_ends, b_starts, b_ends)
        pairs, self.links = np.unique(a[linked_a] << 32 | b[linked_b], return_inverse=True)
        self.pairs = np.stack([pairs >> 32, pairs & 0xFFFFFFFF])
        self.n_links = np.bincount(np.repeat(np.arange(len(n_a)), n_a)[linked_a], minlength=len(n_a))
        self.totals = [n_a, n_b, _sums(self.marks == 0, self.token_counts), self.n_links]


def align_bag(texts: list[str | None], tokenizers: TokenizerPair) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Texts as codes of their distinct pieces, with the ids of these; and the linked pairs.

    Each column of the pairs has A's id, B's id and the number of documents with that pair.
    """
    known: dict[str, int] = {}
    coded = [[known.setdefault(p, len(known)) for p in CUT.split(" " + text)] if text else [] for text in texts]
    a_ids, b_ids, same = tokenizers.encode(list(known))
    if not same.all():
        coded = [c if same[c].all() else [] for c in coded]
        a_ids, b_ids = ([x if ok else [] for x, ok in zip(ids, same)] for ids in (a_ids, b_ids))
    flat = lambda lists: np.fromiter(chain.from_iterable(lists), dtype=np.int64)
    sizes = lambda lists: np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    bag = {"a": flat(a_ids), "b": flat(b_ids), "n_a": sizes(a_ids), "n_b": sizes(b_ids)}
    pieces = Pieces(tokenizers, **bag)
    bag |= {"codes": flat(coded), "code_counts": sizes(coded)}

    # Distinct pieces of each document first, then its distinct pairs.
    held = _distinct(np.repeat(np.arange(len(coded)), bag["code_counts"]) * len(known) + bag["codes"])
    doc, code = np.divmod(held, max(1, len(known)))
    n_links = pieces.n_links
    of_doc = pieces.links[_spread((np.cumsum(n_links) - n_links)[code], n_links[code])]
    pairs = pieces.pairs.shape[1]
    in_docs = _distinct(np.repeat(doc, n_links[code]) * pairs + of_doc) % max(1, pairs)
    return bag, np.vstack([pieces.pairs, np.bincount(in_docs, minlength=pairs)])


def finish_bag(bag: dict[str, np.ndarray], tokenizers: TokenizerPair, count: np.ndarray, best: np.ndarray) -> dict:
    """Totals and groups of every document, given the corpus-wide count of each pair of the bag."""
    codes, code_counts = bag.pop("codes"), bag.pop("code_counts")
    pieces = Pieces(tokenizers, **bag)
    per_piece = [*pieces.totals, _sums(best[pieces.links], pieces.n_links), _sums(count[pieces.links], pieces.n_links)]
    sums = [_sums(column[codes], code_counts) for column in per_piece]
    parts = [MARKS[m] + str(t) for m, t in zip(pieces.marks.tolist(), pieces.tokens.tolist())]
    ends = np.cumsum(pieces.token_counts)
    texts = ["".join(parts[x:y]) for x, y in zip((ends - pieces.token_counts).tolist(), ends.tolist())]
    codes, ends = codes.tolist(), np.cumsum(code_counts).tolist()
    groups = ["".join([texts[c] for c in codes[x:y]])[1:] for x, y in zip([0, *ends], ends)]
    return dict(zip(["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], sums)) | {"groups": groups}


def pack(ids: pa.Array, arrays: dict[str, np.ndarray]) -> bytes:
    """``doc_id`` and arrays of any lengths without negative values as one compressed Arrow message."""
    columns = {"doc_id": ids} | {n: pa.array(x.astype(np.min_scalar_type(x.max(initial=0)))) for n, x in arrays.items()}
    row = pa.record_batch({n: pa.ListArray.from_arrays([0, len(x)], x) for n, x in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(row)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> dict[str, pa.Array]:
    row = pa.ipc.open_stream(packed).read_next_batch()
    return {name: row.column(name).flatten() for name in row.schema.names}


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokens of two tokenizers side by side, for every row of ``docs`` (``doc_id``, ``text``).

    ``byte_level`` is a byte-level vocabulary for the ``tokenizers`` library (A), ``pieces`` a
    SentencePiece model (B); each text is encoded with a space in front and no special tokens.
    Groups are the shortest runs of bytes that begin and end with tokens of both. ``groups`` lists
    them as ``a1,a2|b1;a3|b2,b3``. Each pair of tokens that share a byte is a link. ``count_sum``
    adds, over the links, how many documents hold the same two ids linked; ``n_best`` counts the
    links whose partner is the most common one of their A id, ties included.

    Null and empty texts have no tokens, nor do texts that either side can't give back byte by
    byte: zeros and an empty ``groups``. Repeated rows count as documents of their own.

    Each bag of texts is encoded once and written to the shared work folder, as ids of its
    distinct pieces. Only the distinct id pairs of a bag are shuffled to be counted; the counts
    come back to the bag as one group.
    """
    spark = docs.sparkSession

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, bag = tokenizer_pair(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = (batch.column(n) for n in ("doc_id", "text"))
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(ends // BAG_BYTES)) + 1).tolist(), len(ids)]
            for first, last in zip(cuts, cuts[1:]):
                if last > first:
                    found, pairs = align_bag(texts[first:last].to_pylist(), tokenizers)
                    columns = [[bag], [pack(ids[first:last], found)], *([x] for x in pairs.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bag", "packed", "pair_a", "pair_b", "pair_docs"])
                    bag += 1

    folder = work_path(spark, "aligned-tokens")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BAG_SCHEMA).write.parquet(folder)
    bags, pairs = (spark.read.schema(BAG_SCHEMA).parquet(folder) for _ in range(2))
    held = pairs.select("bag", F.posexplode(F.arrays_zip("pair_a", "pair_b", "pair_docs")).alias("place", "pair")).select("bag", "place", "pair.*")
    counted = held.groupBy("pair_a", "pair_b").agg(F.sum("pair_docs").alias("count"))
    most = counted.groupBy("pair_a").agg(F.max("count").alias("most"))
    counted = counted.join(most, "pair_a").select("pair_a", "pair_b", "count", (F.col("count") == F.col("most")).alias("best"))
    known = held.join(counted, ["pair_a", "pair_b"]).select("bag", "place", "count", "best")

    def finish(own: pa.Table, counts: pa.Table) -> pa.Table:
        count, best = (np.zeros(own.column("pairs")[0].as_py(), dtype=np.int64) for _ in range(2))
        place = counts.column("place").to_numpy()
        count[place], best[place] = counts.column("count").to_numpy(), counts.column("best").to_numpy()
        bag = unpack(own.column("packed")[0].as_py())
        ids = bag.pop("doc_id")
        bag = {n: x.to_numpy().astype(np.int64) for n, x in bag.items()}
        return pa.table({"doc_id": ids} | finish_bag(bag, tokenizer_pair(byte_level, pieces), count, best))

    bags = bags.select("bag", "packed", F.size("pair_a").alias("pairs"))
    return bags.groupBy("bag").cogroup(known.groupBy("bag")).applyInArrow(finish, ALIGNED_SCHEMA)


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned tokens of all documents, with a checksum in place of the groups.

    The tokenizer files are read from the folder in ``TOKENIZER_DIR``.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(*[c for c in aligned.columns if c != "groups"], digest.alias("groups_sha256"))
