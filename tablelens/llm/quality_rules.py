"""Rule-based filtering of documents, cheapest useful rule first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.words import mix, shingle_hashes, span_hashes, text_bytes, text_slices, word_spans

SAMPLE_DOCS = 200
# The measures of a batch take some 35 bytes for each byte of its texts.
BATCH_BYTES = 2 << 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Measures:
    """Counts over each text of a batch, computed when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def take(self, rows: np.ndarray) -> Measures:
        return self if len(rows) == len(self.texts) else Measures(self.texts.take(pa.array(rows)))

    def _per_text(self, flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        return text_bytes(self.texts)

    @property
    def raw(self) -> np.ndarray:
        return self._bytes[0]

    @property
    def starts(self) -> np.ndarray:
        return self._bytes[1]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        return word_spans(self.raw)

    @cached_property
    def firsts(self) -> np.ndarray:
        return np.searchsorted(self.spans[0], self.starts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.firsts)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self._per_text(~_SPACE[self.raw] & ((self.raw & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._per_text(_SYMBOL[self.raw])

    @cached_property
    def n_exclamations(self) -> np.ndarray:
        return self._per_text(self.raw == ord("!"))

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._per_text((self.raw >= 65) & (self.raw <= 90))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        ends = np.flatnonzero(self.raw == 10)
        begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        filled = np.searchsorted(self.spans[0], ends) > np.searchsorted(self.spans[0], begins)
        begins, ends = begins[filled], ends[filled]
        owner = np.searchsorted(self.starts, begins, side="right") - 1
        keys = mix(span_hashes(self.raw, begins, ends) + owner.astype(np.uint64))
        _, first = np.unique(keys, return_index=True)
        n = len(self.texts)
        return np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside a window of three words that their text holds twice or more."""
        count = self.firsts[-1]
        windows = shingle_hashes(span_hashes(self.raw, *self.spans), 3)
        owner = np.repeat(np.arange(len(self.texts)), self.n_words)
        inside = np.flatnonzero(owner[: len(windows)] == owner[2:]) if count > 2 else np.zeros(0, dtype=np.int64)
        keys = mix(windows[inside] + owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(inside), dtype=bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        covered = np.zeros(count + 2, dtype=bool)
        for k in range(3):
            covered[inside[repeated] + k] = True
        return np.bincount(owner[covered[:count]], minlength=len(self.texts))


@dataclass(frozen=True)
class Rule:
    """A named test that marks the texts of a batch to reject."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


BASE_RULES = (
    Rule("too_few_words", lambda m: m.n_words < MIN_WORDS),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words),
)
RULES = (
    Rule("symbols", lambda m: 20 * m.n_symbols > m.n_words),
    Rule("exclamations", lambda m: 10 * m.n_exclamations > m.n_words),
    Rule("capitals", lambda m: 4 * m.n_capitals > m.word_chars),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > m.n_words),
    Rule("long_words", lambda m: (m.word_chars > 20 * m.n_words) | (m.word_chars < 2 * m.n_words)),
    Rule("some_repeated_windows", lambda m: 5 * m.n_repeat_words > 2 * m.n_words),
)


def passing(measures: Measures, rules: Sequence[Rule]) -> np.ndarray:
    """Rows that no rule rejects; each rule sees only the texts that earlier ones let through."""
    rows = np.arange(len(measures.texts))
    for rule in rules:
        if not len(rows):
            break
        good = np.flatnonzero(~rule.rejects(measures))
        measures, rows = measures.take(good), rows[good]
    return rows


def _good_rows(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, size=BATCH_BYTES):
        yield batch.take(pa.array(passing(Measures(batch["text"]), rules)))


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """The rules by rejections per second of work, measured on the first ``sample_docs`` documents.

    The order changes only the time taken, never the verdict, so a few rows of the first
    partition are enough; no other partition is read.
    """
    texts = pa.array([row.text for row in docs.select("text").head(sample_docs)], pa.string())

    def worth(rule: Rule) -> float:
        began = time.process_time()
        rejected = int(rule.rejects(Measures(texts)).sum())
        return (rejected + 0.5) / (time.process_time() - began + 1e-6)

    return sorted(rules, key=worth, reverse=True)


def quality_verdicts(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it.

    ``base_failed`` documents are too short or mostly repeated; the other rules run on the rest,
    in the order of :func:`order_rules`, each on what the ones before it kept. Everything happens
    in the task that reads the texts.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null or empty text has no words
    and fails; repeated rows are judged each; an empty table gives no rows.
    """
    ordered = order_rules(docs, rules)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=BATCH_BYTES):
            measures = Measures(batch["text"])
            failed = np.zeros(len(batch), dtype=bool)
            for rule in BASE_RULES:
                failed |= rule.rejects(measures)
            rest = np.flatnonzero(~failed)
            kept = np.zeros(len(batch), dtype=bool)
            kept[rest[passing(measures.take(rest), ordered)]] = True
            values = [pa.array(getattr(measures, c).astype(np.int64)) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *values, pa.array(failed), pa.array(kept)], names=["doc_id", *counts, "base_failed", "kept"]
            )

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in counts), "base_failed boolean", "kept boolean"])
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    ordered = order_rules(docs, rules)
    return docs.mapInArrow(lambda batches: _good_rows(batches, ordered), docs.schema)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the rules' verdict for every stored document."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
