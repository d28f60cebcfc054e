"""Exact Jaccard join of documents by their word shingles, and the groups that its links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablelens.llm.components import connected_components
from tablelens.llm.words import mix, shingle_sets, text_slices
from tablelens.session import checkpoint_root

MAX_SUBSET_SIZE = 200
COST_SAMPLE = 64
SHORT_LIST = 50
BLOCK_DOCS = 1_000
# A row of keys is written, sorted and read; a visit looks at one number of an array.
ROW_COST = 20
FILTER_BITS = 1 << 26

_SIGNED = "doc_id long, n long, sum long, check long, need int, shared int, keys array<long>"


def _lists(values: np.ndarray, sizes: list[int]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _least_overlap(n: Column, percent: int) -> Column:
    """Shingles that a set of ``n`` must share with any set it links to."""
    return F.ceil(n * percent / F.lit(100.0)).cast("int")


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, checksum and lowest shingles of every document's set.

    Two linked sets have at least ``need`` of their lowest shingles in common. Shingles that
    several documents of a batch have are counted in ``shared`` there and then; one row without
    a ``doc_id`` passes them on for the whole batch.
    """

    def spare(n: int) -> int:
        return n - -(-n * percent // 100) + 1 if n else 0

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], words)
            sizes = [len(s) for s in sets]
            needs = [spare(-(-n * percent // 100)) // 2 + 1 for n in sizes]
            lowest = [s[: spare(n) + spare(n) // 2] for s, n in zip(sets, sizes)]
            keys = np.concatenate(lowest)
            owner = np.repeat(np.arange(len(sets)), [len(x) for x in lowest])
            distinct, place, count = np.unique(keys, return_inverse=True, return_counts=True)
            common = count[place] > 1
            shared = np.bincount(owner[common], minlength=len(sets)).tolist()
            left = np.bincount(owner[~common], minlength=len(sets)).tolist()
            passed = distinct[count > 1]
            sums = [int(s.sum(dtype=np.uint64)) for s in sets]
            checks = [int(np.bitwise_xor.reduce(mix(s))) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*batch["doc_id"].to_pylist(), None], pa.int64()),
                    pa.array([*sizes, 0], pa.int64()),
                    pa.array(np.array([*sums, 0], dtype=np.uint64).view(np.int64)),
                    pa.array(np.array([*checks, 0], dtype=np.uint64).view(np.int64)),
                    pa.array([*needs, 1], pa.int32()),
                    pa.array([*shared, 0], pa.int32()),
                    _lists(np.concatenate([keys[~common], passed]), [*left, len(passed)]),
                ],
                names=["doc_id", "n", "sum", "check", "need", "shared", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, _SIGNED)


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = shingle_sets(batch["text"], words)
            values = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(values, [len(s) for s in found])], names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def _probably_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of all documents in ``ids`` and of few others, without a shuffle of the texts.

    Hashed ids mark bits in a map of ``FILTER_BITS``, 8 MB for any number of documents. With more
    than about that many ids it lets all others pass too; what follows must check the ids itself.
    """

    def place(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(FILTER_BITS)) + 1

    marked = ids.select(F.bitmap_bucket_number(place("doc_id")).alias("part"), F.bitmap_bit_position(place("doc_id")).alias("bit"))
    maps = marked.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bit = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(maps), F.bitmap_bucket_number(place("doc_id")) == F.col("part")).where(F.getbit(byte, bit % 8) == 1).select("doc_id", "text")


def _rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles that each set shares with others, rarest first, for sets that may have a link.

    ``spare`` is how many of these a linked set may lack, so one of the first ``spare + 1`` is
    common to both, and two of the first ``spare + 2``.
    """
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1")
    shared = (
        each.join(counts, "shingle").groupBy("doc_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("found"))
        .withColumn("spare", F.size("found") - _least_overlap(F.col("n"), percent))
    )
    return shared.where("spare >= 0").select(
        "doc_id", "n", "spare", F.col("found.shingle").alias("shingles"), F.slice("found.docs", F.lit(1), F.col("spare") + 1).alias("docs")
    )


def _subsets() -> Column:
    """Hashes of all pairs among the first ``spare + 2`` shingles of a set."""
    first = F.slice("shingles", F.lit(1), F.col("spare") + 2)
    return F.flatten(F.transform(first, lambda x, i: F.transform(
        F.slice(first, i + 2, F.size(first)), lambda y: F.xxhash64(F.least(x, y), F.greatest(x, y)))))


def _boundary(sets: DataFrame, percent: int) -> int:
    """The set size up to which keys of two shingles cost less than inverted lists of single ones.

    A key costs the row that it makes (``ROW_COST``) and a visit to each entry of its list. The lists of single
    shingles are known; those of subsets are estimated from one in ``COST_SAMPLE`` keys. A list longer
    than ``SHORT_LIST`` is compared with one member, so its length no longer counts. Among
    copies, a subset's list is as long as a single shingle's and there are more of them.
    """
    small = sets.where(F.col("n") <= MAX_SUBSET_SIZE)
    pairs = (F.col("spare") + 2) * (F.col("spare") + 1) / 2
    visits = F.aggregate("docs", F.lit(0).cast("long"), lambda a, x: a + F.least(x, F.lit(SHORT_LIST)) + 1)
    rows = small.groupBy("n").agg(
        F.sum(pairs * ROW_COST).alias("pairs"), F.sum((F.col("spare") + 1) * ROW_COST + visits).alias("visits")
    ).collect()
    some = small.select("n", F.explode(F.filter(_subsets(), lambda k: F.pmod(k, F.lit(COST_SAMPLE)) == 0)).alias("key"))
    lists = (
        some.groupBy("key", "n").agg(F.count("*").alias("own")).groupBy("key")
        .agg(F.sum("own").alias("docs"), F.collect_list(F.struct("n", "own")).alias("sizes"))
        .select("docs", F.inline("sizes")).groupBy("n").agg(F.sum(F.col("own") * F.least("docs", F.lit(SHORT_LIST))).alias("visits"))
    )
    sampled = {r.n: r.visits * COST_SAMPLE for r in lists.collect()}
    cost = {r.n: (r.pairs + sampled.get(r.n, 0), r.visits) for r in rows}

    def total(limit: int) -> float:
        subsets = sum(p for n, (p, _) in cost.items() if n <= limit)
        return subsets + sum(v for n, (_, v) in cost.items() if 100 * n > percent * limit)

    return min(range(MAX_SUBSET_SIZE + 1), key=total)


def _keys(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Rows (key, doc_id) such that any two linked sets have a key in common."""
    small = sets.where(F.col("n") <= boundary).select(F.explode(_subsets()).alias("key"), "doc_id")
    large = sets.where(100 * F.col("n") > percent * boundary)
    return small.union(large.select(F.explode(F.slice("shingles", F.lit(1), F.col("spare") + 1)).alias("key"), "doc_id"))


def _is_link(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def _links_of_short_lists(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    a, b = keys.select("key", F.col("doc_id").alias("a")), keys.select("key", F.col("doc_id").alias("b"))
    size = sets.select("doc_id", "n")
    pairs = a.join(b, "key").where("a < b").select("a", "b").distinct()
    sized = pairs.join(size.toDF("a", "n_a"), "a").join(size.toDF("b", "n_b"), "b")
    near = sized.where((100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a")))
    full = sets.select("doc_id", "shingles")
    both = near.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b")
    return both.where(_is_link(F.size(F.array_intersect("of_a", "of_b")), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _scan(percent: int, rows: pd.DataFrame) -> pd.DataFrame:
    """Links of the rows to try with the others; documents known to be ``joined`` count as one."""
    tried, listed = rows[rows["tried"]], rows[~rows["tried"]]
    if tried.empty or listed.empty:
        return pd.DataFrame([], columns=["a", "b"], dtype="int64")
    ids, sizes = listed["doc_id"].to_numpy(), listed["n"].to_numpy()
    counts = listed["shingles"].map(len).to_numpy()
    values = np.concatenate(listed["shingles"].to_numpy())
    order = np.argsort(values, kind="stable")
    entries, values = np.repeat(np.arange(len(ids)), counts)[order], values[order]
    group = np.where(listed["joined"], -1, np.arange(len(ids)))
    links = []
    for doc_id, n, own in zip(tried["doc_id"].tolist(), tried["n"].tolist(), tried["shingles"]):
        starts, length = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        length -= starts
        index = np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(entries[index], minlength=len(ids))
        linked = np.flatnonzero((100 * common >= percent * (sizes + n - common)) & (ids != doc_id))
        groups, first = np.unique(group[linked], return_index=True)
        links.extend((doc_id, other) for other in ids[linked[first]].tolist())
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links_of_long_lists(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among documents that long lists hold together.

    Documents joined by long lists form a group. All are compared with one member first, the one
    with the largest share of shingles that others have, such as the text that the others were copied from.
    What links to it is connected. Only the rest is compared with the whole group, in
    blocks of about ``BLOCK_DOCS`` documents on either side, and returns only as many links as connect.
    """
    heads = keys.groupBy("key").agg(F.min("doc_id").alias("b"))
    groups = connected_components(keys.join(heads, "key").select(F.col("doc_id").alias("a"), "b")).withColumnRenamed("node", "doc_id")
    placed = groups.join(sets.select("doc_id", "n", "shingles", "docs"), "doc_id")
    known = F.struct(F.size("shingles") / F.col("n"), F.get("docs", F.lit(0)), -F.col("doc_id"))
    leaders = placed.groupBy("component").agg(F.max_by(F.struct("doc_id", "n", "shingles"), known).alias("leader"))
    joined = _is_link(F.size(F.array_intersect("shingles", "leader.shingles")), F.col("n"), F.col("leader.n"), percent)
    compared = placed.join(leaders, "component").select(
        "component", "doc_id", "n", "shingles", F.col("leader.doc_id").alias("leader"), joined.alias("joined")
    ).checkpoint()

    rest = compared.groupBy("component").agg(F.count("*").alias("docs"), F.count_if(~F.col("joined")).alias("left")).where("left > 0")
    blocks = lambda count: F.ceil(F.col(count) / BLOCK_DOCS).cast("int")
    sized = compared.join(rest.select("component", blocks("docs").alias("blocks"), blocks("left").alias("tries")), "component")

    def dealt(tried: bool) -> DataFrame:
        own, others = ("tries", "blocks") if tried else ("blocks", "tries")
        places = [F.pmod(F.xxhash64("doc_id"), own).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others)]
        rows = sized.where(~F.col("joined")) if tried else sized
        return rows.select("component", "doc_id", "n", "shingles", "joined", F.lit(tried).alias("tried"), *places)

    tasks = dealt(True).unionByName(dealt(False)).groupBy("component", "blocks", "tries")
    scanned = tasks.applyInPandas(lambda rows: _scan(percent, rows), "a long, b long")
    return compared.where("joined and doc_id != leader").select("doc_id", "leader").union(scanned)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document whose shingle sets overlap by ``percent`` or more, exactly.

    Returns ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` reachable by links,
    itself included). Words are lower-cased in A-Z. A text with fewer words than a shingle is one
    shingle as a whole; a null text or one without words has none and no links. Repeated rows
    give repeated results; other columns are ignored; an empty table gives no rows.

    1. Each document's lowest shingle hashes are counted over the corpus. Documents with too few
       that others share can't have a link and leave here, which most do.
    2. Documents with equal sets become one, represented by the smallest id.
    3. Sets are ordered from the rarest shared shingle. Small sets are looked up by subsets of two
       shingles, large ones by inverted lists of single shingles; the boundary is where the
       estimated cost is least.
    4. Pairs from short lists are compared. Long lists (large groups of copies) are compared with one
       member, and only what doesn't link to it with the rest. Every comparison is exact, and connected components follow from the links.
    """
    checkpoint_root(docs.sparkSession)
    signed = _signed(docs, words, percent).checkpoint()
    postings = signed.select("doc_id", F.explode("keys").alias("key"))
    found = (
        postings.withColumn("docs", F.count("*").over(Window.partitionBy("key"))).where("docs > 1 and doc_id is not null")
        .groupBy("doc_id").agg(F.count("*").alias("elsewhere"))
    )
    whole = signed.where("doc_id is not null").select("doc_id", "n", "sum", "check", "need", "shared")
    possible = whole.join(found, "doc_id", "left").where("n > 0 and shared + coalesce(elsewhere, 0) >= need")
    same = possible.groupBy("n", "sum", "check").agg(F.min("doc_id").alias("first"))
    members = possible.join(same, ["n", "sum", "check"]).select("doc_id", "first").distinct().checkpoint()

    heads = members.where("doc_id = first").select("doc_id")
    # Not a semi-join: Spark would move that below the rough choice, to the whole table.
    texts = _probably_among(docs, heads).join(heads, "doc_id").dropDuplicates(["doc_id"])
    sets = _rare_first(_shingles(texts, words).checkpoint(), percent).checkpoint()
    keys = _keys(sets, _boundary(sets, percent), percent)
    listed = keys.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1")
    keys = keys.join(listed, "key").checkpoint()
    short, long = keys.where(F.col("docs") <= SHORT_LIST), keys.where(F.col("docs") > SHORT_LIST)
    links = _links_of_short_lists(short, sets, percent).union(_links_of_long_lists(long, sets, percent))
    groups = connected_components(links)
    placed = members.join(groups.withColumnRenamed("node", "first"), "first", "left")
    placed = placed.select("doc_id", F.coalesce("component", "first").alias("component_id"))
    everything = docs.select("doc_id").where("doc_id is null").select("doc_id", F.lit(0).cast("long").alias("n"))
    rows = whole.select("doc_id", "n").union(everything).join(placed, "doc_id", "left")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates."""
    others = near_duplicates(docs, words, percent).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored documents that share 85 % of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
