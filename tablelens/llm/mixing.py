"""Mixing the sources of a corpus to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.session import checkpoint_root

SHARE = 1.5
MAX_COPIES = 2
RANK_WEIGHTS = (5, 2, 1)
SEED = 17

# Expected copies are held as whole numbers of this unit, so that their sums are exact.
UNIT = 1_000_000


def word_count(text: str = "text") -> F.Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def rank_weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources by name; null comes last. One row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(order) - 1) % len(RANK_WEIGHTS)
    return sources.select("source", F.element_at(F.array(*map(F.lit, RANK_WEIGHTS)), position + 1).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Words that each source should give: ``share`` of all words, split by weight.

    No source gives more than ``max_copies`` times its words; what is over goes to the others by
    weight. Each pass computes two sums and may cap further sources, until none is above.
    """
    given = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("most", F.col("source_size") * F.lit(max_copies))
        .checkpoint()
    )
    budget = share * (given.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, capped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(per_weight) > F.col("most")
        now, taken, left = given.agg(
            F.count_if(over), F.sum(F.when(over, F.col("most"))), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if now == capped or not left:
            break
        capped, per_weight = now, (budget - (taken or 0)) / left
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(per_weight))
    return given.select("source", "source_size", (target if left else F.col("most").cast("double")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, share: float = SHARE, max_copies: int = MAX_COPIES, seed: int = SEED
) -> DataFrame:
    """How many copies of every document the mix takes, by systematic sampling within its source.

    All documents of a source have the same expected copies: its target over its words. Ordered
    from the longest document, the expected copies are summed, one offset drawn from ``seed`` and
    the source is added, and a document is taken once for every whole number that the sum
    crosses in it. So long and short documents are taken evenly, and the taken words come near
    the target.

    The order is cut into ranges, each summed in its own task, and the ranges' totals are summed
    after; a source of any size is spread over many tasks.

    ``weights`` has ``source`` and ``weight``; without it, :func:`rank_weights` applies. Returns
    ``doc_id, source, size, source_size, target, copies``, one row per input row. A null text has
    no words; null is a source of its own; a source without words, or missing from ``weights``,
    gives no copies. Repeated rows count each; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    weights = rank_weights(sizes.select("source").distinct()) if weights is None else weights
    targets = source_targets(sizes, weights, share, max_copies)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        sizes.repartitionByRange(parts, F.col("source"), F.col("size").desc(), F.col("doc_id"))
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("source", "part").agg(F.count("*").alias("n"))
        .select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    per_source = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")), "left").select(
        F.col("o.source").alias("of"), F.col("part").alias("in"), "before", "source_size", "target",
        F.coalesce(F.floor(F.try_divide(F.col("target") * UNIT, F.col("source_size"))), F.lit(0)).alias("expected"),
    )
    place = F.row_number().over(Window.partitionBy("part", "source").orderBy(F.col("size").desc(), "doc_id"))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(UNIT))
    crossed = F.expr(f"upto div {UNIT} - (upto - expected) div {UNIT}")
    return (
        ranged.withColumn("place", place)
        .join(per_source, (F.col("part") == F.col("in")) & F.col("source").eqNullSafe(F.col("of")))
        .withColumn("upto", start + (F.col("before") + F.col("place")) * F.col("expected"))
        .select("doc_id", "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"), crossed.alias("copies"))
    )


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken, with their columns unchanged."""
    key = ["doc_id", "source", "size"]
    same = Window.partitionBy(*key).orderBy(F.lit(0))
    chosen = mix.where("copies > 0").select(*(F.col(c).alias(f"mix_{c}") for c in key), "copies")
    chosen = chosen.withColumn("mix_same", F.row_number().over(Window.partitionBy(*(f"mix_{c}" for c in key)).orderBy("copies")))
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size"))
    joined = sized.withColumn("same", F.row_number().over(same)).join(
        chosen, [F.col(c).eqNullSafe(F.col(f"mix_{c}")) for c in [*key, "same"]]
    )
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from every stored document."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
