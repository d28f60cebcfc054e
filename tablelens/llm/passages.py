"""Removal of passages of whole lines that the corpus has already given.

Only Spark SQL functions run here. From every line the shortest run of lines with enough words is
taken, once onwards and once backwards. Both depend on the passage alone, so they are the same
wherever it stands, and together they reach each of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 25


def _runs(text: Column, min_words: int) -> Column:
    """For every line, the lines from it on until they have ``min_words`` words; empty if they never do."""
    run = r"[ \t\x0B\f\r]*+(?:[^ \t-\r]++[ \t-\r]++){%d}[^ \t-\r][^\n]*+" % (min_words - 1)
    return F.regexp_extract_all(text, F.lit(rf"(?md)^(?=({run}|))[^\n]*+"), F.lit(1))


def _places(docs: DataFrame, min_words: int) -> DataFrame:
    """Every run of lines by its hashes: ``place`` is its first line, or its last one counted from -1 at the end."""
    onwards = F.transform(_runs(F.col("text"), min_words), lambda run, i: F.struct(i.alias("place"), run.alias("run")))
    back = F.transform(_runs(F.reverse("text"), min_words), lambda run, i: F.struct((-1 - i).alias("place"), run.alias("run")))
    runs = docs.select("doc_id", F.xxhash64("text").alias("version"), F.inline(F.concat(onwards, back)))
    backwards = F.col("place") < 0
    # A single line is the same run both ways.
    return runs.where((F.col("run") != "") & (~backwards | F.col("run").contains("\n"))).select(
        "doc_id", "version", "place", F.xxhash64(F.lit(1), backwards, "run").alias("hash"),
        F.xxhash64(F.lit(2), backwards, "run").alias("check"), (F.regexp_count("run", F.lit("\n")) + 1).alias("lines"),
    )


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines in ``gone``, which has the last line and the number of lines of each run."""

    def numbers(size: Column) -> Column:
        def of_run(run: Column) -> Column:
            last = F.when(run["last"] < 0, size + run["last"]).otherwise(run["last"])
            return F.sequence(last - run["lines"] + 1, last)

        return F.array_except(F.sequence(F.lit(0), size - 1), F.flatten(F.transform(gone, of_run)))

    def joined(of: Column) -> Column:
        left = F.transform(of["left"], lambda i: F.get(of["lines"], i))
        return F.struct(F.array_join(left, "\n").alias("text"), (F.size(of["lines"]) - F.size(left)).alias("n"))

    # Each array of one element holds a value that is then computed once, not for every line.
    lines = F.transform(F.array(F.split(text, "\n", -1)), lambda x: F.struct(x.alias("lines"), numbers(F.size(x)).alias("left")))
    return F.get(F.transform(lines, joined), F.lit(0))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every passage of at least ``min_words`` words kept only where it first stands.

    A passage is any number of whole lines in a row, long or short. First is the smallest
    ``doc_id``, then the earliest place in the text; a passage that overlaps its own first place
    loses only the lines after that. Passages are compared by 128 bits of hashes, summed up before
    the shuffle, so one in a third of all documents costs a few rows per task.

    All columns stay; ``n_removed`` (lines taken out) is added, replacing a column of that name.
    A text that loses all its lines becomes empty; null texts and rows with a null ``doc_id``
    stay as they are. Rows that repeat a ``doc_id`` and its text count as one document. An empty
    table gives no rows.
    """
    places = _places(docs.where("doc_id is not null and text is not null"), min_words)
    own = F.struct("doc_id", "version", "place")
    repeated = places.groupBy("hash", "check").agg(F.count("*").alias("n"), F.min(own).alias("first")).where("n > 1").drop("n")
    within = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.version") == F.col("version"))
    last = F.when(F.col("place") < 0, F.col("place")).otherwise(F.col("place") + F.col("lines") - 1)
    lines = F.when(within, F.least("lines", F.col("place") - F.col("first.place"))).otherwise(F.col("lines"))
    removed = (
        places.join(repeated, ["hash", "check"]).where(own != F.col("first"))
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"))
        .agg(F.collect_set(F.struct(last.alias("last"), lines.alias("lines"))).alias("_gone"))
    )
    joined = docs.join(removed, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    cleaned = joined.withColumn("_left", F.when(F.col("_gone").isNotNull(), _without(F.col("text"), F.col("_gone"))))
    others = [F.coalesce("_left.text", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"]
    return cleaned.select(*others, F.coalesce("_left.n", F.lit(0)).cast("long").alias("n_removed"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the passages that an earlier one holds."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "text", "n_removed")
