"""The numbers behind distribution charts: box plots, violin densities and histograms.

Each returns a small table. Global parameters (quartiles, value ranges, bandwidths) are
one-row or one-row-per-group aggregates attached with a broadcast join; the row-level work
is a single pass that groups map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.quantiles import quantile_row

# Moments kept of each interval for kernel densities.
MOMENTS = 13


def box_stats(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier counts per column."""
    quart = quantile_row(df, cols, [0.25, 0.5, 0.75], prefix="__q_")
    fences = quart.select(
        *[
            x
            for c in cols
            for x in (
                F.col(f"__q_{c}").alias(f"__q_{c}"),
                (F.col(f"__q_{c}")[0] - F.lit(k) * (F.col(f"__q_{c}")[2] - F.col(f"__q_{c}")[0])).alias(f"__lo_{c}"),
                (F.col(f"__q_{c}")[2] + F.lit(k) * (F.col(f"__q_{c}")[2] - F.col(f"__q_{c}")[0])).alias(f"__hi_{c}"),
            )
        ]
    )
    aggs = []
    for c in cols:
        x, lo, hi = F.col(c).cast("double"), F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        aggs += [
            F.first(F.col(f"__q_{c}")).alias(f"__q_{c}"),
            F.min(F.when(x >= lo, x)).alias(f"__wl_{c}"),
            F.max(F.when(x <= hi, x)).alias(f"__wh_{c}"),
            F.count_if((x < lo) | (x > hi)).alias(f"__n_{c}"),
        ]
    wide = df.crossJoin(F.broadcast(fences)).agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"__q_{c}")[0].alias("q1"),
            F.col(f"__q_{c}")[1].alias("median"),
            F.col(f"__q_{c}")[2].alias("q3"),
            F.col(f"__wl_{c}").alias("whisker_lo"),
            F.col(f"__wh_{c}").alias("whisker_hi"),
            F.col(f"__n_{c}").alias("n_outliers"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def grouped_density(df: DataFrame, col: str, by: str, grid: int = 100, cut: float = 2.0) -> DataFrame:
    """Gaussian kernel density of ``col`` per group on an even grid (the shape of a violin plot).

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule), grid from ``min - cut*h`` to ``max + cut*h``.
    Values are summed up in intervals half a bandwidth wide, as the first ``MOMENTS`` moments
    around the middle; the kernels of an interval's values then come from its moments, to within
    1e-11 of their sum. The grid thus meets a few intervals instead of all values.
    Groups with fewer than two values or no spread give no rows.
    """
    data = df.select(F.col(by).alias("__g"), F.col(col).cast("double").alias("__x")).where(
        F.col("__g").isNotNull() & F.col("__x").isNotNull()
    )
    weights = data.groupBy("__g", "__x").agg(F.count(F.lit(1)).alias("__w"))
    stats = (
        data.groupBy("__g")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.stddev_samp("__x").alias("__s"),
            F.min("__x").alias("__min"),
            F.max("__x").alias("__max"),
        )
        .where((F.col("__n") >= 2) & (F.col("__s") > 0))
        .withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
        .withColumn("__lo", F.col("__min") - F.lit(cut) * F.col("__h"))
        .withColumn("__step", (F.col("__max") + F.lit(cut) * F.col("__h") - F.col("__lo")) / F.lit(grid - 1))
    )
    place = (F.col("__x") - F.col("__lo")) / F.col("__h")
    interval = F.floor(place * 2)
    offset = place - (interval + 0.5) / 2
    moments = [F.sum(F.col("__w") * F.pow("__off", F.lit(p)) / math.factorial(p)).alias(f"m{p}") for p in range(MOMENTS)]
    placed = weights.join(stats, "__g").select("__g", "__w", "__h", "__lo", "__step", "__n", interval.alias("__i"), offset.alias("__off"))
    intervals = placed.groupBy("__g", "__h", "__lo", "__step", "__n", "__i").agg(*moments)
    points = intervals.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
    z = F.col("i") * F.col("__step") / F.col("__h") - (F.col("__i") + 0.5) / 2
    points = points.withColumn("__z", z)
    # exp(-(z - t)^2 / 2) is exp(-z^2 / 2) times the sum of He_p(z) t^p / p!, with Hermite polynomials He_p.
    start = F.struct(F.lit(0.0).alias("before"), F.lit(1.0).alias("now"), F.lit(0.0).alias("total"))
    terms = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(f"m{p}").alias("m")) for p in range(MOMENTS)])
    step = lambda s, t: F.struct(
        s["now"].alias("before"), (F.col("__z") * s["now"] - t["p"] * s["before"]).alias("now"), (s["total"] + t["m"] * s["now"]).alias("total")
    )
    kernels = F.exp(-0.5 * F.col("__z") * F.col("__z")) * F.aggregate(terms, start, step, lambda s: s["total"])
    norm = F.col("__n") * F.col("__h") * F.lit(math.sqrt(2.0 * math.pi))
    return (
        points.groupBy("__g", "i")
        .agg(F.first(F.col("__lo") + F.col("i") * F.col("__step")).alias("x"), F.sum(kernels / norm).alias("density"))
        .select(F.col("__g").alias(by), F.col("i").cast("int").alias("i"), "x", F.greatest("density", F.lit(0.0)).alias("density"))
    )


def log_histogram(df: DataFrame, col: str, by: str, bins: int = 50) -> DataFrame:
    """Histogram of ``log10(col)`` with ``bins`` equal-width bins shared by all groups.

    Values that are null or not positive are left out. The last bin is closed on the right;
    if all values are equal there is a single bin. ``lo`` and ``hi`` are in original units.
    """
    data = df.select(F.col(by), F.log10(F.col(col).cast("double")).alias("__l")).where(
        F.col(col).isNotNull() & (F.col(col) > 0) & F.col(by).isNotNull()
    )
    rng = data.agg(F.min("__l").alias("__lmin"), F.max("__l").alias("__lmax")).withColumn(
        "__width", (F.col("__lmax") - F.col("__lmin")) / F.lit(bins)
    )
    b = F.when(
        F.col("__width") > 0,
        F.least(F.floor((F.col("__l") - F.col("__lmin")) / F.col("__width")) + 1, F.lit(bins)),
    ).otherwise(F.lit(1))
    counted = (
        data.crossJoin(F.broadcast(rng))
        .select(F.col(by), b.cast("int").alias("bin"), "__lmin", "__width")
        .groupBy(by, "bin")
        .agg(F.count(F.lit(1)).alias("n"), F.first("__lmin").alias("__lmin"), F.first("__width").alias("__width"))
    )
    lo = F.pow(F.lit(10.0), F.col("__lmin") + (F.col("bin") - 1) * F.col("__width"))
    hi = F.pow(F.lit(10.0), F.col("__lmin") + F.col("bin") * F.col("__width"))
    return counted.select(by, "bin", lo.alias("lo"), hi.alias("hi"), "n")


def histogram(df: DataFrame, col: str, bins: int = 20, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Exactly ``bins`` equal-width bins over ``[lo, hi]``, empty bins included with n = 0.

    Bin b holds ``lo + (b-1)*w <= x < lo + b*w``; ``x = hi`` goes to the last bin and values
    outside the range are left out. The bin table is generated from the parameters.
    """
    x = F.col("__x")
    scaled = (x - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)
    counts = (
        df.select(F.col(col).cast("double").alias("__x"))
        .where(x.isNotNull() & (x >= lo) & (x <= hi))
        .select(F.least(F.floor(scaled) + 1, F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(hi - lo) / F.lit(float(bins))).alias("lo"),
            (F.lit(lo) + F.col("bin") * F.lit(hi - lo) / F.lit(float(bins))).alias("hi"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )
