"""Credit model training, evaluation and batch scoring on MLlib.

* Splits and folds are functions of a seeded hash of the id, so reruns agree and no row
  order is assumed.
* ROC AUC is computed exactly from counts per distinct score (Mann-Whitney with ties counted
  one half); the running count of negatives is split into score buckets whose offsets are a
  small broadcast table, so no single task sees all scores.
* The model is a ``PipelineModel`` of the preprocessing stage, a ``VectorAssembler`` and a
  tree ensemble: saving it saves the medians, feature order and preprocessing order with it.
* Scoring is one map stage: the model ships to the executors and each row is scored where
  it lies.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import month_start, percent, round_half_even
from tablelens.functions.quantiles import medians
from tablelens.functions.ranking import auc_within, rank_desc_within, totals_above
from tablelens.operators.boosting import Run, binned, bins_of, train_together
from tablelens.operators.credit import SENTINEL_CODES, CreditPreprocessor, align_features, fill_medians, log1p_features, replace_sentinels
from tablelens.operators.forest import train_forest
from tablelens.session import checkpoint_root, task_count
from tablelens.sources.tables import CREDIT_FEATURES

LABEL = "label"
GOOD = "Good"

# Boosted-tree settings published for the tuned credit model.
TUNED_BOOSTING = Run(depth=4, rate=0.05, rounds=100, row_share=0.8, feature_share=0.8)
# Boosted-tree grid searched by cross-validation.
GRID_DEPTHS = (3, 4, 5)
GRID_RATES = (0.05, 0.1)


def with_label(df: DataFrame, label_col: str = "RiskPerformance", positive: str = GOOD) -> DataFrame:
    """Adds ``label``: 1.0 when the label column is exactly ``positive``, else 0.0."""
    return df.withColumn(LABEL, F.coalesce((F.col(label_col) == F.lit(positive)).cast("double"), F.lit(0.0)))


def _uniform(id_col: str, seed: int) -> Column:
    """A pseudo-random number in [0, 1) that depends only on the id and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)).cast("double") / float(1 << 40)


def holdout_split(df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Adds ``split``: 'test' for about ``test_fraction`` of the ids, chosen by a seeded hash."""
    return df.withColumn("split", F.when(_uniform(id_col, seed) < F.lit(test_fraction), "test").otherwise("train"))


def stratified_folds(df: DataFrame, id_col: str, label_col: str, k: int = 5, seed: int = 11, buckets: int = 256) -> DataFrame:
    """Adds ``fold`` in 0..k-1 with fold sizes within each label differing by at most one.

    Rows are ordered within (label, hash bucket) by a seeded hash of the id and dealt out
    round robin. Each bucket starts where the previous bucket of the same label stopped (its
    offset comes from a small table of bucket sizes, broadcast back), so the deal is one
    continuous round robin per label while every bucket is numbered in its own task. A row's fold
    therefore also depends on which other rows there are.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    keyed = df.withColumn("__b", F.pmod(h, F.lit(buckets)).cast("int")).withColumn("__h", h)
    sizes = keyed.groupBy(label_col, "__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(label_col).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(label_col, "__b", "__off")
    rn = F.row_number().over(Window.partitionBy(label_col, "__b").orderBy("__h", id_col))
    return (
        keyed.join(F.broadcast(offsets), [label_col, "__b"], "left")
        .withColumn("fold", F.pmod(rn - 1 + F.col("__off"), F.lit(k)).cast("int"))
        .drop("__b", "__h", "__off")
    )


def roc_auc(df: DataFrame, score_col: str, label_col: str, buckets: int = 256) -> DataFrame:
    """One row ``auc``: probability that a positive scores above a negative, ties counting one half.

    Rows with a null score or label are left out; null when either class is empty. Scores are
    counted per distinct value, split into quantile buckets, and the negatives below each
    score are the bucket's offset (a running sum over a ``buckets``-row table) plus a running
    sum inside the bucket.
    """
    data = df.select(F.col(score_col).cast("double").alias("s"), F.col(label_col).cast("double").alias("y")).where(
        F.col("s").isNotNull() & F.col("y").isNotNull()
    )
    checkpoint_root(df.sparkSession)
    # The counts feed three passes (cut points, bucket offsets, running sums); they are written
    # once so the scores (often a model's output) are computed once.
    counts = (
        data.groupBy("s")
        .agg(F.sum(F.when(F.col("y") > 0, 1).otherwise(0)).alias("pos"), F.sum(F.when(F.col("y") > 0, 0).otherwise(1)).alias("neg"))
        .checkpoint()
    )
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.agg(F.percentile_approx("s", probs, 10000).alias("c")).first()["c"] or []
    splits = [float("-inf")] + sorted({float(c) for c in cuts} or {0.0}) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="__bk").transform(counts)
    per_bucket = bucketed.groupBy("__bk").agg(F.sum("neg").alias("__bneg"))
    offsets = per_bucket.select(
        "__bk",
        F.coalesce(
            F.sum("__bneg").over(Window.orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    below_in_bucket = F.coalesce(
        F.sum("neg").over(Window.partitionBy("__bk").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    scored = bucketed.join(F.broadcast(offsets), "__bk").withColumn("__below", F.col("__off") + below_in_bucket)
    return scored.agg(
        F.try_divide(
            F.sum(F.col("pos") * (F.col("__below") + 0.5 * F.col("neg"))),
            F.sum("pos").cast("double") * F.sum("neg").cast("double"),
        ).alias("auc")
    )


def monthly_outcomes(scored: DataFrame, outcomes: DataFrame, id_col: str, at_col: str) -> DataFrame:
    """Predictions per calendar month of ``at_col`` against the outcomes observed since.

    ``scored`` has one row per id with ``prob_good``; of several outcomes the latest counts. The
    AUC of a month comes from ranks that are taken in ranges, so a busy month spreads over tasks.
    """
    rows = scored.select(id_col, month_start(at_col).alias("month"), "prob_good").join(latest_outcomes(outcomes, id_col), id_col, "left")
    ranked = rank_desc_within(rows.where(F.col("outcome").isNotNull()), "month", "prob_good", name="above")
    good = F.count_if(F.col("outcome") == GOOD)
    ties = ranked.groupBy("month", "prob_good", "above").agg(good.alias("pos"), F.count(F.lit(1)).alias("n"))
    # Rows ranked above a tie, plus half of the tie, gives the mean number of rows above each row in it.
    above = F.sum(F.col("pos") * (F.col("above") - 1 + F.col("n") / 2.0))
    months = ties.groupBy("month").agg(
        F.sum("n").alias("n_observed"), F.sum("pos").alias("n_good"), F.sum(F.col("prob_good") * F.col("n")).alias("sum"), above.alias("over")
    )
    n, pos = F.col("n_observed"), F.col("n_good")
    auc = 1 - F.try_divide(F.col("over") - pos * pos / 2.0, (pos * (n - pos)).cast("double"))
    seen = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_requests"))
    return seen.join(months, "month", "left").select(
        "month", "n_requests", F.coalesce(n, F.lit(0)).alias("n_observed"), F.coalesce(pos, F.lit(0)).alias("n_good"),
        (100.0 * pos / n).alias("good_pct"), (F.col("sum") / n).alias("mean_prob_good"), auc.alias("auc"),
    )


def latest_outcomes(outcomes: DataFrame, id_col: str) -> DataFrame:
    """``outcome`` of every id as observed last."""
    return outcomes.groupBy(id_col).agg(F.max_by("outcome", "observed_at").alias("outcome"))


def latest_fifth(df: DataFrame, at_col: str) -> DataFrame:
    """Adds ``newest``: true where at least four fifths of the rows have a strictly earlier ``at_col``."""
    # The time left until a far day is largest for the earliest row.
    left = df.withColumns({"__all": F.lit(0), "__left": F.expr("timestamp_ntz'9999-01-01 00:00:00'") - F.col(at_col)})
    ranked = rank_desc_within(left, "__all", "__left", name="__rank")
    total = df.agg(F.count("*").alias("__total"))
    return ranked.crossJoin(F.broadcast(total)).select(*df.columns, (5 * (F.col("__rank") - 1).cast("long") >= 4 * F.col("__total")).alias("newest"))


def feature_drift(applicants: DataFrame, requests: DataFrame, at_col: str, features: list[str] = CREDIT_FEATURES) -> DataFrame:
    """How far each month's requests have moved from the applicants, feature by feature.

    ``drift`` is the largest distance between the two cumulative distributions (Kolmogorov-Smirnov),
    missing values aside. Both are step functions, so it is reached at one of the month's values or
    just below it. Rows are counted per distinct value before any shuffle; later steps see only counts.
    """

    def counted(df: DataFrame, month: Column) -> DataFrame:
        values = [F.struct(F.lit(f).alias("feature"), F.when(~F.col(f).isin(*SENTINEL_CODES), F.col(f)).alias("value")) for f in features]
        long = df.select(month.alias("month"), F.explode(F.array(*values)).alias("v")).select("month", "v.feature", "v.value")
        return long.groupBy("month", "feature", "value").agg(F.count("*").alias("n"))

    checkpoint_root(requests.sparkSession)
    present = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
    missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    now, then = counted(requests, month_start(at_col)).checkpoint(), counted(applicants, F.lit(None).cast("date")).checkpoint()
    known = then.unionByName(now.withColumn("n", F.lit(0))).where("value is not null").groupBy("feature", "value").agg(F.sum("n").alias("a"))
    reference = totals_above(known, "feature", "value", ["a"])
    of = now.where("value is not null").select(F.struct("month", "feature").alias("of"), "value", "n")
    monthly = totals_above(of, "of", "value", ["n"]).select("of.month", "of.feature", "value", "n", "above_n")
    months = now.groupBy("month", "feature").agg(F.sum("n").alias("n_requests"), missing.alias("missing"), present.alias("n_present"))
    base = then.groupBy("feature").agg(percent(missing, F.sum("n")).alias("applicants_missing_pct"), present.alias("a_present"))
    sizes = months.join(base, "feature", "left")

    def apart(n: Column, a: Column) -> Column:
        return F.abs(n / F.col("n_present") - a / F.col("a_present"))

    widest = F.greatest(apart(F.col("above_n"), F.col("above_a")), apart(F.col("above_n") + F.col("n"), F.col("above_a") + F.col("a")))
    return (
        sizes.join(monthly, ["month", "feature"], "left").join(reference, ["feature", "value"], "left")
        .groupBy("month", "feature", "n_requests", "missing", "applicants_missing_pct").agg(F.max(widest).alias("drift"))
        .select("month", "feature", "n_requests", percent("missing", "n_requests").alias("missing_pct"), "applicants_missing_pct", "drift")
    )


def score_reasons(requests: DataFrame, model: PipelineModel, id_col: str, features: list[str] = CREDIT_FEATURES) -> DataFrame:
    """Why a request is rated Bad: the features whose absence would raise its probability of Good.

    ``requests`` has one row per id. Each Bad request is scored once more for every feature that it
    has, with that feature missing. ``reasons`` are the features that gain by it, largest gain first,
    then in the order of ``features``; ``gains`` are the gains. Good requests have no reasons.
    """
    scored = score_batch(requests, model, features, keep=(id_col,))
    given = [F.when((F.col("class") == "Bad") & ~F.col(f).isin(*SENTINEL_CODES), F.lit(i)) for i, f in enumerate(features)]
    # The row without a feature left out keeps requests that have nothing to explain.
    trials = scored.select(
        F.struct(id_col, "prob_good", "class").alias("__of"), *features, F.explode(F.array_compact(F.array(F.lit(-1), *given))).alias("__without")
    )
    trials = trials.select("__of", "__without", *[F.when(F.col("__without") != i, F.col(f)).alias(f) for i, f in enumerate(features)])
    gain = prob_good() - F.col("__of.prob_good")
    found = F.when((F.col("__without") >= 0) & (gain > 0), F.struct((-gain).alias("loss"), F.col("__without").alias("position")))
    reasons = model.transform(trials).select("__of", found.alias("reason")).groupBy("__of").agg(F.sort_array(F.collect_list("reason")).alias("r"))
    names = F.array(*[F.lit(f) for f in features])
    return reasons.select(
        "__of.*", F.transform("r", lambda x: F.get(names, x["position"])).alias("reasons"), F.transform("r", lambda x: -x["loss"]).alias("gains")
    )


def credit_pipeline(classifier, features: list[str] = CREDIT_FEATURES, order: str = "documented") -> Pipeline:
    """Preprocessing (medians learned on the training rows), feature vector and classifier."""
    pre = CreditPreprocessor(features=features, order=order)
    assembler = VectorAssembler(inputCols=pre.output_columns(), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[pre, assembler, classifier])


def fit_model(train: DataFrame, classifier, features: list[str] = CREDIT_FEATURES, order: str = "documented") -> PipelineModel:
    """Fits the preprocessing and the classifier on labelled training rows.

    MLlib trains in as many tasks as its input has parts, so the rows are dealt to all cores first.
    """
    checkpoint_root(train.sparkSession)
    rows = train.select(LABEL, *features).repartition(task_count(train.sparkSession, train.count())).checkpoint()
    return credit_pipeline(classifier, features, order).fit(rows)


def prob_good() -> Column:
    """Probability of the positive class (Good) from a classifier's ``probability`` vector."""
    return vector_to_array(F.col("probability"))[1]


def score_batch(
    batch: DataFrame, model: PipelineModel, features: list[str] = CREDIT_FEATURES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``keep`` columns, the raw features in model order, ``prob_good``, ``prediction`` and ``class``.

    Fails naming every missing feature; extra columns are dropped. ``prediction`` is 1 when
    ``prob_good > 0.5``.
    """
    aligned = align_features(batch, features, keep)
    scored = model.transform(aligned)
    prob = prob_good()
    pred = (prob > F.lit(0.5)).cast("int")
    return scored.select(
        *keep,
        *features,
        prob.alias("prob_good"),
        pred.alias("prediction"),
        F.when(pred == 1, F.lit("Good")).otherwise(F.lit("Bad")).alias("class"),
    )


def test_auc(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row ``auc`` of the model's probability of Good on labelled rows."""
    scored = model.transform(test).select(prob_good().alias("p"), LABEL)
    return roc_auc(scored, "p", LABEL)


def class_probabilities(scored: DataFrame, id_col: str) -> DataFrame:
    """Two rows per scored row: Good and Bad percentages with a 1-decimal percent label."""
    rows = F.array(
        F.struct(F.lit("Good").alias("class"), (F.col("prob_good") * 100.0).alias("pct")),
        F.struct(F.lit("Bad").alias("class"), ((F.lit(1.0) - F.col("prob_good")) * 100.0).alias("pct")),
    )
    return scored.select(id_col, F.explode(rows).alias("r")).select(
        id_col,
        "r.class",
        "r.pct",
        F.concat(F.format_string("%.1f", round_half_even(F.col("r.pct"), 1)), F.lit("%")).alias("pct_label"),
    )


def score_summary(scored: DataFrame) -> DataFrame:
    """One row: scored rows, rows predicted Good and their percentage (null for an empty batch)."""
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("n_good")).select(
        "n", "n_good", percent(F.col("n_good"), F.col("n")).alias("pct_good")
    )


def score_preview(scored: DataFrame, id_col: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest id, sorted by id (a top-n, not a full sort)."""
    return scored.orderBy(id_col).limit(n)


def fold_medians(rows: DataFrame, features: list[str], k: int) -> dict[int | None, dict[str, float]]:
    """Exact medians of what remains without each of ``k`` folds, and (None) of all rows, in one search.

    A feature without values there is left out.
    """
    parts = {None: F.lit(True)} | {fold: F.col("fold") != fold for fold in range(k)}
    return dict(zip(parts, medians(rows, features, list(parts.values()))))


def _training_rows(train: DataFrame, id_col: str, k: int, seed: int) -> tuple[DataFrame, dict[int | None, dict[str, float]], dict[int | None, list[float]]]:
    """Rows with ``id``, ``label``, ``fold`` and prepared features; the medians without each fold; and what fills nulls there."""
    checkpoint_root(train.sparkSession)
    prepared = log1p_features(replace_sentinels(train.select(F.col(id_col).alias("id"), LABEL, *CREDIT_FEATURES)))
    rows = stratified_folds(prepared, "id", LABEL, k, seed) if k else prepared.withColumn("fold", F.lit(0))
    # Dealt to all cores, however few files they come from, as every later step reads them in these parts.
    rows = rows.repartition(task_count(train.sparkSession, train.count())).checkpoint()
    found = fold_medians(rows, CREDIT_FEATURES, k)
    return rows, found, {part: [of.get(f, 0.0) for f in CREDIT_FEATURES] for part, of in found.items()}


def fit_boosted(train: DataFrame, id_col: str, runs: dict[str, Run], k: int = 0, seed: int = 11) -> tuple[dict[str, PipelineModel], dict[str, list[float]]]:
    """Boosted-tree models of labelled rows for every setting, all trained together.

    With ``k`` folds, each setting is also trained without every fold and tried on it; folds are
    stratified by label, and medians come from the training part alone. Returns the models
    trained on all rows, with their preprocessing, and each setting's AUC by fold.
    """
    rows, found, fills = _training_rows(train, id_col, k, seed)
    tried = [(name, fold) for name in runs for fold in [None, *range(k)]]
    models, left_out = train_together(rows, CREDIT_FEATURES, [replace(runs[name], fold=fold) for name, fold in tried], fills, seed)
    preprocessor = CreditPreprocessor().with_medians(found[None])
    fitted, aucs = {}, {name: [] for name in runs}
    scores = {} if not k else {r["run"]: r["auc"] for r in auc_within(left_out.withColumn("good", F.col("label") == 1), "run", "score", "good").collect()}
    for i, ((name, fold), trees) in enumerate(zip(tried, models)):
        if fold is None:
            trees._set(inputCols=preprocessor.output_columns())
            fitted[name] = PipelineModel(stages=[preprocessor, trees])
        elif scores.get(i) is not None:
            aucs[name].append(scores[i])
    return fitted, aucs


def fit_forest(train: DataFrame, id_col: str, k: int = 0, seed: int = 11) -> tuple[PipelineModel, list[float]]:
    """The random forest of labelled rows with its preprocessing, and its AUC on each of ``k`` left-out folds.

    Folds and medians are those of :func:`fit_boosted`.
    """
    rows, found, fills = _training_rows(train, id_col, k, seed)
    cuts, state = binned(rows, CREDIT_FEATURES, 0, seed)
    grow = lambda fold: train_forest(state, CREDIT_FEATURES, cuts, bins_of(fills[fold], cuts), fold)
    preprocessor = CreditPreprocessor().with_medians(found[None])
    forest, tried = grow(None), []
    for fold in range(k):
        filled = fill_medians(rows.where(F.col("fold") == fold), dict(zip(CREDIT_FEATURES, fills[fold])))
        tried.append(grow(fold).transform(filled).select("fold", prob_good().alias("score"), (F.col(LABEL) == 1).alias("good")))
    state.unpersist()
    forest._set(inputCols=preprocessor.output_columns())
    aucs = [r["auc"] for r in auc_within(reduce(DataFrame.union, tried), "fold", "score", "good").collect()] if k else []
    return PipelineModel(stages=[preprocessor, forest]), [auc for auc in aucs if auc is not None]


def grid(depths: tuple[int, ...] = GRID_DEPTHS, rates: tuple[float, ...] = GRID_RATES, base: Run = TUNED_BOOSTING) -> dict[str, Run]:
    """Boosting settings by name, smaller depths and rates first."""
    return {f"depth={d},rate={r}": replace(base, depth=d, rate=r) for d in sorted(depths) for r in sorted(rates)}


def best_of(aucs: dict[str, list[float]]) -> tuple[dict[str, float | None], str]:
    """Each setting's mean AUC, and the setting with the largest; the first one wins ties."""
    means = {name: sum(a) / len(a) if a else None for name, a in aucs.items()}
    return means, max(means, key=lambda name: -1.0 if means[name] is None else means[name])
