"""Credit-applicant features: validation, entry-form defaults, missing codes, log transform and
median imputation, plus the preprocessing stage used inside the scoring pipeline.

Bureau features use the codes -7, -8 and -9 for "no usable value". The documented
preprocessing turns them into nulls, takes ``ln(1 + x)`` and fills the remaining nulls with
medians learned on training rows (on the log scale). The ``app`` order instead fills raw
medians first and then takes the log, with no code step; codes then become null under the log
and are filled once more, because tree learners accept no missing values.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.quantiles import medians
from tablelens.sources.tables import CREDIT_FEATURES, MissingColumnsError

# Special codes meaning "no usable value" in the bureau features.
SENTINEL_CODES = (-7, -8, -9)

# Entry-form bounds (minimum 0 for all) and defaults, one per feature in form order.
FORM_MAXIMA = [100, 1000, 400, 800, 200, 50, 50, 100, 400, 10, 10, 200, 50, 100, 50, 50, 200, 50, 50, 100, 100, 20, 100]
FORM_DEFAULTS = [70, 100, 20, 60, 10, 0, 0, 80, 50, 0, 1, 20, 5, 40, 5, 3, 10, 2, 2, 30, 25, 1, 60]
FORM_MINIMUM = 0

PREPROCESSING_ORDERS = ("documented", "app")


def align_features(df: DataFrame, features: list[str] = CREDIT_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, then the features in the given order; extra columns are dropped.

    Fails with an error that names every missing feature.
    """
    present = set(df.columns)
    missing = [c for c in features if c not in present]
    if missing:
        raise MissingColumnsError("feature batch", missing)
    return df.select(*keep, *features)


def apply_feature_spec(
    df: DataFrame,
    features: list[str] = CREDIT_FEATURES,
    defaults: list[int] = FORM_DEFAULTS,
    maxima: list[int] = FORM_MAXIMA,
    minimum: int = FORM_MINIMUM,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Null features take their form default; ``n_out_of_range`` counts filled values outside the bounds.

    Missing codes are kept, so each of them counts as out of range.
    """
    filled = [F.coalesce(F.col(c), F.lit(d).cast(df.schema[c].dataType)).alias(c) for c, d in zip(features, defaults)]
    out_of_range = [
        ((F.coalesce(F.col(c), F.lit(d)) < F.lit(minimum)) | (F.coalesce(F.col(c), F.lit(d)) > F.lit(m))).cast("int")
        for c, d, m in zip(features, defaults, maxima)
    ]
    return df.select(*keep, *filled, sum(out_of_range[1:], out_of_range[0]).cast("int").alias("n_out_of_range"))


def replace_sentinels(df: DataFrame, cols: list[str] = CREDIT_FEATURES, codes: tuple[int, ...] = SENTINEL_CODES) -> DataFrame:
    """Turn the missing codes into nulls in the given columns; other values stay."""
    return df.select(
        *[(F.when(~F.col(c).isin(*codes), F.col(c)).alias(c) if c in cols else F.col(c)) for c in df.columns]
    )


def log1p_features(df: DataFrame, cols: list[str] = CREDIT_FEATURES) -> DataFrame:
    """``ln(1 + x)`` as double in the given columns; null stays null and ``x <= -1`` gives null."""
    return df.select(
        *[(F.when(F.col(c) > -1, F.log1p(F.col(c).cast("double"))).alias(c) if c in cols else F.col(c)) for c in df.columns]
    )


def sentinel_counts(df: DataFrame, cols: list[str] = CREDIT_FEATURES, codes: tuple[int, ...] = SENTINEL_CODES) -> DataFrame:
    """Per feature: rows holding each missing code, nulls, valid values and all rows (one scan)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c) == F.lit(code)).alias(f"f{i}_{abs(code)}") for code in codes]
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"f{i}_null"))
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        code_cols = [F.col(f"f{i}_{abs(code)}") for code in codes]
        valid = F.col("__rows") - sum(code_cols[1:], code_cols[0]) - F.col(f"f{i}_null")
        rows.append(
            F.struct(
                F.lit(c).alias("feature"),
                *[F.col(f"f{i}_{abs(code)}").alias(f"n_minus{abs(code)}") for code in codes],
                F.col(f"f{i}_null").alias("n_null"),
                valid.alias("n_valid"),
                F.col("__rows").alias("n_rows"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact (linearly interpolated) median of each column's present values, in one aggregation.

    Returns one number per column to the Spark driver: the fitted state of the imputer.
    """
    found = medians(df, cols, [F.lit(True)])[0]
    return {c: found.get(c) for c in cols}


def fill_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Nulls take the given medians (as doubles); a feature without a median stays null."""
    return df.select(
        *[
            (F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c) if c in medians else F.col(c))
            for c in df.columns
        ]
    )


class _PreprocessorParams(Params):
    features = Param(Params._dummy(), "features", "feature columns, in model order", TypeConverters.toListString)
    order = Param(Params._dummy(), "order", "preprocessing order: documented or app", TypeConverters.toString)
    outputPrefix = Param(Params._dummy(), "outputPrefix", "prefix of the prepared columns", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(features=list(CREDIT_FEATURES), order="documented", outputPrefix="x_")

    def output_columns(self) -> list[str]:
        prefix = self.getOrDefault(self.outputPrefix)
        return [f"{prefix}{c}" for c in self.getOrDefault(self.features)]


class CreditPreprocessor(Estimator, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the medians of the chosen preprocessing order on training rows.

    The fitted :class:`CreditPreprocessorModel` writes prepared doubles to ``<prefix><feature>``
    and leaves the raw features untouched, so scored output can report raw values.
    """

    def __init__(self, features: list[str] | None = None, order: str = "documented", outputPrefix: str = "x_") -> None:
        super().__init__()
        if order not in PREPROCESSING_ORDERS:
            raise ValueError(f"order must be one of {PREPROCESSING_ORDERS}")
        self._set(features=list(features or CREDIT_FEATURES), order=order, outputPrefix=outputPrefix)

    def _fit(self, dataset: DataFrame) -> "CreditPreprocessorModel":
        feats = self.getOrDefault(self.features)
        order = self.getOrDefault(self.order)
        if order == "documented":
            prepared = log1p_features(replace_sentinels(dataset.select(*feats), feats), feats)
            return self.with_medians(exact_medians(prepared, feats))
        return self.with_medians(exact_medians(dataset.select(*feats), feats))

    def with_medians(self, medians: dict[str, float | None]) -> "CreditPreprocessorModel":
        """The fitted stage for medians that are known already: on the log scale, or raw in ``app`` order."""
        feats = self.getOrDefault(self.features)
        order = self.getOrDefault(self.order)
        second = {}
        if order == "app":
            # After the log, codes become null; they are filled with the log of the raw median.
            second = {
                c: (None if m is None or m <= -1 else float(math.log1p(m))) for c, m in medians.items()
            }
        model = CreditPreprocessorModel()
        model._set(
            features=feats,
            order=order,
            outputPrefix=self.getOrDefault(self.outputPrefix),
            medians=json.dumps([medians.get(c) for c in feats]),
            secondMedians=json.dumps([second.get(c) for c in feats]),
        )
        return model


class CreditPreprocessorModel(Model, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the stored preprocessing order and medians; one projection, no shuffle."""

    medians = Param(Params._dummy(), "medians", "fitted medians as a JSON list, in feature order", TypeConverters.toString)
    secondMedians = Param(
        Params._dummy(), "secondMedians", "fill values after the log in app order, JSON list", TypeConverters.toString
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(medians="[]", secondMedians="[]")

    def fitted_medians(self) -> dict[str, float | None]:
        return dict(zip(self.getOrDefault(self.features), json.loads(self.getOrDefault(self.medians))))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feats = self.getOrDefault(self.features)
        order = self.getOrDefault(self.order)
        meds = json.loads(self.getOrDefault(self.medians))
        second = json.loads(self.getOrDefault(self.secondMedians))
        outs = {}
        for c, out, m, m2 in zip(feats, self.output_columns(), meds, second):
            raw = F.col(c)
            if order == "documented":
                cleaned = F.when(~raw.isin(*SENTINEL_CODES), raw)
                logged = F.when(cleaned > -1, F.log1p(cleaned.cast("double")))
                outs[out] = F.coalesce(logged, F.lit(m).cast("double"))
            else:
                filled = F.coalesce(raw.cast("double"), F.lit(m).cast("double"))
                logged = F.when(filled > -1, F.log1p(filled))
                outs[out] = F.coalesce(logged, F.lit(m2).cast("double"))
        return dataset.withColumns(outs)


def preprocess(df: DataFrame, model: CreditPreprocessorModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and the prepared features, named as the raw features."""
    feats = model.getOrDefault(model.features)
    prepared = model.transform(df)
    return prepared.select(*keep, *[F.col(o).alias(c) for c, o in zip(feats, model.output_columns())])


def refused_fields(
    df: DataFrame, features: list[str] = CREDIT_FEATURES, maxima: list[int] = FORM_MAXIMA, minimum: int = FORM_MINIMUM
) -> DataFrame:
    """Adds ``refused_fields``: the features outside their bounds in form order, joined by commas, or null."""
    outside = [F.when(~F.col(c).between(minimum, m), F.lit(c)) for c, m in zip(features, maxima)]
    return df.withColumn("refused_fields", F.nullif(F.concat_ws(",", *outside), F.lit("")))
