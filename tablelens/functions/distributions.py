"""Tail probabilities of the chi-square distribution.

Spark reduces the data to one statistic per tested column; the tail probability is then a
scalar function of (statistic, degrees of freedom) evaluated by a vectorised pandas UDF on
those few rows. The regularized upper incomplete gamma function Q(a, x) is evaluated with
its power series for x < a + 1 and with a continued fraction otherwise (both converge
quickly in their ranges), and the chi-square tail is Q(dof / 2, chi2 / 2).
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's functions to Python workers by value, so the tail probability works on
# executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300


def _steps(a: float) -> range:
    """More steps than either expansion needs; near ``x = a`` both need some multiple of sqrt(a)."""
    return range(1, 1_000 + int(40 * math.sqrt(a)))


def _density(a: float, x: float) -> float:
    """x^a e^-x / gamma(a); large ``a`` by Stirling's series, where the plain terms would cancel."""
    if a < 1_000:
        return math.exp(-x + a * math.log(x) - math.lgamma(a))
    off = (x - a) / a
    return math.sqrt(a / (2 * math.pi)) * math.exp(a * (math.log1p(off) - off) - 1 / (12 * a) + 1 / (360 * a**3))


def _lower_series(a: float, x: float) -> float:
    """Regularized lower incomplete gamma P(a, x) by its series (for x < a + 1)."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in _steps(a):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            return total * _density(a, x)
    raise ArithmeticError(f"no convergence for a={a}, x={x}")


def _upper_fraction(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by Lentz's continued fraction (for x >= a + 1)."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in _steps(a):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            return _density(a, x) * h
    raise ArithmeticError(f"no convergence for a={a}, x={x}")


def gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma function Q(a, x) for a > 0, x >= 0."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _lower_series(a, x))
    return _upper_fraction(a, x)


def chi2_sf(chi2: float | None, dof: int | None) -> float | None:
    """Upper tail probability of a chi-square statistic; dof 0 gives 1."""
    if chi2 is None or dof is None or (isinstance(chi2, float) and math.isnan(chi2)):
        return None
    if dof <= 0:
        return 1.0
    return gamma_q(dof / 2.0, max(chi2, 0.0) / 2.0)


@pandas_udf(DoubleType())
def _chi2_sf_udf(chi2: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [chi2_sf(None if pd.isna(c) else float(c), None if pd.isna(d) else int(d)) for c, d in zip(chi2, dof)],
        dtype="float64",
    )


def chi2_p_value(chi2: Column, dof: Column) -> Column:
    """Column expression for the chi-square upper tail probability."""
    return _chi2_sf_udf(chi2.cast("double"), dof.cast("int"))

