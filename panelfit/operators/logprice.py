"""A price model for rows of any kind: least squares between logarithms.

Every feature gives two terms: its signed logarithm, and whether it is there at
all. Missing, NaN and infinite values therefore cost no row, and corrupt ones
weigh little. A prediction is always a finite price above zero. All models of a
job (one per fold or per level) come from one aggregation over the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.operators.linear import LinearModel, Moments, fit_linear, moments

#: About the logarithm of a house price; statistics are taken around it.
USUAL = 12.0
#: Predictions stay within this many standard deviations of the mean training label.
SPREAD = 6.0


def _terms(features: Sequence[str]) -> dict[str, str]:
    """Both terms of every feature as SQL text."""
    terms = {}
    for name in features:
        value = f"double(`{name}`)"
        usable = f"isnotnull({value}) AND NOT isnan({value}) AND abs({value}) < double('Infinity')"
        terms[f"_log_{name}"] = f"if({usable}, signum({value}) * log1p(abs({value})), 0D)"
        terms[f"_has_{name}"] = f"if({usable}, 1D, 0D)"
    return terms


@dataclass(frozen=True)
class LogPriceModel:
    features: tuple[str, ...]
    linear: LinearModel
    low: float
    high: float

    def predict(self) -> Column:
        """The price as a column over the features."""
        return _predict([self], F.lit(0))

    def prices(self, values: np.ndarray) -> np.ndarray:
        """The prices of rows whose features are the columns of ``values``; NaN where one is missing."""
        usable = np.isfinite(values)
        logs = np.where(usable, values, 0.0)
        weights = dict(zip(self.linear.features, self.linear.coefficients))
        by_log, by_presence = (np.array([weights[f"{kind}{name}"] for name in self.features]) for kind in ("_log_", "_has_"))
        log_price = self.linear.intercept + np.sign(logs) * np.log1p(np.abs(logs)) @ by_log + usable @ by_presence
        return np.exp(np.clip(log_price, self.low, self.high))


def log_price_moments(rows: DataFrame, features: Sequence[str], price: str, by: str | None = None) -> dict:
    """Statistics for :func:`fit_log_price`, per value of ``by``. Prices have to be finite and above zero."""
    terms = _terms(features)
    logs = rows.select(*([by] if by else []), *[F.expr(c).alias(n) for n, c in terms.items()], F.log(price).alias("_log_price"))
    return moments(logs, list(terms), "_log_price", by=by, shift=[0.0] * len(terms) + [USUAL])


def fit_log_price(stats: Moments, features: Sequence[str]) -> LogPriceModel:
    mean, sd = stats.mean[-1], np.sqrt(max(stats.covariance[-1, -1], 0.0))
    linear = fit_linear(stats, list(_terms(features)))
    return LogPriceModel(tuple(features), linear, float(mean - SPREAD * sd), float(mean + SPREAD * sd))


def predict_by(models: Mapping[object, LogPriceModel], by: str) -> Column:
    """The prediction of the model that belongs to a row's value of ``by``; NULL where there is none."""
    number = F.coalesce(*[F.when(F.col(by) == F.lit(value), F.lit(i)) for i, value in enumerate(models)], F.lit(-1))
    return _predict(list(models.values()), number)


def _predict(models: Sequence[LogPriceModel], number: Column) -> Column:
    # Whole batches at a time: as one expression, all terms of all models are too long for the JVM to compile.
    @F.pandas_udf("double")
    def predict(of: pd.Series, *features: pd.Series) -> pd.Series:
        values, out = np.stack([x.to_numpy(float) for x in features], axis=1), np.full(len(of), np.nan)
        for i in of.unique():
            if i >= 0:
                out[of == i] = models[i].prices(values[of == i])
        return pd.Series(out)

    return predict(number, *[F.col(f"`{name}`").cast("double") for name in models[0].features])
