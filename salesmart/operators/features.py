"""Customer feature operators: RFM vectors and their standardization.

Standardization is a fit-then-transform step, like an MLlib estimator: the
fit is one global aggregate (partial per task, a single row at the end) and
returns the count, mean and sample standard deviation of each feature; the
transform applies them as literals, so scoring needs no join or extra shuffle.
The MLlib ``VectorAssembler``/``StandardScaler`` route is kept for callers that
want vectors; ``vector_to_array`` flattens them without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RFM_FEATURES = ("Recency", "Frequency", "Monetary")
SCALED_SUFFIX = "_Scaled"


class FeatureError(ValueError):
    """The features cannot be standardized (NULL values or no customers)."""


@dataclass(frozen=True)
class ScalerStats:
    """Fitted standardization statistics of one feature."""

    feature: str
    n: int
    mean: float
    std: float


def scaler_stats_frame(df: DataFrame, features: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """Count, mean and sample standard deviation of each feature, as one row per feature.

    The standard deviation uses n - 1 and is 0.0 for a single row or a
    constant feature.
    """
    aggs = []
    for f in features:
        aggs += [
            F.count(f).alias(f"{f}__n"),
            F.avg(f).alias(f"{f}__mean"),
            F.coalesce(F.stddev_samp(f), F.lit(0.0)).alias(f"{f}__std"),
        ]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__n`, `{f}__mean`, `{f}__std`" for f in features)
    out = row.selectExpr(f"stack({len(features)}, {stack}) as (feature, n, mean, std)")
    return out.select(
        "feature",
        F.col("n").cast("bigint"),
        F.col("mean").cast("double"),
        F.when(F.isnan("std"), F.lit(0.0)).otherwise(F.col("std")).cast("double").alias("std"),
    )


def fit_standardizer(df: DataFrame, features: Sequence[str] = RFM_FEATURES) -> list[ScalerStats]:
    """Fit the standardization of ``features`` (one small action).

    Raises :class:`FeatureError` when there are no rows or a feature is NULL
    on some row, since a z-score is undefined there.
    """
    checks = [F.count("*").alias("__rows")] + [F.count_if(F.col(f).isNull()).alias(f"{f}__nulls") for f in features]
    aggs = checks
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__std")]
    row = df.agg(*aggs).first()
    if row is None or row["__rows"] == 0:
        raise FeatureError("cannot standardize features: the input has no customers")
    bad = [f for f in features if row[f"{f}__nulls"]]
    if bad:
        raise FeatureError(
            f"cannot standardize features: {', '.join(bad)} is NULL for some customers "
            "(for example a customer whose lines all lack a parseable date or price)"
        )
    out = []
    for f in features:
        std = row[f"{f}__std"]
        std = 0.0 if std is None or std != std else float(std)
        out.append(ScalerStats(f, int(row["__rows"]), float(row[f"{f}__mean"]), std))
    return out


def standardize_columns(df: DataFrame, stats: Sequence[ScalerStats], suffix: str = SCALED_SUFFIX) -> DataFrame:
    """Add ``<feature><suffix>`` = (value - mean) / std, or 0.0 where std is 0."""
    cols = {}
    for s in stats:
        c = F.col(s.feature)
        cols[s.feature + suffix] = (
            F.lit(0.0) * c if s.std == 0.0 else (c - F.lit(s.mean)) / F.lit(s.std)
        ).cast("double")
    return df.withColumns(cols)


def assemble_features(df: DataFrame, cols: Sequence[str] = RFM_FEATURES, out: str = "features") -> DataFrame:
    """Pack numeric columns into an MLlib vector, in the given order; NULL values raise."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def fit_scaler(df: DataFrame, features: str = "features") -> StandardScalerModel:
    """MLlib standard scaler (mean and sample deviation) fitted on a vector column."""
    return StandardScaler(inputCol=features, outputCol="scaled_features", withMean=True, withStd=True).fit(df)


def standardize(df: DataFrame, model: StandardScalerModel) -> DataFrame:
    return model.transform(df)


def flatten_vector(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Split a vector column into double columns, staying in the JVM."""
    arr = vector_to_array(F.col(col))
    return df.withColumns({n: arr[i] for i, n in enumerate(names)})


def rfm_features(rfm: DataFrame) -> DataFrame:
    """Rename a customer RFM frame to the gold feature names."""
    return rfm.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("recency").alias("Recency"),
        F.col("frequency").alias("Frequency"),
        F.col("monetary").alias("Monetary"),
    )


GOLD_CUSTOMER_COLUMNS = (
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "Recency_Scaled",
    "Frequency_Scaled",
    "Monetary_Scaled",
)


def customer_features(rfm: DataFrame) -> DataFrame:
    """Gold customer table: RFM plus z-scores across customers.

    Fits the standardization first (one small action) and fails with
    :class:`FeatureError` when a customer has NULL recency or monetary value
    or there are no customers, so nothing is written in that case.
    """
    features = rfm_features(rfm)
    stats = fit_standardizer(features)
    return standardize_columns(features, stats).select(*GOLD_CUSTOMER_COLUMNS)
