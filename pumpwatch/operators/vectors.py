"""Feature vectors and their scaling (standard deviation, no centring)."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.schema import FEATURE_COLUMNS


def feature_vector(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``OP_ANI`` and ``features``: array<double> of the feature columns in table order."""
    cols = columns or FEATURE_COLUMNS
    return features.select(
        "OP_ANI",
        F.array(*[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in cols]
                ).alias("features"))


def assemble(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``OP_ANI`` and ``features`` as an ML vector (missing values already 0)."""
    cols = columns or FEATURE_COLUMNS
    filled = features.select("OP_ANI", *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)),
                                                    F.lit(0.0)).alias(c) for c in cols])
    return VectorAssembler(inputCols=cols, outputCol="features").transform(filled).select("OP_ANI", "features")


def fit_scaler(assembled: DataFrame) -> StandardScalerModel:
    """Learn the sample deviation of each feature; constant features are scaled to 0."""
    return StandardScaler(inputCol="features", outputCol="standardized", withMean=False, withStd=True).fit(assembled)


def feature_standardise(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``OP_ANI``, ``features`` and ``standardized`` (each feature / its sample deviation).

    ``StandardScaler`` with ``withMean=False``: constant columns become 0. The
    deviations come from one distributed summary pass; only k numbers reach
    the driver.
    """
    assembled = assemble(features, columns)
    return fit_scaler(assembled).transform(assembled)
