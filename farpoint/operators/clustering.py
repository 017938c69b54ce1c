"""Fitting and applying k-means and bisecting k-means (MLlib).

Fits are MLlib's distributed solvers; what comes back to the driver is the
model (at most k centres).  Labelling by nearest centre is a literal
expression; labelling by a bisecting model's tree of splits uses the model's
own ``transform`` (the tree label need not be the nearest leaf).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel, KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.centres import Centres, attach_nearest, centres_from_vectors

KMEANS = "kmeans"
BISECTING = "bisectingkmeans"
DEFAULT_SEED = 1
DEFAULT_MAX_ITER = 20
DEFAULT_TOL = 1e-4


def algorithm_name(name: str) -> str:
    """Normalise 'kMeans' / 'bisectingKMeans' (any letter case); anything else is rejected."""
    key = (name or "").replace("_", "").replace("-", "").lower()
    if key not in (KMEANS, BISECTING):
        raise ValueError(f"unknown clustering algorithm {name!r}; use 'kMeans' or 'bisectingKMeans'")
    return key


def vectorize(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an MLlib vector; a null or NaN raises, as the assembler does."""
    if out in df.columns:
        raise ValueError(f"output column {out} already exists")
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def fit(df: DataFrame, algorithm: str, k: int, seed: int = DEFAULT_SEED, max_iter: int = DEFAULT_MAX_ITER,
        tol: float = DEFAULT_TOL, features: str = "features"):
    """Fit one model on a vector column; k-means uses k-means|| initialisation."""
    algo = algorithm_name(algorithm)
    if algo == KMEANS:
        est = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=features, predictionCol="prediction")
    else:
        est = BisectingKMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features, predictionCol="prediction")
    return est.fit(df)


def model_centres(model) -> Centres:
    if not isinstance(model, (KMeansModel, BisectingKMeansModel)):
        raise TypeError(f"unsupported clustering model {type(model).__name__}")
    return centres_from_vectors([list(map(float, c)) for c in model.clusterCenters()])


def centres_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    """(cluster int, center array<double>) from at most k driver-side centres."""
    return spark.createDataFrame([(int(k), [float(x) for x in v]) for k, v in centres],
                                 "cluster int, center array<double>")


def assign_nearest(df: DataFrame, cols: Sequence[str], centres: Centres, label: str = "cluster",
                   dist: str = "sq_distance") -> DataFrame:
    """Label by the nearest centre (ties to the lower id) with its squared distance."""
    return attach_nearest(df, cols, centres, label, dist).withColumn(label, F.col(label).cast("int"))


def assign_by_tree(df_vec: DataFrame, model: BisectingKMeansModel, label: str = "cluster") -> DataFrame:
    """Label by descending the bisecting model's tree of splits."""
    out = model.setPredictionCol("_tree_label").transform(df_vec)
    return out.withColumn(label, F.col("_tree_label").cast("int")).drop("_tree_label")


def assign(df_vec: DataFrame, cols: Sequence[str], model, label: str = "cluster") -> DataFrame:
    """The model's own labelling rule: nearest centre for k-means, tree descent for bisecting."""
    if isinstance(model, BisectingKMeansModel):
        return assign_by_tree(df_vec, model, label)
    return assign_nearest(df_vec, cols, model_centres(model), label, "_sq").drop("_sq")


def labelled_centre_sq_distance(cols: Sequence[str], centres: Centres, label: str = "cluster"):
    """Squared distance from a row to the centre of its label."""
    from farpoint.functions.distance import sq_distance
    expr = F.lit(None).cast("double")
    for k, vec in centres:
        expr = F.when(F.col(label) == F.lit(k), sq_distance(cols, vec)).otherwise(expr)
    return expr


def save_model(model, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str, algorithm: str):
    algo = algorithm_name(algorithm)
    return KMeansModel.load(path) if algo == KMEANS else BisectingKMeansModel.load(path)
