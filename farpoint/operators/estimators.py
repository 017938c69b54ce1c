"""Spark ML style API: an auto-clustering estimator and a distance anomaly detector.

``AutoCluster`` sweeps k, keeps the best silhouette and returns a model that
labels rows by its own rule (nearest centre, or the bisecting tree).
``AnomalyDetector`` reports the rows of a DataFrame lying far from every
centre of a fitted model, by a fixed radius or by mean + n_sigma * sigma.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import BisectingKMeansModel, KMeansModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators.anomalies import radius_rule, sigma_rule
from farpoint.operators.centres import Centres, attach_nearest
from farpoint.operators.clustering import BISECTING, algorithm_name, assign, model_centres, vectorize
from farpoint.operators.selection import SweepPoint, auto_cluster, sweep_frame, training_vectors


class _AutoClusterParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "numeric feature columns, in vector order",
                      typeConverter=TypeConverters.toListString)
    algorithm = Param(Params._dummy(), "algorithm", "'kMeans' or 'bisectingKMeans'",
                      typeConverter=TypeConverters.toString)
    kMin = Param(Params._dummy(), "kMin", "smallest k tried", typeConverter=TypeConverters.toInt)
    kMax = Param(Params._dummy(), "kMax", "largest k tried", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed of every fit", typeConverter=TypeConverters.toInt)
    predictionCol = Param(Params._dummy(), "predictionCol", "label column", typeConverter=TypeConverters.toString)
    parallelism = Param(Params._dummy(), "parallelism", "fits submitted at once", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(algorithm=BISECTING, kMin=3, kMax=10, seed=1, predictionCol="prediction", parallelism=2)


class AutoCluster(Estimator, _AutoClusterParams):
    """Choose k in [kMin, kMax] by the squared-Euclidean silhouette and fit that model."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, algorithm: str = BISECTING, kMin: int = 3,
                 kMax: int = 10, seed: int = 1, predictionCol: str = "prediction", parallelism: int = 2):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "AutoClusterModel":
        cols = self.getOrDefault(self.inputCols)
        algorithm = algorithm_name(self.getOrDefault(self.algorithm))
        ks = range(self.getOrDefault(self.kMin), self.getOrDefault(self.kMax) + 1)
        with training_vectors(dataset.select(*cols), cols) as vec:
            result = auto_cluster(vec, cols, algorithm, ks, self.getOrDefault(self.seed),
                                  self.getOrDefault(self.parallelism))
        return AutoClusterModel(result.model, result.k, result.silhouette, result.sweep, cols,
                                self.getOrDefault(self.predictionCol))


class AutoClusterModel(Model):
    """The chosen MLlib model with its k, silhouette and the whole sweep."""

    def __init__(self, model, k: int, silhouette: float, sweep: list[SweepPoint], cols: Sequence[str],
                 prediction_col: str = "prediction"):
        super().__init__()
        self.model, self.k, self.silhouette, self.sweep = model, k, silhouette, sweep
        self.cols, self.prediction_col = list(cols), prediction_col

    def centres(self) -> Centres:
        return model_centres(self.model)

    def sweep_frame(self, spark) -> DataFrame:
        return sweep_frame(spark, self.sweep)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vec = vectorize(dataset, self.cols, "_features") if isinstance(self.model, BisectingKMeansModel) else dataset
        if isinstance(self.model, BisectingKMeansModel):
            self.model.setFeaturesCol("_features")
        out = assign(vec, self.cols, self.model, self.prediction_col)
        return out.drop("_features") if "_features" in out.columns else out


class AnomalyDetector:
    """Rows farther than ``radius`` from every centre, or beyond mean + n_sigma * sigma of their distances.

    Exactly one of ``radius`` and ``n_sigma`` is given.  The distance is to the
    nearest centre over all centres, whatever label the model would give.
    """

    def __init__(self, model, input_cols: Sequence[str], radius: float | None = 2.0,
                 n_sigma: float | None = None):
        if model is None:
            raise ValueError("no model to detect anomalies with")
        if isinstance(model, AutoClusterModel):
            self.centres = model.centres()
        elif isinstance(model, (KMeansModel, BisectingKMeansModel)):
            self.centres = model_centres(model)
        else:
            raise TypeError(f"unsupported model {type(model).__name__}")
        if (radius is None) == (n_sigma is None):
            raise ValueError("give exactly one of radius and n_sigma")
        self.cols, self.radius, self.n_sigma = list(input_cols), radius, n_sigma

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``sq_distance`` and ``distance`` to the nearest centre (and its id as ``nearest_cluster``).

        A row with a null or NaN feature has no distance and stops the job; quarantine such rows first.
        """
        missing = reduce(or_, [F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in self.cols])
        checked = F.when(missing, F.raise_error(F.lit(f"null or NaN among the features {self.cols}"))).otherwise(F.col("sq_distance"))
        return (attach_nearest(df, self.cols, self.centres, "nearest_cluster", "sq_distance")
                .withColumn("sq_distance", checked)
                .withColumn("distance", F.sqrt("sq_distance")))

    def detect(self, df: DataFrame) -> DataFrame:
        scored = self.score(df)
        if self.radius is not None:
            return radius_rule(scored, self.radius)
        return sigma_rule(scored, self.n_sigma)
