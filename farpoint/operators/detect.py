"""Fit on one set of rows, flag rows of another set far from every centre."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from farpoint.operators.anomalies import radius_rule
from farpoint.operators.centres import attach_nearest
from farpoint.operators.clustering import fit, model_centres
from farpoint.operators.selection import training_vectors


def fit_and_flag(train: DataFrame, holdout: DataFrame, cols: Sequence[str], algorithm: str, k: int,
                 radius: float = 2.0, seed: int = 1, key: str | None = None) -> DataFrame:
    """Held-out rows whose smallest squared distance to any fitted centre exceeds radius^2.

    Rows with a null, NaN or infinite feature can be neither fitted nor scored
    and are left out of both sets.
    """
    from farpoint.functions.columns import all_finite
    finite = all_finite(list(cols))
    train, holdout = train.where(finite), holdout.where(finite)
    with training_vectors(train, cols) as vec:
        model = fit(vec, algorithm, k, seed)
    scored = attach_nearest(holdout, cols, model_centres(model), "_cluster", "sq_distance").drop("_cluster")
    return radius_rule(scored, radius)


def load_encoded(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The loader: every string column (or ``columns``) replaced by its frequency code, sequentially.

    Returns (encoded rows, dictionary table).  Rows with a null in any encoded
    column are dropped, as the sequential dictionaries drop them.
    """
    from farpoint.operators.dictionary import encode_sequentially, string_columns
    return encode_sequentially(df, list(columns) if columns is not None else string_columns(df))


def train_and_detect(train: DataFrame, new: DataFrame, cols: Sequence[str], algorithm: str = "bisectingKMeans",
                     radius: float | None = 2.0, n_sigma: float | None = None, ks: Sequence[int] = range(3, 11),
                     seed: int = 1, categories: Sequence[str] = (), unseen: str = "keep"):
    """Auto-cluster ``train`` on ``cols``, then report rows of ``new`` far from every centre.

    String columns named in ``categories`` count as features too, by their codes in the dictionary of ``train``;
    ``unseen`` says what becomes of new values (see :func:`farpoint.operators.dictionary.apply_dictionaries`).
    Returns (anomalies, fitted AutoClusterModel).
    """
    from farpoint.operators.dictionary import apply_dictionaries, fit_dictionaries
    from farpoint.operators.estimators import AnomalyDetector, AutoCluster
    if categories:
        dictionary = fit_dictionaries(train, list(categories), sequential=True)
        train = apply_dictionaries(train, dictionary, list(categories), drop_original=False)
        new = apply_dictionaries(new, dictionary, list(categories), drop_original=False, unseen=unseen)
        cols = [*cols, *[f"{c}_index" for c in categories]]
    model = AutoCluster(inputCols=list(cols), algorithm=algorithm, kMin=min(ks), kMax=max(ks), seed=seed).fit(train)
    detector = AnomalyDetector(model, cols, radius=radius if n_sigma is None else None, n_sigma=n_sigma)
    return detector.detect(new), model
