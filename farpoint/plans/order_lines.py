"""Auto-clustering of order lines on quantity, price, discount and tax."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.clustering import BISECTING
from farpoint.operators.selection import K_RANGE, best_k, k_sweep, training_vectors
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder

LINE_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_auto_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisecting k-means sweep over k = 3..10 on every order line with all four features."""
    run = RunFolder(spark, "lineitem_auto_cluster")
    lines = read_table(spark, data_dir, "lineitem", ["l_orderkey", *LINE_FEATURES])
    values = lines.select("l_orderkey", *[F.col(c).cast("double").alias(c) for c in LINE_FEATURES])
    complete = values.dropna(subset=LINE_FEATURES)
    run.write(values.agg(F.count_if(F.greatest(*[F.col(c).isNull() for c in LINE_FEATURES]))
                         .alias("n_excluded")), "excluded_count")
    with training_vectors(complete, LINE_FEATURES) as vec:
        points = k_sweep(vec, LINE_FEATURES, BISECTING, K_RANGE)
    try:
        chosen = best_k([(p.k, p.silhouette) for p in points])[0]
    except ValueError:
        chosen = None
    rows = [(p.k, p.n_centers, p.silhouette, p.k == chosen) for p in points]
    return run.write(spark.createDataFrame(rows, "k int, n_centers int, silhouette double, chosen boolean"), "sweep")
