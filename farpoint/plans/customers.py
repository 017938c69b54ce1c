"""Customer segments from order behaviour, and customers far from every segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.clustering import BISECTING
from farpoint.operators.detect import fit_and_flag
from farpoint.sources.tables import read_table

BEHAVIOUR = ["n_orders", "avg_price", "max_price", "n_finished"]


def customer_behaviour(orders: DataFrame) -> DataFrame:
    """One row per customer: order count, mean and max price (in 100,000s), finished orders."""
    return orders.groupBy(F.col("o_custkey").alias("id")).agg(
        F.count(F.lit(1)).cast("double").alias("n_orders"),
        (F.avg("o_totalprice") / 1e5).alias("avg_price"),
        (F.max("o_totalprice") / 1e5).alias("max_price"),
        F.count_if(F.col("o_orderstatus") == "F").cast("double").alias("n_finished"))


def customer_segment_anomalies(spark: SparkSession, data_dir: str, k: int = 3, radius: float = 2.0) -> DataFrame:
    """Bisecting k-means on customers with id % 5 != 0; held-out customers beyond the radius."""
    orders = read_table(spark, data_dir, "orders", ["o_custkey", "o_totalprice", "o_orderstatus"])
    customers = customer_behaviour(orders.where(F.col("o_custkey").isNotNull()))
    train = customers.where(F.col("id") % 5 != 0)
    holdout = customers.where(F.col("id") % 5 == 0)
    flagged = fit_and_flag(train, holdout, BEHAVIOUR, BISECTING, k, radius, key="id")
    return flagged.select("id", *BEHAVIOUR, "sq_distance")
