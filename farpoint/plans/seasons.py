"""Site summaries over time: distance quantiles that add up, and flowering seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.functions.columns import utc_date
from farpoint.operators.versions import latest_versions
from farpoint.plans.centroid_scoring import scored_scoring_set
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder

#: Size of a quantile sketch: ranks are off by about 0.3% at most, and a sketch takes some 25 KB at most.
SKETCH_SIZE = 1000
PERIODS = ["day", "month", "year"]


def add_days(days: DataFrame, period: str) -> DataFrame:
    """Summaries of longer periods from those of their days, without the rows."""
    start = F.trunc("day", period) if period != "day" else F.col("day")
    return (days.withColumn("period_start", start).groupBy("site_id", "period_start")
            .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
            .withColumn("period", F.lit(period)))


def site_distance_quantiles(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """Median, 90% and 99% quantile of the distance to the nearest species centre, per site and day, month and year.

    Each site and day keeps one sketch of its distances in the table ``days``; months and years are merged from those.
    """
    run = run or RunFolder(spark, "site_distance_quantiles")
    scored = scored_scoring_set(spark, data_dir).where(F.col("measured_at").isNotNull())
    days = run.write(scored.groupBy("site_id", utc_date("measured_at").alias("day"))
                     .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("distance", SKETCH_SIZE).alias("sketch")), "days")
    periods = add_days(days, "day").unionByName(add_days(days, "month")).unionByName(add_days(days, "year"))
    quantile = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return (periods.withColumn("q", quantile)
            .select("site_id", "period", "period_start", "n", *[F.col("q")[i].alias(p) for i, p in enumerate(["p50", "p90", "p99"])]))


def site_flowering_season(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """First and last day of each site's flowering season in each year, and the plants recorded against it.

    The season is the run of days in which plants in bloom outnumber the others by the most; ties go to fewer days, then to
    the earlier run.  Rows against the season are written: in bloom outside it, or not in bloom inside.
    """
    run = run or RunFolder(spark, "site_flowering_season")
    latest = latest_versions(read_table(spark, data_dir, "measurements", ["record_id", "ingested_at", "site_id", "measured_at", "in_bloom"]))
    rows = run.write(latest.where("measured_at is not null and in_bloom is not null")
                     .select("record_id", "site_id", utc_date("measured_at").alias("day"), "in_bloom")
                     .withColumn("year", F.year("day")), "rows")
    group = ["site_id", "year"]
    days = (rows.groupBy(*group, "day").agg(F.count_if("in_bloom").alias("n_bloom"), F.count_if(~F.col("in_bloom")).alias("n_bare"))
            .withColumn("lead", F.col("n_bloom") - F.col("n_bare")))
    # The best run that ends on a day starts where the sum before it was least, as late as possible.
    so_far = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.struct((F.col("total") - F.col("lead")).alias("before"), (-F.unix_date("day")).alias("minus_first"))
    runs = (days.withColumn("total", F.sum("lead").over(so_far)).withColumn("start", F.min(start).over(so_far))
            .withColumn("first", -F.col("start.minus_first"))
            .withColumn("rank", F.struct((F.col("start.before") - F.col("total")).alias("minus_lead"),
                                         (F.unix_date("day") - F.col("first")).alias("length"), "first")))
    seasons = runs.where("rank.minus_lead < 0").groupBy(*group).agg(F.min("rank").alias("rank")).select(
        *group, F.date_from_unix_date("rank.first").alias("first_day"),
        F.date_from_unix_date(F.col("rank.first") + F.col("rank.length")).alias("last_day"))
    # Rows meet their day, not their site and year, so no task gets all rows of a busy site.
    inside = F.coalesce(F.col("day").between(F.col("first_day"), F.col("last_day")), F.lit(False))
    judged = run.write(days.join(seasons, group, "left").withColumn("inside", inside), "days")
    run.write(rows.join(judged.select("site_id", "day", "inside"), ["site_id", "day"]).where("in_bloom != inside"), "against_the_season")
    bloom, bare = (F.sum(F.when(where, F.col(n)).otherwise(0)) for n, where in [("n_bloom", ~F.col("inside")), ("n_bare", F.col("inside"))])
    return judged.groupBy(*group).agg(F.sum(F.col("n_bloom") + F.col("n_bare")).alias("n_rows"), F.first("first_day").alias("first_day"),
                                      F.first("last_day").alias("last_day"), bloom.alias("n_bloom_outside"), bare.alias("n_bare_inside"))
