"""The training set T and scoring set S shared by the measurement jobs.

T: each record's latest version in ``measurements`` (greatest ingested_at),
kept only when the four lengths are finite.  S: the same over
``new_measurements``.  An older version never stands in for an invalid latest
one; invalid latest versions are the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, all_finite, normalized_key
from farpoint.operators.centres import Centres, collect_centres
from farpoint.operators.versions import latest_versions
from farpoint.sources.tables import read_table

MEASUREMENT_COLUMNS = ["record_id", "site_id", "specimen_tag", "species", "collector", "instrument", "soil",
                       "measured_at", "ingested_at", *LENGTHS, "stem_count", "in_bloom", "notes"]
SCORING_CONTEXT = ["record_id", "site_id", "species", "measured_at", "ingested_at", *LENGTHS]


def latest_split(spark: SparkSession, data_dir: str, table: str,
                 columns: list[str] = SCORING_CONTEXT) -> tuple[DataFrame, DataFrame]:
    """(valid latest versions, invalid latest versions) of a measurement table."""
    latest = latest_versions(read_table(spark, data_dir, table, columns))
    ok = all_finite(LENGTHS)
    return latest.where(ok), latest.where(~ok)


def training_set(spark: SparkSession, data_dir: str, columns: list[str] = SCORING_CONTEXT) -> DataFrame:
    return latest_split(spark, data_dir, "measurements", columns)[0]


def scoring_set(spark: SparkSession, data_dir: str, columns: list[str] = SCORING_CONTEXT) -> DataFrame:
    return latest_split(spark, data_dir, "new_measurements", columns)[0]


def with_species_key(df: DataFrame) -> DataFrame:
    return df.withColumn("species_key", normalized_key("species"))


def centroid_table(train: DataFrame, label: str = "species_key") -> DataFrame:
    """(label, n, mean of each length) over rows with a non-null label."""
    return (train.where(F.col(label).isNotNull()).groupBy(label)
                 .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in LENGTHS]))


def species_centroid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroid_table(with_species_key(training_set(spark, data_dir, ["record_id", "ingested_at", "species",
                                                                           *LENGTHS])))


def species_centres(spark: SparkSession, data_dir: str) -> Centres:
    """Species centroids of the training set as fixed centres keyed by species_key."""
    return collect_centres(species_centroid_table(spark, data_dir), "species_key", LENGTHS)
