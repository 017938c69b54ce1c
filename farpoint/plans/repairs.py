"""Repairing typing slips: a length in millimetres, or with a minus sign before it.

A row that lies far from every species of the training set, or has a negative length, is suspect.
If changing one length brings it home, that length was a slip.  Everything about a row is decided
from the row and the species centroids, so both tables are repaired in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS
from farpoint.functions.distance import nearest_struct
from farpoint.operators.centres import Centres, collect_centres
from farpoint.plans.datasets import centroid_table, latest_split, with_species_key
from farpoint.workspace import RunFolder

RADIUS = 2.0


def best_repair(centres: Centres, radius: float = RADIUS) -> Column:
    """struct(sq_distance, place, feature, value) of the one changed length that brings a row nearest to a centre.

    A negative length loses its sign, any other is taken for millimetres.  Null if a length is still negative
    or every centre is still beyond ``radius``.  Ties go to the earlier length.
    """
    repairs = []
    for place, name in enumerate(LENGTHS):
        value = F.when(F.col(name) < 0, -F.col(name)).otherwise(F.col(name) / 10)
        others = [F.col(c) for c in LENGTHS if c != name]
        now = nearest_struct([value if c == name else F.col(c) for c in LENGTHS], centres)["sq_distance"]
        repairs.append(F.when((F.least(*others) >= 0) & (now <= radius * radius), F.struct(
            now.alias("sq_distance"), F.lit(place).alias("place"), F.lit(name).alias("feature"), value.alias("value"))))
    return F.array_min(F.array(*repairs))


def slip_repair(spark: SparkSession, data_dir: str, radius: float = RADIUS, run: RunFolder | None = None) -> DataFrame:
    """Every suspect row of both measurement tables, with the length that explains it and its repaired value.

    Side tables: ``repaired`` holds all valid rows of both tables with the repairs applied, ``unexplained`` the
    suspect rows that no single repair explains.  Centroids are those of the rows as stored.
    """
    run = run or RunFolder(spark, "slip_repair")
    tables = [latest_split(spark, data_dir, name)[0].withColumn("source", F.lit(name))
              for name in ("measurements", "new_measurements")]
    rows = run.write(tables[0].unionByName(tables[1]), "rows")
    centres = collect_centres(centroid_table(with_species_key(rows.where("source = 'measurements'"))), "species_key", LENGTHS)

    stored = rows.withColumn("sq_distance", nearest_struct(LENGTHS, centres)["sq_distance"])
    suspect = (F.least(*LENGTHS) < 0) | (F.col("sq_distance") > radius * radius)
    judged = run.write(stored.withColumn("suspect", suspect)
                       .withColumn("repair", F.when(F.col("suspect"), best_repair(centres, radius))), "judged")

    fixed = {c: F.when(F.col("repair.feature") == c, F.col("repair.value")).otherwise(F.col(c)) for c in LENGTHS}
    run.write(judged.withColumns(fixed).select(rows.columns), "repaired")
    run.write(judged.where("suspect and repair is null").select(*rows.columns, "sq_distance"), "unexplained")
    return judged.where("suspect").select(
        "source", "record_id", "sq_distance", "repair.feature", F.col("repair.value").alias("repaired_value"),
        F.col("repair.sq_distance").alias("repaired_sq_distance"))
