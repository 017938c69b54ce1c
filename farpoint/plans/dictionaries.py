"""Category dictionaries of the measurement tables: fitting, applying, drift.

All dictionaries are tables (column_name, label, code, n) computed by one
grouped count per fit, so a value holding a third of the rows is counted
map-side before any shuffle.  Text is compared exactly: case, surrounding
blanks and accents make different labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import MEASUREMENT_STRINGS
from farpoint.operators.dictionary import apply_dictionaries, encode_sequentially, fit_dictionaries
from farpoint.plans.datasets import MEASUREMENT_COLUMNS
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder

DICTIONARY_COLUMNS = ["species", "instrument", "soil", "collector"]
LOADER_COLUMNS = ["species", "instrument", "soil"]


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent frequency-ranked dictionaries of species, instrument, soil and collector."""
    rows = read_table(spark, data_dir, "measurements", DICTIONARY_COLUMNS)
    return fit_dictionaries(rows, DICTIONARY_COLUMNS).select("column_name", "label", "code", "n")


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the training species dictionary on every scoring row; null or unseen species drop."""
    training = read_table(spark, data_dir, "measurements", ["species"])
    dictionary = fit_dictionaries(training, ["species"])
    scoring = read_table(spark, data_dir, "new_measurements", ["record_id", "ingested_at", "species"])
    encoded = apply_dictionaries(scoring, dictionary, ["species"], drop_original=False)
    return encoded.select("record_id", "ingested_at", "species", "species_index")


def encode_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader over the whole table: every string column, in schema order, sequentially.

    The dictionaries are kept as a table next to the encoded rows.
    """
    run = RunFolder(spark, "encode_strings")
    rows = read_table(spark, data_dir, "measurements", MEASUREMENT_COLUMNS)
    strings = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    encoded, dictionary = encode_sequentially(rows, strings)
    run.write(dictionary.select("column_name", "label", "code"), "dictionaries")
    return encoded


def load_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader on species, instrument and soil: codes replace the strings, rows with nulls drop."""
    rows = read_table(spark, data_dir, "measurements", ["record_id", "ingested_at", *LOADER_COLUMNS])
    encoded, _ = encode_sequentially(rows, LOADER_COLUMNS)
    return encoded


def encode_with_training_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential dictionaries fitted on training rows, reused unchanged on scoring rows.

    The dictionaries are saved, and the scoring rows dropped because a value
    is null or unseen are counted in a side table.
    """
    run = RunFolder(spark, "encode_with_training_dictionary")
    training = read_table(spark, data_dir, "measurements", LOADER_COLUMNS)
    dictionary = run.write(fit_dictionaries(training, LOADER_COLUMNS, sequential=True), "dictionaries")
    scoring = read_table(spark, data_dir, "new_measurements", ["record_id", "ingested_at", *LOADER_COLUMNS])
    encoded = run.write(apply_dictionaries(scoring, dictionary, LOADER_COLUMNS), "encoded")
    n_scoring, n_kept = scoring.count(), encoded.count()
    run.write(spark.createDataFrame([(n_scoring, n_kept, n_scoring - n_kept)],
                                    "n_scoring long, n_kept long, n_dropped long"), "dropped_counts")
    return encoded.select("record_id", "ingested_at", "species_index", "instrument_index", "soil_index")


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes per label in a training-fitted and a scoring-fitted dictionary, and whether they differ."""
    train = fit_dictionaries(read_table(spark, data_dir, "measurements", LOADER_COLUMNS), LOADER_COLUMNS)
    score = fit_dictionaries(read_table(spark, data_dir, "new_measurements", LOADER_COLUMNS), LOADER_COLUMNS)
    both = train.select("column_name", "label", F.col("code").alias("train_code")).join(
        score.select("column_name", "label", F.col("code").alias("score_code")), ["column_name", "label"], "full")
    changed = ~F.coalesce(F.col("train_code") == F.col("score_code"), F.lit(False))
    return both.select("column_name", "label", "train_code", "score_code", changed.alias("changed"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring species texts never seen in training, with row and record counts."""
    seen = read_table(spark, data_dir, "measurements", ["species"]).distinct()
    scoring = read_table(spark, data_dir, "new_measurements", ["record_id", "species"]).where("species is not null")
    # Counted before the join, so that no species' rows meet in one task.
    counted = scoring.groupBy("species").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.countDistinct("record_id").alias("n_records"))
    return counted.join(seen, "species", "left_anti")


def approx_distinct_categories(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows, nulls and an approximate distinct count (HyperLogLog++) per string column.

    Each row emits one (column, value) pair per string column, and a single
    grouped sketch per column is merged map-side, so the plan holds one sketch
    buffer however many columns are profiled.
    """
    rows = read_table(spark, data_dir, "measurements", MEASUREMENT_STRINGS)
    pairs = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                          for c in MEASUREMENT_STRINGS])))
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))


def species_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw species spellings per normalised key: how many, how often, and the most common one.

    Sizing help before encoding: each variant becomes its own dictionary code
    unless the text is normalised first.
    """
    from farpoint.functions.columns import normalized_key
    rows = read_table(spark, data_dir, "measurements", ["species"]).where(F.col("species").isNotNull())
    spellings = rows.groupBy(normalized_key("species").alias("species_key"), "species").agg(
        F.count(F.lit(1)).alias("_n"))
    # Most rows first, then the smaller text: the minimum of (-rows, text).
    return spellings.groupBy("species_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("_n").alias("n_rows"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("species").alias("text"))).alias("_top")) \
        .select("species_key", "n_spellings", "n_rows", F.col("_top.text").alias("main_spelling"),
                (-F.col("_top.neg") / F.col("n_rows")).alias("main_share"))
