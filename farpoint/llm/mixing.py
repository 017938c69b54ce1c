"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words.  A source whose target is, say, 2.3 times its
size gives two whole copies of each document for certain and a sample of the documents
for the rest.  A document's chance in the sample grows with its words, up to certainty.
Documents are ranked by their random odds divided by the odds of their inclusion, and taken
in that order until the words are reached.

All steps are grouped sums and joins with the small table of sources.  No source is
sorted or gathered in one task: words are summed in bands of ranks, whole bands are
taken, and the band in which the target falls is cut into finer ones in the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.workspace import RunFolder

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, run: RunFolder, weights: tuple[int, ...] = (1, 2, 3),
                   most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)``: the words to take from each source.

    Sources in code point order, null last, have the ``weights`` in turn and share all
    words by weight.  A target stops at ``most`` times its source's size; what is cut off
    is shared again by weight until no target is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = run.write(sources.withColumn("weight", turn), "sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    full, limit = F.lit(False), F.lit(most) * F.col("source_size")
    rate, before = 0.0, -1
    while True:
        free = F.when(~full, F.col("weight"))
        taken, open_weight, n = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                            F.coalesce(F.sum(free), F.lit(0.0)), F.count_if(full)).first()
        if n == before or not open_weight:
            break
        rate, before = (total - taken) / open_weight, n
        full = limit <= F.lit(rate) * F.col("weight")
    return sources.select("source", "source_size", F.least(limit, F.lit(rate) * F.col("weight")).alias("target"))


def pareto_rank(key: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, mapped to (0, 1) in the same order; ``key`` fixes the random number."""
    random = (F.pmod(F.xxhash64(key, F.lit(1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = random / (1 - random) * (1 - chance) / chance
    return ratio / (1 + ratio)


def inclusion_slopes(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``(source, slope)``: with the chances ``min(1, slope * size)``, a source's sample has ``left`` words on average.

    The longest documents may be certain.  How many are is found on the counts of each size, from the longest down.
    """
    counts = sizes.where("size > 0").groupBy("source", "size").agg((F.count(F.lit(1)) * F.col("size")).cast("double").alias("words"))
    longer = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)  # a row for each size
    shorter = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = _with_source(counts.withColumn("certain", F.coalesce(F.sum("words").over(longer), F.lit(0.0)))
                         .withColumn("squares", F.sum(F.col("words") * F.col("size")).over(shorter)), plan.select("source", "left"))
    slope = (F.col("left") - F.col("certain")) / F.col("squares")
    return (known.withColumn("slope", slope).where((F.col("slope") >= 0) & (F.col("slope") * F.col("size") <= 1 + 1e-12))
            .groupBy("source").agg(F.max_by("slope", "size").alias("slope")))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, passes: int = 6) -> DataFrame:
    """How often the mix takes each document, so that sources meet their target weights.

    Every document of a source gets the same number of whole copies, and a sample gets one more, longer documents with a
    better chance.  Where no document left over is short enough for the last words, short ones are taken once more.

    One row per input row: the id, ``size`` (words), ``source_size``, ``target`` (both of
    its source), ``copies`` and ``taken`` (``size * copies``).  A source's taken words stay
    below the target by less than the smallest document left over, or by a ``passes``-th
    power of a hundredth.  ``copies`` never exceeds ``most`` rounded up, nor ``most`` if
    that is whole.

    The draw depends on ids and sizes alone, so reruns agree.  Documents without words are
    not taken.  Null sources are one source; repeated rows of an id are drawn together.
    """
    run = RunFolder(docs.sparkSession, "mixing")
    sizes = run.write(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                  word_count(F.col(text_column)).alias("size")), "sizes")
    rate = F.col("target") / F.col("source_size")
    plan = run.write(source_targets(sizes, run, weights, most)
                     .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(rate + 1e-12)).otherwise(0))
                     .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")), "plan")
    chance = F.least(F.lit(1.0), F.col("slope") * F.col("size"))
    drawn = F.when(chance >= 1 - 1e-12, 0.0).when(chance > 1e-12, pareto_rank(F.col("id"), chance))
    again = F.when(F.col("whole") + 2 <= most, 1 + pareto_rank(F.hash("id"), F.lit(0.5)))  # after all first copies
    ranked = run.write(_with_source(_with_source(sizes, inclusion_slopes(sizes, plan)), plan.select("source", "whole"))
                       .withColumn("ranks", F.when((F.col("size") > 0) & drawn.isNotNull(), F.array_compact(F.array(drawn, again)))
                                   .otherwise(F.array().cast("array<double>"))).drop("slope", "whole"), "ranked")

    state = plan.select("source", "left", F.lit(0.0).alias("start"),
                        F.array().cast("array<struct<start: double, band: int, left: double>>").alias("cuts"))
    for k in range(passes):
        state = run.write(_next_cut(ranked, state), f"cuts-{k}")
    sampled = F.filter("ranks", lambda rank: F.exists("cuts", lambda c: (rank >= c["start"]) & (F.col("size") <= c["left"])
                                                      & (_band(rank, c["start"]) < c["band"])))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.size(sampled)).otherwise(0)
    terms = plan.select("source", "source_size", "target", "whole")
    return (_with_source(_with_source(ranked, terms), state.select("source", "cuts"))
            .withColumn("copies", copies.cast("long"))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def _band(rank: Column, start: Column) -> Column:
    """Band of a rank beyond ``start``: bands widen by a hundredth each, so the nearest are the finest."""
    return F.greatest(F.lit(0), F.floor((F.log2(F.greatest(rank - start, F.lit(1e-15))) + 50) * 64)).cast("int")


def _next_cut(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Take, in order of rank, whole bands of the documents that still fit, up to what is left of each source.

    The band that would overshoot is where the next pass starts, with finer bands and
    without the documents that are too long by now.
    """
    entries = ranked.select("source", "size", F.explode("ranks").alias("rank"))
    fits = _with_source(entries, state).where((F.col("rank") >= F.col("start")) & (F.col("size") <= F.col("left")))
    sums = (fits.groupBy("source", "start", "left", _band(F.col("rank"), F.col("start")).alias("band"))
            .agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("band"))  # some thousand bands at most
    over = F.col("upto") > F.col("left")
    cut = (sums.withColumn("upto", upto).groupBy("source")
           .agg(F.min(F.when(over, F.col("band"))).alias("band"),
                F.coalesce(F.max(F.when(~over, F.col("upto"))), F.lit(0)).alias("took")))
    band = F.coalesce("band", F.lit((1 << 31) - 1))
    edge = F.when(F.col("band").isNull(), 2.0).otherwise(F.col("start") + F.pow(F.lit(2.0), F.col("band") / 64 - 50))
    return (_with_source(state, cut)
            .select("source", (F.col("left") - F.coalesce("took", F.lit(0))).alias("left"),
                    F.when(F.col("band") == 0, F.col("start")).otherwise(edge * (1 - 1e-15)).alias("start"),
                    F.concat("cuts", F.array(F.struct("start", band.alias("band"), "left"))).alias("cuts")))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join on the source, null included."""
    right = sources.withColumnRenamed("source", "_source")
    return rows.join(right, rows["source"].eqNullSafe(right["_source"]), "left").drop("_source")
