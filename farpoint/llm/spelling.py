"""Grouping spelling variants: words one letter apart, found through rotations.

Every word is closed by an end mark and written in all its rotations, so that any letter
can stand last.  In the sorted rotations, words that differ only in that letter share
everything before it, and the word that lacks the letter is what they share.  One scan of
such a group therefore finds replaced, inserted and deleted letters alike.

A group has at most one word for each letter of the alphabet and one more, so its pairs
are few however large the vocabulary is.  Texts are counted before anything is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.workspace import RunFolder

#: A word is a run of these letters; only A to Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"

#: Closes a word; sorts before every letter.
END = "\u0000"

#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 400_000


def lower_ascii(text: str) -> str:
    """Lower-case A to Z alone."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct words of at least ``least_letters`` letters and ``least_count`` occurrences ``n`` in all texts.

    Null and empty texts have no words.  Repeated rows count again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                held.update(find(lower_ascii(text.as_py() or "")))
                if len(held) > HELD_WORDS:
                    yield _batch(held)
                    held.clear()
        yield _batch(held)

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _batch(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _rotations(word: Column) -> Column:
    """All rotations of the closed word, each as what comes before the last letter and that letter.

    The end mark never counts as the last letter; the whole rotation stands with an empty letter instead, where longer
    words look for it.  ``kind`` is 0 for these, 1 for a letter that repeats the one before it in the word, else 2.
    """
    length = F.length(word)
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.concat(F.substr(word, i + 1), F.lit(END), F.substr(word, F.lit(1), i)).alias("shared"), F.lit("").alias("letter"), F.lit(0).alias("kind")))
    cut = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(
        F.concat(F.substr(word, i + 1), F.lit(END), F.substr(word, F.lit(1), i - 1)).alias("shared"),
        F.substr(word, i, F.lit(1)).alias("letter"),
        F.when((i > 1) & (F.substr(word, i, F.lit(1)) == F.substr(word, i - 1, F.lit(1))), 1).otherwise(2).alias("kind")))
    return F.concat(whole, cut)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` (both ways) that differ by one inserted, deleted or replaced letter, each once, with ``near_n``.

    ``words`` has distinct non-empty values in ``word``, without the end mark, and a number ``n`` for each.
    """
    rotated = words.where("word != ''").select("n", F.inline(_rotations(F.col("word"))))
    groups = (rotated.groupBy("shared").agg(F.collect_list(F.struct("letter", "kind", "n")).alias("members"))
              .where(F.size("members") > 1))
    # A doubled letter can be taken out at either place; only the first one counts (kinds 0 and 1 don't pair).
    pairs = (groups.select("shared", "members", F.explode("members").alias("one")).select("shared", "one", F.explode("members").alias("other"))
             .where((F.col("one.letter") != F.col("other.letter")) & (F.col("one.kind") + F.col("other.kind") >= 2)))
    before, after = F.substring_index("shared", END, -1), F.substring_index("shared", END, 1)
    return pairs.select(F.concat(before, "one.letter", after).alias("word"), F.concat(before, "other.letter", after).alias("near"),
                        F.col("other.n").alias("near_n"))


def _roots(forms: DataFrame, run: RunFolder) -> DataFrame:
    """The last word of each chain ``word`` -> ``form``; every round doubles the steps taken."""
    reached = run.write(forms.select("word", F.col("form").alias("root")), "roots_0")
    step = 0
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        further = run.write(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")), f"roots_{step}")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """Every word with the more frequent spelling it is a variant of.

    ``words`` is a table like that of :func:`word_counts`.  ``form`` is the near word with the largest ``n`` (ties: the
    first in code-point order) if that is at least ``least_ratio`` (2 or more) times the word's own, else null.
    ``root`` is reached by following forms to the last one; a word without a form is its own root.  ``n_near`` counts
    near words, and ``form_n`` is the form's ``n``.  Without words the result is empty.
    """
    run = RunFolder(words.sparkSession, "spelling")
    words = run.write(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    ratio = -F.col("best.col1") >= least_ratio * F.col("n")
    known = run.write(words.join(best, "word", "left").select(
        "word", F.when(ratio, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(ratio, -F.col("best.col1")).alias("form_n")), "forms")
    roots = _roots(known.where("form is not null"), run)
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
