"""Spelling variants against a comparison of all pairs.  All words are invented."""

import random
import re
from collections import Counter

from farpoint.llm import spelling


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= 2 * n else None, n, len(near))
    return {w: (form, _last(out, w), n, n_near, counts.get(form)) for w, (form, n, n_near) in out.items()}


def _last(forms, word):
    while forms[word][0]:
        word = forms[word][0]
    return word


def _found(table):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in table.collect()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(11)
    words = {"".join(rng.choice("aabÀé") for _ in range(rng.randrange(1, 7))): rng.choice([1, 2, 3, 5, 9, 20, 50, 400]) for _ in range(400)}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(5))
    assert _found(got) == _expected(words)


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 4)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["colour", "COLOR", "Ébène", "ébène", "col-our", "colours9colour", "tiny", "×÷×÷×"]) for _ in range(60))
             for _ in range(9)] + [None, "", "colour " * 50_000, "colour " * 50_000]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    runs = re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(t or "" for t in texts)))
    want = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    counted = spelling.word_counts(docs)
    assert {r.word: r.n for r in counted.collect()} == want
    assert _found(spelling.spelling_variants(counted)) == _expected(want)


def test_long_chains_end_at_their_root(spark):
    chain = {"abcdefghijkl"[:k]: 2 ** k for k in range(1, 12)}
    got = _found(spelling.spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n long")))
    assert {root for _, root, *_ in got.values()} == {"abcdefghijk"} and got["abcdefghijk"][0] is None


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(spelling.word_counts(empty)).count() == 0
