from collections import Counter, defaultdict
from itertools import combinations
import random
import re

import numpy as np
import pytest

from farpoint.llm import jaccard_join
from farpoint.llm.components import components
from farpoint.workspace import RunFolder


def _words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def _brute_force(rows):
    """Class, links and copies of each (id, text) by comparing all pairs."""
    words = {(i, t): tuple(_words(t)) for i, t in rows}
    texts = {w for w in words.values() if w}
    grams = {w: {w[k:k + 5] for k in range(max(1, len(w) - 4))} for w in texts}
    links = defaultdict(set)
    for a, b in combinations(texts, 2):
        if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links[a].add(b)
            links[b].add(a)
    copies = Counter(words[row] for row in rows)
    out = {}
    for row in rows:
        w = words[row]
        if not w:
            out[row] = (row[0], 0, 1)
            continue
        seen, reach = {w}, [w]
        while reach:
            reach = [b for a in reach for b in links[a] if b not in seen and not seen.add(b)]
        out[row] = (min(i for (i, t), x in words.items() if x in seen), len(links[w]), copies[w])
    return out


def _made_up_rows():
    """Invented texts: copies, edits that keep or lose the similarity, chains, short, empty and null ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 90, 200]))) for _ in range(40)]
    for base in texts[:20]:
        for edits in (0, 1, 1, 3, 8):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += ["", None, "!!!", "!!!", "One, two.", "one TWO", "one two three"]
    rows = list(enumerate(texts))
    return rows + rows[:3]


def test_classes_links_and_copies_match_all_pairs(spark):
    rows = _made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, node string, id long")
    got = Counter(tuple(r) for r in jaccard_join.near_duplicates(docs).collect())
    brute = _brute_force(rows)
    assert got == Counter((row[0], *brute[row]) for row in rows)


@pytest.mark.parametrize("bound, value", [("BLOCK_SHINGLES", 150), ("BLOCK_TEXTS", 2)])
def test_blocks_of_a_family_give_the_same_links(spark, monkeypatch, bound, value):
    rows = _made_up_rows()
    monkeypatch.setattr(jaccard_join, bound, value)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.near_duplicates(docs).collect()}
    brute = _brute_force(rows)
    assert got == {row[0]: brute[row][:2] for row in rows}


def test_many_short_texts_of_one_family(spark):
    """Invented notices that differ in their last word: few n-grams, but each is linked to all others."""
    n = 5000
    docs = spark.range(n).selectExpr("id AS doc_id", "concat('one two three four five six seven eight nine ten eleven twelve "
                                     "thirteen fourteen fifteen sixteen ', id) AS text")
    assert [tuple(r) for r in jaccard_join.near_duplicates(docs).groupBy("class_id", "n_links", "n_copies").count().collect()] == [
        (0, n - 1, 1, n)]


def test_no_rows(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_is_as_long_as_the_recall_allows():
    depth = jaccard_join.matched_depth(0.8, 16, 8, 0.999)
    assert 1 - (1 - 0.8 ** depth) ** 16 >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** 16
    with pytest.raises(ValueError):
        jaccard_join.matched_depth(0.1, 2, 8, 0.999)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 150)]
    order = np.random.default_rng(1).permutation(len(chain + star))
    edges = spark.createDataFrame([(chain + star)[i] for i in order], "a long, b long")
    roots = {r.node: r.root for r in components(edges, RunFolder(spark, "test")).collect()}
    assert roots == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}
