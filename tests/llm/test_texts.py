"""Licences, benchmark passages, pseudonyms and quality scores.

All names, numbers, addresses and secrets below are made up for the tests.
"""

import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.llm import pseudonyms, quality
from farpoint.llm.decontaminate import contaminated
from farpoint.llm.licences import NOTICES, find_licences, known_templates


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")


def test_every_notice_is_found_anywhere_in_a_text(spark):
    rng = random.Random(4)

    def words(n):
        return " ".join(f"w{rng.randrange(999)}" for _ in range(n))

    names = list(NOTICES)
    texts = [f"{words(k * 7)} {NOTICES[n].upper()}. {words(50)}" for k, n in enumerate(names)] + [words(200), "", None, "MIT"]
    found = {(r.doc_id, r.licence) for r in find_licences(_docs(spark, texts)).collect()}
    assert found == set(enumerate(names))


def test_the_window_holds_the_notice(spark):
    text = "one two three " + NOTICES["MPL-2.0"]
    (row,) = find_licences(_docs(spark, [text])).collect()
    assert row.first_word <= 3 and row.containment == 1.0


def test_headers_and_whole_texts_are_found(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or any later version.")
    texts = {"GPL-3.0": gnu.format(""), "LGPL-3.0": gnu.format("Lesser "), "AGPL-3.0": gnu.format("Affero ")}
    wanted = [*texts.items(), *((name, known[-1]) for name, known in known_templates().items() if len(known[-1]) > 600)]
    assert len(wanted) > 10
    found = find_licences(_docs(spark, [text for _, text in wanted])).collect()
    assert {(wanted[r.doc_id][0], r.doc_id) for r in found} == {(name, i) for i, (name, _) in enumerate(wanted)}
    assert {(r.licence, r.doc_id) for r in found} >= {(name, i) for i, (name, _) in enumerate(wanted)}
    assert {r.licence for r in found if r.doc_id < 3} == set(texts)


def test_a_notice_beside_another_is_kept(spark):
    text = f"{NOTICES['Apache-2.0']}. {NOTICES['BSD-3-Clause'].replace('are met', 'apply')}"
    found = {r.licence: (r.first_word, r.last_word) for r in find_licences(_docs(spark, [text])).collect()}
    assert found == {"Apache-2.0": (0, 7), "BSD-3-Clause": (8, 26)}


def test_short_templates_are_refused(spark):
    with pytest.raises(ValueError):
        find_licences(_docs(spark, ["a"]), {"short": "only four words here"})


ITEM = " ".join(f"q{i}" for i in range(40))


def test_reordered_passages_are_found_and_parts_are_not(spark):
    words = ITEM.split()
    texts = [f"before {ITEM.upper()} after", " ".join(words[20:] + ["gap"] + words[:20]), " ".join(words[:25]),
             " ".join(reversed(words)), "", None, ITEM.replace("q7 ", "other ")]
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "too short"), (3, None)], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated(_docs(spark, texts), items).collect()}
    assert set(found) == {0, 1, 6}
    assert found[1].coverage == 1.0 and len(found[1].tiles) == 2
    (tile,) = found[0].tiles
    assert texts[0].lower()[tile.start:tile.end] == ITEM
    assert found[6].matched_words == 39


def test_words_are_marked_once(spark):
    """A text that repeats one half of an item doesn't cover the other half."""
    half = " ".join(ITEM.split()[:20])
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert contaminated(_docs(spark, [f"{half} x {half} y {half}"]), items).count() == 0


def test_leaks_match_a_plain_tiling(spark):
    """Invented texts and items over few words, so that many items share every phrase."""
    rng = random.Random(8)

    def prose(n):
        return [rng.choice("abc") for _ in range(n)]

    items = [prose(rng.randrange(3, 14)) for _ in range(60)]
    texts = [prose(rng.randrange(0, 30)) + rng.choice(items) + prose(5) for _ in range(40)]

    def plain(text, item, least=5):
        text, item, marked = list(text), list(item), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(text)):
                for j in range(len(item)):
                    n = 0
                    while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] is not None:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < least:
                return marked
            text[i:i + n], item[j:j + n], marked = [None] * n, [None] * n, marked + n

    want = {(t, i): plain(text, item) for t, text in enumerate(texts) for i, item in enumerate(items)}
    found = contaminated(_docs(spark, [" ".join(t) for t in texts]),
                         spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.matched_words for r in found.collect()}
    assert got == {pair: n for pair, n in want.items() if n >= 0.8 * len(items[pair[1]]) and n} and got


def test_a_phrase_of_very_many_items(spark):
    """An invented phrase that 30,000 longer items share; only the item that is the phrase is found."""
    phrase = "one two three four five six seven eight nine ten"
    items = [(i, f"{phrase} " + " ".join(f"w{i}x{k}" for k in range(9))) for i in range(30_000)] + [(-1, phrase)]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(_docs(spark, [f"{phrase} {k}" for k in range(300)]), table).collect()
    assert len(found) == 300 and {r.item_id for r in found} == {-1}


def test_empty_benchmark(spark):
    assert contaminated(_docs(spark, [ITEM]), spark.createDataFrame([], "item_id long, text string")).count() == 0


def _replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.text for r in pseudonyms.pseudonymise(docs, key).orderBy("i").collect()]


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    texts = ["pay 4417744280351547 now", "4417 7442 8035 1547", "+1 (524) 555-7373", "born 1987-05-31.", "from 129.38.82.176.",
             "jo.55@mail.example.com, Jo.55@mail.example.com", 'token = "7fcb6e114d01bf579d79a237201ad3e39e793795"', "123-45-6789"]
    new = _replaced(spark, texts)
    for old, now in zip(texts, new, strict=True):
        if "129." not in old:
            assert re.sub("[0-9]", "9", re.sub("[a-z]", "a", old.lower())).translate({97: 57}) \
                == re.sub("[0-9]", "9", re.sub("[a-z]", "a", now.lower())).translate({97: 57})
        assert old != now
    assert new[0].split()[1] == new[1].replace(" ", "")
    assert len(set(new[5].split(", "))) == 1
    assert re.fullmatch(r"from (\d{1,3}\.){4}", new[4])
    assert new == _replaced(spark, texts) and new != _replaced(spark, texts, "other key")


def test_invalid_values_and_plain_texts_stay(spark):
    texts = ["4417744280351548", "1987-02-31", "999.1.1.1", "version 1.2.3", "", None, "no numbers", "mail @home 12345"]
    assert _replaced(spark, texts) == texts


def test_numbers_beside_a_card_stay_and_hide_nothing(spark):
    """Cards are made up or issuers' test numbers."""
    cards = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "6200-0000-0000-0000-000"]
    around = ["{}", "{} 12/25", "{} 123", "order 12 {}", "order 1234 {} 2027", "7 {} 7"]
    new = _replaced(spark, [a.format(c) for c in cards for a in around])
    for k, card in enumerate(cards):
        alone, *others = new[k * len(around):(k + 1) * len(around)]
        assert alone != card and others == [a.format(alone) for a in around[1:]]


def test_dates_keep_their_format(spark):
    texts = ["12.03.1985", "03/12/1985", "1985/03/12", "1985-03-12", "12/25/1985", "5.3.1985", "3/12/1985", "12-03-1985"]
    for old, now in zip(texts, _replaced(spark, texts), strict=True):
        assert now != old and re.sub(r"\d", "9", now) == re.sub(r"\d", "9", old)
        order = "%Y %m %d" if old.startswith("1985") else "%m %d %Y" if "25" in old else "%d %m %Y"
        datetime.strptime(re.sub(r"\D", " ", now), order)
    first, last = _replaced(spark, ["12.03.1985-14.03.1985"])[0].split("-")
    assert first == _replaced(spark, ["12.03.1985"])[0] and last != "14.03.1985"
    odd = ["31.02.1985", "13/13/1985", "1.12.03.1985", "12.03/1985"]
    assert _replaced(spark, odd) == odd


def test_american_dates_are_permuted_among_themselves(spark):
    texts = [f"{m:02}/{d}/{y}" for y in range(1980, 1984) for m in range(1, 13) for d in range(13, 29)]
    new = _replaced(spark, texts)
    assert len(set(new)) == len(texts) and all(int(t[3:5]) > 12 for t in new)


def test_permutations_are_one_to_one(spark):
    ids = spark.range(73048)
    dates = ids.select(pseudonyms.permute_number(F.col("id"), pseudonyms.DATE_HALVES, "k").alias("n"))
    assert dates.distinct().count() == 73048 and dates.agg(F.max("n")).first()[0] == 73047
    codes = spark.range(1000).select(pseudonyms.permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("t"))
    assert codes.where("t rlike '^[0-9]{3}$'").distinct().count() == 1000


def _labelled(spark, n=400):
    """Invented prose is good, the same word over and over or symbols are bad."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        words = [rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(5000)}" for _ in range(60)]
        bad = i % 4 == 0
        text = " ".join([w + "$$" for w in words] if i % 8 == 0 else [words[0]] * 60 if bad else words)
        rows.append((i, text, 0 if bad else 1))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_texts_are_judged_right(spark):
    rows = _labelled(spark)
    model = quality.fit(rows.drop("quality"), rows.drop("text").where(~quality.held_out("doc_id")))
    judged = quality.score(rows.withColumn("score", F.lit("old")), model).where(quality.held_out("doc_id")).toPandas()
    assert len(judged) > 50
    assert ((judged.score >= 0.5) == (judged.quality == 1)).mean() > 0.97


def test_scores_of_odd_texts_and_one_class(spark):
    rows = _labelled(spark, 40)
    odd = spark.createDataFrame([(1, ""), (2, None), (3, "é"), (4, "a" * 3_000_000)], "doc_id long, text string")
    model = quality.fit(rows.drop("quality"), rows.drop("text"))
    scores = [r.score for r in quality.score(odd, model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    one = quality.fit(rows.drop("quality"), rows.drop("text").where("quality = 1"))
    assert np.isclose(quality.score(odd, one).first().score, 31 / 32)
    assert quality.score(odd.limit(0), model).count() == 0
