import hashlib
import random
import re

import pytest

from farpoint.llm import jobs, repeated_text, repeated_units
from farpoint.llm.repeated_units import remove_repeated_units

LINE = "a line of at least eight words that is seen again"


def _texts():
    """Invented texts with shared passages, periodic runs, multi-byte letters, empty and null texts."""
    rng = random.Random(9)

    def prose(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    passage, long = prose(260), prose(1500)
    texts = [prose(80) + passage + prose(50), passage[:150] + prose(40), prose(30) + passage[100:], "ab" * 300, "ab" * 90,
             long, long, long[:700] + "X" + long[700:], passage[:99], prose(99), "", None, prose(3000)]
    return list(enumerate(texts))


def _brute_force(rows, length):
    seen, out = set(), {}
    for i, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            piece = data[at:at + length]
            if piece in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(piece)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        edges = [k for k in range(len(data) + 1) if (gone[k - 1] if k else 0) != (gone[k] if k < len(data) else 0)]
        out[i] = (len(data), list(zip(edges[::2], edges[1::2])), kept, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("bucket_rows", [60_000, 3])  # the second sends frequent anchors to the comparison by digest
def test_repeated_bytes_match_brute_force(spark, bucket_rows):
    rows = _texts()
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").repartition(3)
    got = repeated_text.remove_repeated_text(docs, bucket_rows=bucket_rows).collect()
    want = _brute_force(rows, 100)
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept), r.kept_sha256) == want[r.doc_id]


def test_chunks_of_a_very_long_text_join_up(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_CHUNK_BYTES", 500)
    rng = random.Random(2)
    passage = "".join(rng.choice("abcdefgh") for _ in range(900))
    rows = [(1, passage), (2, "".join(rng.choice("abcdefgh") for _ in range(2000)) + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r for r in repeated_text.remove_repeated_text(docs).orderBy("doc_id").collect()][1].spans[0] == (2000, 2900)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.remove_repeated_text(empty).count() == 0
    assert remove_repeated_units(empty).count() == 0


def test_first_line_stays_and_offsets_are_kept(spark):
    rows = [(1, f"{LINE}\nshort\nother words"), (2, f"short\nnew\n{LINE.upper()}!\nlast"), (3, f"{LINE}\n{LINE}"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "extra", None) for i, t in rows], "doc_id long, text string, words string, place int")
    got = {r.doc_id: r for r in remove_repeated_units(docs).collect()}
    assert got[1].text == rows[0][1] and got[1].n_removed == 0
    assert got[2].text == "short\nnew\nlast"
    (span,) = got[2].removed
    assert rows[1][1][span.start:span.end] == f"{LINE.upper()}!"
    assert (got[3].text, got[3].n_removed, got[3].n_units) == ("", 2, 2)
    assert (got[4].text, got[5].text) == (None, "")


def test_blocks_of_short_lines_go_and_lone_ones_stay(spark, tmp_path):
    menu = "Home\nAbout us\n\nAll our products\n---\nTerms of use and privacy\nHelp for new customers"
    texts = [f"{menu}\nfirst", f"{menu.upper()}\nsecond\nHome", "Released under the MIT License.", "released under the MIT license\nlast\nhome"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.documents_without_repeats(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "\nsecond\nHome", *texts[2:]]
    assert [r.n_removed for r in got] == [0, 6, 0, 0]


def _words(unit):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", unit.lower())


def test_passages_match_a_plain_walk(spark, monkeypatch):
    """Invented texts of few distinct lines, so that many repeat; one line is in every text."""
    rng = random.Random(5)
    lines = ["", " ", "***", "one", "two words", "a line of five words", "eight words are more than some others have", "É, é"]
    rows = [(i, "\n".join([rng.choice(lines) + rng.choice(["", "", f" {rng.randrange(40)}"]) for _ in range(rng.randrange(12))] + ["two words"]))
            for i in range(120)]
    seen, want = set(), {}
    for i, text in rows:
        kept, run, units = [], [], text.split("\n")
        for unit in [*units, None]:
            same = None if unit is None else tuple(_words(unit)) or "".join(unit.split())
            if same == "":
                run.append((unit, None))
            elif same in seen:
                run.append((unit, len(_words(unit))))
            else:
                long = sum(n or 0 for _, n in run) >= 6
                kept += [u for u, n in run if n is None or not long] + ([] if unit is None else [unit])
                run = []
            if unit is not None:
                seen.add(same)
        want[i] = "\n".join(kept)
    for share in (repeated_units.COMMON_SHARE, 0.05, 1):
        monkeypatch.setattr(repeated_units, "COMMON_SHARE", share)
        got = remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), least_words=6)
        assert {r.doc_id: r.text for r in got.collect()} == want


def test_repeats_within_the_first_text(spark):
    docs = spark.createDataFrame([(7, f"{LINE}\n{LINE}\nend")], "doc_id long, text string")
    assert remove_repeated_units(docs).first().text == f"{LINE}\nend"


def test_a_text_of_very_many_repeated_lines(spark):
    """An invented text of 200,000 lines, of which the second half repeats the first."""
    n = 100_000
    lines = [f"é line {i} of a text with more than eight words" for i in range(n)]
    docs = spark.createDataFrame([(1, "\n".join(lines + lines))], "doc_id long, text string")
    row = remove_repeated_units(docs).first()
    assert row.text == "\n".join(lines) and (row.n_units, row.n_removed) == (2 * n, n)
    assert row.removed[0].start == len(row.text) + 1
