"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone and social security numbers, dates, IP addresses, e-mail addresses
and long hexadecimal secrets are found by pattern and validated.  Each is then replaced by
its image under a keyed permutation of all values of the same format (a Feistel network),
so equal values stay linked across documents and nobody without the key can tell them.

Everything is column expressions: no shuffle, and only texts with a digit or an ``@`` are
searched at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import unused_name

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 6

#: Year first, or day and month in either order before the year, with one separator throughout.
DATE = "|".join(rf"(?<!\d)(?<!\d{s})(?:(?:19|20)\d\d{s}[01]?\d{s}[0-3]?\d|[0-3]?\d{s}[0-3]?\d{s}(?:19|20)\d\d)(?!{s}?\d)"
                for s in ("-", "/", r"\."))

#: What is looked for, in this order where two begin at the same place.  Each needs a digit or an "@".
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?=[a-fA-F]*+[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    "date": DATE,
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
}

#: How card numbers are grouped, the usual ways first.  Numbers beside a card are never part of a group.
CARD_LAYOUTS = (
    r"\d{13,19}",
    r"\d{4}(?:[ -]\d{4}){3}",
    r"\d{4}[ -]\d{6}[ -]\d{4,5}",
    r"\d{4}(?:[ -]\d{4}){2,3}[ -]\d{1,3}",
    r"\d{4}[ -]\d{5}[ -]\d{6}|\d{4}[ -]\d{4}[ -]\d{5}|\d{4}(?:[ -]\d{3}){3}|\d{6}[ -]\d{13}",
)

#: Dates from 1900-01-01 on that are permuted among themselves: 184 * 397 days, all but the last of 2099.
DATE_HALVES = (184, 397)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def _rotate(character: Column, by: Column, alphabets: tuple[str, ...]) -> Column:
    """Move a character within its alphabet; others stay."""
    out = character
    for letters in alphabets:
        at = F.instr(F.lit(letters), character)
        out = F.when(at > 0, F.substring(F.lit(letters), F.pmod(at - 1 + by, F.lit(len(letters))) + 1, F.lit(1))).otherwise(out)
    return out


def permute_text(value: Column, key: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> Column:
    """Keyed permutation of all strings with the same length and the same kind of character at each place.

    Each round rotates one half's characters by bytes of a keyed digest of the other half.
    """
    def turn(state: Column, number: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), state["right"]), 512)
        moved = let(stream, lambda s: F.array_join(F.transform(
            _characters(state["left"]),
            lambda c, i: _rotate(c, F.conv(F.substring(s, i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int"), alphabets)), ""))
        return F.struct(state["right"].alias("left"), moved.alias("right"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("left"),
                     F.substring(value, half + 1, F.length(value)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["left"], s["right"]))


def permute_number(value: Column, halves: tuple[int, int], key: str) -> Column:
    """Keyed permutation of the whole numbers below the product of ``halves``."""
    def shift(other: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def turn(state: Column, number: Column) -> Column:
        high = F.pmod(state["high"] + shift(state["low"], number), F.lit(halves[0]))
        return let(high, lambda h: F.struct(h.alias("high"),
                                            F.pmod(state["low"] + shift(h, -number), F.lit(halves[1])).alias("low")))

    value = value.cast("long")
    start = F.struct(F.floor(value / halves[1]).alias("high"), F.pmod(value, F.lit(halves[1])).alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["high"] * halves[1] + s["low"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(form: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones."""
    return let(digits, lambda d: F.array_join(F.transform(
        _characters(form),
        lambda c, i: F.when(c.rlike("[0-9]"), F.substring(d, F.length(_digits(F.substring(form, F.lit(1), i + 1))), F.lit(1)))
        .otherwise(c)), ""))


def _cards(text: Column) -> Column:
    """Pattern of the valid card numbers in a text; it matches nothing if there are none.

    Every group of digits is tried as the start of a card in each layout, so a number that fails its
    check digit hides no card that begins within it.
    """
    found = F.concat(*[F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?=({layout})(?!\d))"), F.lit(1)) for layout in CARD_LAYOUTS])
    valid = F.array_distinct(F.filter(found, lambda n: F.call_function("luhn_check", _digits(n))))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), let(valid, lambda v: F.when(
        F.size(v) > 0, F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(v, "|"), F.lit(r")(?!\d)"))).otherwise("(?!)"))).otherwise("(?!)")


def _card(found: Column, key: str) -> Column:
    """All digits but the last are permuted and the check digit is computed anew."""
    body = permute_text(F.substring(_digits(found), F.lit(1), F.length(_digits(found)) - 1), key, (DIGITS,))
    full = let(body, lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(b, c.cast("string"))),
                                        lambda n: F.call_function("luhn_check", n))[0])
    return _refill(found, full)


def _phone(found: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(found, r"^(\+\d{1,3}[^\d])?", 1)
    rest = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, _refill(rest, permute_text(_digits(rest), key, (DIGITS,))))


def _ip(found: Column, key: str) -> Column:
    parts = F.split(found, r"\.").cast("array<bigint>")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, part: n * 256 + part)
    dotted = let(permute_number(number, (1 << 16, 1 << 16), key), lambda n: F.concat_ws(
        ".", *[F.pmod(F.shiftright(n, bits), F.lit(256)).cast("string") for bits in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda part: part < 256), dotted).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Permuted among all dates that are written alike: order, separator and number of digits stay.

    A date that can be read with the day or the month first is read with the day first.
    """
    first, days = F.lit("1900-01-01").cast("date"), DATE_HALVES[0] * DATE_HALVES[1]
    parts, separator = F.split(found, r"\D"), F.regexp_extract(found, r"\D", 0)

    def moved(order: str, least_day: int = 1) -> Column:
        """Image of a date with its year, month and day in this order; null if there is no such date."""
        year, month, day = (parts[order.index(part)] for part in "ymd")
        number = F.datediff(F.try_to_date(F.concat_ws("-", year, month, day), "y-M-d"), first)

        def alike(n: Column) -> Column:
            date = F.date_add(first, n.cast("int"))
            return (((F.length(month) == 2) | (F.month(date) < 10)) & ((F.length(day) == 2) | (F.dayofmonth(date) < 10))
                    & (F.dayofmonth(date) >= least_day))

        def again(n: Column) -> Column:
            return permute_number(n, DATE_HALVES, key)

        def written(n: Column) -> Column:
            date = F.date_add(first, n.cast("int"))
            fields = {"y": (F.year(date), year), "m": (F.month(date), month), "d": (F.dayofmonth(date), day)}
            texts = [F.lpad(new.cast("string"), F.length(old), F.lit("0")) for new, old in (fields[part] for part in order)]
            return F.concat(texts[0], separator, texts[1], separator, texts[2])

        # Following the permutation until a date is written alike permutes those dates among themselves.
        walked = let(again(number), lambda n: F.when(alike(n), n).otherwise(
            F.aggregate(F.sequence(F.lit(1), F.lit(200)), n, lambda at, _: F.when(alike(at), at).otherwise(again(at)))))
        return F.when(number < days, let(walked, written))

    return F.coalesce(F.when(F.length(parts[0]) == 4, moved("ymd")).otherwise(F.coalesce(moved("dmy"), moved("mdy", 13))), found)


def _email(found: Column, key: str) -> Column:
    """All but the top-level domain is permuted; case does not part addresses."""
    name = F.lower(F.regexp_extract(found, r"^(.*)\.", 1))
    return F.concat(permute_text(name, key), F.regexp_extract(found, r"(\.[^.]*)$", 1))


def pseudonym(found: Column, key: str) -> Column:
    """Pseudonym of one match of :data:`PATTERNS`, or of a valid card number.

    A value that fails its validation is returned as it is.
    """
    def is_a(kind: str) -> Column:
        return found.rlike(f"^(?:{PATTERNS[kind]})$")

    secret = F.when(found.rlike("[a-f]"), permute_text(found, key, (DIGITS + "abcdef",))).otherwise(
        permute_text(found, key, (DIGITS + "ABCDEF",)))
    return (F.when(found.contains("@"), _email(found, key)).when(is_a("secret"), secret).when(is_a("date"), _date(found, key))
            .when(is_a("ssn"), _refill(found, permute_text(_digits(found), key, (DIGITS,))))
            .when(is_a("ip"), _ip(found, key)).when(is_a("phone"), _phone(found, key)).otherwise(_card(found, key)))


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """Replace personal data in ``text_column`` by pseudonyms under ``key``; ``count_column`` gets their number.

    Texts without personal data, empty and null texts stay as they are (count 0).  Numbers
    that fail their check digit, impossible dates and addresses stay.  The key is part of the query plan:
    keep plans and event logs as safe as the key.
    """
    text = F.col(text_column)
    cards, pairs = unused_name(docs, "_cards"), unused_name(docs, "_images")
    pattern = F.concat(F.lit("".join(f"(?:{p})|" for p in PATTERNS.values())), F.col(cards))
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, pattern, F.lit(0)))
    images = F.transform(found, lambda m: F.struct(m.alias("was"), pseudonym(m, key).alias("now")))
    hits = docs.withColumn(cards, _cards(text)).withColumn(pairs, F.when(F.size(found) > 0, images))
    gaps = F.split(text, pattern, -1)
    joined = F.array_join(F.zip_with(gaps, F.col(pairs), lambda gap, m: F.concat(gap, F.coalesce(m["now"], F.lit("")))), "")
    out = hits.withColumn(text_column, F.when(F.col(pairs).isNull(), text).otherwise(joined))
    if count_column:
        changed = F.size(F.filter(pairs, lambda m: m["was"] != m["now"]))
        out = out.withColumn(count_column, F.when(F.col(pairs).isNull(), 0).otherwise(changed))
    return out.drop(pairs, cards)
