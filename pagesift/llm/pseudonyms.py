"""Pseudonyms for personal numbers, dates and addresses in texts.

A value is read as a row of symbols, each from an alphabet of its own size (ten
for a digit, 26 for a letter, 256 for a part of an IP address).  A keyed Feistel
network permutes the values of each format: in every round, half of the symbols
are shifted by a hash of the other half.  So a pseudonym has the format of its
value, equal values get equal pseudonyms in all texts, and whoever holds the key
can turn them back.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import unused

ROUNDS = 8
EPOCH, ERA = "1900-01-01", 40000  # days are permuted within eras of 200 x 200 days

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DAY = r"(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2}(?:[ .-]?(?!\d(?:[ -]?\d){12})\d{2,4})?(?!\d)"
NUMBER = r"\d{3}-\d\d-\d{4}(?![\d-])"
#: Numbers side by side, among which a card number may stand.
CARD = rf"\d(?:\d|[ -](?!{EMAIL}|{ADDRESS}|{DAY}|{NUMBER})\d){{12,}}+"
WALK = 100  # a pseudonym is permuted again until it reads like its value, which takes a few turns
#: All formats; the first that matches at a place counts.  Numbers may follow a dot, dash
#: or underscore ("no.4111...", "id_4111..."), but not within a longer number.
VALUE = rf"(?<![A-Za-z0-9._%+-]){EMAIL}|(?<![A-Za-z0-9+])(?<!\d[.-])(?:{ADDRESS}|{DAY}|{PHONE}|{NUMBER}|{CARD})"


def permuted(symbols: Column, sizes: Column, kind: str, key: str, back: bool = False) -> Column:
    """The symbols (array of int) after all rounds; ``sizes`` are those of their
    alphabets, and ``back`` turns them back."""
    def shift(values: Column, turn: Column, at: Column) -> Column:
        others = F.array_join(F.filter(values, lambda _, j: (j + turn) % 2 == 1).cast("array<string>"), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), at.cast("string"), others), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def one_round(values: Column, turn: Column) -> Column:
        sign = -1 if back else 1
        return F.transform(values, lambda x, i: F.when(
            (i + turn) % 2 == 0, F.pmod(x + sign * F.pmod(shift(values, turn, i), F.element_at(sizes, i + 1)), F.element_at(sizes, i + 1)).cast("int"))
            .otherwise(x))

    turns = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(turns, symbols.cast("array<int>"), one_round)


def spelled(text: Column, kind: str, key: str, back: bool) -> Column:
    """``text`` with its digits and ASCII letters permuted, each within its kind."""
    letters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    low = lambda c: F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65).otherwise(F.ascii(c))
    size = lambda c: F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), 26).otherwise(1)
    new = permuted(F.transform(letters, lambda c: F.ascii(c) - low(c)), F.transform(letters, size), kind, key, back)
    return F.array_join(F.zip_with(letters, new, lambda c, x: F.when(size(c) == 1, c).otherwise(F.char(low(c) + x))), "")


def digit_sum(digits: Column) -> Column:
    """The Luhn sum of a number (array of int) whose check digit is missing."""
    return F.aggregate(F.transform(digits, lambda d, i: F.when((F.size(digits) - i) % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)),
                       F.lit(0), lambda a, b: (a + b).cast("int"))


def luhn(text: Column) -> Column:
    """The check digit for the digits of ``text``."""
    digits = F.regexp_extract_all(text, F.lit("[0-9]"), F.lit(0)).cast("array<int>")
    return F.pmod(-digit_sum(digits), F.lit(10)).cast("string")


def day(text: Column, form: str, key: str, back: bool) -> Column:
    """A date of the same era in the same form; no date stays as it is."""
    at = F.datediff(F.try_to_timestamp(text, F.lit(form)).cast("date"), F.lit(EPOCH).cast("date"))
    spot = F.pmod(at, F.lit(ERA))
    new = permuted(F.array(F.floor(spot / 200), spot % 200), F.array(F.lit(200), F.lit(200)), "day", key, back)
    other = F.date_add(F.lit(EPOCH).cast("date"), (at - spot + new[0] * 200 + new[1]).cast("int"))
    return F.coalesce(F.date_format(other, form), text)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def walked(value: Column, step: Callable[[Column], Column], fits: Callable[[Column], Column]) -> Column:
    """``value`` after as many steps, one at least, as it takes until it fits.
    Where ``value`` fits too, the inverse step leads back to it."""
    first = F.struct(value.alias("value"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), first, lambda s, _: F.when(s["done"], s).otherwise(
        let(step(s["value"]), lambda new: F.struct(new.alias("value"), fits(new).alias("done")))))["value"]


def month_first(text: Column, key: str, back: bool) -> Column:
    """A date like 12/31/1999, which can't be read with the day first, for another such date."""
    return walked(text, lambda t: day(t, "MM/dd/yyyy", key, back), lambda t: F.try_to_timestamp(t, F.lit("dd/MM/yyyy")).isNull())


def card_at(groups: Column, at: Column) -> Column:
    """How many groups of digits from ``at`` on make up a card number, null if
    none do; of several lengths, the one next to 16 digits counts."""
    def rated(n: Column) -> Column:
        return let(F.regexp_replace(F.array_join(F.slice(groups, at + 1, n), ""), "[ -]", ""), lambda digits: F.when(
            F.length(digits).between(13, 19) & (luhn(F.left(digits, F.length(digits) - 1)) == F.right(digits, F.lit(1))),
            F.struct(F.abs(F.length(digits) - 16).alias("off"), n.alias("n"))))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - at)), rated))["n"]


def cards(text: Column, key: str, back: bool) -> Column:
    """``text``, numbers side by side, with each card number among them replaced.

    A pseudonym that would make other numbers beside it read as a card is permuted
    again, so the same numbers are found when the text is turned back.
    """
    split = lambda t: F.regexp_extract_all(t, F.lit("[0-9]+[ -]?"), F.lit(0))

    def find(state: Column, at: Column) -> Column:
        return F.when(at < state["free"], state).otherwise(let(card_at(state["groups"], at), lambda n: F.when(n.isNull(), state).otherwise(F.struct(
            state["groups"].alias("groups"), (at + n).alias("free"),
            F.concat(state["found"], F.array(F.struct(F.greatest(state["free"], at - 18).alias("low"), at.alias("at"), n.alias("n")))).alias("found")))))

    def replace(groups: Column, card: Column) -> Column:
        def step(now: Column) -> Column:
            number = F.array_join(F.slice(now, card["at"] + 1, card["n"]), "")
            end = F.regexp_extract(number, "[ -]?$", 0)
            new = let(F.regexp_replace(number, "[ -]$", ""), lambda t: let(
                spelled(F.left(t, F.length(t) - 1), "card", key, back), lambda payload: F.concat(payload, luhn(payload))))
            return F.concat(F.slice(now, F.lit(1), card["at"]), split(F.concat(new, end)),
                            F.slice(now, card["at"] + card["n"] + 1, F.size(now)))

        return walked(groups, step, lambda now: F.forall(F.sequence(card["low"], card["at"]), lambda k: card_at(now, k).eqNullSafe(
            F.when(k == card["at"], card["n"]))))

    def replaced(groups: Column) -> Column:
        none = F.array().cast("array<struct<low:int,at:int,n:int>>")
        start = F.struct(groups.alias("groups"), F.lit(0).alias("free"), none.alias("found"))
        found = F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, find)["found"]
        return F.array_join(F.aggregate(F.reverse(found) if back else found, groups, replace), "")

    return let(split(text), replaced)


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one value that matches :data:`VALUE`.

    An e-mail address keeps its domain, a phone number its country code, a card
    number a right check digit.  A date with slashes has its day first where that
    makes a date, else its month.  A number that only looks like a card or a date
    fails its check and stays as it is.
    """
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    parts = F.split(value, r"\.").cast("array<int>")
    address = F.array_join(permuted(parts, F.array(*[F.lit(256)] * 4), "address", key, back).cast("array<string>"), ".")
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+\d", 0)
    return (F.when(value.contains("@"), F.concat(spelled(F.substring_index(value, "@", 1), "email", key, back), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(whole(ADDRESS), address)
            .when(whole(r"\d{4}-\d\d-\d\d"), day(value, "yyyy-MM-dd", key, back))
            .when(whole(r"\d\d/\d\d/\d{4}"), F.when(
                F.try_to_timestamp(value, F.lit("dd/MM/yyyy")).isNull(), month_first(value, key, back)).otherwise(day(value, "dd/MM/yyyy", key, back)))
            .when(whole(r"\d\d\.\d\d\.\d{4}"), day(value, "dd.MM.yyyy", key, back))
            .when(value.startswith("+"), F.concat(code, spelled(F.substr(value, F.length(code) + 1), "phone", key, back)))
            .when(whole(NUMBER), spelled(value, "number", key, back))
            .otherwise(cards(value, key, back)))


def pseudonymized(docs: DataFrame, key: str, back: bool = False, replaced: str = "replaced") -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced by its pseudonym,
    and the number of values found in a new column ``replaced``.

    ``back`` restores the texts.  Null texts stay null, and all other text and
    columns stay as they are.
    """
    found, gaps = unused(docs, "found"), unused(docs, "gaps")
    likely = F.col("text").rlike("[0-9@]")
    new = F.transform(found, lambda v: pseudonym(v, key, back))
    return (docs.withColumn(found, F.when(likely, F.regexp_extract_all("text", F.lit(VALUE), F.lit(0))).otherwise(F.array().cast("array<string>")))
            .withColumn(gaps, F.when(F.size(found) > 0, F.split("text", VALUE, -1)))
            .withColumn("text", F.when(F.size(found) > 0, F.array_join(F.zip_with(gaps, new, lambda g, v: F.concat(g, F.coalesce(v, F.lit("")))), "")).otherwise(F.col("text")))
            .withColumn(replaced, F.size(found)).drop(found, gaps))
