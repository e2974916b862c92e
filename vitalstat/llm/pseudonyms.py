"""Format-preserving pseudonyms for personal numbers, addresses and dates.

Values are found by pattern and validated: card numbers by their check digit, IP addresses by
the range of their parts, dates by the calendar. Each valid value is permuted within its own
format by a Feistel network under a secret key: its symbols are split into two halves, and
each half in turn is shifted by a keyed hash of the other, every symbol within its own range.
A card number becomes another card number with a right check digit, a date another date of
the same century. The permutation is one to one, so equal values get equal pseudonyms in all
documents and different values stay different.

Everything is built from Spark's own functions and needs no shuffle.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.texts import load

#: Even, so that both halves end where they began.
ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
DATE = (r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.(?:19|20)[0-9]{2}"
        r"|[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2})(?![0-9]|[./-][0-9])")
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
PHONE = (r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
ANY = "|".join((EMAIL, ADDRESS, DATE, CARD, PHONE))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _symbol(value: Column, size: Column) -> Column:
    return F.struct(value.cast("bigint").alias("value"), size.cast("bigint").alias("size"))


def _feistel(symbols: Column, key: str) -> Column:
    """Permute an array of symbols, each a ``value`` below its ``size``."""

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        def draw(place: Column) -> Column:
            message = F.concat_ws(":", F.lit(key), turn, place, F.array_join(
                F.transform(other, lambda s: s["value"].cast("string")), ","))
            return F.conv(F.substring(F.sha2(message, 256), 1, 15), 16, 10).cast("bigint")

        return F.transform(half, lambda s, i: _symbol(F.pmod(s["value"] + draw(i), s["size"]), s["size"]))

    def permuted(all_symbols: Column) -> Column:
        middle = F.floor(F.size(all_symbols) / 2).cast("int")
        halves = F.struct(F.slice(all_symbols, F.lit(1), middle).alias("a"),
                          F.slice(all_symbols, middle + 1, F.size(all_symbols)).alias("b"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)), halves,
            lambda s, turn: F.struct(s["b"].alias("a"), shifted(s["a"], s["b"], turn).alias("b")),
            lambda s: F.concat(s["a"], s["b"]))

    return _let(symbols, permuted)


def _characters(text: Column, key: str) -> Column:
    """Permute the letters and digits of a text; case and all other characters stay in place."""

    def kind(c: Column, digit: object, letter: object) -> Column:
        return F.when(c.between("0", "9"), F.lit(digit)).otherwise(F.lit(letter))

    def plain(value: Column) -> Column:
        return F.regexp_replace(value, "[^A-Za-z0-9]", "")

    symbols = F.transform(F.split(F.lower(plain(text)), ""),
                          lambda c: _symbol(F.ascii(c) - kind(c, ord("0"), ord("a")), kind(c, 10, 26)))

    def refilled(new: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            symbol = F.get(new, F.length(plain(F.substring(text, F.lit(1), i))))
            base = F.when(symbol["size"] == 10, ord("0")).when(c.between("A", "Z"), ord("A")).otherwise(ord("a"))
            return F.when(c.rlike("[A-Za-z0-9]"), F.char(base + symbol["value"])).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    return F.when(plain(text) == "", text).otherwise(_let(_feistel(symbols, key), refilled))


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string: every second digit from the right counts double."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: _let(
        c.cast("int") * (1 + i % 2), lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which is set to make the number valid again."""
    payload = F.substring(value, F.lit(1), F.length(value) - 1)
    return _let(_characters(payload, key), lambda new: F.concat(
        new, F.pmod(-_check_sum(F.concat(_digits(new), F.lit("0"))), F.lit(10)).cast("string")))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: _symbol(p.cast("int"), F.lit(256)))
    return F.array_join(F.transform(_feistel(parts, key), lambda s: s["value"].cast("string")), ".")


def _parsed(value: Column, pattern: str) -> Column:
    return F.try_to_timestamp(value, F.lit(pattern)).cast("date")


def _date(value: Column, pattern: str, key: str) -> Column:
    """Permute the day within its century: 36,524 = 92 * 397 days from 1900, 36,525 = 75 * 487 from 2000."""

    def permuted(day: Column) -> Column:
        early = day < F.lit("2000-01-01").cast("date")
        start = F.when(early, F.lit("1900-01-01").cast("date")).otherwise(F.lit("2000-01-01").cast("date"))
        low = F.when(early, 397).otherwise(487)
        count = F.datediff(day, start)
        symbols = F.array(_symbol(F.floor(count / low), F.when(early, 92).otherwise(75)), _symbol(count % low, low))
        return _let(_feistel(symbols, key), lambda s: F.date_format(
            F.date_add(start, (s[0]["value"] * low + s[1]["value"]).cast("int")), pattern))

    return _let(_parsed(value, pattern), permuted)


def _day_first(value: Column, key: str) -> Column:
    """Permute a date like 25/12/1990 among the days after the 12th of its century.

    Its pseudonym can so never be read month first, and differs from those of such dates. There are
    22,125 = 125 * 177 of these days from 2000 and one less from 1900. There the number that is one
    too many is skipped: the day that would get it gets the number that follows it.
    """

    def shuffled(number: Column) -> Column:
        symbols = F.array(_symbol(F.floor(number / 177), F.lit(125)), _symbol(number % 177, F.lit(177)))
        return _let(_feistel(symbols, key), lambda s: s[0]["value"] * 177 + s[1]["value"])

    def permuted(day: Column) -> Column:
        early = F.year(day) < 2000
        start = F.when(early, F.lit("1900-01-01").cast("date")).otherwise(F.lit("2000-01-01").cast("date"))

        def before(month: Column) -> Column:
            """Days after the 12th in the months of the century before this one."""
            return F.datediff(F.add_months(start, month), start) - 12 * month

        def written(number: Column) -> Column:
            near = F.floor(number / 18.44).cast("int")  # such days in a month, on average
            month = F.array_max(F.filter(F.sequence(near - 1, near + 1), lambda m: before(m) <= number))
            return _let(month, lambda m: F.date_format(
                F.date_add(F.add_months(start, m), (number - before(m) + 12).cast("int")), "dd/MM/yyyy"))

        number = before((F.year(day) % 100 * 12 + F.month(day) - 1).cast("int")) + F.dayofmonth(day) - 13
        return _let(_let(shuffled(number), lambda new: F.when(
            early & (new == 22124), shuffled(F.lit(22124))).otherwise(new)), written)

    return _let(_parsed(value, "dd/MM/yyyy"), permuted)


def _pseudonym(value: Column, key: str) -> Column:
    """A struct of the ``kind`` of a found value and its ``pseudonym``; no kind if it is not valid."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    def found(kind: str, pseudonym: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), pseudonym.alias("pseudonym"))

    in_range = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") < 256, F.lit(False)))
    at = F.instr(value, "@")
    out = F.when(at > 0, found("email", F.concat(_characters(F.substring(value, F.lit(1), at - 1), key),
                                                 F.substring(value, at, F.length(value)))))
    out = out.when(whole(ADDRESS) & in_range, found("ip_address", _address(value, key)))
    for pattern, written in (("yyyy-MM-dd", "-..-"), ("dd.MM.yyyy", r"..\...\."), ("MM/dd/yyyy", "../../")):
        valid = whole(DATE) & value.rlike(f"^{written}|^....{written}") & _parsed(value, pattern).isNotNull()
        out = out.when(valid, found("date", _date(value, pattern, key)))
    # Slashes are read month first where that gives a date.
    out = out.when(whole(DATE) & value.rlike("^../../") & _parsed(value, "dd/MM/yyyy").isNotNull(),
                   found("date", _day_first(value, key)))
    out = out.when(whole(CARD) & (_check_sum(_digits(value)) % 10 == 0), found("card_number", _card(value, key)))
    # The country code stays as it is.
    code = F.length(F.regexp_extract(value, r"^(?:\+[0-9]{1,3}[ .-]?(?=[(0-9]))?", 0))
    out = out.when(whole(PHONE), found("phone_number", F.concat(
        F.substring(value, F.lit(1), code), _characters(F.substring(value, code + 1, F.length(value)), key))))
    return out.otherwise(F.struct(F.lit(None).cast("string").alias("kind"), value.alias("pseudonym")))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``replaced``: kind and pseudonym of each, in order.

    ``key`` is the secret that the permutation depends on; the same key gives the same
    pseudonyms in every run. Values that look like a card number, address or date but are not
    valid stay as they are. Of an e-mail address only the part before the ``@`` changes, of a
    phone number all but the country code. Null texts stay null with nothing replaced, empty
    texts stay empty; repeated rows are treated alike, other columns are ignored.
    """
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    values = docs.select("doc_id", "text", F.coalesce(found, F.array().cast("array<string>")).alias("found"))
    named = values.withColumn("found", F.transform("found", lambda v: _pseudonym(v, key)))
    # The text between the values, and after each piece but the last the pseudonym that follows.
    text = F.array_join(F.zip_with(F.split("text", ANY), F.transform("found", lambda f: f["pseudonym"]),
                                   lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    return named.select("doc_id", F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"),
                        F.filter("found", lambda f: f["kind"].isNotNull()).alias("replaced"))


def run_pseudonymise(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Pseudonyms in all ``documents``; without a key, a new one is drawn that nobody can look up."""
    return pseudonymise(load(spark, tables_dir, "documents"), key or secrets.token_hex(32))
