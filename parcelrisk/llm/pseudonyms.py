"""Format-preserving pseudonyms for personal data in text.

Card and social-security numbers, phone numbers, IPv4 addresses, dates, e-mail names and access
tokens are found by pattern and checked by their own rules (Luhn digit, calendar, octets).  A keyed
Feistel network then permutes each value within its format: a card number stays a valid card
number, and equal values get equal pseudonyms in every document, so records stay linked, however
their digits are grouped.  Everything is built from DataFrame expressions.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.functions.rows import with_row

ROUNDS = 6
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}"
SECRET = r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,128}+(?![\p{L}\p{N}])"
# Four numbers after one of these words are a version.
ADDRESS = r"(?<!(?i:version|release|build|firmware|ver\.)[ :]{1,2})(?<![\p{L}\d.])\d{1,3}+(?:\.\d{1,3}+){3}(?!\.?\d)"
DATE = r"(?<![\p{L}\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}([./])\d{2}\1\d{4})(?![./-]?\d)"
SOCIAL = r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?!-?\d)"
PHONE = (r"(?<![\p{L}\d+])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+[2-9]\d{0,2}(?:[ .-]?\(?\d{2,4}\)?){2,4}"
         r"|\(\d{3}\) ?\d{3}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)")
CARD = (r"(?<![\p{L}\d-])(?:\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\d])")
ANY = "|".join((EMAIL, SECRET, ADDRESS, DATE, SOCIAL, PHONE, CARD))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def _number(digest: Column, at: Column | int) -> Column:
    """A 16-bit number from four hexadecimal digits of a digest."""
    return F.conv(F.substring(digest, F.lit(1) + F.lit(4) * at, F.lit(4)), 16, 10).cast("long")


def _shifted(letter: Column, by: Column, hexadecimal: bool) -> Column:
    """The letter moved along its own alphabet; separators stay."""
    code, span = F.ascii(letter).cast("long"), 6 if hexadecimal else 26
    moved = [(first, last, size) for first, last, size in ((48, 57, 10), (97, 122, span), (65, 90, span))]
    cases = None
    for first, last, size in moved:
        inside = code.between(first, last)
        value = F.char(first + (code - first + by) % size)
        cases = F.when(inside, value) if cases is None else cases.when(inside, value)
    return cases.otherwise(letter)


def permuted_text(value: Column, key: Column, kind: str, hexadecimal: bool = False) -> Column:
    """Feistel permutation of a text's digits and ASCII letters within their own alphabets."""
    def mixed(target: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), other), 256)
        return _let(digest, lambda d: F.array_join(F.transform(
            F.split(target, ""), lambda c, i: _shifted(c, _number(d, i % 16), hexadecimal)), ""))

    def turned(halves: Column, turn: Column) -> Column:
        left, right = halves["left"], halves["right"]
        return (F.when(turn % 2 == 0, F.struct(mixed(left, right, turn).alias("left"), right.alias("right")))
                .otherwise(F.struct(left.alias("left"), mixed(right, left, turn).alias("right"))))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("left"),
                     F.substring(value, half + 1, F.length(value)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned,
                       lambda halves: F.concat(halves["left"], halves["right"]))


def permuted_number(value: Column, high: Column | int, low: Column | int, key: Column, kind: str) -> Column:
    """Feistel permutation of the numbers from 0 up to ``high * low``."""
    high, low = (F.lit(x) if isinstance(x, int) else x for x in (high, low))

    def added(target: Column, other: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), other.cast("string")), 256)
        return (target + F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")) % size

    def turned(parts: Column, turn: Column) -> Column:
        a, b = parts["a"], parts["b"]
        return (F.when(turn % 2 == 0, F.struct(added(a, b, turn, high).alias("a"), b.alias("b")))
                .otherwise(F.struct(a.alias("a"), added(b, a, turn, low).alias("b"))))

    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned, lambda parts: parts["a"] * low + parts["b"])


def check_digit(payload: Column) -> Column:
    """The Luhn digit that completes a number; separators in it do not count."""
    digits = F.split(F.reverse(F.regexp_replace(payload, "[^0-9]", "")), "")
    doubled = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(
        c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return ((10 - total % 10) % 10).cast("string")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """The text with its digits replaced in order; separators stay."""
    return _let(digits, lambda new: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substring(new, F.length(_digits(F.substring(value, F.lit(1), i))) + 1, F.lit(1))).otherwise(c)), ""))


def _card(value: Column, key: Column) -> Column:
    payload = F.substring(_digits(value), F.lit(1), F.length(_digits(value)) - 1)
    pseudonym = _let(permuted_text(payload, key, "card"), lambda p: F.concat(p, check_digit(p)))
    return F.when(F.right(value, F.lit(1)) == check_digit(payload), _with_digits(value, pseudonym)).otherwise(value)


def _social(value: Column, key: Column) -> Column:
    """Another number that may exist: areas 001 to 899 but 666, no part all zeros."""
    area, group, serial = (F.substring(value, at, size).cast("long") for at, size in ((1, 3), (5, 2), (8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    number = (place * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        place = F.floor(n / (99 * 9999))
        return F.format_string("%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1),
                               F.floor(n / 9999) % 99 + 1, n % 9999 + 1)

    return F.when(value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"), _let(
        permuted_number(number, 898 * 99, 9999, key, "social"), written)).otherwise(value)


def _email(name: Column, key: Column) -> Column:
    """The name's pseudonym does not depend on its case, but takes it over."""
    return _let(permuted_text(F.lower(name), key, "email"), lambda new: F.array_join(F.transform(
        F.split(name, ""), lambda c, i: F.when(c.between("A", "Z"), F.upper(F.substring(new, i + 1, F.lit(1))))
        .otherwise(F.substring(new, i + 1, F.lit(1)))), ""))


def _address(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    written = _let(permuted_number(number, 65536, 65536, key, "address"), lambda n: F.concat_ws(".", *[
        (F.shiftright(n, shift) % 256).cast("string") for shift in (24, 16, 8, 0)]))
    return F.when(F.array_max(octets) < 256, written).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Another day of the same century (1901-2000 or 2001-2100), written alike."""
    def moved(form: str) -> Column:
        day = F.try_to_date(value, form)
        early = day < F.lit("2001-01-01").cast("date")
        # The numbers of days of the two centuries are 75 * 487 and 92 * 397.
        first = F.when(early, F.lit("1901-01-01")).otherwise(F.lit("2001-01-01")).cast("date")
        number = permuted_number(F.datediff(day, first).cast("long"), F.when(early, 75).otherwise(92),
                                 F.when(early, 487).otherwise(397), key, "date")
        known = day.between(F.lit("1901-01-01").cast("date"), F.lit("2100-12-31").cast("date"))
        return F.when(known, F.date_format(F.date_add(first, number.cast("int")), form))

    return (F.when(value.contains("-"), F.coalesce(moved("yyyy-MM-dd"), value))
            .when(value.contains("/"), F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"), value))
            .otherwise(F.coalesce(moved("dd.MM.yyyy"), value)))


def _phone(value: Column, key: Column) -> Column:
    """The country code stays."""
    country = F.regexp_extract(value, r"^\+1|^\+\d{1,3}(?=\D)|^\+\d{2}", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _with_digits(rest, permuted_text(_digits(rest), key, "phone")))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value, or the value itself if its own rules refuse it."""
    at = F.instr(value, "@")
    name = F.substring(value, F.lit(1), at - 1)
    return (F.when(at > 0, F.concat(_email(name, key), F.substring(value, at, F.length(value))))
            .when(value.rlike(_whole("[0-9A-Fa-f]{32,128}")), permuted_text(value, key, "secret", True))
            .when(value.rlike(_whole(r"\d{1,3}(\.\d{1,3}){3}")), _address(value, key))
            .when(value.rlike(_whole(r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}")), _date(value, key))
            .when(value.rlike(_whole(r"\d{3}-\d{2}-\d{4}")), _social(value, key))
            .when(value.rlike(r"^[+(]|^\d{3}[.-]\d{3}[.-]\d{4}$"), _phone(value, key))
            .otherwise(_card(value, key)))


def secret_key() -> str:
    """The secret in ``PSEUDONYM_KEY``; without it a new one, so that no other run gives the same pseudonyms."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced; every other column stays.

    Null texts stay null and texts without personal data stay as they are.  The same ``key`` gives
    the same pseudonyms in every run; keep it secret, since it undoes them.  It reaches the tasks
    as the result of a subquery and so stands in no plan or event log.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    names, text = docs.columns, F.col(column)
    docs = with_row(docs, docs.sparkSession.createDataFrame([(key,)], "__key string"))
    key = F.col("__key")
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    replaced = _let(found, lambda values: F.array_join(F.transform(
        F.split(text, ANY, -1),
        lambda gap, i: F.concat(gap, F.coalesce(pseudonym(F.get(values, i), key), F.lit("")))), ""))
    return docs.withColumn(column, F.when(text.rlike("[0-9@]") & text.rlike(ANY), replaced).otherwise(text)).select(
        *[F.col(f"`{name}`") for name in names])


def pseudonyms_job(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms in place of its personal data."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pseudonymize(docs.select("doc_id", "text"), key or secret_key())
