"""Format-preserving pseudonyms for personal values inside texts.

Card numbers, phone numbers, identity numbers, IP addresses and dates are checked for
validity and then moved by a keyed Feistel permutation of all values of their format.
The same value gets the same pseudonym in every document, and two values never share
one.  Names in e-mail addresses are replaced by a keyed digest.  Everything is built
from SQL functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
IDENTITY = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<!\w)(?:\d{13,19}|(?:\d{4}[ -]){3}\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
PERSONAL = "|".join((EMAIL, ADDRESS, PHONE, DATE, IDENTITY, CARD))

ROUNDS = 8
#: Days of one block of dates, as the product of the two halves of the permutation.
DATE_HALVES = (250, 292)


def secret_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.linework.pseudonymKey``, or a new random one.

    Values stay linked between runs only if the setting holds a key of your own.
    """
    return spark.conf.get("spark.linework.pseudonymKey", None) or secrets.token_hex(32)


def permuted(value: Column, high: Column, low: Column, key: str) -> Column:
    """Keyed Feistel permutation of the whole numbers below ``high * low``."""

    def mixed(step: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), high.cast("string"), low.cast("string"), half.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def step(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(a + mixed(i, b, high), high)).otherwise(a).alias("a"),
            F.when(even, b).otherwise(F.pmod(b + mixed(i, a, low), low)).alias("b"),
        )

    start = F.struct(F.call_function("div", value, low).alias("a"), F.pmod(value, low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["a"] * low + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(shape: Column, digits: Column) -> Column:
    """Put ``digits`` into the places of the digits of ``shape``."""

    def place(i: Column) -> Column:
        char = F.substring(shape, i, F.lit(1))
        return F.when(char.rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(shape, F.lit(1), i))), F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), place), "")


def _permuted_digits(digits: Column, key: str) -> Column:
    """Permute digit strings of one length (at most 18) among themselves."""
    n = F.length(digits)
    low = F.pow(F.lit(10.0), F.floor(n / 2)).cast("long")
    high = F.pow(F.lit(10.0), n - F.floor(n / 2)).cast("long")
    return F.lpad(permuted(digits.cast("long"), high, low, key).cast("string"), n, F.lit("0"))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number that still lacks its check digit."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when((n - i) % 2 == 0, double - F.when(double > 9, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)


def _check_digit(digits: Column) -> Column:
    return ((10 - _luhn_sum(digits) % 10) % 10).cast("string")


def _pseudonym(found: Column, key: str) -> Column:
    digits = _digits(found)
    body = digits.substr(F.lit(1), F.length(digits) - 1)
    card = F.transform(F.array(_permuted_digits(body, key)), lambda d: _refilled(found, F.concat(d, _check_digit(d))))[0]

    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
    address = F.transform(
        F.array(permuted(number, F.lit(65536), F.lit(65536), key)),
        lambda v: F.concat_ws(".", *(F.pmod(F.shiftright(v, 8 * k), F.lit(256)).cast("string") for k in (3, 2, 1, 0))),
    )[0]

    kept = F.length(digits) - 10
    phone = _refilled(found, F.concat(digits.substr(F.lit(1), kept), _permuted_digits(digits.substr(kept + 1, F.lit(10)), key)))

    days = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date")).cast("long")
    size = DATE_HALVES[0] * DATE_HALVES[1]
    moved = permuted(F.pmod(days, F.lit(size)), F.lit(DATE_HALVES[0]), F.lit(DATE_HALVES[1]), key) - F.pmod(days, F.lit(size)) + days
    date = F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), moved.cast("int")), "yyyy-MM-dd")

    at = F.instr(found, "@")
    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(found)), 256), 1, 16), found.substr(at, F.length(found)))
    return (
        F.when(at > 0, email)
        .when(found.rlike(f"^(?:{ADDRESS})$"), F.when(F.forall(octets, lambda o: o < 256), address))
        .when(found.rlike(f"^(?:{DATE})$"), date)
        .when(found.rlike(f"^(?:{IDENTITY})$"), _refilled(found, _permuted_digits(digits, key)))
        .when(found.rlike(f"^(?:{PHONE})$"), phone)
        .when(_check_digit(body) == F.substring(digits, -1, 1), card)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text``; all other columns stay.

    ``key`` is a secret: whoever has it can link or undo the pseudonyms.  Values that
    fail their check (a card number with a wrong check digit, 31 February, an address
    part above 255) are ordinary text and stay.  Null and empty texts are unchanged.
    """
    text = F.col("text")
    gaps, found = F.split(text, PERSONAL, -1), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    changed = F.transform(found, lambda value: F.coalesce(_pseudonym(value, key), value))
    woven = F.zip_with(gaps, changed, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return docs.withColumn("text", F.when(text.rlike(r"[0-9@]"), F.array_join(woven, "")).otherwise(text))
