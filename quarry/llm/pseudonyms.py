"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value is first validated (Luhn check digit, octets, real calendar day), then mapped by
a keyed Feistel network to another value of the same format. The map is one to one, so
equal values stay linked across documents and different ones stay apart. Mail addresses have no
fixed format; they get a keyed digest of 128 bits, long enough to keep any corpus' addresses apart.

Covered are mail addresses, IPv4 addresses, dates written yyyy-MM-dd, person numbers written 123-45-6789,
card numbers of 13 to 19 digits, and phone numbers with a country code or in North American form. Other
forms stay as they are, among them dates in day or month order, bank accounts and local phone numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
PERSON_NUMBER = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
CARD = r"[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5}"
PHONE = (r"\+[0-9]{1,3} ?\([0-9]{1,4}\) ?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,2}|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}"
         r"|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|\+[0-9]{1,3}(?:[ -]?[0-9]{2,4}){2,4}")
#: In order of preference where several could start at one place.
_START, _END = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"
VALUES = f"{_START}(?:{EMAIL}|{ADDRESS}|{DATE}|{PERSON_NUMBER}|{CARD}|{PHONE}){_END}"
_DAYS = (17, 4297)  # 17 * 4297 days from 1900-01-01 end on 2099-12-31


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), then)[0]


def permuted(left: Column, right: Column, a: Column, b: Column, key: str, kind: str,
             rounds: int = 10) -> Column:
    """A keyed one-to-one map of pairs (left < a, right < b) onto such pairs.

    Each round of the Feistel network adds a keyed hash of one half to the other.
    """
    def noise(half: Column, step: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), a, b, step, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def swap(state: Column, step: Column) -> Column:
        x, y = state["left"], state["right"]
        return F.when(step % 2 == 0, F.struct(((x + noise(y, step, a)) % a).alias("left"), y.alias("right"))) \
            .otherwise(F.struct(x.alias("left"), ((y + noise(x, step, b)) % b).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), start, swap)


def _digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, from 2 to 36."""
    low, high = F.floor(F.length(digits) / 2).cast("int"), F.ceil(F.length(digits) / 2).cast("int")
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    halves = permuted(F.substring(digits, F.lit(1), high), F.substring(digits, high + 1, low),
                      size(high), size(low), key, kind)
    return _let(halves, lambda h: F.concat(F.lpad(h["left"].cast("string"), high, "0"),
                                           F.lpad(h["right"].cast("string"), low, "0")))


def _in_format(original: Column, digits: Column) -> Column:
    """`original` with its digits replaced in order and all other characters in place."""
    seen = lambda i: F.length(F.regexp_replace(F.substring(original, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(F.split(original, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, seen(i), F.lit(1))).otherwise(c)), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; the value itself if it is not valid.

    Card numbers keep a right check digit, phone numbers their country code, dates stay
    between 1900 and 2099. Mail addresses have no numeric form and get a keyed digest.
    """
    plain = lambda text: F.regexp_replace(text, "[^0-9]", "")
    mail = F.concat(F.substring(F.sha2(F.concat(F.lit(f"{key}:mail:"), F.lower(value)), 256), 1, 32),
                    F.lit("@example.org"))

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    address = _let(octets, lambda o: F.when(F.array_max(o) < 256, _let(
        permuted(o[0] * 256 + o[1], o[2] * 256 + o[3], F.lit(65536), F.lit(65536), key, "address"),
        lambda h: F.concat_ws(".", F.floor(h["left"] / 256), h["left"] % 256,
                              F.floor(h["right"] / 256), h["right"] % 256))))

    day = F.date_diff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1900-01-01").cast("date"))
    date = _let(day, lambda d: F.when(d.between(0, _DAYS[0] * _DAYS[1] - 1), _let(
        permuted(F.floor(d / _DAYS[1]), d % _DAYS[1], F.lit(_DAYS[0]), F.lit(_DAYS[1]), key, "date"),
        lambda h: F.date_add(F.lit("1900-01-01").cast("date"),
                             (h["left"] * _DAYS[1] + h["right"]).cast("int")).cast("string"))))

    def checked(payload: Column) -> Column:
        return F.concat(payload, F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", 
            F.concat(payload, c.cast("string"))))[0].cast("string"))

    card = _let(plain(value), lambda d: F.when(F.call_function("luhn_check", d), _in_format(value, _let(
        _digits(F.substring(d, F.lit(1), F.length(d) - 1), key, "card"), checked))))

    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ (-])", 0)
    phone = _let(F.substring(value, F.length(code) + 1, F.length(value)), lambda rest: F.concat(
        code, _in_format(rest, _digits(plain(rest), key, "phone"))))

    return F.coalesce(F.when(value.contains("@"), mail)
                      .when(value.rlike(f"^(?:{ADDRESS})$"), address)
                      .when(value.rlike(f"^(?:{DATE})$"), date)
                      .when(value.rlike(f"^(?:{PERSON_NUMBER})$"), _in_format(value, _digits(plain(value), key, "person")))
                      .when(value.rlike(f"^(?:{CARD})$"), card).otherwise(phone), value)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """`docs` with personal values in the text replaced, and `n_replaced` (long) added.

    The text is cut at the values and joined again with their pseudonyms, so all else
    stays as it was. Invalid look-alikes stay too. A null text stays null with count 0.
    Anyone with `key` can link or invert pseudonyms; keep it as secret as the data.
    """
    text = F.col(text_col)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(VALUES), F.lit(0)))
    split = docs.withColumn("_found", F.coalesce(found, F.array().cast("array<string>")))
    new = F.transform("_found", lambda value: pseudonym(value, key))
    mapped = split.withColumn("_new", F.when(F.size("_found") > 0, new))
    joined = F.array_join(F.zip_with(F.split(text, VALUES, -1), "_new", lambda gap, value: F.concat(
        gap, F.coalesce(value, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("_found", "_new"), lambda pair: pair["_found"] != pair["_new"]))
    return (mapped.withColumn("n_replaced", F.when(F.size("_found") > 0, changed).otherwise(0).cast("long"))
            .withColumn(text_col, F.when(F.size("_found") > 0, joined).otherwise(text)).drop("_found", "_new"))


def pseudonymized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with pseudonyms in place of personal numbers, dates and addresses."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    return pseudonymize(docs, key="corpus")
