"""Format-preserving pseudonyms for personal data, with DataFrame functions only.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are
validated and then permuted within their own format by a keyed Feistel network, so
that equal values stay linked across documents and different values stay apart.
E-mail addresses and hexadecimal secrets get a keyed hash in the same form.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

ROUNDS = 8

_NO_DIGIT_BEFORE, _NO_DIGIT_AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
# '+' and 8 to 15 digits in any grouping.  After the first 8, an address or a date that follows isn't taken in.
_GAP = r"[ .()/\u00A0\u2009\u202F\u2010-\u2013-]{1,3}"
_OTHER_VALUE = (r"(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])|[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"
                r"|[0-9]{2}[/.][0-9]{2}[/.][0-9]{4}(?![0-9]))")
_INTERNATIONAL = (rf"(?<![\p{{L}}\p{{N}}+])\+(?:\([1-9]|[1-9])(?:(?:{_GAP})?[0-9]){{7}}(?:(?:{_GAP}(?!{_OTHER_VALUE}))?[0-9]){{0,7}}"
                  r"(?![\p{L}\p{N}]|\.[0-9])")
# Country codes of two digits; 1 and 7 have one, all others three.
_TWO_DIGIT_CODES = "^(?:2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
# What a value of each kind looks like; `_valid` and `_pseudonym` then judge and replace it.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?:(?<![\p{L}\p{N}+])\+[0-9]{1,3}[ .-]?|(?<![\p{L}\p{N}+]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}" + _NO_DIGIT_AFTER
             + "|" + _INTERNATIONAL,
    "ssn": _NO_DIGIT_BEFORE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _NO_DIGIT_AFTER,
    "ip": r"(?<![\p{L}\p{N}.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\p{L}\p{N}]|\.[0-9])",
    "date": _NO_DIGIT_BEFORE + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([/.])[0-9]{2}\1[0-9]{4})" + _NO_DIGIT_AFTER,
    "secret": _NO_DIGIT_BEFORE + r"(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})" + _NO_DIGIT_AFTER,
    "card": _NO_DIGIT_BEFORE + r"(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\3[0-9]{5})" + _NO_DIGIT_AFTER,
}
# A value starts with one of these, or is an e-mail address; that spares most positions the other patterns.
_STARTS = r"(?=[0-9+(A-Fa-f])"
ANY_VALUE = PATTERNS["email"] + "|" + _STARTS + "(?:" + "|".join(p for kind, p in PATTERNS.items() if kind != "email") + ")"

# 400 years from here have 146,097 = 189 * 773 days; 88,497 = 9 * 9833 of them are after the 12th of a month.
_FIRST_DAY = "1800-01-01"
_MONTH_FIRST = "MM/dd/yyyy"
_DATE_FORMS = ("yyyy-MM-dd", "dd/MM/yyyy", _MONTH_FIRST, "dd.MM.yyyy")


def _hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def permuted(left: Column, right: Column, lefts: Column | int, rights: Column | int, kind: str, key: str) -> Column:
    """Permute pairs with 0 <= left < lefts and 0 <= right < rights: a struct (l, r) of bigint.

    An alternating Feistel network: each round adds a keyed hash of one side to the other.
    """
    lefts, rights = (F.lit(n).cast("bigint") if isinstance(n, int) else n for n in (lefts, rights))
    number = lambda i, side: F.conv(F.substring(_hash(key, F.lit(kind), lefts, rights, i, side), 1, 15), 16, 10).cast("bigint")

    def one_round(pair: Column, i: Column) -> Column:
        l, r = pair["l"], pair["r"]
        return F.when(i % 2 == 0, F.struct(((l + number(i, r)) % lefts).alias("l"), r.alias("r"))).otherwise(
            F.struct(l.alias("l"), ((r + number(i, l)) % rights).alias("r")))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced in order; everything else stays."""
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), i))) + 1, F.lit(1))).otherwise(c)), "")


def _permuted_digits(digits: Column, kind: str, key: str) -> Column:
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    pair = permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest), size(half), size(rest), kind, key)
    return _bound(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of the digits; `doubled`: the remainder of the doubled positions, counted from the right at 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == doubled, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    payload = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), "card", key)
    new = _bound(payload, lambda p: F.concat(p, F.pmod(-_luhn_sum(p, 0), F.lit(10)).cast("string")))
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _bound(new, lambda n: _with_digits(value, n)))


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the digits after it are permuted among numbers of their length."""
    digits = _digits(value)
    code = (F.when(~value.startswith("+"), 0).when(digits.rlike("^[17]"), 1).when(digits.rlike(_TWO_DIGIT_CODES), 2).otherwise(3))
    new = F.concat(F.substr(digits, F.lit(1), code), _permuted_digits(F.substr(digits, code + 1, F.length(digits) - code), "phone", key))
    return _bound(new, lambda n: _with_digits(value, n))


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    rank = area - 1 - F.when(area > 666, 1).otherwise(0)
    pair = permuted(rank * 99 + group - 1, serial - 1, 898 * 99, 9999, "ssn", key)

    def text(p: Column) -> Column:
        place = F.floor(p["l"] / 99) + 1
        return F.format_string("%03d-%02d-%04d", place + F.when(place >= 666, 1).otherwise(0), p["l"] % 99 + 1, p["r"] + 1)

    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), _bound(pair, text))


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = [parts[i].cast("int") for i in range(4)]
    valid = F.forall(parts, lambda p: (p.cast("int") <= 255) & (p.cast("int").cast("string") == p))
    pair = permuted(number[0] * 256 + number[1], number[2] * 256 + number[3], 65536, 65536, "ip", key)
    return F.when(valid, _bound(pair, lambda p: F.concat_ws(
        ".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)))


def _date(value: Column, key: str) -> Column:
    """The same day gets the same pseudonym in every form, but for month-first dates.

    'MM/dd/yyyy' is only taken for month-first if it can't be read day-first, so if its
    day is after the 12th.  Such dates are permuted among themselves: a pseudonym can
    then be read in one way only, and different dates never meet in one.
    """
    first = F.lit(_FIRST_DAY).cast("date")

    def in_form(form: str) -> Column:
        date = F.when(F.length(value) == len(form), F.try_to_date(value, form))
        day = F.datediff(date, first)
        if form == _MONTH_FIRST:
            rank = day - 12 * ((F.year(date) - F.year(first)) * 12 + F.month(date))
            pair = permuted(F.floor(rank / 9833), rank % 9833, 9, 9833, "month-first date", key)
            moved = _bound(pair, lambda p: _late_day(p["l"] * 9833 + p["r"], first))
        else:
            pair = permuted(F.floor(day / 773), day % 773, 189, 773, "date", key)
            moved = _bound(pair, lambda p: F.date_add(first, (p["l"] * 773 + p["r"]).cast("int")))
        return F.when(day.between(0, 146_096), F.date_format(moved, form))

    return F.coalesce(*map(in_form, _DATE_FORMS))


def _late_day(rank: Column, first: Column) -> Column:
    """The date with this rank, from 0, among all dates after the 12th of a month."""
    before = lambda month: F.datediff(F.add_months(first, month), first) - 12 * month
    guess = F.floor(rank * 4800 / 88_497).cast("int")
    month = F.array_max(F.filter(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda near: guess + near),
                                 lambda m: (m >= 0) & (before(m) <= rank)))
    return F.date_add(first, (rank + 12 * (month + 1)).cast("int"))


def _email(value: Column, key: str) -> Column:
    name, host = F.lower(value), F.lower(F.substring_index(value, "@", -1))
    return F.concat(F.lit("u"), F.substring(_hash(key, F.lit("email"), name), 1, 20), F.lit("@h"),
                    F.substring(_hash(key, F.lit("host"), host), 1, 12), F.lit(".example"))


def _secret(value: Column, key: str) -> Column:
    new = F.substr(_hash(key, F.lit("secret"), F.lower(value)), F.lit(1), F.length(value))
    return F.when(F.upper(value) == value, F.upper(new)).otherwise(new)


_REPLACE = {"email": _email, "phone": _phone, "ssn": _ssn, "ip": _ip, "date": _date, "secret": _secret, "card": _card}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that matches ANY_VALUE; a value that isn't valid in its format stays as it is."""
    kinds = [(value.rlike(f"^(?:{pattern.replace(chr(92) + '2', chr(92) + '1').replace(chr(92) + '3', chr(92) + '2')})$"), kind)
             for kind, pattern in PATTERNS.items()]
    chosen = reduce(lambda rest, own: F.when(own[0], _REPLACE[own[1]](value, key)).otherwise(rest), reversed(kinds), value)
    return F.coalesce(chosen, value)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_pseudonyms") -> DataFrame:
    """`docs` with every personal value in `text_col` replaced by its pseudonym under `key`.

    `count_col` holds how many values were replaced (it replaces a column with the
    same name; None: no such column).  A null text stays null with a count of 0, and
    texts without personal data stay as they are.  Numbers that fail the checks of
    their format (Luhn sum, byte range, calendar) are taken for ordinary numbers.
    Phone numbers are known by '+' and a country code, or by groups of 3, 3 and 4
    digits; other national forms stay.
    """
    text = F.col(text_col)
    values, new = F.col("personal values"), F.col("personal pseudonyms")
    gaps = F.split(text, ANY_VALUE, -1)
    joined = F.concat(F.array_join(F.zip_with(F.slice(gaps, 1, F.size(new)), new, lambda gap, value: F.concat(gap, value)), ""), F.element_at(gaps, -1))
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text_col, F.lit(ANY_VALUE), F.lit(0)))  # most texts have neither
    out = (docs.withColumn("personal values", F.coalesce(found, F.array().cast("array<string>")))
           .withColumn("personal pseudonyms", F.transform(values, lambda v: pseudonym(v, key))))
    if count_col:
        changed = F.size(F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda c: c))
        out = out.withColumn(count_col, changed)
    return (out.withColumn(text_col, F.when(F.size(new) > 0, joined).otherwise(text))
            .drop("personal values", "personal pseudonyms"))


def pseudonymized_documents(spark: SparkSession, root: str, key: str = "change this key") -> DataFrame:
    """All documents with their personal data replaced by linked pseudonyms."""
    return pseudonymize(read_table(spark, root, "documents"), key)
