"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets in texts.

Digits are permuted by a keyed Feistel network within their own format: a card number stays a
card number with a right check digit, a date a date. The permutation depends on the key and
the kind alone, so equal values stay equal in all documents and different ones stay apart.
All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_DAYS = (17, 4297)  # 1900-01-01 to 2099-12-31 has 17 * 4297 days

_EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w.-]+\.[A-Za-z]{2,}"
_IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
_DATE = r"(?<![\d/-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d)(?![\d/-])"
_AMERICAN = r"(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
_GROUPED = r"(?:\d(?:[ .-]?\d\d){4}|(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,3})"
_PHONE = rf"(?<![\w+])\+(?:1[ .-]?{_AMERICAN}|\d{{1,3}}[ .-]?(?:\(0\)[ .-]?)?{_GROUPED}|\d{{8,15}})(?!\d)"
# Without a country code: North American numbers, whose first and fourth digit are 2 to 9, and those with a leading 0.
_NATIONAL = (
    r"(?<![\w+])(?<!\d[.,/-])(?:(?:1[ .-]?)?(?:\([2-9]\d\d\)|[2-9]\d\d)[ .-]?[2-9]\d\d[ .-]?\d{4}"
    r"|0[1-9](?:[ .-]?\d\d){4}|(?:\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3})[ /-]?\d{3,4}[ -]?\d{3,4})(?!\w)"
)
# What stays of a phone number: its country code, or the 0 or 1 that is dialled before a national number.
_CODE = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?|1|\(?0)"
_SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_CARD = r"(?<![\w.])(?:\d{12,18}\d|\d{4}(?:[ -]\d{4}){3})(?![\w])"
# Lengths and first digits of the card networks' numbers; the last digit must be right as well.
_CARD_NUMBER = r"^(?:4\d{12}(?:\d{3}){0,2}|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[068]\d{12}|35\d{14}|6\d{15,18})$"
_NO_SSN = r"^(?:000|666|9)|-00-|-0000$"  # areas, groups and serials that are never given out
_ACCESS = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
_SECRET = r"(?<![0-9a-zA-Z])(?=[0-9a-f]*[a-f])(?=[0-9a-f]*\d)[0-9a-f]{16,64}(?![0-9a-zA-Z])"
_ALL = "|".join([_EMAIL, _IP, _DATE, _PHONE, _SSN, _CARD, _ACCESS, _SECRET, _NATIONAL])


def _hash(*parts: str) -> str:
    """SQL for a keyed number below 2**60."""
    return f"cast(conv(substr(sha2(concat_ws('|', {', '.join(parts)}), 256), 1, 15), 16, 10) as bigint)"


def _feistel(key: str, kind: str, left: str, right: str, n_left: str, n_right: str) -> str:
    """SQL for the struct (l, r): a keyed permutation of the pairs below (n_left, n_right).

    Each round adds a keyed number, made from one half, to the other half.
    """
    tag = f"{key}, '{kind}', cast({n_left} as string)"
    return f"""aggregate(sequence(1, {_ROUNDS}), named_struct('l', cast({left} as bigint), 'r', cast({right} as bigint)), (s, i) ->
        if(i % 2 = 1, named_struct('l', (s.l + {_hash(tag, 'i', 's.r')} % {n_left}) % {n_left}, 'r', s.r),
                      named_struct('l', s.l, 'r', (s.r + {_hash(tag, 'i', 's.l')} % {n_right}) % {n_right})))"""


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _digits(key: str, kind: str, digits: str) -> str:
    """SQL for a digit string permuted among those of its length (2 to 36)."""
    half = f"(length({digits}) div 2)"
    sizes = [f"cast(rpad('1', {n} + 1, '0') as bigint)" for n in (half, f"(length({digits}) - {half})")]
    pair = _feistel(key, kind, f"substr({digits}, 1, {half})", f"substr({digits}, {half} + 1)", *sizes)
    return _let("p", pair, f"concat(lpad(p.l, {half}, '0'), lpad(p.r, length({digits}) - {half}, '0'))")


def _in_place(match: str, digits: str) -> str:
    """SQL for ``match`` with its digits replaced, in order, by those of ``digits``."""
    step = f"if(c rlike '[0-9]', named_struct('t', concat(s.t, substr({digits}, s.n, 1)), 'n', s.n + 1), named_struct('t', concat(s.t, c), 'n', s.n))"
    return f"aggregate(split({match}, ''), named_struct('t', '', 'n', 1), (s, c) -> {step}, s -> s.t)"


def _luhn(body: str) -> str:
    """SQL for the check digit that belongs after a digit string."""
    digit = f"cast(substr({body}, -i, 1) as int)"
    doubled = f"if(i % 2 = 1, {digit} * 2 div 10 + {digit} * 2 % 10, {digit})"
    return f"((10 - aggregate(sequence(1, length({body})), 0L, (s, i) -> s + cast({doubled} as bigint)) % 10) % 10)"


def _valid(match: str) -> str:
    """SQL for whether ``match`` can be what it looks like: a real day, card or national number."""
    digits = f"regexp_replace({match}, '[^0-9]', '')"
    right = f"cast(right({digits}, 1) as int) = {_luhn(f'substr({digits}, 1, length({digits}) - 1)')}"
    card = f"{digits} rlike r'{_CARD_NUMBER}' and {right}"
    return (
        f"case when {match} rlike r'^(?:{_DATE})$' then {_date_form(match)} is not null when {match} rlike r'^(?:{_CARD})$' then {card} "
        f"when {match} rlike r'^(?:{_SSN})$' then not {match} rlike r'{_NO_SSN}' else true end"
    )


def _date_form(match: str) -> str:
    """SQL for the format in which ``match`` is a date, day-first before month-first, or NULL."""
    forms = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")
    return f"get(filter(array{forms}, f -> try_to_timestamp({match}, f) is not null), 0)"


def _day(key: str, day: str) -> str:
    """SQL for a day, counted from 1900-01-01, permuted among those to 2099-12-31."""
    pair = _feistel(key, "date", f"{day} div {_DAYS[1]}", f"{day} % {_DAYS[1]}", str(_DAYS[0]), str(_DAYS[1]))
    return _let("p", pair, f"cast(p.l * {_DAYS[1]} + p.r as int)")


def _replacement(key: str) -> str:
    """SQL for the pseudonym of match ``m``."""
    number = "regexp_replace(m, '[^0-9]', '')"
    local = _let("d", "regexp_replace(t, '[^0-9]', '')", _in_place("t", _digits(key, "phone", "d")))
    phone = f"concat(regexp_extract(m, r'{_CODE}', 0), {_let('t', f"regexp_replace(m, r'{_CODE}', '')", local)})"
    ssn = _let("d", number, _in_place("m", _digits(key, "national", "d")))

    # The check digit keeps its distance from the right one, so valid numbers stay valid.
    checked = f"concat(q, cast(({_luhn('q')} + cast(right(d, 1) as int) - {_luhn('substr(d, 1, length(d) - 1)')} + 10) % 10 as string))"
    card = _let("d", number, _let("q", _digits(key, "card", "substr(d, 1, length(d) - 1)"), _let("w", checked, _in_place("m", "w"))))

    address = _feistel(key, "address", "o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536")
    ip = _let("o", r"transform(split(m, '\\.'), x -> cast(x as bigint))", _let("p", address, "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)"))

    # A date that can only be month-first gets one that can only be month-first, so that different dates stay apart.
    first = "date'1900-01-01'"
    again = f"aggregate(sequence(1, 64), {_day(key, 'n')}, (x, j) -> if(f != 'MM/dd/yyyy' or day(date_add({first}, x)) > 12, x, {_day(key, 'x')}))"
    date = _let("f", _date_form("m"), f"if(f is null, m, {_let('n', f'datediff(to_date(m, f), {first})', f'date_format(date_add({first}, {again}), f)')})")

    secret = f"sha2(concat_ws('|', {key}, 'secret', m), 256)"
    email = f"concat(translate(substr(sha2(concat_ws('|', {key}, 'email', lower(m)), 256), 1, 12), '0123456789', 'ghijklmnop'), substr(m, instr(m, '@')))"
    cases = [("m like '%@%'", email), (f"m rlike r'^(?:{_IP})$'", ip), (f"m rlike r'^(?:{_DATE})$'", date)]
    cases += [(r"m rlike r'^\d{3}-\d{2}-\d{4}$'", ssn), (f"m rlike r'^(?:{_CARD})$'", card), ("m like 'AKIA%'", f"concat('AKIA', upper(substr({secret}, 1, 16)))")]
    cases += [("NOT m rlike '[a-z]'", phone)]
    return "case " + " ".join(f"when {test} then {value}" for test, value in cases) + f" else substr({secret}, 1, length(m)) end"


def with_pseudonyms(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in the text replaced, and their number in ``n_replaced``.

    Covers phone numbers with a country code, North American ones and those with a leading 0,
    card and national numbers, IPv4 addresses, dates from 1900 to 2099, the names in e-mail
    addresses, access keys and hexadecimal secrets. Numbers and dates are checked first: an octet
    over 255, a 31st of February, or a long number that is no card's (by its first digits, length
    and check digit) is left as it is. Dates with slashes are read day-first, or month-first
    where that is no date. NULL texts stay NULL with no replacements. An input column named
    ``n_replaced`` is replaced.

    ``key`` must not be empty. Whoever has it can undo the pseudonyms, so it is joined to the
    rows as a value and does not appear in query plans and logs.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    columns = [c for c in docs.columns if c != "n_replaced"]
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string")
    # The row is a struct, so that its columns' names cannot clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")).crossJoin(F.broadcast(secret))
    text = F.col(f"row.`{text_col}`")
    # Few texts hold such a value; the cheap test spares the others the full pattern.
    found = F.when(text.rlike("[0-9@]|AKIA"), F.regexp_extract_all(text, F.lit(_ALL), F.lit(0)))
    rows = rows.withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    rows = rows.withColumn("valid", F.expr(f"transform(found, m -> {_valid('m')})"))
    pseudonyms = F.expr(f"zip_with(found, valid, (m, v) -> if(v, {_replacement('secret')}, m))")
    joined = F.array_join(F.zip_with(F.split(text, _ALL, -1), pseudonyms, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = F.when(F.size("found") > 0, joined).otherwise(text)
    out = [replaced.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in columns]
    return rows.select(*out, F.expr("size(filter(valid, v -> v))").alias("n_replaced"))
