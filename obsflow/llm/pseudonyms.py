"""Replacing personal data in texts by keyed pseudonyms of the same format.

Card numbers, telephone and social security numbers, IPv4 addresses and dates are found by their
format and validated; their digits then go through a Feistel network whose round function hashes a
secret key.  That is a permutation within the format: equal values get equal pseudonyms in every
document, different values stay different, and a card number keeps a valid check digit, a date stays
a date.  Dates are read day first, and month first where that gives no date.  The local part of an e-mail address and the value of a credential assignment have no fixed
domain; they become keyed digests in the same kind of characters.

A card number is first looked for in the digit groupings that cards are printed in, at every group of
a row of numbers, so a security code, an expiry date or a count beside it does not hide it.  What is
left is searched for the other formats, and for numbers that pass the check as a whole.

All of it is SQL expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Dates from 1900-01-01 on, as many as 150 * 487; others stay as they are.
FIRST_DATE, DATE_SIDES = "1900-01-01", (150, 487)
#: Moves within which a month-first date reaches another one; each does so in three of five cases.
DATE_MOVES = 60

IP = r"\\d{1,3}(?:\\.\\d{1,3}){3}"
DATE = r"\\d{4}-\\d\\d-\\d\\d|\\d\\d/\\d\\d/\\d{4}|\\d\\d[.]\\d\\d[.]\\d{4}"
SOCIAL = r"\\d{3}-\\d\\d-\\d{4}"
PHONE = (r"(?:\\+?\\d{1,3}[ -]?)?\\(\\d{3}\\) ?\\d{3}[ -]\\d{4}|(?:\\+?\\d{1,3}[ -])?\\d{3}[ .-]\\d{3}[ .-]\\d{4}"
         r"|\\+\\d{1,3}(?:[ -]?\\d{2,4}){2,4}")
#: Any 13 to 19 digits, up to where another format begins.
CARD = rf"\\d(?:(?:[ -](?!(?:{DATE}|{SOCIAL}|{PHONE})(?!\\w)))?\\d){{12,18}}"
#: Cards as printed.  In groups they do not start like a year or an expiry date, which may stand before them.
PRINTED = (r"\\d{13,19}|\\d{4}[ -]\\d{5}[ -]\\d{6}|\\d{6}[ -]\\d{13}|\\d{8}[ -]\\d{8}|(?!20|[01])\\d{4}[ -](?:"
           r"\\d{4}[ -]\\d{4}[ -]\\d{4}(?:[ -]\\d{3}(?!\\w))?|\\d{4}[ -]\\d{5}|\\d{6}[ -]\\d{4,5}|\\d{3}[ -]\\d{3}[ -]\\d{3})")
PRINTED_CARD = rf"(?<![\\w.+])(?=((?:{PRINTED})(?!\\w)(?!\\.\\d)))"
NUMBER = rf"(?<![\\w.])(?:{IP}|{DATE}|{SOCIAL}|{PHONE}|{CARD})(?!\\w)(?!\\.\\d)"
EMAIL = r"(?<![\\w.+-])[\\w.+-]+(?=@[\\w-]+(?:\\.[\\w-]+)+)"
SECRET = r"(?<=(?i:password|passwd|secret|token|key)[ =:\"']{1,5})(?=[a-zA-Z]*\\d)[a-zA-Z0-9]{12,}(?!\\w)"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _hash(key: str, *parts: str) -> str:
    """A keyed 60-bit number for the parts."""
    return f"cast(conv(substr(sha2(concat_ws(':', {key}, {', '.join(parts)}), 256), 1, 15), 16, 10) as bigint)"


def _permuted(key: str, kind: str, left: str, right: str, left_size: str, right_size: str) -> str:
    """Struct (l, r): the pair moved within left_size x right_size by an alternating Feistel network."""
    kind = f"'{kind}'"
    step = (f"if(i % 2 = 0, struct((s.l + {_hash(key, kind, left_size, 'i', 's.r')}) % ({left_size}) as l, s.r as r), "
            f"struct(s.l as l, (s.r + {_hash(key, kind, left_size, 'i', 's.l')}) % ({right_size}) as r))")
    start = f"struct(cast({left} as bigint) as l, cast({right} as bigint) as r)"
    return f"aggregate(sequence(0, {ROUNDS - 1}), {start}, (s, i) -> {step})"


def _permuted_digits(key: str, kind: str, digits: str) -> str:
    """``digits`` (2 to 18 of them, an SQL name) permuted among all strings of that length."""
    half, rest = f"(length({digits}) div 2)", f"(length({digits}) - length({digits}) div 2)"
    ten = "cast(pow(10, {}) as bigint)"
    pair = _permuted(key, kind, f"substr({digits}, 1, {half})", f"substr({digits}, {half} + 1)", ten.format(half), ten.format(rest))
    return _let("p", pair, f"concat(lpad(cast(p.l as string), {half}, '0'), lpad(cast(p.r as string), {rest}, '0'))")


def _refilled(digits: str) -> str:
    """The match ``m`` with its digits replaced in order by those of ``digits``."""
    return (f"aggregate(split(m, ''), struct('' as out, 0 as k), (s, c) -> if(c between '0' and '9', "
            f"struct(concat(s.out, substr({digits}, s.k + 1, 1)) as out, s.k + 1 as k), "
            "struct(concat(s.out, c) as out, s.k as k)), s -> s.out)")


def _luhn(digits: str) -> str:
    """Luhn sum of ``digits`` with the last digit counted once."""
    d = f"cast(substr({digits}, length({digits}) - i, 1) as int)"
    return (f"aggregate(sequence(0, length({digits}) - 1), 0, (s, i) -> s + if(i % 2 = 0, {d}, "
            f"2 * {d} - if({d} > 4, 9, 0)))")


def _card(key: str, other: str) -> str:
    """SQL for the pseudonym of a match ``m`` with digits ``d``, or ``other`` if its check digit is wrong."""
    body = _permuted_digits(key, "card", "inner")
    check = f"concat(open, cast((10 - {_luhn('open0')} % 10) % 10 as string))"
    card = _let("inner", "substr(d, 2, length(d) - 2)", _let("open", f"concat(substr(d, 1, 1), {body})",
                _let("open0", "concat(open, '0')", _let("full", check, _refilled("full")))))
    return f"if({_luhn('d')} % 10 = 0, {card}, {other})"


def _number(key: str) -> str:
    """SQL for the pseudonym of a match ``m`` of NUMBER; values that fail validation stay."""
    card = _card(key, "m")
    country = "greatest(length(d) - 10, 0)"
    phone = _let("own", f"substr(d, {country} + 1)", _let(
        "full", f"concat(substr(d, 1, {country}), {_permuted_digits(key, 'phone', 'own')})", _refilled("full")))
    social = _let("full", _permuted_digits(key, "social", "d"), _refilled("full"))
    octets = "transform(split(m, '[.]'), x -> cast(x as bigint))"
    address = _let("o", octets, "if(exists(o, x -> x > 255), m, " + _let(
        "p", _permuted(key, "address", "o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536"),
        "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)") + ")")
    a, b = DATE_SIDES

    def day(pattern: str) -> str:
        return f"datediff(cast(try_to_timestamp(m, '{pattern}') as date), date'{FIRST_DATE}')"

    def moved(n: str) -> str:
        return _let("p", _permuted(key, "date", f"{n} div {b}", f"{n} % {b}", str(a), str(b)), f"cast(p.l * {b} + p.r as int)")

    def date(pattern: str, other: str = "m") -> str:
        """``other`` stands for a value that is no date in this pattern."""
        return _let("n", day(pattern), f"case when n is null then {other} when n >= 0 and n < {a * b} then "
                    f"date_format(date_add(date'{FIRST_DATE}', {moved('n')}), '{pattern}') else m end")

    def month_first(pattern: str) -> str:
        """Dates with a day after the 12th, moved on until they are such again: others read as day first."""
        late = f"day(date_add(date'{FIRST_DATE}', x)) > 12"
        walk = f"aggregate(sequence(0, {DATE_MOVES}), n, (x, k) -> if(k > 0 and {late}, x, {moved('x')}))"
        return _let("n", day(pattern), f"if(n >= 0 and n < {a * b}, date_format(date_add(date'{FIRST_DATE}', {walk}), '{pattern}'), m)")

    return _let("d", "regexp_replace(m, '[^0-9]', '')", (
        f"case when m rlike '^{IP}$' then {address} "
        f"when m rlike '^\\\\d{{4}}-\\\\d\\\\d-\\\\d\\\\d$' then {date('yyyy-MM-dd')} "
        f"when m rlike '^\\\\d\\\\d/\\\\d\\\\d/\\\\d{{4}}$' then {date('dd/MM/yyyy', month_first('MM/dd/yyyy'))} "
        f"when m rlike '^\\\\d\\\\d[.]\\\\d\\\\d[.]\\\\d{{4}}$' then {date('dd.MM.yyyy', month_first('MM.dd.yyyy'))} "
        f"when m rlike '^{SOCIAL}$' then {social} "
        f"when m rlike '^(?:{PHONE})$' then {phone} else {card} end"))


def _replaced(text: str, pattern: str, pseudonym: str) -> str:
    """``text`` with every match ``m`` of ``pattern`` replaced by ``pseudonym``."""
    quoted = pattern.replace("'", "\\'")
    return (f"array_join(flatten(zip_with(split({text}, '{quoted}'), regexp_extract_all({text}, '{quoted}', 0), "
            f"(gap, m) -> array(gap, if(m is null, '', {pseudonym})))), '')")


def _numbers_replaced(key: str) -> str:
    """SQL for the text ``t`` with its numbers replaced, printed cards before all others.

    The text is cut wherever a printed card may begin; ``skip`` characters of the next pieces belong to
    the card before them.  ``done`` holds clear text and pseudonyms in turn.
    """
    digits = "regexp_replace(m, '[^0-9]', '')"
    # Four groups of four may be followed by a security code or by the last three of 19 digits.
    sixteen = _let("d", "regexp_replace(substr(c, 1, 19), '[^0-9]', '')", f"length(d) = 16 and {_luhn('d')} % 10 = 0")
    own = f"if(length(c) = 23 and {sixteen}, substr(c, 1, 19), c)"
    found = _let("m", own, _let("d", digits, f"struct({_card(key, 'null')} as card, length(m) as size)"))
    cards = f"transform(regexp_extract_all(t, '{PRINTED_CARD}', 1), c -> {found})"
    # A leading space, taken off again, keeps the cut before a card that starts the text.
    pieces = f"split(concat(' ', t), '{PRINTED_CARD}')"
    rest = "substr(x.piece, s.skip + 1)"
    step = ("if(s.skip > 0 or x.found.card is null, struct(s.done as done, "
            f"concat(s.open, {rest}) as open, greatest(s.skip - length(x.piece), 0) as skip), "
            "struct(concat(s.done, array(s.open, x.found.card)) as done, substr(x.piece, x.found.size + 1) as open, "
            "greatest(x.found.size - length(x.piece), 0) as skip))")
    start = "struct(cast(array() as array<string>) as done, substr(pieces[0], 2) as open, 0 as skip)"
    pairs = "zip_with(slice(pieces, 2, size(pieces)), cards, (piece, found) -> struct(piece, found))"
    parts = _let("pieces", pieces, _let("cards", cards, (
        f"aggregate({pairs}, {start}, (s, x) -> {step}, s -> concat(s.done, array(s.open)))")))
    other = _replaced("part", NUMBER, _number(key))
    return f"array_join(transform({parts}, (part, place) -> if(place % 2 = 1, part, {other})), '')"


def _pseudonymised(text: str, key: str) -> Column:
    """The column ``text`` with personal data replaced under the secret in the column ``key``."""
    local = f"translate(substr(sha2(concat_ws(':', {key}, 'mail', lower(m)), 256), 1, 16), '0123456789', 'ghijklmnop')"
    secret = f"substr(repeat(sha2(concat_ws(':', {key}, 'secret', m), 256), length(m) div 64 + 1), 1, length(m))"
    column = "`" + text.replace("`", "``") + "`"
    mailed = f"if(contains(t, '@'), {_replaced('t', EMAIL, local)}, t)"
    hidden = f"if(t rlike '[0-9]', {_replaced('t', SECRET, secret)}, t)"
    counted = f"if(t rlike '[0-9]', {_numbers_replaced(key)}, t)"
    return F.expr(_let("t", column, _let("t", counted, _let("t", hidden, mailed))))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and other columns stay as they are.

    Null and empty texts stay so.  The secret ``key`` comes from a table of one row, so neither query
    plans nor event logs show it.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    hidden = docs.withColumn("__pseudonym_key", secret).withColumn(text, _pseudonymised(text, "__pseudonym_key"))
    return hidden.drop("__pseudonym_key")
