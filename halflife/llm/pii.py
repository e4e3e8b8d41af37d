"""Keyed pseudonyms for personal data, in the format of what they replace.

A Feistel network permutes all values of a format: each value gets another valid one,
always the same under one key, and no two get the same. Documents stay linked through
equal values, and cards, addresses and dates still pass validation. Everything is one
SQL expression over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted, unused_name

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])"
DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])"
PHONE = r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
SOCIAL = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
_NO_CARD = "|".join((EMAIL, ADDRESS, DATE, PHONE, SOCIAL))
# The groups that cards are printed in, with one separator throughout.
_GROUPS = ((4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (4, 4, 5), (6, 13))
CARD = "(?:[0-9]{13,19}|" + "|".join(between.join(f"[0-9]{{{n}}}" for n in groups) for groups in _GROUPS for between in " -") + ")"
# Numbers in a row, up to other personal data: from what looks like a card on, or 13 to 19 digits in any groups.
_NEXT = f"(?:[ -](?!{_NO_CARD}))?[0-9]"
NUMBERS = f"(?<![0-9])(?:(?={CARD}(?![0-9]))[0-9](?:{_NEXT})++|[0-9](?:{_NEXT}){{12,18}}+(?!{_NEXT}))"
ANY = f"{_NO_CARD}|{NUMBERS}"

# Dates from this day on, as many as the product of the two halves: up to June 2100.
FIRST_DAY, DATE_HALVES = "1900-01-01", (256, 286)
DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy", "/ ": "dd/MM/yyyy"}


def _keyed(key: str, *parts: str) -> str:
    """SQL for a number below 2**32 that depends on the key and all parts."""
    return f"CAST(conv(left(sha2(concat_ws('/', {key}, {', '.join(parts)}), 256), 8), 16, 10) AS BIGINT)"


def _permuted_text(text: str, key: str) -> str:
    """SQL that permutes digits among digits and letters among letters of their case.

    Each round shifts one half of the text by amounts drawn from the other half.
    """
    amount = _keyed(key, "round", "place", "half.b")
    alphabets = (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26))
    shifted = " ".join(f"WHEN c BETWEEN '{first}' AND '{last}' THEN chr({ord(first)} + (ascii(c) - {ord(first)} + {amount}) % {n})" for first, last, n in alphabets)
    return f"""aggregate(sequence(1, {ROUNDS}),
        named_struct('a', left({text}, length({text}) DIV 2), 'b', substr({text}, length({text}) DIV 2 + 1)),
        (half, round) -> named_struct('a', half.b, 'b',
            array_join(transform(split(half.a, ''), (c, place) -> CASE {shifted} ELSE c END), '')),
        half -> concat(half.a, half.b))"""


def _permuted_pair(a: str, b: str, sizes: tuple[int, int], key: str, finish: str) -> str:
    """SQL that permutes all pairs of a number below sizes[0] and one below sizes[1]."""
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('a', CAST({a} AS BIGINT), 'b', CAST({b} AS BIGINT)),
        (pair, round) -> IF(round % 2 = 1,
            named_struct('a', (pair.a + {_keyed(key, "round", "pair.b")}) % {sizes[0]}, 'b', pair.b),
            named_struct('a', pair.a, 'b', (pair.b + {_keyed(key, "round", "pair.a")}) % {sizes[1]})),
        pair -> {finish})"""


def _in_digit_places(found: str, digits: str) -> str:
    """SQL that puts ``digits`` where ``found`` has its own."""
    return f"""array_join(transform(split({found}, ''), (c, at) -> IF(c BETWEEN '0' AND '9',
        substr({digits}, length(regexp_replace(left({found}, at + 1), '[^0-9]', '')), 1), c)), '')"""


def _digits(found: str) -> str:
    return f"regexp_replace({found}, '[^0-9]', '')"


def _let(value: str, name: str, then: str) -> str:
    """SQL that evaluates ``value`` once and calls it ``name`` in ``then``."""
    return f"transform(array({value}), {name} -> {then})[0]"


def _is_card(number: str) -> str:
    return f"(length({_digits(number)}) BETWEEN 13 AND 19 AND luhn_check({_digits(number)}))"


def _cards_apart(found: str) -> str:
    """SQL that cuts numbers in a row into cards and what lies between them.

    From the left, each card in its usual groups is one piece, and so is every other
    group of digits. Without such a card, all digits together may be one.
    """
    piece = "array_join(slice(groups, at, n), '')"
    longest = max(map(len, _GROUPS))
    pieces = f"""aggregate(sequence(1, size(groups)), named_struct('pieces', CAST(array() AS ARRAY<STRING>), 'next', 1),
        (cut, at) -> IF(at < cut.next, cut, {_let(
            f"coalesce(get(filter(sequence(1, {longest}), n -> {piece} RLIKE '^{CARD}[ -]?$' AND {_is_card(piece)}), 0), 1)", "n",
            f"named_struct('pieces', concat(cut.pieces, array({piece})), 'next', at + n)")}),
        cut -> cut.pieces)"""
    apart = _let(f"split({found}, '(?<=[ -])')", "groups", pieces)
    return _let(apart, "pieces", f"IF(NOT exists(pieces, piece -> {_is_card('piece')}) AND {_is_card(found)}, array({found}), pieces)")


def pseudonym(found: str, key: str) -> str:
    """SQL for the pseudonym of one match of ``ANY``; what fails validation stays as it is."""
    octet = lambda i: f"CAST(split({found}, '[.]')[{i}] AS INT)"
    address = _permuted_pair(
        f"{octet(0)} * 256 + {octet(1)}", f"{octet(2)} * 256 + {octet(3)}", (65536, 65536), key,
        "concat_ws('.', pair.a DIV 256, pair.a % 256, pair.b DIV 256, pair.b % 256)",
    )
    days = DATE_HALVES[0] * DATE_HALVES[1]

    def date(form: str, otherwise: str) -> str:
        moved = _permuted_pair(f"day DIV {DATE_HALVES[1]}", f"day % {DATE_HALVES[1]}", DATE_HALVES, key, f"date_format(date_add(DATE'{FIRST_DAY}', CAST(pair.a * {DATE_HALVES[1]} + pair.b AS INT)), '{form}')")
        return _let(f"datediff(try_to_date({found}, '{form}'), DATE'{FIRST_DAY}')", "day", f"IF(day BETWEEN 0 AND {days - 1}, {moved}, {otherwise})")

    slashed = date(DATE_FORMATS["/"], date(DATE_FORMATS["/ "], found))
    body = _permuted_text(f"left({_digits('piece')}, length({_digits('piece')}) - 1)", key)
    card = _let(body, "body", _in_digit_places("piece", "concat(body, filter(sequence(0, 9), last -> luhn_check(concat(body, last)))[0])"))
    cards = f"array_join(transform({_cards_apart(found)}, piece -> IF({_is_card('piece')}, {card}, piece)), '')"
    number = _let(_permuted_text(_digits("own"), key), "changed", _in_digit_places("own", "changed"))
    prefix = f"regexp_extract({found}, r'^[+][0-9]{{1,3}}[ .-]?', 0)"
    phone = f"concat({prefix}, {_let(f'substr({found}, length({prefix}) + 1)', 'own', number)})"
    ending = f"regexp_extract({found}, r'[.][^.]+$', 0)"
    email = f"concat({_permuted_text(f'left({found}, length({found}) - length({ending}))', key)}, {ending})"
    return f"""CASE
        WHEN contains({found}, '@') THEN {email}
        WHEN {found} RLIKE r'^{ADDRESS}$' THEN {address}
        WHEN {found} RLIKE r'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN {date(DATE_FORMATS["-"], found)}
        WHEN {found} RLIKE r'^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}$' THEN {date(DATE_FORMATS["."], found)}
        WHEN {found} RLIKE r'^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$' THEN {slashed}
        WHEN {found} RLIKE r'^{PHONE}$' OR {found} RLIKE r'^{SOCIAL}$' THEN {phone}
        ELSE {cards} END"""


def pseudonymised(text: str, key: str) -> Column:
    """The text with each piece of personal data replaced by its pseudonym; ``text`` and ``key`` are SQL."""
    return F.expr(f"""CASE WHEN {text} RLIKE '[0-9@]' THEN array_join(zip_with(
        split({text}, r'{ANY}'), regexp_extract_all({text}, r'{ANY}', 0),
        (between, found) -> IF(found IS NULL, between, concat(between, {pseudonym("found", key)}))), '') ELSE {text} END""")


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts replaced by keyed pseudonyms.

    Covered are e-mail addresses (all but the last part of the domain), IPv4 addresses,
    payment cards of 13 to 19 digits with a valid check digit, dates from 1900 to June
    2100, phone numbers (after the country code) and social security numbers. Slashed
    dates are read month first, or day first where only that is valid. Numbers with the
    same digits get the same pseudonym whatever separates the digits.

    A null text stays null. No row is added, dropped or compared with another, and other
    columns are untouched, so repeated rows stay equal. Keep ``key`` secret: it undoes
    the pseudonyms. Plans and event logs don't show it, as it comes from a table of one row.
    """
    secret = docs.sparkSession.sql("SELECT * FROM VALUES (:key) AS secret(key)", {"key": key}).scalar()
    name = unused_name(docs, "pseudonym_key")
    return docs.withColumn(name, secret).withColumn(text_column, pseudonymised(quoted(text_column), name)).drop(name)
