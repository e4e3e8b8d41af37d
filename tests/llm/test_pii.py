"""Pseudonyms keep their format, link equal values and are one to one. All personal
data here is made up for the tests."""

from __future__ import annotations

import datetime
import random
import re

import pytest

from halflife.llm.pii import pseudonymise

KEY = "it's a \\ test key"


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def changed(spark, texts, key=KEY):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    return [r.text for r in pseudonymise(df, key).orderBy("doc_id").collect()]


def test_each_format_stays_valid(spark):
    texts = ["Write to jane.doe42@mail8.example.com, now.", "at 42.144.35.254 or", "pay 4041894974608795 by", "pay 4041-8949-7460-8795 by", "born 1980-02-29.", "geboren 29.02.1980", "on 12/25/1999", "on 25/12/1999", "call +1 (988) 555-2485 or", "call 988-555-2485 or", "no. 078-05-1120 is"]
    forms = [r"Write to [a-z]{4}\.[a-z]{3}\d\d@[a-z]{4}\d\.[a-z]{7}\.com, now\.", r"at (\d+\.){3}\d+ or", r"pay \d{16} by", r"pay (\d{4}-){3}\d{4} by", r"born \d{4}-\d\d-\d\d\.", r"geboren \d\d\.\d\d\.\d{4}", r"on \d\d/\d\d/\d{4}", r"on \d\d/\d\d/\d{4}", r"call \+1 \(\d{3}\) \d{3}-\d{4} or", r"call \d{3}-\d{3}-\d{4} or", r"no\. \d{3}-\d\d-\d{4} is"]
    out = changed(spark, texts)
    for text, form, got in zip(texts, forms, out, strict=True):
        assert got != text and re.fullmatch(form, got), got
    assert all(int(o) < 256 for o in out[1].split()[1].split("."))
    assert luhn(out[2]) and re.sub(r"\D", "", out[2]) == re.sub(r"\D", "", out[3])
    datetime.date.fromisoformat(out[4].split()[1][:10])
    datetime.datetime.strptime(out[6].split()[1], "%m/%d/%Y")
    datetime.datetime.strptime(out[7].split()[1], "%d/%m/%Y")
    assert re.sub(r"\D", "", out[8])[1:] == re.sub(r"\D", "", out[9])
    assert changed(spark, texts) == out
    assert all(a != b for a, b in zip(changed(spark, texts, "another"), out, strict=True))


def test_other_text_stays(spark):
    texts = ["", None, "version 4.0, section 1.2.3", "4041894974608796 fails its check digit", "2021-02-30 and 1700-01-01", "a @ b, user@host", "300.1.1.1", "x" * 50_000 + "1", "naïve 😀 1 2 3", "12345"]
    assert changed(spark, texts) == texts


def test_text_around_and_between_is_kept(spark):
    mail = "ann@example.org"
    got = changed(spark, [mail, f"{mail} {mail}", f"😀{mail}\n10.0.0.1\n{mail}é"])
    one = got[0]
    assert one != mail and got[1] == f"{one} {one}"
    assert got[2].startswith(f"😀{one}\n") and got[2].endswith(f"\n{one}é")


def test_values_next_to_other_numbers(spark):
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005", "4222 2222 22222"]
    others = ["555-123-4567", "(555) 123-4567", "123-45-6789", "2001-02-03", "03.02.2001", "12/25/1999", "10.0.0.1", "7@example.org"]
    numbers = ["12/27", "123", "1234", "12345", "1", "12345678901", "2024 2025"]
    odd_groups = "40418 949746 08795"
    values = [*cards, *others, odd_groups]
    alone = dict(zip(values, changed(spark, values), strict=True))
    assert all(a != b for a, b in alone.items())
    pairs = [(a, b) for a in cards + others for b in cards + others + numbers]
    pairs += [(a, b) for a in numbers for b in cards + others]
    pairs += [(odd_groups, b) for b in others] + [(a, odd_groups) for a in others]
    got = changed(spark, [f"{a} {b}" for a, b in pairs])
    wrong = [(a, b, text) for (a, b), text in zip(pairs, got, strict=True) if text != f"{alone.get(a, a)} {alone.get(b, b)}"]
    assert not wrong


@pytest.mark.parametrize("make", [lambda d: (datetime.date(1900, 1, 1) + datetime.timedelta(d * 36)).isoformat(), lambda d: f"10.{d % 256}.{d // 256}.7", lambda d: f"555-010-{d:04d}"])
def test_no_two_values_share_a_pseudonym(spark, make):
    values = [make(d) for d in range(2000)]
    assert len(set(changed(spark, values))) == 2000


def test_other_columns_and_repeated_rows(spark):
    random.seed(1)
    rows = [(1, "10.0.0.1", None, "x"), (1, "10.0.0.1", None, "x"), (None, None, "10.0.0.1", None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, found string, `a.b` string")
    out = pseudonymise(df, KEY)
    assert out.columns == df.columns
    a, b, c = sorted(out.collect(), key=lambda r: r.doc_id is None)
    assert a == b and a.text != "10.0.0.1" and c == (None, None, "10.0.0.1", None)
    assert pseudonymise(df.limit(0), KEY).collect() == []


def test_plans_do_not_show_the_key(spark, capsys):
    docs = spark.createDataFrame([(1, "10.0.0.1")], "doc_id int, text string")
    out = pseudonymise(docs, "made-up-key-of-this-test")
    assert out.first().text != "10.0.0.1"
    out.explain("extended")
    out.explain("codegen")
    shown = capsys.readouterr().out
    assert "Physical Plan" in shown and "made-up-key" not in shown
