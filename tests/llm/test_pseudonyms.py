"""Pseudonyms keep the format, stay valid, differ for different values and link equal ones.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import datetime
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from corpora import corpus, odd_texts
from walletscope.llm import pseudonyms


def check_digit_right(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def card(draw) -> str:
    start = "".join(draw.choice("0123456789") for _ in range(15))
    return next(start + str(d) for d in range(10) if check_digit_right(start + str(d)))


def changed(spark, texts, key="k"):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = table.select("i", pseudonyms.pseudonymised(F.col("text"), key).alias("new")).orderBy("i").collect()
    return [r["new"]["text"] for r in rows]


def shape(value: str) -> str:
    return "".join("0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c for c in value)


def test_values_keep_their_shape_and_stay_apart(spark):
    draw = random.Random(1)
    values = {card(draw) for _ in range(150)}
    values |= {f"+1 ({draw.randrange(1000):03}) 555-{draw.randrange(10_000):04}" for _ in range(150)}
    values |= {f"né{draw.choice('abc')}.{draw.randrange(100):02}@mail{draw.randrange(9)}.example.com" for _ in range(100)}
    values |= {f"{draw.randrange(1000):03}-{draw.randrange(100):02}-{draw.randrange(10_000):04}" for _ in range(50)}
    values |= {"".join(draw.choice("0123456789abcdef") for _ in range(40)) for _ in range(50)}
    values = sorted(values)
    new = changed(spark, [f"see {v}, and" for v in values])
    new = [t.removeprefix("see ").removesuffix(", and") for t in new]
    assert [shape(v) if len(v) != 40 else len(v) for v in values] == [shape(v) if len(v) != 40 else len(v) for v in new]
    assert len(set(new)) == len(values) and sum(a == b for a, b in zip(values, new)) <= 1
    assert all(check_digit_right(b) for a, b in zip(values, new) if a.isdigit())


def test_dates_map_one_to_one_within_the_calendar(spark):
    first = datetime.date(1900, 1, 1)
    days = [first + datetime.timedelta(n) for n in range(0, 73_049, 17)]
    new = changed(spark, [d.isoformat() for d in days])
    found = {datetime.date.fromisoformat(t) for t in new}
    assert len(found) == len(days) and min(found) >= first and max(found) <= datetime.date(2099, 12, 31)


def test_addresses(spark):
    draw = random.Random(2)
    values = sorted({".".join(str(draw.randrange(256)) for _ in range(4)) for _ in range(200)})
    new = changed(spark, values)
    assert len(set(new)) == len(values)
    assert all(len(p) == 4 and all(0 <= int(x) <= 255 for x in p) for p in (t.split(".") for t in new))


@pytest.mark.parametrize("a, b", [
    ("4111111111111111", "4111 1111-1111 1111"), ("Ann.7@site.example.org", "ANN.7@SITE.EXAMPLE.ORG"),
    ("+1 (017) 555-7713", "(017) 555-7713"), ("+10175557713", "+1 (017) 555-7713"),
    ("1984-03-12", "12.03.1984"), ("1984-03-12", "12/03/1984")])
def test_one_value_in_two_forms_stays_linked(spark, a, b):
    x, y = changed(spark, [a, b])
    plain = lambda t: sorted("".join(c for c in t.lower() if c.isalnum()).removeprefix("1" if t[0] == "+" else ""))
    assert plain(x) == plain(y) and x != a and y != b
    assert changed(spark, [a], "another key") != [x]


VALUES = ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005", "123-45-6789", "555-123-4567",
          "(555) 123-4567", "+1 555 123 4567", "10.20.30.40", "1984-03-12"]


@pytest.mark.parametrize("before, after", [
    ("", " 123"), ("", " 12/27"), ("", " 90210"), ("90210 ", ""), ("12 ", " 34"), ("7 ", " 1234 5678"),
    ("1234 ", " 1"), ("", " 555-123-4567"), ("123-45-6789 ", " 4111 1111 1111 1111")])
def test_values_between_other_numbers(spark, before, after):
    alone = changed(spark, VALUES + [before, after])
    assert not set(alone[:-2]) & set(VALUES)
    assert changed(spark, [before + v + after for v in VALUES]) == [alone[-2] + v + alone[-1] for v in alone[:-2]]


def test_addresses_in_other_scripts(spark):
    values = ["иван.петров@почта.рф", "ИВАН.ПЕТРОВ@ПОЧТА.рф", "νίκος@ταχυδρομείο.ελ", "王小明@例子.中国", "김철수@메일.한국",
              "राम@डाक.भारत", "ÿßœ@site.example.org", "ひろし٣@site.example.org"]
    new = changed(spark, values)
    for old, to in zip(values, new):
        assert len(old) == len(to) and old.split(".")[-1] == to.split(".")[-1]
        pairs = [(a, b) for a, b in zip(old.rpartition(".")[0], to) if a.isalnum()]
        assert sum(a == b for a, b in pairs) <= len(pairs) / 3
        assert all(b.isalnum() and a.islower() == b.islower() for a, b in pairs)
    assert new[0].lower() == new[1].lower()


def test_every_letter_moves_one_to_one(spark):
    letters = [chr(c) for c in range(0x80, 0x32400) if unicodedata.category(chr(c))[0] in "LN"]
    table = spark.createDataFrame([(c,) for c in letters], "c string")
    to = [r[0] for r in table.select(pseudonyms.moved(F.col("c"), F.lit(1), pseudonyms.PLAIN)).collect()]
    assert set(to) == set(letters) and not [a for a, b in zip(letters, to) if a == b]


def test_a_card_number_in_unusual_groups(spark):
    new, = changed(spark, ["no 41 11 11 11 11 11 11 11, "])
    assert new != "no 41 11 11 11 11 11 11 11, " and check_digit_right(new)


@pytest.mark.parametrize("code, forms", [
    ("+1", ["+10175557713", "+1 (017) 555-7713", "+1-017-555-7713", "+1 0175557713"]),
    ("+44", ["+442079460958", "+44 20 7946 0958", "+44 (20) 7946-0958"]),
    ("+380", ["+380441234567", "+380 44 123 4567", "+380 (44) 123-4567"])])
def test_international_numbers_stay_linked(spark, code, forms):
    new = changed(spark, forms)
    assert len({"".join(c for c in t if c.isdigit()) for t in new}) == 1
    assert all(t.startswith(code) and t != f for t, f in zip(new, forms))


def test_other_text_stays(spark):
    texts = ["Version 2.0.", "4111111111111112", "999.1.1.1", "1984-02-31", "a@b", "12 of 300 (5%)", "1.2.3",
             "0x1234", None, "", "@", "in 1999 and 2001", "3,141,592.65",
             "123.456.789 Euro", "100-200-300 ms", "x@" + "b." * 100_000 + "7"]
    assert changed(spark, texts) == texts


def test_rows_keep_their_other_columns(spark):
    table = corpus(odd_texts(), spark)
    new = pseudonyms.with_pseudonyms(table, "k")
    assert new.columns == table.columns
    assert sorted(map(str, new.collect())) == sorted(map(str, table.collect()))
    assert pseudonyms.with_pseudonyms(corpus([], spark), "k").count() == 0


def test_very_long_addresses(spark):
    """A name of 100,000 letters and a domain of as many parts, of which only 127 can be one."""
    long_name, long_domain = changed(spark, ["a" * 100_000 + "@site.example.org", "x@" + "b." * 100_000 + "com"])
    assert len(long_name) == 100_017 and not long_name.startswith("aaaaaaaaaa")
    assert len(long_domain) == 200_005
