"""Pseudonyms keep formats and links; all personal data here is made up for the test."""

from __future__ import annotations

import re
import time

from pitwall.llm.pseudonyms import luhn_sum, permuted, pseudonymise, pseudonymised

KEY = b"made up for the test"


def test_permutation():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permuted(x, size, KEY, "n") for x in range(size)) == list(range(size))


def test_values_keep_their_format_and_links(spark):
    private = ["4242424242424242", "4242 4242 4242 4242", "+1 (609) 555-7932", "jo.72@mail3.example.com", "10.20.30.40", "1999-12-31"]
    other = ["4242424242424241", "1999-13-31", "300.1.1.1", "12345", "a@b", "3.14159265358979"]
    docs = [(1, f"é {x} end", x) for x in private] + [(2, f"{x}, {x}", x) for x in private] + [(3, x, x) for x in other] + [(4, None, ""), (5, "", "")]
    rows = pseudonymise(spark.createDataFrame(docs, "doc_id long, text string, replaced string").selectExpr("doc_id", "text", "replaced as value", "1 as replaced"), KEY).collect()
    once = {r.value: r.text[2:-4] for r in rows if r.doc_id == 1}
    for value, new in once.items():
        same = lambda x: re.sub("[a-z]", "a", re.sub("[0-9]", "0", x.split("@")[0]))
        assert new != value and (value == "10.20.30.40" or same(new) == same(value))
    assert luhn_sum(once["4242424242424242"]) % 10 == 0 and once["4242 4242 4242 4242"].replace(" ", "") == once["4242424242424242"]
    assert {r.value: r.text for r in rows if r.doc_id == 2} == {x: f"{new}, {new}" for x, new in once.items()}
    assert all(r.text == r.value and not r.replaced for r in rows if r.doc_id == 3)
    assert [(r.text, r.replaced) for r in rows if r.doc_id > 3] == [(None, []), ("", [])]
    assert {(r.replaced[0].start, r.replaced[0].end) for r in rows if r.doc_id == 1} == {(2, 2 + len(x)) for x in private}


def test_phone_numbers_and_dates_of_other_formats():
    phones = ["(017) 555-7713", "+44 20 7946 0958", "+33 1 23 45 67 89", "020 7946 0958", "01 23 45 67 89", "609-555-7932", "+5 555 555 5555", "(609) 555-7932", "+442079460958"]
    dates = ["31.12.1980", "12/31/1980", "31/12/1980", "1980/12/31", "31-12-1980", "1.2.1980"]
    for kind, values in (("phone", phones), ("date", dates)):
        for x in values:
            new, spans = pseudonymised(f"on {x}, then", KEY)
            assert spans == [{"kind": kind, "start": 3, "end": 3 + len(x)}], x
            assert new != f"on {x}, then" and pseudonymised(new, KEY)[1][0]["kind"] == kind
            assert x == "1.2.1980" or re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", f"on {x}, then")
    new = {x: pseudonymised(x, KEY)[0] for x in phones}
    assert re.sub(" ", "", new["+44 20 7946 0958"]) == new["+442079460958"]
    for x in ("32.12.1980", "13/32/1980", "1.2.3", "0.123456789", "1234567890", "555-7713"):
        assert pseudonymised(x, KEY) == (x, [])
    assert [x["kind"] for x in pseudonymised("01/02/2003 10:30", KEY)[1]] == ["date"]
    days = [f"{a:02}/{b:02}/1980" for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12 and max(a, b) <= 28]
    assert len({pseudonymised(x, KEY)[0] for x in days}) == len(days)


def test_every_kind_beside_every_other():
    values = {
        "4242424242424242": "card", "4242 4242 4242 4242": "card", "3782-822463-10005": "card", "1999-12-31": "date", "12/31/1980": "date", "31.12.1980": "date",
        "+1 (609) 555-7932": "phone", "020 7946 0958": "phone", "609-555-7932": "phone", "jo.72@mail3.example.com": "mail", "10.20.30.40": "address", "7": None, "12345": None,
    }
    alone = {x: pseudonymised(x, KEY)[0] for x in values}
    wrong = [
        (x, y, new) for x in values for y in values
        if (new := pseudonymised(f"from {x} {y} to", KEY)[0]) != f"from {alone[x]} {alone[y]} to"
    ]
    assert not wrong, wrong


def test_tables_of_numbers_stay():
    text = " ".join(str(x * 37 % 100) for x in range(500))
    assert pseudonymised(text, KEY) == (text, [])


def test_long_texts_take_linear_time():
    for text in ("0123456789abcdef" * 60_000, "a.b-" * 250_000, "1 " * 300_000):
        began = time.process_time()
        pseudonymised(text, KEY)
        assert time.process_time() - began < 10
