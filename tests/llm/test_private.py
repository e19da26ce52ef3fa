"""Personal data: plain identifiers against simple regular expressions, and made-up disguised ones."""

import random
import re

import pytest

from hotcube.llm.private import KINDS, hidden_spans, personal_data, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def simple(text):
    def good(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return {k: [m.span() for m in re.finditer(p, text) if good(k, m[0])] for k, p in PATTERNS.items()}


def test_plain_spans_equal_a_plain_search():
    rng = random.Random(1)
    parts = ["a", "b.", "@", "@", "1", "22", ".", "-", " ", "+", "4111111111111111", "300", "%", "(", ")", "_", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert plain_spans(text) == simple(text), text


@pytest.mark.parametrize("text, kind, found", [  # made up for this test
    ("write to john.doe at example dot com today", "email", "john.doe at example dot com"),
    ("jane[at]site[dot]org", "email", "jane[at]site[dot]org"),
    ("аnn@ехample.com", "email", "аnn@ехample.com"),
    ("call plus one five five five one two three four five six seven now", "phone",
     "plus one five five five one two three four five six seven"),
    ("ｉｐ １０.０.０.１", "ip", "１０.０.０.１"),
    ("4111 1111 one one one one 1111", "card", "4111 1111 one one one one 1111"),
    ("ask jane at site.org now", "email", "jane at site.org"),
    ("ask jane at mail.x.site.org now", "email", "jane at mail.x.site.org"),
    ("ask jane (@) site.org now", "email", "jane (@) site.org"),
    ("ask jane[@]site.org now", "email", "jane[@]site.org"),
    ("ping one nine two dot one six eight dot one dot one now", "ip", "one nine two dot one six eight dot one dot one"),
    ("ping one dot two dot three dot four now", "ip", "one dot two dot three dot four"),
    ("ping 10 dot 0 dot 0 dot 1 now", "ip", "10 dot 0 dot 0 dot 1"),
])
def test_disguises_are_found_at_their_original_place(text, kind, found):
    spans = hidden_spans(text, plain_spans(text))[kind]
    assert [text[s:e] for s, e in spans] == [found]


def test_ordinary_words_are_left_alone():
    text = "We met at noon. At one point two of them looked at home, or at www.example.com.\nOne two three, and that was it."
    assert not any(hidden_spans(text, plain_spans(text)).values())


def test_very_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" * 150_000):
        plain_spans(text)


def test_rows(spark):
    rows = [(1, "a@b.co and 10.0.0.1"), (1, "a@b.co and 10.0.0.1"), (2, None), (None, ""), (3, "é x@y.de, bob at site dot org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r["f"] for r in docs.select(personal_data(docs.text).alias("f")).collect()]
    assert found[0] == found[1] and found[0]["plain"] == found[0]["spans"] == "email:0:6,ip:11:19"
    assert found[2]["spans"] == found[3]["spans"] == "" and all(found[2][f"n_{k}"] == 0 for k in KINDS)
    assert (found[4]["plain"], found[4]["spans"]) == ("email:2:8", "email:2:8,email:10:29")
    assert (found[4]["n_email"], found[4]["hidden_email"]) == (1, 1)
    assert docs.limit(0).select(personal_data(docs.text)).count() == 0
