"""All addresses, numbers and credentials here are made up for the tests."""

import random
import re

import pytest

from ridelens.llm import pii

SCHEMA = "doc_id long, text string, spans string"


def plain_patterns(text):
    """The same rules as plain regular expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and pii.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (pattern, keep) in rules.items() for m in re.finditer(pattern, text) if keep(m.group())]


def test_patterns_equal_plain_expressions():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "x@y.z", ".", "1", "25", "256", "0300", "+1", " ", "-", "(555)", "_", "4111 1111 1111 1111", "1.2.3.4", "é", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pii.pattern_spans(text) == plain_patterns(text), text


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+1-", "1 ", "a1-", "@"])
def test_very_long_runs_take_linear_time(unit):
    text = unit * 200_000
    list(pii.candidates(text, pii.pattern_spans(text)))


def test_votes_look_at_the_whole_token():
    ends = ["1a2b3c4d5e6f", "abcdef123456"]
    mixed, plain = (next(pii.candidates("x" * 256 + end, []))[2] for end in ends)
    assert mixed[3] == 1 and plain[3] == 0


def test_credentials_are_learned_from_votes(spark):
    rng = random.Random(2)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(k, f"some words password={key(18)} and more", "c") for k in range(40)] + [(100 + k, f"order chapter-section-{k} of 1234567890123{k}", "c") for k in range(40)]
    rows += [(200, "mail me@example.com", "c"), (201, None, "c"), (202, "", "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = pii.fit(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.personal_data(docs, model).collect()}
    assert all(got[k] == [("credential", 20, 38)] for k in range(40))
    assert not any(got[100 + k] for k in range(40))
    assert got[200] == [("email", 5, 19)] and got[201] == got[202] == []
    clean = pii.without_personal_data(docs, model)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[3] == "some words password=[credential] and more" and texts[200] == "mail [email]" and texts[201] is None


def test_no_candidates(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = pii.fit(none)
    assert pii.personal_data(none, model).count() == 0
    assert pii.all_spans("key 0123456789abcdef0123 at 1.2.3.4", model) == [("ip", 28, 35)]
