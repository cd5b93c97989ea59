"""Secrets against the same rules run over every text in plain Python. All credentials here are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from fleetkit.llm.secrets import GAP, RULES, Rule, mandatory_trigrams, secret_spans


def plain_spans(text, rules=RULES):
    found = [(m.start(), order, m.end(), r.kind) for order, r in enumerate(rules)
             for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def found(df):
    return [(r["doc_id"], [tuple(s) for s in r["secrets"]]) for r in df.orderBy("doc_id").collect()]


# Made-up credentials and near misses.
TEXTS = [
    None, "", "nothing to see", "password: hunter2", "password: hunter2hunter2", 'Api_Key = "abcd1234efgh"',
    "apikey:abcdefgh API-KEY=abcdefgh", "token: token: abcdefghij", "secret=token=abcdefgh", "é😀 SECRET = 'zzzzzzzzz' é",
    "AKIAABCDEFGHIJKL AKIASHORT akiaabcdefghijkl", "AKIAAKIAAKIAAKIA0", "0" * 31, "0" * 32 + "g" + "f" * 40,
    "token=" + "ab12" * 10 + " passwd=" + "cd34" * 10, "-----BEGIN RSA PRIVATE KEY-----\nMIIB",
    "ghp_" + "a1B2" * 10, "xoxb-123456789012-abc", "see https://user:letmein@host.example/path",
    "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl", "passwor d: abcdefghijk", "pas ass ssw swo wor ord: abcdefghijk",
]


def test_same_as_every_rule_on_every_text(documents):
    assert found(secret_spans(documents(TEXTS))) == [(i, plain_spans(t)) for i, t in enumerate(TEXTS)]


def test_random_texts(documents):
    rng = random.Random(2)
    pieces = ["password", "Secret", "token", "api_key", "apikey", "AKIA", "akia", "=", ":", " ", '"', "'", "\n", "é", "😀",
              "abcdef01", "0123456789abcdef" * 2, "XYZ", "://", "@", "eyJ", "."]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    assert found(secret_spans(documents(texts))) == [(i, plain_spans(t)) for i, t in enumerate(texts)]


def test_every_match_holds_one_set_of_trigrams():
    matches = [text[start:end] for text in TEXTS for start, end, _ in plain_spans(text)]
    for rule in RULES:
        for match in matches:
            if re.search(rule.pattern, match):
                assert any(all(t in match.lower() for t in s) for s in mandatory_trigrams(rule.pattern)), (rule, match)


@pytest.mark.parametrize("pattern, expected", [
    ("abcd", [{"abc", "bcd"}]), ("ab+c", [set()]), ("(abc|xyz)1?", [{"abc"}, {"xyz"}]), ("(abc|.)", [set()]),
    ("a[bc]d", [{"abd"}, {"acd"}]), ("x*abc", [{"abc"}]), ("(abc){2,}", [{"abc"}]), ("[a-z]+", [set()])])
def test_trigrams_of_an_expression(pattern, expected):
    assert [set(s) for s in mandatory_trigrams(pattern)] == expected and GAP not in str(expected)


def test_repeated_rows_null_keys_and_a_column_of_the_same_name(spark):
    rows = [(None, "token=abcdefgh", 1), (None, "token=abcdefgh", 1), (1, None, 2), (2, "key", None)]
    df = secret_spans(spark.createDataFrame(rows, "doc_id long, text string, secrets int"))
    assert df.columns == ["doc_id", "text", "secrets"]
    assert found(df) == [(None, [(0, 14, "assign")])] * 2 + [(1, []), (2, [])]


def test_rules_without_trigrams_and_empty_table(documents):
    digits = [Rule("digits", "[0-9]{4,}")]
    assert found(secret_spans(documents(["a 12345", "12"]), rules=digits)) == [(0, [(2, 7, "digits")]), (1, [])]
    assert secret_spans(documents(["a"]).limit(0)).count() == 0


def test_very_long_text_with_many_secrets(documents):
    text = "some words before " * 1000 + "token=abcdefgh1234 " * 20_000
    start = time.monotonic()
    assert found(secret_spans(documents([text])))[0][1] == plain_spans(text)
    assert time.monotonic() - start < 60
