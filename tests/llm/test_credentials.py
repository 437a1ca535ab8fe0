"""Secrets found through the trigram index, against plain regular expressions. All credentials are made up for the tests."""

import random
import re

from chatlake.llm import credentials


def plain(text: str | None) -> list[tuple]:
    found = []
    for rank, (kind, rule) in enumerate(credentials.RULES.items()):
        matches = re.finditer(rule.pattern, text or "", re.ASCII)
        found += [(m.start(), rank, m.end(), kind, kind in credentials.BASE) for m in matches if len(m[rule.group]) >= rule.least]
    return sorted(found)


def test_queries_hold_for_every_match():
    assert credentials.trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    assert credentials.trigram_query("[0-9a-f]{24,}") == []
    assert credentials.trigram_query("(abcd|xyz)?ab?c") == []
    assert credentials.trigram_query("(?i:toKen|key)=[a-z]+ END") == [[{"key", "ey="}, {"tok", "oke", "ken", "en="}], [{" en", "end"}]]


def test_secrets_equal_plain_search(spark):
    chance = random.Random(5)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "=", ": ", ' = "', "'", "AKIA" + "Q7" * 8, "AKIAX", "deadbeef" * 3, "0" * 23, "é", "😂", " ", "hunter22", "abc",
             "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18, "xoxb-12345-abcdef", "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln"]
    texts = [None, "", "secret: token: abcdefgh", "ſecret=abcdefgh", *("".join(chance.choice(parts) for _ in range(chance.choice([3, 12, 60]))) for _ in range(150))]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, texts[-1], "x"), (3, "token=abcdefgh", "x")], "doc_id long, text string, spans string")
    got = [(r.doc_id, r.text, [(s.start, s.rank, s.stop, s.kind, s.base) for s in r.spans]) for r in credentials.secrets(docs).collect()]
    assert len(got) == docs.count()
    assert all(spans == plain(text) for _, text, spans in got)
    assert {s[3] for *_, spans in got for s in spans} == set(credentials.RULES)


def test_many_secrets_in_one_text_and_no_text_at_all(spark):
    text = " ".join(f"token={i:08d}" for i in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [(s.start, s.stop) for s in credentials.secrets(docs).first().spans] == [(15 * i, 15 * i + 14) for i in range(3000)]
    assert credentials.secrets(docs.limit(0)).collect() == []
