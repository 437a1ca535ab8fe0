"""Phrases, against counting every run of words, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from chatlake.llm import collocations


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = []
    for lang, f in counts.items():
        n = sum(k for p, k in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= often[p[i:j]]}
        ranked = []
        for p in often.keys() - inner:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [collocations.GROUP_SUFFIXES, 40])
def test_phrases_equal_counting_every_run(spark, size):
    """A small group size makes frequent openings outgrow their group."""
    chance = random.Random(3)
    words = ["a", "B", "c", "É", "d.e", "f.", "g\t", "\n", "h,", "i\xa0j", "x y"]
    rows = [(" ".join(chance.choice(words) for _ in range(chance.randrange(60))), chance.choice(["en", "de", None, "und"]), "p") for _ in range(250)]
    rows += [(None, "en", "p"), ("", None, "p"), *[("one two three four five six", "xx", "p")] * 7]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string")
    assert sorted(map(tuple, collocations.collocations(docs, 5, 30, size).collect())) == plain(rows, 5, 30)


def test_no_documents_and_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("a b c", "en")], "text string, lang string")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    """Counts as a very large corpus would give them."""
    a, left, right, total = 3 * 10**12 + 1, 4 * 10**12 + 3, 5 * 10**12 + 7, 10**13 + 9
    phrases = spark.createDataFrame([([1, 2], "en", "x y", a)], "words array<long>, lang string, phrase string, a long")
    counts = spark.createDataFrame([([1], left), ([2], right)], "words array<long>, n long")
    totals = spark.createDataFrame([("en", total)], "lang string, total long")
    assert collocations._scored(phrases, counts, totals).first().score == 1000 * a * total // (left * right)
