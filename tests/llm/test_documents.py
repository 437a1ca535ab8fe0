"""Corpus operators on documents, against brute force on small rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chatlake.llm import bpe, language, mixing, passages, private_data, shingle_join, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string"


def made_up(seed: int, rows: int = 60) -> list[tuple]:
    """Texts of few distinct words with copies, near copies, nulls, empty texts and repeated rows."""
    chance = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["Éa", "x y", "😂", "A", "a"]
    texts: list = [None, "", " \t\n", "one", "One", "two words", "a b c"]
    while len(texts) < rows:
        old = (chance.choice(texts) or "").split(" ")
        if chance.random() < 0.5 and len(old) > 20:
            old[chance.randrange(len(old))] = chance.choice(vocabulary)
            texts.append(" ".join(old))
        else:
            texts.append(" ".join(chance.choice(vocabulary) for _ in range(chance.choice([3, 30, 200]))))
    docs = [(i, t, chance.choice(["a", "b", "é", None]), "en") for i, t in enumerate(texts)]
    return [*docs, docs[-1], (None, texts[-1], "a", None)]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return made_up(request.param)


def test_removed_passages_match_brute_force(spark, rows):
    first: dict = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12) if i is not None else ():
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, i), i)
    expected = []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12) if i is not None else ():
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.append((i, len(words), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = passages.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_words, r.kept) for r in found), key=repr) == sorted(expected, key=repr)


def test_groups_held_in_memory_do_not_grow_with_the_input(spark, rows, monkeypatch):
    monkeypatch.setattr(passages, "PART_WINDOWS", 50)
    monkeypatch.setattr(shingle_join, "BUNDLE_BYTES", 6400)
    docs = spark.createDataFrame(rows, SCHEMA)
    n_windows = sum(max(0, len(WORD.findall(text or "")) - 12) for _, text, *_ in rows)
    assert n_windows / passages.part_count(docs) <= 50
    lists = spark.range(20_000).selectExpr("xxhash64(id div 2) AS list", "id AS doc", "100L AS n")
    assert max(r["count"] for r in shingle_join.bundled(lists).groupBy("bundle").count().collect()) < 200
    test_removed_passages_match_brute_force(spark, rows)
    test_near_copies_match_brute_force(spark, rows)


def test_near_copies_match_brute_force(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    ids = sorted(i for i in sets if i is not None)
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = shingle_join.near_copies(spark.createDataFrame(rows, SCHEMA)).distinct().collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert any(root[i] != i for i in ids)


def test_tokens_equal_the_library_and_decode(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = bpe.encoded(spark.createDataFrame(rows, SCHEMA), path)
    docs = bpe.decoded(bpe.decoded(docs, path, as_tokens=True), path, text="plain")
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.plain.replace(" ", "") == "".join((row.text or "").lower().split())


def test_long_words_stream_with_bounded_lookahead():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    text = "".join(random.Random(3).choices("aeinorsth", k=20_000))
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert list(encoder.stream(text[i : i + 7].encode() for i in range(0, len(text), 7))) == expected
    assert np.frombuffer(next(encoder.encode([text])), np.int32).tolist() == expected


def test_token_ids_of_a_batch_are_held_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    texts = pa.array(["some words that repeat " * 2000] * 400)
    tracemalloc.start()
    try:
        ids = bpe.id_lists(encoder, texts)
        assert len(ids) == 400 and tracemalloc.get_traced_memory()[1] < 1.5 * ids.nbytes
    finally:
        tracemalloc.stop()


def test_mix_reaches_targets_and_reruns_agree(spark):
    docs = [(i, "word " * (1 + i % 7), ["a", "b", "c", None][min(i % 9, 3)], None) for i in range(900)]
    df = spark.createDataFrame([*docs, (900, None, "empty", None)], SCHEMA)
    found = mixing.mixed(df).collect()
    assert sorted(found) == sorted(mixing.mixed(df).collect())
    total = sum(r.size for r in found)
    targets = {r.source: r.target for r in found}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6
    for source, target in targets.items():
        taken = sum(r.size * r.copies for r in found if r.source == source)
        assert abs(taken - target) <= 0.02 * target + 7
    copies = mixing.mix_documents(df)
    assert copies.columns == df.columns
    assert copies.count() == sum(r.copies for r in found)


def test_personal_data_spans_and_masks(spark):
    # Numbers and addresses are made up for the test.
    text = "é mail a.b@mail.example.com, ip 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 call +1 (234) 555-0100."
    df = spark.createDataFrame([(1, text, None, None), (2, None, None, None), (3, "", None, None)], SCHEMA)
    found = {r.doc_id: [(s.kind, text[s.start : s.stop]) for s in r.spans if s.base] for r in private_data.with_spans(df, {}).collect()}
    assert found == {1: [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-0100")], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in private_data.redacted(df, {}).collect()}
    assert masked == {1: "é mail <EMAIL>, ip 10.0.0.256 or <IP>; card <CARD> call <PHONE>.", 2: None, 3: ""}


def test_overlapping_personal_data_is_masked_whole(spark):
    # Numbers and addresses are made up for the test.
    texts = ["call +1 202 555 0147info@example.com now", "+1 202 555 0147info@example.com, a@example.org", "ip 10.0.0.25@example.com"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in private_data.redacted(df, {}).orderBy("doc_id").collect()]
    assert masked == ["call <PHONE> now", "<PHONE>, <EMAIL>", "ip <EMAIL>"]


def test_masking_many_spans_of_one_text(spark):
    # Made-up addresses and numbers; every third pair overlaps, so that masks also join across blocks of spans.
    parts = [f"+1 202 555 {i:04}info@example.com" if i % 3 else f"ü a{i}@example.org" for i in range(1000)]
    masked = ["<PHONE>" if i % 3 else "ü <EMAIL>" for i in range(1000)]
    df = spark.createDataFrame([(1, " ; ".join(parts) + " end"), (2, " ; ".join(parts[:64]))], "doc_id long, text string")
    found = {r.doc_id: r.text for r in private_data.redacted(df, {}).collect()}
    assert found == {1: " ; ".join(masked) + " end", 2: " ; ".join(masked[:64])}


def test_votes_outweigh_a_poor_labeler():
    belief = private_data.reliabilities({"111": 90, "110": 10, "000": 90, "001": 10})
    assert belief["111"] > 0.9 > belief["000"] and belief["110"] > 0.5 > belief["001"]


def test_lexicon_finds_misspellings_but_not_ordinary_words():
    lexicon = toxicity.Lexicon({"rotten": 5.0, "foul*": 4.0}, frozenset({"gotten"}))
    assert lexicon.weight("rotten") == 5.0
    assert all(lexicon.weight(w) == 4.0 for w in ("roten", "rottan", "rottten", "foulest"))
    assert not any(lexicon.weight(w) for w in ("gotten", "rote", "written", ""))
    assert lexicon.evidence('he said "rotten" again') < lexicon.evidence("he said rotten again")


def test_apostrophes_are_no_quotation_marks():
    lexicon = toxicity.Lexicon({"rotten": 5.0})
    assert lexicon.evidence("you’re a rotten liar and don’t know it") == 5.0
    assert lexicon.evidence("l’rotten, n’est-ce pas’") == 5.0 > lexicon.evidence("he’s ‘rotten’ again")


def test_toxicity_and_language_on_held_out_rows(spark):
    # Invented words stand for insults and for two languages.
    chance = random.Random(5)
    english, german = "the of and with house river".split(), "der und mit haus fluss nicht".split()
    docs, labels = [], []
    for i in range(400):
        words = chance.choices(english if i % 2 else german, k=30)
        if i % 5 == 0:
            words[3] = "blorgface"
        docs.append((i, " ".join(words), None, "en" if i % 2 else "de"))
        labels.append((i, int(i % 5 == 0)))
    df = spark.createDataFrame([*docs, (400, None, None, None), (401, "123 !", None, None)], SCHEMA)
    model = toxicity.fit(df, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.scored(df, model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(y) for i, y in labels)
    assert scores[400] < toxicity.THRESHOLD
    found = {r.doc_id: r.language.lang for r in language.identified(df, language.fit(df)).collect()}
    assert found == {i: lang for i, _, _, lang in docs} | {400: "und", 401: "und"}
    assert Counter(hashlib.sha256(t.encode()).hexdigest() for _, t, *_ in docs).most_common(1)[0][1] == 1


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        passages.without_repeats(empty),
        shingle_join.near_copies(empty),
        bpe.encoded(empty, path),
        mixing.mixed(empty),
        private_data.with_spans(empty, private_data.fit(empty)),
        toxicity.scored(empty, toxicity.fit(empty, labels)),
        language.identified(empty, language.fit(empty)),
    ):
        assert result.collect() == []


def _linked(rows, percent):
    """Smallest id reachable from each text by links of at least `percent`."""
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(max(1, len(t.split()) - 2))} for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_of_all_sizes_and_limits(spark):
    rng = random.Random(11)
    texts = []
    for size in (3, 9, 12, 21, 40, 90, 200, 700):
        base = [f"w{rng.randrange(30 if size < 50 else 4000)}" for _ in range(size)]
        texts += [" ".join(base[: size - cut]) for cut in (0, size // 30, size // 11, size // 9, size // 4)]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (60, 90, 100):
        found = {r.doc_id: r.component_id for r in shingle_join.near_copies(docs, percent=percent).collect()}
        assert found == _linked(rows, percent)


def test_copies_go_by_row_not_by_id(spark):
    """Made-up rows: an id that two texts share, a row that occurs twice, and texts without words."""
    text, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(50))
    rows = [(2, text), (1, text), (2, other), (3, "one"), (3, "one"), (None, text), (4, ""), (4, ""), (5, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, key long")
    kept = shingle_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, text), (2, other), (3, "one"), (4, ""), (4, ""), (5, None)])


def test_texts_just_below_the_limit_need_few_comparisons(spark, monkeypatch):
    """Made-up copies that each change another part of one text are closer to it than to each other."""
    words = [f"w{i}" for i in range(1000)]
    texts = [" ".join(words), *(" ".join([*words[: 20 * i], *(f"n{i}_{j}" for j in range(60)), *words[20 * i + 60 :]]) for i in range(40))]
    compared = []
    verified = shingle_join._verified
    monkeypatch.setattr(shingle_join, "_verified", lambda pairs, *args: compared.append(pairs.count()) or verified(pairs, *args))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in shingle_join.near_copies(docs, percent=88).collect()} == {0}
    assert sum(compared) < 3 * len(texts)


@pytest.mark.parametrize("list_text", [1 << 22, 20_000])
def test_large_groups_just_below_the_limit_are_not_listed_as_pairs(spark, monkeypatch, list_text):
    """Made-up texts that each change another part of a text not among them; a few have near copies of their own."""
    words = [f"w{i}" for i in range(1000)]
    # Two of them share 89.7 % of their shingles.
    changed = [[*words[:at], *(f"n{at}_{j}" for j in range(25)), *words[at + 25 :]] for at in range(5, 955, 30)]
    copies = dict(enumerate((3, 8, 8, 30), len(changed)))
    texts = [" ".join(t) for t in changed] + [" ".join(["new", *changed[i][1:]]) for i in copies.values()]
    listed = []
    candidates = shingle_join._candidates

    def counted(*args, **kwargs):
        found = candidates(*args, **kwargs)
        listed.append(found.count())
        return found

    monkeypatch.setattr(shingle_join, "_candidates", counted)
    monkeypatch.setattr(shingle_join, "LIST_TEXT", list_text, raising=False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_copies(docs).collect()}
    assert found == {i: i for i in range(len(changed))} | copies
    assert len(listed) == 2 and max(listed) < 3 * len(texts)


def test_mixing_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", i, i, i) for i in range(20)], "doc_id long, text string, source string, _copy long, rate long, row long")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and all(r.doc_id == r._copy == r.rate == r.row for r in mixed.collect())
