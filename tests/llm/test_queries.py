"""Every named analysis of stored corpus tables, against plain Python over the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatlake.llm import credentials, queries
from tests.llm.test_credentials import plain


def test_secrets_of_stored_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.secrets(spark, folder)
    assert found.columns == ["doc_id", *(f"n_{k}" for k in credentials.BASE), "base_sha256", "spans"]
    some = 0
    for row in found.collect():
        spans = plain(texts[row.doc_id])
        base = [s for s in spans if s[4]]
        listed = lambda spans: ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind, _ in spans)
        assert row.spans == listed(spans) and row.base_sha256 == hashlib.sha256(listed(base).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in credentials.BASE] == [sum(s[3] == k for s in base) for k in credentials.BASE]
        some += bool(base)
    assert some


def _digits(value: str) -> list[int]:
    return [int(c) for c in value if c in "0123456789"]


def _card(value: str) -> bool:
    digits = _digits(value)[::-1]
    return 12 <= len(digits) <= 19 and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: all(int(part) <= 255 for part in value.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", _card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}


def test_personal_data_of_stored_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    some = 0
    for row in queries.personal_data(spark, folder).collect():
        found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, valid)) in enumerate(PERSONAL.items()) for m in re.finditer(pattern, texts[row.doc_id]) if valid(m[0])]
        base = [f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(found)]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(",")) and [row[f"n_{k}"] for k in PERSONAL] == [sum(f[3] == k for f in found) for k in PERSONAL]
        some += bool(base)
    assert some


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()}


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def _smallest_reachable(links: dict[int, set[int]]) -> dict[int, int]:
    root = {i: i for i in links}
    while (better := {i: min(root[j] for j in (i, *links[i])) for i in links}) != root:
        root = better
    return root


def test_token_digests_equal_the_library(spark, folder, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    expected = set()
    for i, row in documents.items():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected.add((i, len(ids), _digest(" ".join(map(str, ids))), _digest(library.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in queries.token_round_trip(spark, folder).collect()} == expected


def test_repeated_passages_equal_brute_force(spark, folder, documents):
    first: dict[tuple, int] = {}
    expected, cut = set(), 0
    for i, row in documents.items():
        words, gone = _words(row.text), set()
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        for k, window in enumerate(windows):
            if first.setdefault(window, i) < i:
                gone.update(range(k, k + 13))
        expected.add((i, len(words), len(gone), _digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
        cut += len(gone)
    assert cut and {tuple(r) for r in queries.repeated_passages(spark, folder).collect()} == expected


def test_near_copies_equal_brute_force(spark, folder, documents):
    lower = {c: chr(c + 32) for c in range(ord("A"), ord("Z") + 1)}
    sets = {}
    for i, row in documents.items():
        words = _words((row.text or "").translate(lower))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    links = {i: {j for j in sets if i != j and a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j])} for i, a in sets.items()}
    root = _smallest_reachable(links)
    assert any(links.values())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in queries.near_copies(spark, folder).collect()} == {(i, len(sets[i]), root[i]) for i in sets}


def test_vectors_equal_brute_force(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    usable = {i: np.array(e, float) for i, e in rows.items() if e and None not in e and np.isfinite(e).all() and any(e)}
    cosine = {i: {j: float(a @ b / np.sqrt((a @ a) * (b @ b))) for j, b in usable.items() if j != i and len(a) == len(b)} for i, a in usable.items()}
    links = {i: {j for j, c in cosine.get(i, {}).items() if c >= 0.9} for i in rows}
    root = _smallest_reachable(links)
    found = queries.near_duplicate_vectors(spark, folder).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {(i, len(links[i]), root[i], root[i] == i) for i in rows}
    nearest = defaultdict(dict)
    for r in queries.nearest_vectors(spark, folder).collect():
        assert abs(r.score - cosine[r.query_id][r.vec_id]) < 1e-12
        nearest[r.query_id][r.rank] = r.score
    assert nearest.keys() == {i for i in usable if i % 50 == 0}
    best = {i: sorted(cosine[i].values(), reverse=True)[:5] for i in nearest}
    assert all(list(map(found.get, range(1, 6))) == sorted(found.values(), reverse=True) for found in nearest.values())
    hits = sum(score >= best[i][-1] - 1e-12 for i, found in nearest.items() for score in found.values())
    assert hits >= 0.9 * sum(map(len, best.values()))


def test_archived_pages_equal_brute_force(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").orderBy("page_id").collect()}
    first: dict[bytes, int] = {}
    expected = set()
    for i, data in pages.items():
        response = first.setdefault(data, i) if len(data) >= 100 else i
        expected.add((i, len(data), hashlib.sha256(data).hexdigest(), "response" if response == i else "revisit", None if response == i else response))
    assert {tuple(r) for r in queries.archived_pages(spark, folder).collect()} == expected


def test_mix_takes_whole_documents_near_the_targets(spark, folder, documents):
    found = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    sizes = {i: len(_words(row.text)) for i, row in documents.items()}
    of_source, taken = Counter(), Counter()
    for i, row in documents.items():
        of_source[row.source] += sizes[i]
        taken[row.source] += found[i].taken
    targets = {documents[i].source: r.target for i, r in found.items()}
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    for i, row in found.items():
        source = documents[i].source
        assert (row.size, row.source_size) == (sizes[i], of_source[source]) and row.target <= 2 * row.source_size + 1e-6
        assert row.taken in {0, row.size, 2 * row.size}
    # A mix takes whole documents, so it can miss a target by the largest one.
    largest = {s: max(sizes[i] for i in sizes if documents[i].source == s) for s in targets}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)


def test_predictions_cover_every_document(spark, folder, documents):
    toxic = {r.doc_id: r for r in queries.toxic_documents(spark, folder).collect()}
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert toxic.keys() == languages.keys() == documents.keys()
    learned = {row.lang for i, row in documents.items() if not _held_out(i)} - {None}
    for i, row in documents.items():
        assert toxic[i].held_out == languages[i].held_out == _held_out(i)
        assert 0 <= toxic[i].score <= 1 and toxic[i].predicted == (toxic[i].score >= 0.3)
        letters = any(c.isalpha() for c in row.text or "")
        assert 0 <= languages[i].score <= 1 and (languages[i].lang_pred in learned if letters else languages[i].lang_pred == "und")


def test_phrase_scores_follow_from_their_counts(spark, folder, documents):
    words = Counter()
    for row in documents.values():
        words[row.lang or "und"] += len(re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", row.text or ""))
    ranked = defaultdict(list)
    for r in queries.phrases(spark, folder).orderBy("lang", "rank").collect():
        assert r.n == words[r.lang] and r.a >= 100 and 2 <= len(r.phrase.split(" ")) <= 5 and r.score == 1000 * r.a * r.n // (r.l * r.r)
        ranked[r.lang].append((r.rank, (-r.score, -r.a, r.phrase.encode())))
    for rows in ranked.values():
        assert [rank for rank, _ in rows] == list(range(1, len(rows) + 1)) and [key for _, key in rows] == sorted(key for _, key in rows)
