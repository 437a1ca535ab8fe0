"""Secrets in texts, found through a trigram index, with DataFrame functions only.

Every rule is a regular expression. The literal parts that all its matches
contain become a Boolean query over trigrams: each part must occur, in one of
its spellings, with all trigrams of that spelling. The index lists, for every
trigram that some rule asks for, the documents that have it. Intersecting these
postings leaves few documents per rule, and only those are searched. A rule
without such a part, like a run of hexadecimal digits, is searched everywhere.
"""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.matches import placed
from chatlake.plans.storage import table_stager


class Rule(NamedTuple):
    """A kind of secret: what it looks like, and how long a match's `group` is at least."""

    pattern: str
    least: int = 0
    group: int = 0


RULES = {
    "assign": Rule(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": Rule(r"AKIA[A-Z0-9]+", 20),
    "hex": Rule(r"[0-9a-f]{24,}"),
    "private_key": Rule(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    "web_token": Rule(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    "code_host": Rule(r"gh[opsur]_[A-Za-z0-9]{36,}"),
    "chat_bot": Rule(r"xox[abp]-[A-Za-z0-9-]{10,}"),
}
#: The rules that count as certain; the others are searched in addition.
BASE = ("assign", "access", "hex")
#: Spellings of one literal part at most; a part with more is cut in two.
SPELLINGS = 16

_SPAN = "array<struct<start:long,rank:int,stop:long,kind:string,base:boolean>>"


def _spellings(items) -> set[str] | None:
    """All texts, in lower case, that a parsed pattern matches; None if they are too many."""
    found = {""}
    for op, value in items:
        if op is ops.LITERAL:
            part = {chr(value).lower()}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            part = {chr(char).lower() for _, char in value}
        elif op is ops.SUBPATTERN:
            part = _spellings(value[3])
        elif op is ops.BRANCH:
            options = [_spellings(option) for option in value[1]]
            part = None if None in options else set().union(*options)
        elif op is ops.MAX_REPEAT and value[1] == 1:
            part = _spellings(value[2])
            part = part if part is None or value[0] else part | {""}
        else:
            part = None
        if part is None or len(found) * len(part) > SPELLINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What the lower-case text around every match of `pattern` contains.

    Of each inner list, at least one set of trigrams occurs as a whole. An
    empty result means that the pattern has no such part.
    """
    parts, part = [], {""}
    for item in _parser.parse(pattern):
        options = _spellings([item])
        longer = _spellings([item]) and {a + b for a, b in product(part, options)}
        if longer and len(longer) <= SPELLINGS:
            part = longer
        else:
            parts.append(part)
            part = options or {""}
    needed = [p for p in [*parts, part] if min(map(len, p)) >= 3]
    return [[{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(p)] for p in needed]


def trigram_index(docs: DataFrame, trigrams: set[str]) -> DataFrame:
    """Postings (trigram, row): which rows of `docs` (doc_id, text) contain which of `trigrams`, in any case.

    `row` is a hash of the id and the text. Rows that share it are searched alike.
    """
    low = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.lower("text").alias("low"))
    present = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in sorted(trigrams))))
    return low.select(F.explode(present).alias("trigram"), "row")


def rows_to_search(index: DataFrame, queries: dict[str, list[list[set[str]]]]) -> DataFrame:
    """(row, kinds): the rows whose postings satisfy the trigram query of each kind."""
    columns = ("kind", "parts", "part", "spelling", "size", "trigram")
    terms = [
        F.struct(*(F.lit(v).alias(c) for c, v in zip(columns, (kind, len(parts), i, j, len(spelling), trigram), strict=True)))
        for kind, parts in queries.items()
        for i, part in enumerate(parts)
        for j, spelling in enumerate(part)
        for trigram in sorted(spelling)
    ]
    terms = index.sparkSession.range(1).select(F.inline(F.array(*terms)))
    # Dealt by row once, all three steps work where the postings are.
    hits = index.join(terms, "trigram").repartition("row")
    spelled = hits.groupBy("row", "kind", "parts", "part", "spelling", "size").count().where("count >= size")
    kinds = spelled.groupBy("row", "kind", "parts").agg(F.count_distinct("part").alias("found")).where("found = parts")
    return kinds.groupBy("row").agg(F.collect_set("kind").alias("kinds"))


def _secrets(text: Column, kind: str, rank: int) -> Column:
    rule = RULES[kind]
    found = placed(text, rule.pattern)
    if rule.least:
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(found, lambda s: F.struct(s["start"], F.lit(rank), s["stop"], F.lit(kind), F.lit(kind in BASE))).cast(_SPAN)


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id, text and `spans`, the secrets in it, for every row of `docs`.

    A span has start, stop (exclusive, in code points), kind and base; spans
    are in order and those of different kinds may overlap. A null or empty text has none.
    Rows that repeat an id are each searched. Other columns are left out.
    """
    queries = {kind: trigram_query(rule.pattern) for kind, rule in RULES.items()}
    indexed = {kind: query for kind, query in queries.items() if query}
    stage = table_stager(docs.sparkSession, "secrets")
    docs = docs.select("doc_id", "text")
    index = stage(trigram_index(docs, {t for query in indexed.values() for part in query for spelling in part for t in spelling}))
    # A stored table has a known size, so Spark copies it to all tasks only when it is small.
    rows = stage(rows_to_search(index, indexed))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text")).join(rows, "row", "left")
    text, none = F.coalesce("text", F.lit("")), F.array().cast(_SPAN)
    spans = []
    for rank, kind in enumerate(RULES):
        wanted = F.array_contains("kinds", kind) if kind in indexed else text.rlike(RULES[kind].pattern)
        spans.append(F.when(wanted, _secrets(text, kind, rank)).otherwise(none))
    return docs.select("doc_id", "text", F.array_sort(F.concat(*spans)).alias("spans"))
