"""Personal data in texts, with DataFrame functions only.

Strict patterns with checks give the base spans. Looser candidates, such as
card numbers with a typing error and access tokens, are judged by weak
supervision: a pattern, a gazetteer and a context labeler vote on every
candidate, expectation-maximisation over the counted votes estimates how far
each can be trusted, and the result trains a span classifier on the form of the
candidate and the words before it. Only tables of counts, whose size is fixed by the
kinds, votes and features, come to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.matches import BLOCK, let, placed

#: Possessive parts keep long texts from deep recursion; `\\G` lets a match begin where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])[A-Za-z0-9]{32,}+",
}
BASE = ("email", "ip", "card", "phone")
#: What a text must contain to be worth searching.
_SIGNS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]", "secret": "[A-Za-z0-9]{32}"}
#: First digits of the large card networks; reserved example domains; country codes in wide use.
_GAZETTEER = {
    "email": r"(?i)\.(com|org|net|edu|gov|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|255)",
    "card": r"^(4|5[1-5]|3[47]|6011|65)",
    "phone": r"^\+(1|33|34|44|49)\b",
    "secret": r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$",
}
#: Words that announce personal data, in English, German, French and Spanish.
_CONTEXT = r"(?i)\b(mail|contact|call|phone|tel|card|karte|carte|tarjeta|ip|host|token|key|secret|password|passwort)\b[^.\n]*$"
CONTEXT_CHARS = 30
THRESHOLD = 0.5
VOTES = ("pattern", "gazetteer", "context")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, "\\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(kind == "email")


def _worth_judging(kind: str, value: Column) -> Column:
    """Candidates that fail the check but may be personal data all the same."""
    if kind == "card":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(13, 19)
    return F.lit(kind == "secret")


def _spans(text: Column, kind: str) -> Column:
    """All candidates of one kind with their places, votes and features."""
    rank = list(PATTERNS).index(kind)

    def judged(span: Column) -> Column:
        value, valid = span["value"], _valid(kind, span["value"])
        context = span["before"].rlike(_CONTEXT)
        return F.struct(
            span["start"].alias("start"),
            F.lit(rank).alias("rank"),
            span["stop"].alias("stop"),
            F.lit(kind).alias("kind"),
            valid.alias("base"),
            F.concat(F.when(valid, "1").otherwise("-" if kind == "secret" else "0"), F.when(value.rlike(_GAZETTEER[kind]), "1").otherwise("0"), F.when(context, "1").otherwise("-")).alias("votes"),
            F.concat_ws(" ", F.lit(kind), F.least(F.length(value), F.lit(64)).cast("string"), F.substring(value, 1, 1), context.cast("string")).alias("form"),
        )

    found = F.transform(F.filter(placed(text, PATTERNS[kind], CONTEXT_CHARS), lambda s: _valid(kind, s["value"]) | _worth_judging(kind, s["value"])), judged)
    return F.when(text.rlike(_SIGNS[kind]), found).otherwise(F.array().cast("array<struct<start:long,rank:int,stop:long,kind:string,base:boolean,votes:string,form:string>>"))


def candidates(text: Column) -> Column:
    """Base spans and looser candidates of a text, in order."""
    return F.array_sort(F.concat(*(_spans(F.coalesce(text, F.lit("")), kind) for kind in PATTERNS)))


def reliabilities(counts: dict[str, float], rounds: int = 50) -> dict[str, float]:
    """Chance that a candidate with these votes is personal data, by expectation-maximisation.

    `counts` says how many candidates got each string of votes: 1 for, 0
    against, - for none. Labelers err independently, at rates of their own.
    """
    share, right = 0.5, [[0.8, 0.8] for _ in VOTES]
    belief: dict[str, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for (hit, pass_), vote in zip(right, votes, strict=True):
                if vote != "-":
                    yes *= hit if vote == "1" else 1 - hit
                    no *= 1 - pass_ if vote == "1" else pass_
            belief[votes] = yes / (yes + no)
        share = (1 + sum(n * belief[v] for v, n in counts.items())) / (2 + sum(counts.values()))
        for i in range(len(VOTES)):
            cast = [(v[i] == "1", n, belief[v]) for v, n in counts.items() if v[i] != "-"]
            # Eight cases of ten in favour of each labeler, so that none is turned round.
            right[i] = [(8 + sum(n * b for yes, n, b in cast if yes)) / (10 + sum(n * b for _, n, b in cast)), (8 + sum(n * (1 - b) for yes, n, b in cast if not yes)) / (10 + sum(n * (1 - b) for _, n, b in cast))]
    return belief


def fit(docs: DataFrame) -> dict[str, float]:
    """Learn from all `docs` (text) how likely each form of candidate is personal data.

    A form joins the kind, length, first character and context of a span. The
    classifier is naive Bayes over these four, trained on the beliefs that the
    votes lead to.
    """
    spans = docs.select(F.explode(candidates(F.col("text"))).alias("s")).groupBy("s.votes", "s.form").count().collect()
    counts: dict[str, float] = defaultdict(float)
    for row in spans:
        counts[row["votes"]] += row["count"]
    belief = reliabilities(counts)
    seen = [defaultdict(lambda: [1.0, 1.0]) for _ in range(4)]
    total = [1.0, 1.0]
    for row in spans:
        for weight, side in ((belief[row["votes"]], 1), (1 - belief[row["votes"]], 0)):
            total[side] += weight * row["count"]
            for table, value in zip(seen, row["form"].split(" "), strict=True):
                table[value][side] += weight * row["count"]
    odds = {}
    for form in {row["form"] for row in spans}:
        parts = [table[value] for table, value in zip(seen, form.split(" "), strict=True)]
        odds[form] = math.log(total[1] / total[0]) + sum(math.log(yes / total[1]) - math.log(no / total[0]) for no, yes in parts)
    return {form: 1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for form, x in odds.items()}


def with_spans(docs: DataFrame, model: dict[str, float], text: str = "text") -> DataFrame:
    """`docs` with the personal data of column `text` in a new column `spans`, in order.

    Each span has start and stop in code points (stop exclusive), kind and
    base. Base spans pass the strict patterns and always stay; the others are
    those that the classifier accepts. Null and empty texts have none.
    """
    accepted = sorted(form for form, chance in model.items() if chance >= THRESHOLD)
    found = F.filter(candidates(F.col(f"`{text}`")), lambda s: s["base"] | s["form"].isin(accepted))
    return docs.withColumn("spans", found)


def _masked(text: Column, spans: Column) -> Column:
    """`text` with each run of overlapping `spans` replaced by the kind of its first.

    A span is masked from the furthest stop before it. These stops, and the
    text between them, are taken a block of spans at a time, so the time for
    many spans in one long text does not grow with their square.
    """
    none = F.lit(0).cast("long")

    def cut(value: Column, start: Column, stop: Column) -> Column:
        return F.substring(value, start.cast("int") + 1, (stop - start).cast("int"))

    def mask(block: Column, start: Column) -> Column:
        """The text from `start`, the furthest stop so far, to the furthest stop of `block`."""

        def step(done: Column, s: Column, part: Column) -> Column:
            piece = F.concat(cut(part, done["at"] - start, s["start"] - start), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.concat(done["out"], F.when(s["start"] >= done["at"], piece).otherwise("")).alias("out"))

        first = F.struct(start.alias("at"), F.lit("").alias("out"))
        return let(cut(text, start, block["stop"]), lambda part: F.aggregate(block["spans"], first, lambda done, s: step(done, s, part), lambda done: done["out"]))

    def block(first: Column) -> Column:
        part = F.slice(spans, first + 1, F.lit(BLOCK))
        return F.struct(part.alias("spans"), F.array_max(F.transform(part, lambda s: s["stop"])).alias("stop"))

    def all_masked(blocks: Column) -> Column:
        stops = F.aggregate(blocks, F.array(none), lambda done, b: F.concat(done, F.array(F.greatest(F.element_at(done, -1), b["stop"]))))
        return let(stops, lambda at: F.concat(F.array_join(F.transform(blocks, lambda b, i: mask(b, F.get(at, i))), ""), cut(text, F.element_at(at, -1), F.length(text))))

    firsts = F.sequence(F.lit(0), F.size(spans) - 1, F.lit(BLOCK))
    return F.when(F.size(spans) > 0, let(F.transform(firsts, block), all_masked)).otherwise(text)


def redacted(docs: DataFrame, model: dict[str, float], text: str = "text") -> DataFrame:
    """`docs` with every span of personal data in column `text` replaced by its kind, as in `<EMAIL>`.

    Spans that overlap are replaced as one, by the kind of the first. All columns are kept.
    """
    marked = with_spans(docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text")), model)
    clean = _masked(F.col("text"), F.col("spans"))
    return marked.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
