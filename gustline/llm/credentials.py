"""Credentials in documents, found through a trigram index.

For each rule's regular expression, the trigrams that any match must hold are
derived as a Boolean query: all trigrams of a word, or those of one of several
alternatives.  The index lists, for each document, which of the rules' trigrams
occur in it.  It is kept with the documents: postings are intersected where
the text lies, so only matches leave a task.  Regular expressions run on
the documents that a query lets through; a rule without a necessary trigram,
such as a long run of hexadecimal digits, scans every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.storage import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of credential: its pattern, and how long the group that holds it must be to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Runs of capitals and digits, or of hexadecimal digits, state their least length in the
# pattern: a shorter run has no match within it either way.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of further keys.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("slack", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("web_token", r"eyJ[0-9A-Za-z_-]{8,}\.eyJ[0-9A-Za-z_-]{8,}\.[0-9A-Za-z_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

# A query is a list of groups, all needed; a group is a set of alternatives; an alternative is a set of trigrams, all needed.
Query = list[frozenset[frozenset[str]]]
MOST_STRINGS = 32


def _trigrams(s: str) -> frozenset[str]:
    return frozenset(s[i : i + 3] for i in range(len(s) - 2))


def _strings(item: tuple) -> set[str] | None:
    """All strings that a part of a pattern can match, in lower case, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is op.BRANCH:
        parts = [_sequence_strings(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] == 1:
        part = _sequence_strings(value[2])
        return part and part | ({""} if value[0] == 0 else set())
    return None


def _sequence_strings(items) -> set[str] | None:
    found = {""}
    for item in items:
        part = _strings(item)
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any text matching the pattern holds; empty if none is necessary."""
    query, run = [], {""}

    def close() -> None:
        if all(len(s) > 2 for s in run):
            words = {_trigrams(s) for s in run}
            query.append(frozenset(w for w in words if not any(v < w for v in words)))

    for item in _parser.parse(pattern):
        part = _strings(item)
        if part is not None and len(run) * len(part) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, part)}
        else:
            close()
            run = part or {""}
    close()
    return query


def _holds(query: Query) -> Column:
    """Whether a document's index entry satisfies a query."""
    word = lambda trigrams: reduce(and_, [F.array_contains("trigrams", t) for t in sorted(trigrams)])
    return reduce(and_, [reduce(or_, [word(w) for w in sorted(group, key=sorted)]) for group in query], F.lit(True))


def _matches(rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches in ``text``, from the lengths of the matches and of what lies between them."""
    regex = F.lit(rule.pattern)
    between = F.transform(F.split("text", rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all("text", regex, F.lit(0)), F.length)
    kept = F.transform(F.regexp_extract_all("text", regex, F.lit(rule.group)), lambda s: F.length(s) >= rule.least)
    steps = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("size"), kept.alias("kept"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,kept:boolean>>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        begin = done.at + m.gap
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (begin + m["size"]).alias("end"), m.kept.alias("kept"))
        return F.struct((begin + m["size"]).alias("at"), F.concat(done.spans, F.array(span)).alias("spans"))

    return F.filter(F.aggregate(steps, start, step, lambda done: done.spans), lambda s: s.kept)


def find_credentials(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Documents (doc_id, text) with ``spans``: where each rule matches, by start, then in the rules' order.

    A span has start and end (in characters, end exclusive), kind and the
    rule's rank.  Matches of a rule are leftmost and do not overlap; those of
    different rules may.  A null text is an empty one.  Rows stay as they are, repeated ones too.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    needed = sorted({t for q in queries for group in q for word in group for t in word})
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("lower", F.lower("text"))
    indexed = texts.select(
        "doc_id", "text", F.array_compact(F.array(*[F.when(F.col("lower").contains(t), F.lit(t)) for t in needed])).alias("trigrams")
    )
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,kept:boolean>>")
    found = [
        F.when(_holds(q) & F.col("text").rlike(r.pattern), _matches(r, i)).otherwise(empty) for i, (r, q) in enumerate(zip(rules, queries))
    ]
    return indexed.select("doc_id", F.array_sort(F.flatten(F.array(*found))).alias("spans"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many credentials of each base kind it holds, and where all of them lie."""
    found = find_credentials(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
