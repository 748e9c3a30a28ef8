"""Secret scans of documents through a trigram inverted index.

Every rule's regular expression is turned into a Boolean trigram query: alternatives of
trigrams that a match must contain. The index posts each text that holds a trigram of
some query; counting a text's postings per alternative intersects them, and only texts
with a complete alternative are searched for the rule. A rule without mandatory
trigrams is searched in all texts. Everything runs as Spark SQL expressions.

Null texts are read as empty; they and texts without secrets have no spans. Repeated rows
give a row each, null ids are kept, and other columns of the input are not read. Time grows with a
text's length and hardly more than in proportion to its secrets.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from re import _constants as op
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sets of characters up to this size are spelt out when trigrams are derived.
SPELT_OUT = 8
#: Elements of an array that are folded at a time.
CHUNK = 128


class Rule(NamedTuple):
    """A kind of secret; matches whose `group` is shorter than `at_least` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Assigned passwords and keys, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", ASSIGNMENT, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Private key blocks, and tokens that code hosts, chat services and web logins issue.
FURTHER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def _spelt(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, or None if they are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN:
        chars: set[str] = set()
        for part, x in value:
            codes = range(x, x + 1) if part is op.LITERAL else range(x[0], x[1] + 1) if part is op.RANGE else None
            if codes is None or len(codes) > SPELT_OUT:
                return None
            chars |= {chr(c).lower() for c in codes}
        return chars if len(chars) <= SPELT_OUT else None
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        once = _spelt_all(value[2])
        return None if once is None else once | {""}
    if kind is op.SUBPATTERN:
        return _spelt_all(value[-1])
    if kind is op.BRANCH:
        parts = [_spelt_all(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    return None


def _spelt_all(nodes: list[tuple]) -> set[str] | None:
    found = {""}
    for node in nodes:
        if (parts := _spelt(node)) is None:
            return None
        found = {a + b for a in found for b in parts}
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains whole; empty if there are none."""
    alternatives: list[set[str]] = [set()]
    runs = {""}

    def close() -> None:
        nonlocal alternatives, runs
        trigrams = [{run[i : i + 3] for i in range(len(run) - 2)} for run in runs]
        alternatives = [a | b for a in alternatives for b in trigrams]
        runs = {""}

    for node in regex.parse(pattern):
        if (parts := _spelt(node)) is None:
            close()
        else:
            runs = {a + b for a in runs for b in parts}
    close()
    least = [a for n, a in enumerate(alternatives) if not any(b < a or b == a and m < n for m, b in enumerate(alternatives))]
    return least if all(least) else []


def candidates(docs: DataFrame, rules: tuple[Rule, ...], key: str, text: str) -> DataFrame:
    """key, kinds: the rules whose trigram query a text answers."""
    queries = [(r.kind, n, t, len(a)) for r in rules for n, a in enumerate(trigram_query(r.pattern)) for t in sorted(a)]
    trigrams = F.array(*(F.lit(t) for t in sorted({q[2] for q in queries})))
    held = F.transform(F.array(F.lower(text)), lambda low: F.filter(trigrams, lambda t: F.contains(low, t)))[0]
    postings = docs.select(key, F.explode(held).alias("trigram"))
    rows = F.array(*(F.struct(*map(F.lit, q)) for q in queries)).cast("array<struct<kind:string,alternative:int,trigram:string,needed:int>>")
    query = docs.sparkSession.range(1).select(F.inline(rows))
    return (
        postings.join(F.broadcast(query), "trigram")  # as many rows as the rules have trigrams
        .groupBy(key, "kind", "alternative", "needed")
        .agg(F.count("*").alias("found"))
        .filter("found >= needed")
        .groupBy(key)
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _chunks(values: Column, of: Callable[[Column], Column]) -> Column:
    """`of` applied to every CHUNK elements of an array."""
    starts = F.filter(F.sequence(F.lit(0), F.size(values), F.lit(CHUNK)), lambda at: at < F.size(values))
    return F.transform(starts, lambda at: of(F.slice(values, at + 1, CHUNK)))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array, `merge` of all before it, from 0.

    An array that grows in a fold is copied at every step, so short chunks are folded first and then joined.
    """
    none = F.array().cast("array<int>")

    def add(seen: Column, x: Column) -> Column:
        return F.struct(merge(seen["total"], x).alias("total"), F.concat(seen["before"], F.array(seen["total"])).alias("before"))

    def join(seen: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["before"], lambda x: merge(seen["total"], x))
        return F.struct(merge(seen["total"], chunk["total"]).alias("total"), F.concat(seen["parts"], F.array(moved)).alias("parts"))

    folded = _chunks(values, lambda some: F.aggregate(some, F.struct(F.lit(0).alias("total"), none.alias("before")), add))
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<array<int>>").alias("parts"))
    return F.aggregate(folded, start, join, lambda seen: F.flatten(seen["parts"]))


def rule_spans(text: str, rule: Rule, order: int) -> Column:
    """Leftmost matches that do not overlap: array<struct<start, rank, stop, kind>>, by code points.

    What lies between the matches, and their own lengths, give their places.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sizes = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.transform(
            matches, lambda m: F.struct(F.length(m).alias("size"), F.length(F.regexp_extract(m, rule.pattern, rule.group)).alias("own"))
        ),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match["size"].alias("size"), match["own"].alias("own")),
    )

    def spans(all_sizes: Column) -> Column:
        before = running(F.transform(all_sizes, lambda x: x["gap"] + F.coalesce(x["size"], F.lit(0))), lambda a, b: a + b)
        placed = F.zip_with(
            all_sizes, before,
            lambda x, at: F.struct(
                (at + x["gap"]).alias("start"), F.lit(order).alias("rank"), (at + x["gap"] + x["size"]).alias("stop"),
                F.lit(rule.kind).alias("kind"), x["own"].alias("own"),
            ),
        )
        return F.transform(
            F.filter(placed, lambda s: s["own"] >= rule.at_least),
            lambda s: F.struct(*(s[field].alias(field) for field in ("start", "rank", "stop", "kind"))),
        )

    return F.transform(F.array(sizes), spans)[0]  # the sizes are needed twice but found once


def _searched(docs: DataFrame, others: list[str], rules: tuple[Rule, ...]) -> DataFrame:
    """text, `secrets`, and the other columns as c0, c1, ..., so that no name can clash."""
    named = [F.col(c).alias(f"c{n}") for n, c in enumerate(others)]
    keyed = docs.select(*named, "text", F.xxhash64("doc_id", "text").alias("_key"))
    indexed = [r.kind for r in rules if trigram_query(r.pattern)]
    found = keyed.join(candidates(keyed, rules, "_key", "text"), "_key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")
    spans = []
    for rank, rule in enumerate(rules):
        candidate = F.array_contains("kinds", rule.kind) if rule.kind in indexed else F.col("text").rlike(rule.pattern)
        spans.append(F.when(candidate, rule_spans("text", rule, rank)).otherwise(none))
    return found.select(*(f"c{n}" for n in range(len(others))), "text", F.array_sort(F.concat(*spans)).alias("secrets"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """doc_id, text and `secrets`: every rule's spans (start, rank, stop, kind), sorted by start and then rule."""
    return _searched(docs, ["doc_id"], rules).withColumnRenamed("c0", "doc_id")


def count_of(kind: str) -> Column:
    """How many of a row's secrets are of a kind."""
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def digest(spans: Column) -> Column:
    """`kind:start:stop` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def mask(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """The documents with every secret in `text` replaced by its kind in brackets; overlapping ones become one."""
    others = [c for c in docs.columns if c != "text"]
    text = F.col("text")

    def pieces(some: Column) -> Column:
        """The text from the end of the secrets before some of them to the end of these, masked."""
        begin, end = some[0]["before"], F.array_max(F.transform(some, lambda s: F.greatest(s["before"], s["stop"])))

        def masked(part: Column) -> Column:
            def piece(s: Column) -> Column:
                gap = F.substring(part, s["before"] - begin + 1, F.greatest(s["start"] - s["before"], F.lit(0)))
                sign = F.when(s["start"] >= s["before"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
                return F.concat(gap, sign)

            return F.array_join(F.transform(some, piece), "")

        return F.transform(F.array(F.substring(text, begin + 1, end - begin)), masked)[0]

    stops = F.transform("secrets", lambda s: s["stop"])
    placed = F.zip_with(
        "secrets", running(stops, F.greatest),
        lambda s, before: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), before.alias("before")),
    )
    rest = F.substring(text, F.array_max(stops) + 1, F.length(text))
    masked = F.transform(F.array(placed), lambda all_placed: F.array_join(_chunks(all_placed, pieces), ""))[0]
    text = F.when(F.size("secrets") > 0, F.concat(masked, rest)).otherwise(text).alias("text")
    place = {c: F.col(f"c{n}").alias(c) for n, c in enumerate(others)} | {"text": text}
    return _searched(docs, others, rules).select(*(place[c] for c in docs.columns))
