"""Secrets in texts, found through a trigram index.

Every rule's regular expression is turned into a Boolean query over the
three-letter strings that any match must hold. Postings of these trigrams are
intersected per document; only documents that satisfy a rule's query are matched
against it. Rules without such trigrams are matched against every text where it
is first read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, functions as F

from scorebook.llm.storage import checkpointed, read, with_row_place, written


@dataclass(frozen=True)
class Rule:
    """A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
ROW = ("file", "place")  # together name a row, whatever its id
_BITMAP_BITS = 1 << 27
_MOST_VARIANTS = 64
_BREAK = "\n"  # stands between parts of a match that need not touch; no rule matches a line break


def _variants(parsed) -> set[str]:
    """Strings of literals that together cover every match, with a break where anything may stand."""
    found = {""}
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "SUBPATTERN":
            part = _variants(value[-1])
        elif name == "BRANCH":
            part = set().union(*map(_variants, value[1]))
        elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
            part = {""} | _variants(value[2])
        elif name == "MAX_REPEAT" and value[0] >= 1:
            part = {v + _BREAK for v in _variants(value[2])}
        else:
            part = {_BREAK}
        found = {a + b for a, b in product(found, part)}
        if len(found) > _MOST_VARIANTS:
            found = {_BREAK}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text with a match holds all of at least one set. Empty: no such query."""
    variants = _variants(re._parser.parse(pattern))
    sets = {frozenset(run[i:i + 3] for run in v.lower().split(_BREAK) for i in range(len(run) - 2)) for v in variants}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def _trigrams(lower: str, rules: Sequence[Rule]) -> Column:
    """The trigrams of ``rules`` that a lower-cased text holds."""
    wanted = sorted({t for rule in rules for trigrams in trigram_query(rule.pattern) for t in trigrams})
    return F.array_compact(F.array(*[F.when(F.col(lower).contains(t), F.lit(t)) for t in wanted])).cast("array<string>")


def candidates(held: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(file, place, kinds): the rules whose trigram query a row of ``held`` (file, place, trigrams) satisfies."""
    terms = []  # one row per rule, set and trigram; a text needs all bits of a set
    for rule in rules:
        for number, trigrams in enumerate(trigram_query(rule.pattern)):
            terms += [(t, rule.kind, number, 1 << k, (1 << len(trigrams)) - 1) for k, t in enumerate(sorted(trigrams))]
    values = ", ".join(f"('{t}', '{kind}', {number}, {bit}L, {full}L)" for t, kind, number, bit, full in terms)
    query = held.sparkSession.sql(f"SELECT * FROM VALUES {values} AS t(trigram, kind, number, bit, full)")
    postings = held.select(*ROW, F.explode("trigrams").alias("trigram"))
    return (postings.join(F.broadcast(query), "trigram")
            .groupBy(*ROW, "kind", "number", "full").agg(F.bit_or("bit").alias("bits")).where("bits = full")
            .groupBy(*ROW).agg(F.collect_set("kind").alias("kinds")))


def _only(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows that are not in ``wanted``, by a bitmap of row hashes that never exceeds 16 MB."""
    bit = F.pmod(F.xxhash64(*ROW), F.lit(_BITMAP_BITS))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap"))
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (position % 8).cast("int"))) != 0
    return (texts.withColumn("part", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmaps), "part").where(held)
            .drop("part", "bitmap"))


def _spans(rule: Rule, order: int) -> Column:
    """Start, kind and end of every match that counts, in code points, leftmost first without overlap."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    # what lies between matches tells where they start
    gaps = F.transform(F.split("text", rule.pattern, -1), lambda gap: F.char_length(gap))

    def step(done, pair):
        start = done["position"] + pair["gap"]
        end = start + F.char_length(pair["match"])
        counts = F.char_length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) >= rule.least
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("position"),
                        F.when(counts, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("position"), _no_spans().alias("spans")), step, lambda done: done["spans"])
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(_no_spans())


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text); no row is dropped.

    ``spans`` lists start, order (the rule's place in ``rules``), end (exclusive)
    and kind, by start and then rule. Null and empty texts have none, an empty
    table gives an empty one, and rows that share an id or have none are searched
    each on its own. Texts of any length are matched whole. Only texts that the
    index names are shuffled.
    """
    texts = with_row_place(docs).select(*ROW, "row.doc_id", F.coalesce("row.text", F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    anywhere = [_spans(rule, order) for order, rule in enumerate(rules) if rule not in indexed]
    # lower-cased in a step of its own: once for all trigrams
    held = written(texts.withColumn("lower", F.lower("text")).select(
        *ROW, "doc_id", F.flatten(F.array(_no_spans(), *anywhere)).alias("spans"),
        _trigrams("lower", indexed).alias("trigrams")), "trigrams")
    if not indexed:
        return held.select("doc_id", F.array_sort("spans").alias("spans"))
    named = checkpointed(candidates(held, indexed))
    verified = [F.when(F.array_contains("kinds", rule.kind), _spans(rule, order)).otherwise(_no_spans())
                for order, rule in enumerate(rules) if rule in indexed]
    more = (_only(texts.drop("doc_id"), named).join(named, [*ROW])
            .select(*ROW, F.flatten(F.array(*verified)).alias("more")).where(F.size("more") > 0))
    return held.join(more, [*ROW], "left").select(
        "doc_id", F.array_sort(F.concat("spans", F.coalesce("more", _no_spans()))).alias("spans"))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark, root: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = find_secrets(read(spark, root, "documents"))
    counts = [_count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listing(base), 256).alias("base_sha256"),
                        _listing(F.col("spans")).alias("spans"))
