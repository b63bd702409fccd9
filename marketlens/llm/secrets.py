"""Secret scanning with an incremental ledger of content-addressed texts.

Every text version is known by the SHA-256 of its content. The ledger holds, per
content and version of the rule set, the secrets found in it. A scan reads only
contents that the ledger lacks for the present rules, appends them, and joins the
findings back to every row that carries the content: copies are scanned once, and
so are texts that come again in a later delivery.

Only DataFrame functions run here; no Python code touches a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import corpus_table, new_folder, unused
from marketlens.sources import fs

LEDGER_SCHEMA = ("content string, rules string, "
                 "spans array<struct<start: bigint, kind: int, stop: bigint>>")


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what matches ``pattern`` with at least ``least``
    characters in ``group`` counts; shorter matches are consumed, then dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Kinds in the order in which spans with one start are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    # A longest run is one match, so the least length can stand in the pattern.
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (*BASE_RULES, Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"))


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes with any rule."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """All matches of a rule in order: text before each, its length, whether it counts."""
    pattern = F.lit(rule.pattern)
    return F.transform(
        F.arrays_zip(
            F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                        lambda x: F.length(x) >= rule.least).alias("counts")),
        lambda m: F.struct(F.lit(number).alias("kind"), m["gap"].alias("gap"),
                           m["size"].alias("size"), m["counts"].alias("counts")))


def find_secrets(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets per content.

    ``contents`` has one row per ``content`` with its ``text``. Returns ``content``
    and ``spans``: start and end (exclusive) in code points and the rule's number,
    sorted; an empty array where nothing was found. Positions are running sums of
    the lengths of matches and of the text between them.
    """
    text = F.col("text")
    per_rule = [F.when(text.rlike(r.pattern), _matches(text, r, i)) for i, r in enumerate(rules)]
    empty = F.array().cast("array<struct<kind:int,gap:int,size:int,counts:boolean>>")
    matches = F.flatten(F.array(*(F.coalesce(m, empty) for m in per_rule)))
    order = Window.partitionBy("content", "match.kind").orderBy("place")
    placed = (contents.select("content", F.posexplode_outer(matches).alias("place", "match"))
              .withColumn("stop", F.sum(F.col("match.gap") + F.coalesce("match.size", F.lit(0)))
                          .over(order)))
    span = F.struct((F.col("stop") - F.col("match.size")).alias("start"),
                    F.col("match.kind").alias("kind"), F.col("stop").alias("stop"))
    return placed.groupBy("content").agg(
        F.sort_array(F.collect_list(F.when(F.col("match.counts"), span))).alias("spans"))


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``spans`` of the secrets in each whole ``text``.

    ``ledger`` is the folder of the ledger on shared storage; it is created on
    first use and extended by the contents scanned now. A null text counts as
    empty. Repeated rows stay, and columns of ``docs`` keep their values whatever
    their names; one called ``spans`` is replaced.
    """
    spark = docs.sparkSession
    version = rules_version(rules)
    content = unused(docs, "content")
    text = F.coalesce("text", F.lit(""))
    addressed = docs.drop("spans").withColumn(content, F.sha2(text, 256))
    texts = docs.select(F.sha2(text, 256).alias("content"), text.alias("text"))
    known = fs.exists(spark, ledger)
    if known:
        seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
                .where(F.col("rules") == version).select("content"))
        texts = texts.join(seen, "content", "left_anti")
    new = texts.groupBy("content").agg(F.first("text").alias("text"))
    (find_secrets(new, rules).select("content", F.lit(version).alias("rules"), "spans")
     .write.mode("append").parquet(ledger))
    findings = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
                .where(F.col("rules") == version)
                .select(F.col("content").alias(content), "spans"))
    return addressed.join(findings, content, "left").drop(content)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _kept(text: Column, spans: Column) -> Column:
    """The parts of ``text`` before each span that no earlier span reaches, in order.

    Spans are taken in groups, as many as each group has members, and a group looks
    only at its own part of the text. So the work for n spans grows with n times its
    root, not with its square.
    """
    step = F.ceil(F.sqrt(F.size(spans))).cast("int")
    groups = F.transform(F.sequence(F.lit(1), F.size(spans), step),
                         lambda first: F.slice(spans, first, step))

    def furthest(some: Column) -> Column:
        return F.coalesce(F.array_max(some), F.lit(0).cast("long"))

    def in_group(group: Column, since: Column, part: Column) -> Column:
        return F.transform(group, lambda span, i: _bound(
            F.greatest(since, furthest(F.slice(group["stop"], 1, i))),
            lambda reached: F.when(span["start"] >= reached, F.substring(
                part, (reached - since + 1).cast("int"), (span["start"] - reached).cast("int")))))

    def of_group(group: Column, since: Column) -> Column:
        part = F.substring(text, (since + 1).cast("int"),
                           (F.element_at(group, -1)["start"] - since).cast("int"))
        return _bound(part, lambda bound: in_group(group, since, bound))

    pieces = _bound(groups, lambda gs: _bound(
        F.transform(gs, lambda g: F.array_max(g["stop"])),
        lambda stops: F.flatten(F.transform(gs, lambda g, i: _bound(
            furthest(F.slice(stops, 1, i)), lambda since: of_group(g, since))))))
    return F.filter(pieces, lambda piece: piece.isNotNull())


def redact_secrets(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``scanned`` rows with every span of ``text`` replaced by ``mark``.

    Overlapping spans are replaced once. Rows without a secret keep their text
    unchanged, null included; ``spans`` still refers to the text scanned.
    """
    spans, text = F.col("spans"), F.col("text")
    rest = F.substring(text, (F.array_max(spans["stop"]) + 1).cast("int"), F.length(text))
    clean = F.concat(F.array_join(_kept(text, spans), mark), F.lit(mark), rest)
    return scanned.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text))


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["stop"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned with a ledger of this run.

    Per document: the number of assigned, access-key and hexadecimal secrets, a
    digest of those spans, and all spans as ``kind:start:end``.
    """
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    found = scan_secrets(docs, new_folder(spark, "secret-ledger")).drop("text")
    spans = F.col("spans")

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter(spans, lambda s: s["kind"] < len(BASE_RULES))
    return found.select("doc_id", *(count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)),
                        F.sha2(_listed(base, RULES), 256).alias("base_sha256"),
                        _listed(spans, RULES).alias("spans"))
