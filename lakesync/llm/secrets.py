"""Find secrets in every historical version of files, scanning each content once.

A ledger keeps, per distinct content (its SHA-256), which versions of which rules have scanned it and
what they found. A scan looks only at contents and rule versions that the ledger lacks, and joins the
findings back to all paths that hold the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` (Java syntax, no capturing group) are secrets.

    Matches are the leftmost, non-overlapping ones. ``least`` drops a match whose value is shorter:
    what ``value``, a second pattern with one group, extracts from the match, or else all of it.
    ``hint`` is a plain string that every match holds, if there is one. Raise ``version`` whenever a
    rule changes, so that known contents are scanned again.
    """

    name: str
    pattern: str
    least: int = 1
    value: str | None = None
    hint: str | None = None
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNED + r"[A-Za-z0-9+/_.=-]+", 8, value=_ASSIGNED + r"([A-Za-z0-9+/_.=-]+)"),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16, hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)
# Published formats of private keys, code-host tokens, chat tokens and signed web tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="PRIVATE KEY-----"),
    SecretRule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", hint="gh"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", hint="eyJ"),
)
_BLOCK = 200
_SPANS = "array<struct<rule: string, start: bigint, end: bigint>>"
_LEDGER = f"blob string, rules array<string>, spans {_SPANS}"


def find_spans(text: Column, rule: SecretRule) -> Column:
    """Spans of a rule's secrets in a text: ``rule, start, end`` in characters, end exclusive.

    The text around the matches and the matches themselves alternate, so their lengths add up to the
    positions. They are added up in blocks, and the blocks moved to their places afterwards, as every span
    added to an array copies it.
    """
    matches = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(1))
    between = F.split(text, rule.pattern, -1)
    none = F.array().cast(_SPANS)

    def span(start: Column, end: Column) -> Column:
        return F.struct(F.lit(rule.name).alias("rule"), start.alias("start"), end.alias("end"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        value = pair["match"] if rule.value is None else F.regexp_extract(pair["match"], rule.value, 1)
        spans = F.when(F.length(value) >= rule.least, F.concat(state["spans"], F.array(span(start, end)))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def blocks(pairs: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(_BLOCK))
        nothing = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
        return F.transform(first, lambda k: F.aggregate(F.slice(pairs, k, F.lit(_BLOCK)), nothing, add))

    def place(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(s["start"] + state["at"], s["end"] + state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], F.array(moved)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("between"), matches.alias("match"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans"))
    # An array of one holds the pairs, so that they are made once and not for every block.
    placed = F.aggregate(F.flatten(F.transform(F.array(pairs), blocks)), start, place)["spans"]
    maybe = text.rlike(rule.pattern) if rule.hint is None else text.contains(rule.hint)
    return F.when(maybe, F.flatten(placed)).otherwise(none)


def open_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger at a path, which is created empty if there is none."""
    nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in StructType.fromDDL(_LEDGER)]
    spark.range(0).select(*nothing).write.mode("append").parquet(ledger_path)
    return spark.read.schema(_LEDGER).parquet(ledger_path)


def scan_versions(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans`` to file versions: all secrets of the given rules, by start and order of rules.

    ``versions`` has a row per historical version with its whole text; all columns and repeated rows
    stay, except that ``spans`` is replaced. A null text counts as empty. Contents and rule versions new
    to the ledger at ``ledger_path`` are scanned and appended in one write; a run that stops before
    it is simply run again. Only one scan may write to a ledger at a time.
    """
    spark = versions.sparkSession
    versions = versions.drop("spans")
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = open_ledger(spark, ledger_path).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = versions.select(text.alias("text")).select(F.sha2("text", 256).alias("blob"), "text").dropDuplicates(["blob"])
    unseen = (
        blobs.join(known, "blob", "left")
        .withColumn("rules", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )
    found = [
        F.when(F.array_contains("rules", rule.key), find_spans(F.col("text"), rule)).otherwise(F.array().cast(_SPANS))
        for rule in rules
    ]
    unseen.select("blob", "rules", F.concat(*found).alias("spans")).write.mode("append").parquet(ledger_path)

    order = F.create_map(*[F.lit(x) for k, rule in enumerate(rules) for x in (rule.name, k)])
    current = F.transform(F.filter("rules", lambda key: F.array_contains(keys, key)), lambda key: F.substring_index(key, "@", 1))
    findings = (
        spark.read.schema(_LEDGER).parquet(ledger_path)
        .where(F.size("spans") > 0)
        .select("blob", F.explode(F.filter("spans", lambda span: F.array_contains(current, span["rule"]))).alias("span"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct(F.col("span.start").alias("start"), order[F.col("span.rule")].alias("rank"), F.col("span").alias("span")))).alias("spans"))
        .select("blob", F.transform("spans", lambda item: item["span"]).alias("spans"))
    )
    packed = versions.select(F.struct("*").alias("version"), F.sha2(text, 256).alias("blob"))
    return packed.join(findings, "blob", "left").select("version.*", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))
