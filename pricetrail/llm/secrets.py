"""Secrets in texts, found once per distinct text and rule version.

Every text version is addressed by the SHA-256 of its content. The ledger, a Parquet table,
has one row per text and rule version scanned, also where nothing was found. A run scans
only what the ledger lacks, appends it, and joins the findings back to every row that has
the text. All work is done by SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.workspace import path_exists, run_folder


@dataclass(frozen=True)
class Rule:
    """`group` is the part of a match that must have `least` characters or more."""

    kind: str
    version: str
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", "1", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "1", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "1", r"[0-9a-f]{32,}", 0, 32),
)

BLOCK = 200


def rule_spans(text: Column, rule: Rule) -> Column:
    """Array of (start, end) in characters, end exclusive, of the rule's matches.

    Matches are taken leftmost first without overlap; those too short are dropped then.
    The text between matches gives their positions.
    """
    pattern = F.lit(rule.pattern)
    between, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(
        F.slice(between, F.lit(1), F.size(found)),
        found,
        lambda gap, match: F.struct(
            F.char_length(gap).alias("gap"),
            F.char_length(match).alias("size"),
            (F.char_length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("long"),
        ),
    )
    none = F.expr("cast(array() as array<struct<start int, end int>>)")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["size"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["long"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def scanned(pieces: Column) -> Column:
        def add_block(done: Column, block: Column) -> Column:
            start = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
            return F.concat(done, F.array(F.aggregate(F.slice(pieces, block * BLOCK + 1, BLOCK), start, add)))

        # Adding to an array copies it, so spans are gathered in blocks.
        blocks = F.sequence(F.lit(0), F.floor(F.size(pieces) / BLOCK).cast("int"))
        first = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        return F.aggregate(blocks, first, add_block, lambda done: F.flatten(F.transform(done, lambda block: block["spans"])))

    # As a lambda's argument the pieces are worked out once, not for every block.
    return F.when(text.rlike(rule.pattern), F.transform(F.array(pieces), scanned)[0]).otherwise(none)


def scan_unseen(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans the texts and rule versions the ledger folder lacks, and returns the whole ledger.

    Ledger columns: blob (SHA-256 of the text), rule (kind@version), spans. Null texts are empty.
    """
    spark, schema = docs.sparkSession, "blob binary, rule string, spans array<struct<start int, end int>>"
    blobs = docs.select(content_address("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    seen = spark.createDataFrame([], schema)
    if path_exists(spark, ledger):
        seen = spark.read.schema(schema).parquet(ledger)
        known = seen.where(F.col("rule").isin([r.name for r in rules])).groupBy("blob").agg(F.collect_set("rule").alias("known"))
        blobs = blobs.join(known, "blob", "left").where(F.coalesce(F.size("known"), F.lit(0)) < len(rules))
    else:
        blobs = blobs.withColumn("known", F.lit(None).cast("array<string>"))
    results = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.when(~F.coalesce(F.array_contains("known", r.name), F.lit(False)), rule_spans(F.col("text"), r)).alias("spans"),
        )
        for r in rules
    ]
    new = blobs.dropDuplicates(["blob"]).select("blob", F.explode(F.array(*results)).alias("r")).select("blob", "r.rule", "r.spans")
    new.where("spans is not null").write.mode("append").parquet(ledger)
    return spark.read.schema(schema).parquet(ledger)


def content_address(column: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(column, F.lit("")), 256))


def secret_report(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_<kind> for every rule, base_sha256, spans.

    `spans` lists kind:start:end by start, then in the order of the rules, joined by commas;
    `base_sha256` is its lowercase hex digest. Without a ledger folder, a new one is started
    below the shared folder. Repeated rows give repeated results.
    """
    ledger = ledger or run_folder(docs.sparkSession, "secret-ledger")
    found = scan_unseen(docs, ledger, rules).where(F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0))
    rank = F.array_position(F.array(*[F.lit(r.name) for r in rules]), F.col("rule"))
    each = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")))
    found = found.dropDuplicates(["blob", "rule"]).groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list(each))).alias("all"))
    rows = docs.select("doc_id", content_address("text").alias("blob")).join(found, "blob", "left")
    every = F.coalesce("all", F.expr("cast(array() as array<struct<start int, rank long, end int>>)"))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    text = F.array_join(F.transform(every, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"].cast("int")), s["start"], s["end"])), ",")
    ranks = F.transform(every, lambda s: s["rank"])
    counts = [
        F.size(F.array_remove(ranks, F.lit(i))).cast("long") for i in range(1, len(rules) + 1)
    ]
    counts = [(F.size(every) - rest).alias(f"n_{r.kind}") for r, rest in zip(rules, counts, strict=True)]
    return rows.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))
