"""Secrets in every version of every file, where each content is scanned once for each rule.

A version is addressed by the SHA-256 of its content.  The ledger is a table of what has been
scanned: one row for each content and run, with the rules applied and the spans found.  A later
run scans only contents that are new, or old ones for rules that are new or changed, and the
findings are joined back to every path that ever held the content.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Rule:
    """Matches of a Java pattern whose given group has at least so many characters."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}:{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: ``spans``: for each match, the characters since the end of the one before, its length, and
#: whether it is long enough to count.
LEDGER = "blob string, scans array<struct<rule:string,spans:array<struct<gap:int,length:int,kept:boolean>>>>"


def blob_id(content: str) -> Column:
    """Address of a content; NULL counts as empty."""
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def _spans(rule: Rule, matches: str) -> Column:
    """Places of a rule's ``matches`` in ``content``, from the lengths of the text between them.
    Only contents with a match are cut."""
    between = F.when(F.size(matches) > 0, F.transform(F.split("content", rule.pattern, -1), F.char_length))
    spans = F.zip_with(
        matches,
        F.coalesce(between, F.array().cast("array<int>")),
        lambda match, gap: F.struct(
            gap.alias("gap"),
            F.char_length(match).alias("length"),
            (F.char_length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("kept"),
        ),
    )
    return F.filter(spans, lambda span: span["length"].isNotNull())  # but for what follows the last match


def update_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan ``versions(content)`` for what the ledger at ``path`` lacks, and add it there.

    Copies are merged inside each task before the shuffle, so a content that a third of all
    versions share is no burden.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(path)
    done = spark.read.parquet(path).select("blob", F.explode("scans.rule").alias("rule"))
    done = done.groupBy("blob").agg(F.collect_set("rule").alias("done"))
    blobs = versions.select(blob_id("content").alias("blob"), F.coalesce("content", F.lit("")).alias("content"))
    blobs = blobs.groupBy("blob").agg(F.first("content").alias("content")).join(done, "blob", "left")
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    blobs = blobs.withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
    blobs = blobs.where(F.size(F.array_except(keys, "done")) > 0)
    new = {f"matches_{i}": (rule, ~F.array_contains("done", rule.key)) for i, rule in enumerate(rules)}
    blobs = blobs.withColumns(
        {m: F.when(due, F.regexp_extract_all("content", F.lit(rule.pattern), F.lit(0))) for m, (rule, due) in new.items()}
    )
    scans = F.array(
        *(
            F.when(F.col(m).isNotNull(), F.struct(F.lit(rule.key).alias("rule"), _spans(rule, m).alias("spans")))
            for m, (rule, _) in new.items()
        )
    )
    blobs.select("blob", F.filter(scans, F.isnotnull).alias("scans")).write.mode("append").parquet(path)


def findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans that the given rules have found: blob, kind, start and end (in characters)."""
    scans = ledger.select("blob", F.explode("scans").alias("scan")).select("blob", "scan.*")
    scans = scans.where(F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
    spans = scans.distinct().select("blob", "rule", F.posexplode("spans").alias("i", "span"))
    so_far = Window.partitionBy("blob", "rule").orderBy("i")
    end = F.sum(F.col("span.gap") + F.col("span.length")).over(so_far)
    spans = spans.withColumn("end", end).where("span.kept")
    return spans.select(
        "blob", F.split_part("rule", F.lit(":"), F.lit(1)).alias("kind"), (F.col("end") - F.col("span.length")).alias("start"), "end"
    )
