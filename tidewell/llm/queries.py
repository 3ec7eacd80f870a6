"""Ready-made corpus queries ``(spark, folder)`` over ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm import (
    boilerplate,
    conversations,
    license_scan,
    packing,
    passages,
    quality,
    repetition,
    secret_ledger,
    simhash,
    tiling,
    tokens,
    url_policy,
    wavelet,
    web_archive,
)
from tidewell.llm.storage import stored
from tidewell.session import new_scratch
from tidewell.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Shared lines of this many sites are boilerplate.
MIN_SITES = 10
SHINGLE_WORDS, MAX_BITS = 3, 2

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to wavelet shards and read back: each document's place
    in the corpus, its size and the checksum of its ids."""
    path = new_scratch(spark, "token-shards")
    docs = read_table(spark, folder, "documents")
    wavelet.write_token_shards(docs, path, tokens.tokenizer_file("word_bpe_49k.json"), end_id=1)
    read = wavelet.read_token_shards(spark, path)
    sizes = F.octet_length("ids") / 4
    read = stored(read.select("shard", "doc_id", "start", sizes.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")), "token-digests")
    # One row for each shard: millions of tokens.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = read.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    start = (F.col("start") + F.col("before")).alias("start")
    return read.join(shards, "shard").select("doc_id", start, "n_tokens", "ids_crc32")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, found once for each different text: counts and spans of each."""
    path = new_scratch(spark, "secret-ledger")
    versions = read_table(spark, folder, "documents").select("doc_id", F.col("text").alias("content"))
    secret_ledger.update_ledger(versions, path)
    base, names = ("assign", "access", "hex"), [rule.name for rule in secret_ledger.RULES]
    found = secret_ledger.findings(spark.read.parquet(path))
    place = F.array_position(F.array(*map(F.lit, names)), F.col("kind"))
    spans = F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "end", "kind")))
    found = found.groupBy("blob").agg(spans.alias("spans"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds):
        return F.filter(F.coalesce("spans", F.array()), lambda s: s["kind"].isin(*kinds))

    rows = versions.select("doc_id", secret_ledger.blob_id("content").alias("blob")).join(found, "blob", "left")
    return rows.select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of(base)), 256).alias("base_sha256"),
        joined(of(names)).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible: where each piece went."""
    return pack(read_table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Places of ``docs`` in sequences, with a checksum of each piece's ids.  The token limit alone
    binds: so many documents, and so much attention cost, never come together below it."""
    room = packing.Room(tokens=SEQUENCE_TOKENS, documents=SEQUENCE_TOKENS, attention=SEQUENCE_TOKENS**2)
    pieces = packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"), end_id=0, room=room)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines, however short, that ten sites or more share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_shared_lines(docs, MIN_SITES, min_words=1, count="removed_lines").drop("source")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be crawled, by rules for hosts and paths and by its aliases."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, url_policy.RULES)
    judged = url_policy.judge_urls(pages, url_policy.page_links(pages), rules)
    judged = judged.withColumnRenamed("url", "judged_url")
    rows = pages.select("page_id", "url").join(judged, F.col("url").eqNullSafe(F.col("judged_url")))
    return rows.select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with how much of the known wording is there."""
    return license_scan.license_notices(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in whatever order."""
    return tiling.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC bundles and read back: what each record holds and where it lies."""
    path = new_scratch(spark, "web-archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), path)
    return web_archive.read_archive(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, by trees fitted to the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality.judge_quality(docs, quality.train(docs, read_table(spark, folder, "labels")))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the longest one, and checksums of all runs
    and of the text without the repetitions."""
    found = repetition.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    longest = F.struct((-longest["col2"]).alias("start"), longest["length"], (-longest["col3"]).alias("period"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"), lines.alias("lines"), "collapsed")
    return rows.select(
        "doc_id",
        "n_runs",
        "run.start",
        "run.length",
        "run.period",
        F.floor(1000 * F.col("run.length") / F.col("run.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repair_digests(messages: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a checksum of the result."""
    repaired = conversations.repair_conversations(messages)
    lines = F.transform("repaired", lambda m: F.concat_ws(":", m["role"], m["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without the passages of 400 bytes that occur more than once."""
    found = passages.remove_repeated_passages(read_table(spark, folder, "documents"), length=400)
    kept = F.octet_length("kept").cast("long")
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - kept).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
