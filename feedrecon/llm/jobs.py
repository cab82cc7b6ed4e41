"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.decontamination import find_leaks
from feedrecon.llm.licenses import recognise_licenses
from feedrecon.llm.main_text import extract_main_text
from feedrecon.llm.merkle import compare_with_edits
from feedrecon.llm.near_dedup import near_duplicates
from feedrecon.llm.packing import pack_documents
from feedrecon.llm.page_layouts import trained_labeller
from feedrecon.llm.periodic_runs import periodic_runs
from feedrecon.llm.ranked_search import search_documents
from feedrecon.llm.secrets import find_secrets, spans_text
from feedrecon.llm.sharding import shard_records
from feedrecon.llm.toxicity import TRAINING_DOCUMENTS, SentenceModel, fit_on, score_documents
from feedrecon.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, site_rule
from feedrecon.llm.warc import archive_pages

SEQUENCE_LENGTH = 2048
SHARDS = 24

SITE_RULES = [
    site_rule(ALLOW, "org", "/"),
    site_rule(BLOCK, "example.org", "/es/"),
    site_rule(BLOCK, "example.org", "/en/1"),
    site_rule(ALLOW, "com", "/fr/"),
    site_rule(BLOCK, "com", "/de/"),
]
#: How parts of host names begin that mark advertising, gambling, adult and spam sites, and how they end.
UNWANTED_STARTS = ["adult-", "ads-", "casino", "porn", "spam-"]
UNWANTED_ENDS = ["-bets", "-casino", "-pills", "-porn"]
HOST_RULES = [
    *[UrlRule(f"*.{word}**", BLOCK) for word in UNWANTED_STARTS],
    *[UrlRule(f"*{word}.**", BLOCK) for word in UNWANTED_ENDS],
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a licence, with the sentences that do and the licences they name."""
    return recognise_licenses(_table(spark, folder, "documents"))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is in the fifth of the corpus that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> SentenceModel:
    """Fitted on a sample of the labelled documents that are not held out.

    The sample is drawn from the labels, at most ``TRAINING_DOCUMENTS`` of them, so only its own
    texts leave the scan of the documents.
    """
    labels = _table(spark, folder, "labels").where(~is_held_out()).select("doc_id", "toxic").dropna()
    sample = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_DOCUMENTS)
    texts = _table(spark, folder, "documents").select("doc_id", "text")
    return fit_on(texts.join(F.broadcast(sample), "doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, with the sentences to blame."""
    scored = score_documents(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "sentences")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has secrets; ``base_sha256`` sums up the assignments, access keys and digests."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    basic = ["assign", "access", "hex"]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(basic))
    return found.select(
        "doc_id", *map(count, basic), F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's Merkle fingerprint, and how well it recognises the text after a large edit."""
    return compare_with_edits(_table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain test items, with how much of each."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 equal shards by rendezvous hashing of their ids."""
    sharded = shard_records(_table(spark, folder, "documents"), [1.0] * SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page address, with the site rule that decided it, if any."""
    return filter_urls(_table(spark, folder, "pages"), [*SITE_RULES, *HOST_RULES])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised and packed into training sequences of 2048 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, folder, "documents"), tokenizer, SEQUENCE_LENGTH)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their capture index."""
    return archive_pages(_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text, without what surrounds it."""
    pages = _table(spark, folder, "pages")
    # Pages without a distinct id still keep their own address.
    texts = extract_main_text(pages.withColumn("page_id", F.struct("page_id", "url")), trained_labeller())
    return texts.select("page_id.page_id", "page_id.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def summarised_runs(documents: DataFrame) -> DataFrame:
    """How many periodic runs every document has, the one with most periods, and two digests.

    They are those of all runs and of the text without repeats. Of runs with equally many periods the
    first counts; a document without runs has nulls there.
    """
    found = periodic_runs(documents)

    def with_more_periods(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    others = F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1)))
    most = F.reduce(others, F.get("runs", F.lit(0)), with_more_periods)
    lines = F.transform("runs", lambda run: F.concat_ws(",", *[run[part].cast("string") for part in ("start", "length", "period")]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each test item best by their words."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
