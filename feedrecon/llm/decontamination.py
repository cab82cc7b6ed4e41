"""Finding test items inside documents, so that no model trains on its own exam.

A test item is the set of its runs of five words; a shorter one is a single run. What counts is containment: the share of an
item's runs that a document has, however long the document is. Items are parted by size. Each gets
a MinHash signature, the run with the least value under each of several hash functions, which is a
fair draw from its runs; a document that contains the item holds about as large a share of the
draws. Documents with enough of them are candidates, and their exact containment decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.shared import stored

WORDS, CONTAINMENT = 5, 0.8
#: Hash functions for items of up to so many runs; longer items get those of the last part.
SIGNATURE_SIZES = {16: 12, 64: 16, 256: 24, 1 << 30: 32}
#: A contained item may miss the candidates with this chance at most.
MISS = 1e-6
#: Rows of test items up to which they are sent to every task; more are shuffled instead.
BROADCAST_ROWS = 2_000_000


def needed_draws(draws: int, containment: float = CONTAINMENT) -> int:
    """How many of an item's draws a document must hold, so that contained items hardly ever miss."""
    missed = 0.0
    for hits in range(draws + 1):
        missed += comb(draws, hits) * containment**hits * (1 - containment) ** (draws - hits)
        if missed > MISS:
            return max(1, hits)
    return draws


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), "")


def word_runs(rows: DataFrame, keys: list[str], text_col: str, shorter: Iterable[int] = ()) -> DataFrame:
    """``keys`` and ``run``: a hash for each run of five words; case and punctuation don't count.

    A text of one to four words is a single run; one without words, or null, has none. Runs of the
    lengths in ``shorter``, all under five, are added where the text is longer than they are.
    """
    split = rows.select(*keys, _words(text_col).alias("_words"))

    def runs(length: int, least: int) -> DataFrame:
        starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - length, F.lit(0)))
        run = F.xxhash64(*[F.get("_words", F.col("_at") + i) for i in range(length)])
        placed = split.where(F.size("_words") >= least).select(*keys, "_words", F.explode(starts).alias("_at"))
        return placed.select(*keys, run.alias("run"))

    return reduce(DataFrame.unionByName, [runs(length, length + 1) for length in shorter], runs(WORDS, 1))


def _sized(rows: DataFrame) -> DataFrame:
    """Mark a table for sending to every task if it is small enough; else leave the join to a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _signatures(item_runs: DataFrame) -> DataFrame:
    """``item, run, weight, needed``: the draws of every item; weight counts repeated draws."""
    sizes = item_runs.groupBy("item").agg(F.count(F.lit(1)).alias("runs"))
    most = max(SIGNATURE_SIZES.values())
    draws = [F.min(F.struct(F.xxhash64("run", F.lit(i)), "run"))["run"].alias(f"d{i}") for i in range(most)]
    part: Column = F.lit(None).cast("int")
    needed: Column = F.lit(None).cast("int")
    for limit, size in reversed(SIGNATURE_SIZES.items()):
        part = F.when(F.col("runs") <= limit, size).otherwise(part)
        needed = F.when(F.col("runs") <= limit, needed_draws(size)).otherwise(needed)
    drawn = item_runs.groupBy("item").agg(F.array(*draws).alias("draws")).join(sizes, "item")
    each = drawn.select("item", needed.alias("needed"), F.explode(F.slice("draws", F.lit(1), part)).alias("run"))
    return each.groupBy("item", "needed", "run").agg(F.count(F.lit(1)).alias("weight"))


def _keyed(rows: DataFrame, id_col: str, text_col: str, key: str) -> DataFrame:
    """``id``, ``text`` and a key of both, since ids can be null or shared."""
    return rows.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias(key), F.col(text_col).alias("text"))


def _contained(texts: DataFrame, item: DataFrame) -> DataFrame:
    """``key, item, containment`` of the items ``item, text`` that texts ``key, text`` contain."""
    lengths = item.select(F.size(_words("text")).alias("n")).where(F.col("n").between(1, WORDS - 1)).distinct()
    shorter = sorted(row["n"] for row in lengths.collect())
    item_runs = stored(word_runs(item, ["item"], "text").distinct(), "item-runs")
    signatures = stored(_signatures(item_runs), "item-signatures")

    drawn = word_runs(texts, ["key"], "text", shorter).join(_sized(signatures), "run")
    # A run that a document repeats counts once.
    hits = drawn.groupBy("key", "item", "needed", "run").agg(F.max("weight").alias("weight"))
    enough = hits.groupBy("key", "item", "needed").agg(F.sum("weight").alias("hits")).where("hits >= needed")
    candidates = stored(enough.select("key", "item"), "leak-candidates")

    suspects = texts.join(candidates.select("key").distinct(), "key", "left_semi")
    shared = word_runs(suspects, ["key"], "text", shorter).join(_sized(item_runs), "run").distinct()
    counted = shared.groupBy("key", "item").agg(F.count(F.lit(1)).alias("shared")).join(candidates, ["key", "item"])
    sizes = item_runs.groupBy("item").agg(F.count(F.lit(1)).alias("runs"))
    found = counted.join(sizes, "item").select("key", "item", (F.col("shared") / F.col("runs")).alias("containment"))
    return found.where(F.col("containment") >= CONTAINMENT)


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Which documents contain which test items: ``id_col``, ``item_id_col``, ``containment`` (0.8 to 1).

    A row for each document row and item. Texts without words, nulls included, contain nothing and
    are contained nowhere. An item of under five words is contained where they stand in a row.
    Different texts are different items, also if they share an id or have none; repeated rows are
    one item. No leaks give no rows.
    """
    keyed = _keyed(documents, id_col, text_col, "key")
    item = _keyed(items, item_id_col, item_text_col, "item")
    ids = item.select("item", F.col("id").alias("item_id")).distinct()
    found = stored(_contained(keyed.select("key", "text"), item.select("item", "text")).join(ids, "item"), "leaks")
    return keyed.select("id", "key").join(found, "key").select(
        F.col("id").alias(id_col), F.col("item_id").alias(item_id_col), "containment"
    )


def drop_leaking(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The documents that contain no test item, with all their columns, whatever their names.

    Null texts and those without words stay; repeated rows stay or go together.
    """
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key"))
    texts = keyed.select("key", F.col("row")[text_col].alias("text"))
    item = _keyed(items, item_id_col, item_text_col, "item").select("item", "text")
    found = stored(_contained(texts, item), "leaks")
    return keyed.join(found.select("key").distinct(), "key", "left_anti").select("row.*")
