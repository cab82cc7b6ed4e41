"""Near-duplicate texts by BagMinHash signatures, banding and exact verification.

A text is the multiset of its runs of five words. Signatures estimate the weighted Jaccard
similarity of two multisets (shared counts over combined counts). Texts that agree in a whole band
of their signatures are candidates, and only candidates whose real similarity is high enough are
linked. Documents with a path of links between them form a class.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.llm.components import connected_components
from feedrecon.llm.shared import in_small_batches, stored

WORDS, SIMILARITY = 5, 0.8
#: A pair at similarity 0.8 agrees in none of the bands with a chance of 1 in 14,000.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Documents with the same text are dealt to so many parts, so that no task gets all of them.
PARTS = 64

_WORD = re.compile(r"\w+")
_ODD = np.random.default_rng(7).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole result (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class WordHashes(dict):
    """64-bit hashes of words, as bytes; frequent words are hashed once."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= 400_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word).to_bytes(8, "little")
        return found


def shingle_counts(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words (as hashes) and how often each occurs; case and punctuation don't count.

    A text of one to four words is a single run; one without words has none.
    """
    words = np.frombuffer(b"".join(map(hashes.__getitem__, _WORD.findall(text.lower()))), np.uint64)
    if not len(words):
        return words, np.zeros(0, np.int64)
    runs = max(1, len(words) - WORDS + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(WORDS, len(words))):
        mixed += words[i : i + runs] * _ODD[i]
    return np.unique(_mixed(mixed), return_counts=True)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared counts over combined counts of two multisets; 0 if both are empty."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def bag_min_hash(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, bags: int) -> np.ndarray:
    """Signatures (``bags`` x ``REGISTERS``) of multisets given as rows of owner, element and weight.

    Every element has a Poisson process of points in time and height, each on a random register;
    its weight admits the points below that height. A register keeps the earliest time it sees, so
    two multisets agree in a register with a chance of their weighted Jaccard similarity. Heights
    are split into intervals that double, each with a process of its own, and times are only
    followed up to a limit by which a bag has most likely filled its registers; bags that have
    not are run again with twice the limit, which leaves the times found before as they are.
    """
    signature = np.full(bags * REGISTERS, np.inf)
    total = np.bincount(owner, weights=weight, minlength=bags)
    limit = REGISTERS * (np.log(REGISTERS) + 5) / np.maximum(total, 1)
    open_bags = total > 0
    while open_bags.any():
        chosen = open_bags[owner]
        bottom, level = 0.0, 0
        while (rows := np.flatnonzero(chosen & (weight > bottom))).size:
            width = max(1.0, bottom)
            at, top = owner[rows], weight[rows]
            state, time = _mixed(shingle[rows] + _ODD[8 + level]), np.zeros(len(rows))
            while len(at):
                state = _mixed(state + _ODD[5])
                time = time - np.log(_uniform(state)) / width
                going = time <= limit[at]
                at, top, state, time = at[going], top[going], state[going], time[going]
                admitted = bottom + width * _uniform(_mixed(state ^ _ODD[6])) < top
                register = (_mixed(state ^ _ODD[7]) % np.uint64(REGISTERS)).astype(np.int64)
                np.minimum.at(signature, (at * REGISTERS + register)[admitted], time[admitted])
            bottom, level = bottom + width, level + 1
        open_bags &= np.isinf(signature.reshape(bags, REGISTERS)).any(axis=1)
        limit *= 2
    return signature.reshape(bags, REGISTERS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; equal only where all of the band's registers are."""
    bits = signatures.view(np.uint64).reshape(len(signatures), BANDS, ROWS)
    return _mixed((bits * _ODD[:ROWS]).sum(axis=2, dtype=np.uint64) + _ODD[8 : 8 + BANDS]).view(np.int64)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        bags = [shingle_counts(text or "", hashes) for text in batch.column(1).to_pylist()]
        sizes = [len(shingles) for shingles, _ in bags]
        if not sum(sizes):
            continue
        signatures = bag_min_hash(
            np.repeat(np.arange(len(bags)), sizes),
            np.concatenate([shingles for shingles, _ in bags]),
            np.concatenate([counts for _, counts in bags]),
            len(bags),
        )
        filled = np.flatnonzero(sizes)
        keys = pa.array(band_keys(signatures[filled]).ravel())
        offsets = pa.array(np.arange(len(filled) + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(filled)), pa.ListArray.from_arrays(offsets, keys)], names=["text_id", "bands"]
        )


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    counts = lru_cache(maxsize=64)(lambda text: shingle_counts(text, hashes))
    for batch in batches:
        texts = zip(batch.column(2), batch.column(3))
        similar = [weighted_jaccard(counts(a.as_py()), counts(b.as_py())) >= SIMILARITY for a, b in texts]
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` of text ids whose texts are similar enough."""
    one = texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return in_small_batches(both).mapInArrow(_compare, "a binary, b binary")


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A token for each occurrence of each run, so that similarity is that of plain sets of tokens."""
    hashes = WordHashes()
    for batch in batches:
        for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            runs, counts = shingle_counts(text.as_py(), hashes)
            first = np.cumsum(counts) - counts
            occurrence = (np.arange(counts.sum()) - np.repeat(first, counts)).astype(np.uint64)
            tokens = _mixed(np.repeat(runs, counts) + occurrence * _ODD[40]).view(np.int64)
            yield pa.RecordBatch.from_pydict({"text_id": pa.array([text_id] * len(tokens), pa.binary()), "token": tokens})


def _untried_pairs(members: DataFrame, components: DataFrame, tried: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that could still join two components: every link that was not tried is among them.

    Only bands with several components matter, and in them the texts outside the largest one. Two
    similar texts must share one of their rarest tokens, a fifth of each. What keeps a text apart
    from the copies around it is mostly tokens that no other text has, so few pairs are left.
    """
    label = F.coalesce("component", "text_id").alias("component")
    placed = members.join(components.withColumnRenamed("node", "text_id"), "text_id", "left").select("band", "text_id", label)
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("band").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts")
    )
    split = placed.join(stored(largest.where("parts > 1"), "split-bands"), "band").groupBy("text_id", "component")
    open_texts = stored(split.agg(F.max(F.expr("component != largest")).alias("outside")), "open-texts")

    read = in_small_batches(texts.join(open_texts.select("text_id"), "text_id").select("text_id", "text"))
    tokens = stored(read.mapInArrow(_tokens, "text_id binary, token long"), "tokens")
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.row_number().over(Window.partitionBy("text_id").orderBy("n", "token"))
    lengths = tokens.groupBy("text_id").agg(F.count(F.lit(1)).alias("length"))
    ranked = tokens.join(common, "token").withColumn("rank", rarest).where("n > 1").join(lengths, "text_id")
    # Of n tokens, a similar text can lack n - 0.8 n; the float may round either way, so one more is kept.
    needed = F.floor(F.col("length") * (1 - SIMILARITY)) + 2
    prefix = stored(ranked.where(F.col("rank") <= needed).join(open_texts, "text_id"), "rarest-tokens")

    outside = prefix.where("outside").select(
        "token", F.col("text_id").alias("x"), F.col("component").alias("of_x"), F.col("rank").alias("rank_x"), F.col("length").alias("length_x")
    )
    # What follows the first token that two texts share must suffice for the similarity.
    most_shared = 1 + F.least(F.col("length_x") - F.col("rank_x"), F.col("length") - F.col("rank"))
    least_shared = (F.col("length_x") + F.col("length")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    apart = F.expr("component != of_x and (not outside or x < text_id)")
    pairs = outside.join(prefix, "token").where(apart & (most_shared >= least_shared))
    ordered = pairs.select(F.least("x", "text_id").alias("a"), F.greatest("x", "text_id").alias("b")).distinct()
    return stored(ordered.join(tried, ["a", "b"], "left_anti"), "late-pairs")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: ``id_col``, ``text_id`` (MD5 of the text), ``class_id``, ``class_size``.

    ``class_id`` is the least id in the class, null if none has one; ``class_size`` counts its
    documents. Equal texts always share a class; null and empty texts are equal, and texts without
    words equal only their exact copies. Repeated rows are documents of their own. No rows give no
    rows.
    """
    return _classes(documents, id_col, text_col).drop("component")


def _classes(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``near_duplicates`` with ``component``, a text id that only one class has, also if ids are shared."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = documents.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("text_id", F.unhex(F.md5("text")))
    signed = in_small_batches(read.select("text_id", "text")).mapInArrow(_sign, "text_id binary, bands array<long>")
    bands = stored(signed.distinct(), "signatures").select("text_id", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-bands")
    joined = bands.join(shared, "band")
    # A text that shares its bands with many others is close to what they are copies of.
    central = joined.groupBy("text_id").agg(F.sum("n").alias("centrality"))
    members = stored(joined.drop("n").join(central, "text_id"), "band-members")
    # Spark splits a band with very many texts over several tasks only if both sides come from a shuffle.
    heads = stored(members.groupBy("band").agg(F.max(F.struct("centrality", "text_id"))["text_id"].alias("head")), "heads")
    tried = stored(
        members.join(heads, "band")
        .where("text_id != head")
        .select(F.least("text_id", "head").alias("a"), F.greatest("text_id", "head").alias("b"))
        .distinct(),
        "pairs",
    )
    candidates = members.select("text_id").distinct()
    texts = stored(read.groupBy("text_id").agg(F.first("text").alias("text")).join(candidates, "text_id"), "candidate-texts")
    components = connected_components(_linked(tried, texts))
    rest = _linked(_untried_pairs(members, components, tried, texts), texts)
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))

    dealt = read.select("id", "text_id", F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part"))
    parts = dealt.groupBy("text_id", "part").agg(F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    parts = stored(parts, "copies")
    copies = parts.groupBy("text_id").agg(F.min("least_id").alias("least_id"), F.sum("copies").alias("copies"))
    in_component = copies.join(components.withColumnRenamed("node", "text_id"), "text_id", "left")
    named = stored(in_component.withColumn("component", F.coalesce("component", "text_id")), "components")
    sizes = named.groupBy("component").agg(F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size"))
    classes = stored(sizes, "class-sizes")
    by_text = named.join(classes, "component").select("text_id", "class_id", "class_size", "component")
    by_part = stored(parts.select("text_id", "part").join(by_text, "text_id"), "classes")
    return dealt.join(by_part, ["text_id", "part"]).select(
        F.col("id").alias(id_col), "text_id", "class_id", "class_size", "component"
    )


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each class: that with the least id (null ids last).

    All columns stay as they are, whatever their names. Null and empty texts are one class. Of repeated
    rows one stays.
    """
    classes = _classes(documents, id_col, text_col)
    order = F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col("text_id"))
    winners = classes.groupBy("component").agg(F.min(order).alias("kept"))
    kept = stored(winners.select(F.col("kept.id").alias("kept_id"), "kept.text_id"), "kept-documents")
    marked = documents.select(F.struct("*").alias("row"), F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("text_id"))
    joined = marked.join(kept, "text_id").where(F.col("row")[id_col].eqNullSafe(F.col("kept_id")))
    # Repeated rows share id and text; one of them stays.
    copy = F.row_number().over(Window.partitionBy("text_id").orderBy("kept_id"))
    return joined.withColumn("copy", copy).where("copy = 1").select("row.*")
