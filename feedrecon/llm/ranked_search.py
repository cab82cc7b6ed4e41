"""Ranked lexical search of documents by a tree of their terms.

Documents are reduced to the terms that some item asks for, the most frequent terms first. Sorted
that way, documents share the paths of a frequent-pattern tree. Every node of it knows the highest
count of each term and the shortest document below, which bounds every score below. So each item
descends depth first, into the more promising branch first, and skips branches that cannot reach its
best documents so far. Scores are whole numbers and exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrecon.llm.shared import in_small_batches, stored

#: Documents are searched for so many items at a time, whose terms every task holds.
ITEMS_AT_ONCE = 1000
#: Term counts that one tree holds, and documents from which on a branch is divided.
COUNTS_PER_TREE, LEAF_DOCUMENTS = 16_000_000, 64

#: For every byte, itself in lower case where it belongs to a term, else a space.
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Maximal stretches of digits, letters and all characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(_LETTERS).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def document_size(terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Size of documents with so many terms, 100 for an average one; half of it does not depend on length."""
    return 50 + 50 * terms * documents // all_terms


def _gain(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 20 * sizes)


class TermTree:
    """Documents as a tree over their term counts; the columns are terms, frequent ones first."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        has = np.packbits(counts > 0, axis=1)
        self.order = np.argsort(has.view(f"V{has.shape[1]}").ravel())
        self.counts, self.sizes = counts[self.order], sizes[self.order]
        self.ranges: list[tuple[int, int]] = []
        self.branches: list[tuple[int, ...]] = []
        has = has[self.order]
        waiting = [(0, len(sizes), None)]
        while waiting:
            start, end, parent = waiting.pop()
            node = len(self.ranges)
            self.ranges.append((start, end))
            self.branches.append(())
            if parent is not None:
                self.branches[parent] += (node,)
            apart = np.flatnonzero(has[start] != has[end - 1])
            if end - start > LEAF_DOCUMENTS and len(apart):
                # Up to this term the path is shared; documents with the term come after those without.
                byte = int(apart[0])
                bit = 8 - int(has[start, byte] ^ has[end - 1, byte]).bit_length()
                middle = end - int(np.count_nonzero(self.counts[start:end, 8 * byte + bit]))
                waiting += [(start, middle, node), (middle, end, node)]
        self.most = np.empty((len(self.ranges), counts.shape[1]), counts.dtype)
        self.least = np.empty(len(self.ranges), sizes.dtype)
        # Branches have higher numbers than the node that they leave.
        for node in reversed(range(len(self.ranges))):
            below, (start, end) = list(self.branches[node]), self.ranges[node]
            self.most[node] = (self.most[below] if below else self.counts[start:end]).max(axis=0)
            self.least[node] = (self.least[below] if below else self.sizes[start:end]).min()

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Offer ``best`` all documents that can be among an item's best ones."""
        bounds = _gain(self.most[:, terms].astype(np.int64), self.least[:, None]) @ weights
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] < best.least:
                continue
            if self.branches[node]:
                waiting += sorted(self.branches[node], key=bounds.__getitem__)
                continue
            start, end = self.ranges[node]
            scores = _gain(self.counts[start:end, terms].astype(np.int64), self.sizes[start:end, None]) @ weights
            good = scores >= best.least
            if good.any():
                best.offer(scores[good], self.order[start:end][good])


class Best:
    """The highest scores above 0 so far, equal ones by their document's place in the order of ids."""

    def __init__(self, limit: int):
        self.limit, self.least, self.first = limit, 1, 0
        self.scores = self.places = np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, places: np.ndarray) -> None:
        scores, places = np.concatenate([self.scores, scores]), np.concatenate([self.places, places + self.first])
        kept = np.lexsort((places, -scores))[: self.limit]
        self.scores, self.places = scores[kept], places[kept]
        if len(kept) == self.limit:
            self.least = int(self.scores[-1])


def term_vectors(documents: DataFrame, numbers: Mapping[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document: its number of terms ``n``, and ``terms`` and ``counts`` of those in ``numbers``."""
    id_type = documents.schema[id_col].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py() or b"")
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            ints = pa.list_(pa.int32())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, ints), pa.array(counts, ints)]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "n", "terms", "counts"])

    texts = documents.select(F.col(id_col).alias("_id"), F.encode(F.col(text_col), "utf-8").alias("_text"))
    return in_small_batches(texts).mapInArrow(count, f"_id {id_type}, n long, terms array<int>, counts array<int>")


def _best_documents(
    vectors: DataFrame,
    items: Sequence[tuple[np.ndarray, np.ndarray]],
    columns: np.ndarray,
    documents: int,
    all_terms: int,
    limit: int,
) -> DataFrame:
    """Each task's best documents for each item: ``item`` (its number), ``_id``, ``score``.

    Items are columns of the tree with their weights; ``columns`` has the column of every term.
    """
    width = int(columns.max(initial=0)) + 1
    per_tree = max(LEAF_DOCUMENTS, COUNTS_PER_TREE // width)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(limit) for _ in items]
        ids, lot, rows = [], [], 0

        def plant() -> None:
            table, first = pa.Table.from_batches(lot), sum(map(len, ids))
            terms = pa.concat_arrays(table["terms"].chunks)
            owner = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
            counts = np.zeros((len(table), width), np.int32)
            counts[owner, columns[terms.flatten().to_numpy()]] = pa.concat_arrays(table["counts"].chunks).flatten().to_numpy()
            tree = TermTree(counts, document_size(table["n"].to_numpy(), documents, all_terms))
            for (asked, weights), top in zip(items, best):
                top.first = first
                tree.search(asked, weights, top)
            ids.extend(table["_id"].chunks)

        for batch in batches:
            for at in range(0, len(batch), per_tree):
                part = batch.slice(at, per_tree)
                if rows + len(part) > per_tree:
                    plant()
                    lot, rows = [], 0
                lot.append(part)
                rows += len(part)
        if lot:
            plant()
            every = pa.chunked_array(ids)
            places = np.concatenate([top.places for top in best])
            numbers = np.repeat(np.arange(len(best)), [len(top.places) for top in best])
            scores = np.concatenate([top.scores for top in best])
            found = every.take(pa.array(places)).combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), found, pa.array(scores)], names=["item", "_id", "score"])

    id_type = vectors.schema["_id"].dataType.simpleString()
    # In the order of ids, a document's place in its task also decides between equal scores.
    ordered = vectors.where("size(terms) > 0").sortWithinPartitions(F.col("_id").asc_nulls_last())
    return ordered.mapInArrow(search, f"item int, _id {id_type}, score long")


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    limit: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``limit`` best documents for each item: ``item_col``, ``rank`` (from 1), ``id_col``, ``score``.

    Only scores above 0 count; equal ones rank by ascending id, null ids last. Null texts have no
    terms. Item rows of one id (also the null one) are one item with the terms of all of them. Repeated
    documents rank once each. Items without a common term, and empty tables, give no rows. Documents
    are read once for every ``ITEMS_AT_ONCE`` items or so.
    """
    spark = documents.sparkSession
    item_field = T.StructField("_item", items.schema[item_col].dataType)
    id_field = T.StructField("_id", documents.schema[id_col].dataType)
    asked = items.select(F.col(item_col).alias("_item"), F.encode(F.col(item_text_col), "utf-8").alias("_text"))
    blocks = math.ceil(asked.count() / ITEMS_AT_ONCE)
    found = spark.createDataFrame([], T.StructType([item_field, T.StructField("rank", T.IntegerType()), id_field, T.StructField("score", T.LongType())]))
    for block in range(blocks):
        texts: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("_item"), F.lit(blocks)) == block).collect():
            texts.setdefault(row["_item"], set()).update(terms_of(bytes(row["_text"] or b"")))
        numbers = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
        vectors = stored(term_vectors(documents, numbers, id_col, text_col), "term-vectors")
        totals = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()
        holding = {r["term"]: r["n"] for r in held}
        frequent = sorted(holding, key=lambda term: (-holding[term], term))
        columns, weights = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        columns[frequent] = np.arange(len(frequent))
        weights[frequent] = [term_weight(totals[0], holding[term]) for term in frequent]
        queries = []
        for terms in texts.values():
            known = np.array([numbers[term] for term in terms], np.int64)
            known = known[weights[known] > 0]
            queries.append((columns[known], weights[known]))
        tops = _best_documents(vectors, queries, columns, totals[0], totals[1], limit)
        names = spark.createDataFrame(list(enumerate(texts)), T.StructType([T.StructField("item", T.IntegerType()), item_field]))
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("_id").asc_nulls_last())
        ranked = tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
        found = found.unionByName(ranked.join(F.broadcast(names), "item").select("_item", "rank", "_id", "score"))
    return found.select(F.col("_item").alias(item_col), "rank", F.col("_id").alias(id_col), "score")
