"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a longest stretch of consecutive words whose smallest period is ``p`` and that holds at
least ``REPEATS`` periods and ``LEAST_WORDS`` words. Runs are found by internal pattern matching.
The words of a text are sorted by suffix. Blocks of 2, 4, 8, ... words ask a wavelet tree over that
order for their next occurrence. One that starts within the neighbouring window shows a period: the
occurrences there form a progression whose step is the distance to the first. A run of enough
periods holds such a block whole, together with that occurrence, so none is missed. Each candidate
is then extended as far as its period holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.shared import in_small_batches

REPEATS, LEAST_WORDS = 4, 6
#: Texts are searched together up to about so many words, so that short ones share the work.
WORDS_AT_ONCE = 400_000
FIRST_LEVEL = 2


class WaveletTree:
    """Range queries over a sequence of non-negative integers below ``2 ** bits``, for many ranges at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1
            zeros_before = np.concatenate([[0], np.cumsum(1 - ones)])
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def count_upto(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of ``[low, high)`` are at most ``limit``."""
        below, limit = np.zeros_like(low), limit + 1
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = (limit >> bit) & 1 == 1
            below += np.where(one, high0 - low0, 0)
            low, high = np.where(one, zeros[-1] + low - low0, low0), np.where(one, zeros[-1] + high - high0, high0)
        return below

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in ``[low, high)``."""
        value = np.zeros_like(low)
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = rank >= high0 - low0
            value += np.where(one, 1 << bit, 0)
            rank = np.where(one, rank - (high0 - low0), rank)
            low, high = np.where(one, zeros[-1] + low - low0, low0), np.where(one, zeros[-1] + high - high0, high0)
        return value


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the position where each row's group of equal keys starts."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def repeated_blocks(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Distances from blocks to their next occurrence, as rows of ``position, distance, block length``.

    ``words`` are the numbered words of several texts, each text ended by a 0; ``texts`` tells the
    text of every place. Blocks never match across texts. Only occurrences that start within the
    length of the block are returned.
    """
    n = len(words)
    place = np.arange(n)
    first = (texts * (words.max() + 1) + words) * (words.max() + 1) + np.append(words[1:], 0)
    order = np.argsort(first)
    rank = np.empty(n, np.int64)
    rank[order] = _group_starts(first[order])
    starts = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
    inside = place - starts[texts]
    longest = np.diff(np.append(starts, n)).max()
    size, level, asked = 2, 1, []
    # Places whose block occurs elsewhere in the text; all others have found their final position.
    tied = order[np.bincount(rank, minlength=n)[rank[order]] > 1]
    while len(tied) and size < longest:
        # A block that reaches over the end of its text differs from all others by the end mark.
        follow = rank[np.minimum(tied + size, n - 1)]
        by = np.argsort(rank[tied] * n + follow)
        tied, follow, group = tied[by], follow[by], rank[tied][by]
        begin = _group_starts(group)
        fresh = group + _group_starts(group, follow) - begin
        slots = group + np.arange(len(tied)) - begin
        order[slots], rank[tied] = tied, fresh
        size, level = 2 * size, level + 1
        sizes = np.bincount(_group_starts(fresh), minlength=len(tied))[_group_starts(fresh)]
        shared = sizes > 1
        tied, sizes = tied[shared], sizes[shared]
        if level == FIRST_LEVEL:
            searched = np.zeros(n, bool)
            searched[slots[shared]] = True
        if level >= FIRST_LEVEL:
            asks = inside[tied] % (size // 2) == 0
            asked.append((tied[asks], rank[tied[asks]], sizes[asks], np.full(asks.sum(), size)))
    if not asked:
        return np.empty((0, 3), np.int64)
    at, low, sizes, lengths = (np.concatenate(column) for column in zip(*asked))
    if not len(at):
        return np.empty((0, 3), np.int64)
    # Blocks are only looked up among places whose shortest block occurs elsewhere.
    tree = WaveletTree(order[searched], int(n).bit_length())
    low = (np.cumsum(searched) - searched)[low]
    earlier = tree.count_upto(low, low + sizes, at)
    more = earlier < sizes
    at, low, sizes, lengths, earlier = at[more], low[more], sizes[more], lengths[more], earlier[more]
    distance = tree.smallest(low, low + sizes, earlier) - at
    near = distance <= lengths
    return np.stack([at[near], distance[near], lengths[near]], axis=1)


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two sequences; looks at little more than that."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        upto = min(at + step, end)
        same = a[at:upto] == b[at:upto]
        if not same.all():
            return at + int(same.argmin())
        at, step = upto, step * 2
    return end


def runs_of(words: np.ndarray, candidates: Iterable[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Extend ``(position, period)`` candidates of one text to its runs: ``start, length, period``, in order."""
    found, reach = set(), {}
    for at, period in sorted(candidates):
        if at < reach.get(period, 0):
            continue
        after = _first_difference(words[at:], words[at + period :])
        before = _first_difference(words[: at + period][::-1], words[:at][::-1])
        reach[period] = at + after
        length = before + after + period
        if length >= max(LEAST_WORDS, REPEATS * period):
            found.add((at - before, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(texts: Sequence[Sequence[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    numbers = defaultdict(count(1).__next__)
    lengths = np.array([len(words) + 1 for words in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    flat = np.zeros(int(lengths.sum()), np.int64)
    for start, words in zip(starts, texts):
        flat[start : start + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(texts)), lengths)
    candidates = defaultdict(set)
    for at, period, _ in repeated_blocks(flat, owner).tolist():
        text = int(owner[at])
        candidates[text].add((at - int(starts[text]), period))
    return [
        runs_of(flat[start : start + length - 1], candidates[text]) if text in candidates else []
        for text, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist()))
    ]


def collapse(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats after its first period, joined by one space."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep))


def _together(texts: Iterable[bytes]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lots of about ``WORDS_AT_ONCE``."""
    lot, size = [], 0
    for text in texts:
        lot.append(text.split())
        size += len(lot[-1])
        if size >= WORDS_AT_ONCE:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every whole text, and the text with each run cut to one period.

    Columns: ``id_col``, ``runs`` (``start, length, period`` in words from 0, by start, then
    period) and ``collapsed``. Words are what ASCII white space separates. A null text counts as
    empty: no runs and an empty ``collapsed``. Repeated rows and null ids give a row each.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for lot in _together(text.as_py() or b"" for text in batch.column(1)):
                for words, found in zip(lot, find_runs(lot)):
                    runs.append([dict(zip(("start", "length", "period"), each)) for each in found])
                    collapsed.append(collapse(words, found))
            columns = [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "runs", "collapsed"])

    texts = documents.select(F.col(id_col).alias("_id"), F.encode(F.col(text_col), "utf-8").alias("_text"))
    schema = f"_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    found = in_small_batches(texts).mapInArrow(search, schema)
    return found.select(F.col("_id").alias(id_col), "runs", F.decode("collapsed", "utf-8").alias("collapsed"))
