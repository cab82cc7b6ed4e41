"""Filtering of web addresses by many wildcard rules at once.

All rules are packed into one row of bits, a bit for each position in each rule. One pass over an
address moves every rule forward: the bits shift by one where the next character fits, and stay
where a wildcard takes the character. Addresses of a batch advance together, one character each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``glob`` over ``.host/path``: ``*`` takes anything but ``/``, ``**`` anything at all.

    Of the rules that fit an address, the one with the highest ``rank`` decides; ``name`` is shown.
    """

    glob: str
    verdict: str
    rank: int = 0
    name: str | None = None


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host with all its subdomains, where the path starts with ``path``."""
    return UrlRule(f"*.{host}{path}**", verdict, rank=len(host) + len(path), name=host + path)


class WildcardAutomaton:
    """Runs all globs over byte strings, in as many 64-bit words as their positions need."""

    def __init__(self, globs: Sequence[str]):
        parsed = [self._parse(glob) for glob in globs]
        bits = sum(len(chars) + 1 for chars, _ in parsed)
        words = max(1, -(-bits // 64))
        self.step = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        at = 0
        for chars, stars in parsed:
            word, bit = self._place(at)
            self.start[word] |= bit
            for i, char in enumerate(chars, 1):
                word, bit = self._place(at + i)
                self.step[char, word] |= bit
            for i, everything in stars.items():
                word, bit = self._place(at + i)
                self.stay[:, word] |= bit
                if not everything:
                    self.stay[ord("/"), word] &= ~bit
            self.ends.append(self._place(at + len(chars)))
            at += len(chars) + 1

    @staticmethod
    def _place(position: int) -> tuple[int, np.uint64]:
        return position // 64, np.uint64(1) << np.uint64(position % 64)

    @staticmethod
    def _parse(glob: str) -> tuple[bytes, dict[int, bool]]:
        """The glob's literal bytes, and after how many of them a wildcard stands (True: ``**``)."""
        chars, stars = b"", {}
        for i, part in enumerate(glob.split("*")):
            if i:
                stars[len(chars)] = len(chars) in stars
            chars += part.encode()
        return chars, stars

    def matches(self, addresses: Sequence[bytes]) -> np.ndarray:
        """For each address (row) and glob (column), whether the glob takes the whole address."""
        lengths = np.fromiter(map(len, addresses), np.int64, len(addresses))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(addresses), np.uint8)
        first = (np.cumsum(lengths) - lengths)[order]
        falling = -lengths[order]
        state = np.repeat(self.start[None, :], len(addresses), axis=0)
        for i in range(int(lengths.max(initial=0))):
            running = int(np.searchsorted(falling, -i, side="left"))
            char = data[first[:running] + i]
            now = state[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self.step[char]) | (now & self.stay[char])
        found = np.empty((len(addresses), len(self.ends)), bool)
        for column, (word, bit) in enumerate(self.ends):
            found[order, column] = (state[:, word] & bit) != 0
        return found


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Judge every address: ``id_col``, ``host``, ``path``, ``rule`` (its name) and ``verdict``.

    Of equal ranks the earlier rule decides. Where no rule fits, the rule is null and the verdict
    ``default``; so it is for null addresses and those without ``://``, whose host and path are
    empty. Every row is judged by itself, repeated ones alike.
    """
    ranked = sorted(rules, key=lambda rule: -rule.rank)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton([rule.glob for rule in ranked])
        names = np.array([*[rule.name for rule in ranked], None], object)
        verdicts = np.array([*[rule.verdict for rule in ranked], default], object)
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            found = automaton.matches([f".{host}{path}".encode() for host, path in zip(hosts, paths)])
            none = np.ones((len(hosts), 1), bool)
            best = np.hstack([found, none]).argmax(axis=1)
            columns = [*batch.columns, pa.array(names[best], pa.string()), pa.array(verdicts[best], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "host", "path", "rule", "verdict"])

    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    id_type = pages.schema[id_col].dataType.simpleString()
    judged = parts.mapInArrow(judge, f"_id {id_type}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("_id", id_col)
