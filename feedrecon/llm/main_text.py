"""Main text of web pages, by a recurrent network that labels every block of a page.

A page is cut into its blocks, the stretches of text between block-level tags. Each block is
described by hashed vectors of its tag path and of its words, and a bidirectional LSTM reads the
blocks of the page in order, so every label depends on the whole page. The network is trained on
laid-out pages (``feedrecon.llm.page_layouts``), whose blocks are known to belong to the article or not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.shared import in_small_batches

PATH_SIZE, WORD_SIZE, STATE_SIZE = 192, 32, 24
#: Depth, share of linked text and length of a block, besides its hashed vectors.
OTHER_SIZE = 3
INPUT_SIZE = PATH_SIZE + WORD_SIZE + OTHER_SIZE
REMEMBERED_WORDS = 500_000

#: Elements that start a block of their own.
BLOCKS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section
    select summary table tbody td tfoot th thead title tr ul""".split()
)
#: Elements that end when one of the same group starts.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Block:
    """One block of a page: the names on its path, its text, and how much of it is linked."""

    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    words: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join(self.words)


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page that have text, in order. Scripts, styles and comments are no text."""
    blocks: list[Block] = []
    # Open elements, each with the names on the path down to it.
    opened: list[tuple[str, tuple[str, ...]]] = []
    block, link, at = Block(()), False, 0

    def cut() -> None:
        nonlocal block
        if block.parts:
            block.words = "".join(block.parts).split()
            if block.words:
                blocks.append(block)
        block = Block(opened[-1][1] if opened else ())

    def close(names: Sequence[str]) -> None:
        for depth in range(len(opened) - 1, -1, -1):
            if opened[depth][0] in names:
                del opened[depth:]
                return

    def add(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            block.parts.append(text)
            block.linked += len(text) if link else 0

    for mark in _MARKUP.finditer(html):
        add(html[at : mark.start()])
        at, name = mark.end(), (mark[3] or "").lower()
        if name == "a":
            link = not mark[2]
        elif name == "br":
            block.parts.append(" ")
        elif name in BLOCKS:
            if mark[2]:
                close((name,))
            elif name != "hr":
                if opened and opened[-1][0] == "p" or name in SIBLINGS:
                    close(SIBLINGS.get(name, ("p",)) if opened[-1:] and opened[-1][0] != "p" else ("p",))
                words = _NAME_PARTS.findall(" ".join(map("".join, _NAMES.findall(mark[4]))).lower()) if mark[4] else ()
                above = opened[-1][1] if opened else ()
                opened.append((name, (*above, f"<{name}>", *words)))
            cut()
    add(html[at:])
    cut()
    return blocks


class WordPlaces(dict):
    """Place of words in their hashed vector."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        place = self[word] = crc32(word.encode("utf-8", "replace")) % WORD_SIZE
        return place


def block_vectors(blocks: Sequence[Block], places: WordPlaces) -> np.ndarray:
    """One row for each block: its path and words as hashed vectors, its depth, links and length."""
    out = np.zeros((len(blocks), INPUT_SIZE), np.float32)
    sizes = np.array([len(block.words) for block in blocks])
    placed = np.fromiter((places[word] for block in blocks for word in block.words), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(blocks)) * WORD_SIZE, sizes)
    words = np.bincount(owner + placed, minlength=len(blocks) * WORD_SIZE).reshape(len(blocks), WORD_SIZE)
    out[:, PATH_SIZE:-OTHER_SIZE] = words / np.linalg.norm(words, axis=1, keepdims=True)
    known: dict[tuple[str, ...], np.ndarray] = {}
    for row, block in zip(out, blocks):
        path = known.get(block.path)
        if path is None:
            path = known[block.path] = np.zeros(PATH_SIZE, np.float32)
            # The names next to the text count in full, those further up a little less.
            for far, name in enumerate(reversed(block.path)):
                code = crc32(name.encode())
                path[code % PATH_SIZE] += (1 if code >> 16 & 1 else -1) * (0.5 + 0.5 / (1 + far))
        length = sum(map(len, block.parts))
        row[:PATH_SIZE] = path
        row[-OTHER_SIZE:] = len(block.path) / 10, block.linked / length, math.log1p(length) / 5
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Lstm:
    """One direction of the network. Sequences lie one after another in the rows, the longest first."""

    def __init__(self, rng: np.random.Generator):
        self.weights = {
            "input": rng.normal(0, 0.1, (INPUT_SIZE, 4 * STATE_SIZE)).astype(np.float32),
            "state": rng.normal(0, 0.1, (STATE_SIZE, 4 * STATE_SIZE)).astype(np.float32),
            "bias": np.repeat(np.float32([0, 1, 0, 0]), STATE_SIZE),
        }

    def read(self, rows: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
        """The state after every row. ``steps`` has the rows of each step; later ones have fewer sequences."""
        gates = rows @ self.weights["input"] + self.weights["bias"]
        self.memory, states = np.zeros((2, len(rows), STATE_SIZE), np.float32)
        state = memory = np.zeros((len(steps[0]), STATE_SIZE), np.float32)
        for step in steps:
            state, memory = state[: len(step)], memory[: len(step)]
            gate = gates[step] + state @ self.weights["state"]
            gate[:, : 3 * STATE_SIZE] = _sigmoid(gate[:, : 3 * STATE_SIZE])
            gate[:, 3 * STATE_SIZE :] = np.tanh(gate[:, 3 * STATE_SIZE :])
            enter, keep, show, new = np.split(gate, 4, axis=1)
            memory = keep * memory + enter * new
            state = show * np.tanh(memory)
            gates[step], self.memory[step], states[step] = gate, memory, state
        self.gates, self.states, self.rows = gates, states, rows
        return states

    def learn(self, wanted: np.ndarray, steps: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradients of the weights, given those of the states that ``read`` returned."""
        slopes = np.zeros_like(self.gates)
        to_state = np.zeros((len(steps[0]), STATE_SIZE), np.float32)
        to_memory = np.zeros_like(to_state)
        recurrent = np.zeros_like(self.weights["state"])
        for at in reversed(range(len(steps))):
            step, n = steps[at], len(steps[at])
            enter, keep, show, new = np.split(self.gates[step], 4, axis=1)
            before = steps[at - 1][:n] if at else None
            level = np.tanh(self.memory[step])
            state = wanted[step] + to_state[:n]
            memory = to_memory[:n] + state * show * (1 - level**2)
            held = self.memory[before] if at else 0
            slope = np.concatenate(
                [memory * new * enter * (1 - enter), memory * held * keep * (1 - keep), state * level * show * (1 - show), memory * enter * (1 - new**2)],
                axis=1,
            )
            slopes[step] = slope
            to_state[:n], to_memory[:n] = slope @ self.weights["state"].T, memory * keep
            if at:
                recurrent += self.states[before].T @ slope
        return {"input": self.rows.T @ slopes, "state": recurrent, "bias": slopes.sum(axis=0)}


def _steps(lengths: Sequence[int], backward: bool) -> list[np.ndarray]:
    lengths = np.asarray(lengths)
    starts = np.cumsum(lengths) - lengths
    ends = starts + lengths - 1
    alive = [int(np.count_nonzero(lengths > at)) for at in range(int(lengths[0]))]
    return [ends[:n] - at if backward else starts[:n] + at for at, n in enumerate(alive)]


class BlockLabeller:
    """Tells for every block of a page how likely it belongs to the main text."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.forward, self.backward = Lstm(rng), Lstm(rng)
        self.output = {"weights": rng.normal(0, 0.1, 2 * STATE_SIZE).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def read(self, pages: Sequence[np.ndarray]) -> np.ndarray:
        """Likelihood of every row of all pages, which come with the longest first and are not empty."""
        lengths = [len(page) for page in pages]
        rows = np.concatenate(pages)
        self.steps = _steps(lengths, False), _steps(lengths, True)
        both = self.forward.read(rows, self.steps[0]), self.backward.read(rows, self.steps[1])
        self.both = np.concatenate(both, axis=1)
        return _sigmoid(self.both @ self.output["weights"] + self.output["bias"])

    def fit(self, pages: Sequence[np.ndarray], labels: Sequence[np.ndarray], rounds: int, together: int = 32, rate: float = 0.01) -> None:
        """Train by Adam on pages with a label of 0 or 1 for each row."""
        parts = [self.forward.weights, self.backward.weights, self.output]
        means = [{name: np.zeros((2, *w.shape), np.float32) for name, w in part.items()} for part in parts]
        rng, turn = np.random.default_rng(1), 0
        for _ in range(rounds):
            # Pages of like length are read together, the lots in random order.
            order = sorted(range(len(pages)), key=lambda i: -len(pages[i]))
            lots = [order[i : i + together] for i in range(0, len(order), together)]
            for lot in rng.permutation(len(lots)):
                chosen, turn = lots[lot], turn + 1
                error = self.read([pages[i] for i in chosen]) - np.concatenate([labels[i] for i in chosen])
                error = (error / len(error)).astype(np.float32)
                wanted = np.outer(error, self.output["weights"])
                slopes = [
                    self.forward.learn(wanted[:, :STATE_SIZE], self.steps[0]),
                    self.backward.learn(wanted[:, STATE_SIZE:], self.steps[1]),
                    {"weights": self.both.T @ error, "bias": error.sum(keepdims=True)},
                ]
                for part, mean, slope in zip(parts, means, slopes):
                    for name, weights in part.items():
                        first, second = mean[name]
                        first += 0.1 * (slope[name] - first)
                        second += 0.01 * (slope[name] ** 2 - second)
                        weights -= rate * first / (1 - 0.9**turn) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)

    def main_texts(self, pages: Sequence[str], places: WordPlaces) -> list[str]:
        """The blocks of each page that are more likely main text than not, one on each line."""
        blocks = [page_blocks(page) for page in pages]
        order = sorted((i for i, found in enumerate(blocks) if found), key=lambda i: -len(blocks[i]))
        texts = [""] * len(pages)
        if order:
            scores = self.read([block_vectors(blocks[i], places) for i in order])
            at = 0
            for i in order:
                chosen = scores[at : at + len(blocks[i])] >= 0.5
                texts[i] = "\n".join(block.text for block, main in zip(blocks[i], chosen) if main)
                at += len(blocks[i])
        return texts


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The main text of every page from its whole HTML: ``id_col``, ``text``.

    Character references are decoded and white space in a block becomes one space. A null page, an
    empty one and one without an article have an empty text. Repeated rows and null ids give a row each.
    """
    id_type = pages.schema[id_col].dataType.simpleString()

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = WordPlaces()
        for batch in batches:
            texts = labeller.main_texts([html or "" for html in batch.column(1).to_pylist()], places)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["_id", "text"])

    found = in_small_batches(pages.select(F.col(id_col).alias("_id"), F.col(html_col).alias("_html")))
    return found.mapInArrow(extract, f"_id {id_type}, text string").withColumnRenamed("_id", id_col)
