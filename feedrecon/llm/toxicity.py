"""Toxicity of documents and their sentences, learned from labels of whole documents.

A document is a bag of sentences and is toxic if any of them is. Each sentence gets a probability
from its words; noisy-or combines them into the document's (one minus the chance that no sentence
is toxic). Fitting that to document labels teaches which sentences are to blame.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.shared import in_small_batches

#: Labelled documents that the classifier is fitted on, and characters read of them in all, at most.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS = 5_000, 20_000_000
FEATURES = 1 << 18
ROUNDS, LEARNING_RATE, DECAY = 600, 1.0, 3e-6
#: A feature counts if this many training documents have it, and so many standard deviations more of
#: them are toxic than chance explains.
LEAST_DOCUMENTS, LEAST_EXCESS = 4, 4.0
PREFIX = 4
THRESHOLD = 0.5

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    """Hashed features of a word: the word itself and, if it is longer, its first letters."""
    found = [zlib.crc32(word.encode()) % FEATURES]
    if len(word) > PREFIX:
        found.append(zlib.crc32(b"prefix " + word[:PREFIX].encode()) % FEATURES)
    return found


@dataclass
class SentenceModel:
    """Weights of the features and the bias of every sentence."""

    weights: np.ndarray
    bias: float

    def scorer(self) -> SentenceScorer:
        return SentenceScorer(self)


class SentenceScorer(dict):
    """Scores texts; remembers the weights of frequent words."""

    def __init__(self, model: SentenceModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= 400_000:
            self.clear()
        self[word] = found = float(self.model.weights[word_features(word)].sum())
        return found

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability and the sentences (start, end, probability) that are toxic."""
        clean, toxic = 0.0, []
        for sentence in _SENTENCE.finditer(text):
            words = set(_WORD.findall(sentence[0].lower()))
            logit = self.model.bias + sum(map(self.__getitem__, words))
            if logit > -30:
                clean -= np.logaddexp(0, logit)
                if logit >= 0:
                    toxic.append((sentence.start(), sentence.end(), float(1 / (1 + np.exp(-logit)))))
        return float(-np.expm1(clean)), toxic


def _telling_features(document: np.ndarray, feature: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which features more toxic documents have than chance explains."""
    pairs = np.unique(document * FEATURES + feature)
    having = np.bincount(pairs % FEATURES, minlength=FEATURES)
    toxic = np.bincount(pairs % FEATURES, labels[pairs // FEATURES], FEATURES)
    share = labels.mean()
    excess = (toxic - having * share) / np.sqrt(np.maximum(having, 1) * share * (1 - share))
    return (having >= LEAST_DOCUMENTS) & (excess >= LEAST_EXCESS)


def fit(texts: Iterable[str], labels: Iterable[int]) -> SentenceModel:
    """Fit a sentence model to labelled documents by gradient steps on the noisy-or likelihood.

    Without documents of both kinds every document gets the share of toxic ones (0 if there are none).
    """
    labels = np.fromiter(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():
        return SentenceModel(np.zeros(FEATURES, np.float32), 40.0 if len(labels) and labels[0] else -40.0)
    known: dict[str, list[int]] = {}
    document, sizes, features = array("q"), array("q"), array("i")
    for number, text in enumerate(texts):
        for sentence in _SENTENCE.findall(text):
            found = set()
            for word in _WORD.findall(sentence.lower()):
                if word not in known:
                    known[word] = word_features(word)
                found.update(known[word])
            document.append(number)
            sizes.append(len(found))
            features.extend(found)
    document, feature = np.array(document), np.array(features)
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    kept = _telling_features(document[sentence], feature, labels)[feature]
    feature, sentence = feature[kept], sentence[kept]
    # Sentences without such features all score alike, so a document only needs their number.
    spoken, sentence = np.unique(sentence, return_inverse=True)
    plain = np.bincount(document, minlength=len(labels)) - np.bincount(document[spoken], minlength=len(labels))
    document = document[spoken]

    weights, bias = np.zeros(FEATURES), -5.0
    seen, seen_bias = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(ROUNDS):
        logit = bias + np.bincount(sentence, weights[feature], len(spoken))
        clean = np.bincount(document, -np.logaddexp(0, logit), len(labels)) - plain * np.logaddexp(0, bias)
        # How the loss moves with a sentence's logit: up for clean documents, down for toxic ones.
        pull = np.where(labels > 0, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0) / len(labels)
        slope = pull[document] / (1 + np.exp(-logit))
        change = np.bincount(feature, slope[sentence], FEATURES) + DECAY * weights
        change_bias = slope.sum() + (pull * plain).sum() / (1 + np.exp(-bias))
        seen, seen_bias = seen + change**2, seen_bias + change_bias**2
        weights -= LEARNING_RATE * change / np.sqrt(seen)
        bias -= LEARNING_RATE * change_bias / np.sqrt(seen_bias)
    return SentenceModel(weights.astype(np.float32), float(bias))


def fit_on(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """Fit a model on a sample of labelled documents, of bounded size.

    Rows without a text or label are left out. The sample takes documents in the order of a hash of
    their text, up to ``TRAINING_DOCUMENTS`` and, over all, ``TRAINING_CHARACTERS``. Texts longer than
    a hundredth of that (200,000 characters) are left out, so that no text takes up much of the sample;
    they are scored as a whole like all others.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna()
    longest = TRAINING_CHARACTERS // 100
    sample = rows.where(F.length("text") <= longest).orderBy(F.xxhash64("text")).limit(TRAINING_DOCUMENTS)
    texts, labels, read = [], [], 0
    for row in sample.toLocalIterator():
        read += len(row["text"])
        if read > TRAINING_CHARACTERS:
            break
        texts.append(row["text"])
        labels.append(int(row["label"] > 0))
    return fit(texts, labels)


def score_documents(
    documents: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text: ``id_col``, ``score`` (0 to 1), ``predicted`` and ``sentences``.

    ``sentences`` holds start, end (characters, end exclusive) and probability of those that are
    toxic by themselves. Null and empty texts score 0. Every row is scored by itself.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            found = [scorer.score(text.as_py() or "") for text in batch.column(1)]
            scores = [score for score, _ in found]
            spans = [[dict(zip(("start", "end", "score"), span)) for span in spans] for _, spans in found]
            columns = [
                batch.column(0),
                pa.array(scores, pa.float64()),
                pa.array([int(x >= THRESHOLD) for x in scores], pa.int32()),
                pa.array(spans, pa.list_(sentence)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "score", "predicted", "sentences"])

    schema = f"_id {id_type}, score double, predicted int, sentences array<struct<start: int, end: int, score: double>>"
    read = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return in_small_batches(read).mapInArrow(score, schema).withColumnRenamed("_id", id_col)


def drop_toxic(documents: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """The documents that the model does not find toxic, with all their columns.

    Null and empty texts stay. Every row is judged by itself, repeated ones alike.
    """
    at = documents.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            clean = [scorer.score(text.as_py() or "")[0] < THRESHOLD for text in batch.column(at)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return in_small_batches(documents).mapInArrow(keep, documents.schema)
