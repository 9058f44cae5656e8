"""Language of whole texts from averaged subword embeddings.

A text is the average of the embeddings of all its hashed subwords, and a
linear softmax over it gives the languages. Embeddings and softmax are trained
together by stochastic gradient descent. As both are linear, a trained model is
one small table: what each subword adds to each language. A part of the sample
that training does not see sets the temperature of the probabilities and the
score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.subwords import balanced_sample, read_vocabulary
from tarmac.llm.words import row_slices

UNDETERMINED = "und"
BUCKETS = 1 << 16
SIZES = (3, 4, 5)
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 600
SAMPLE_LONGEST = 100_000

_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # what each subword adds to each language
    bias: np.ndarray
    temperature: float
    least_score: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)

    def logits(self, texts: pa.Array) -> np.ndarray:
        read = read_vocabulary(texts, SIZES, BUCKETS)
        added = np.column_stack((read.sums(self.weights), np.diff(read.bounds)))
        total = np.concatenate((np.zeros((1, added.shape[1])), np.cumsum(added[read.ids], axis=0, dtype=np.float64)))
        total = total[read.first[1:]] - total[read.first[:-1]]
        return total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The subwords of each text and their shares."""
    read = read_vocabulary(pa.array(texts, pa.string()), SIZES, BUCKETS)
    found = []
    for a, b in zip(read.first[:-1], read.first[1:]):
        word, times = np.unique(read.ids[a:b], return_counts=True)
        length = read.bounds[word + 1] - read.bounds[word]
        at = np.repeat(read.bounds[word] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        piece, where = np.unique(read.pieces[at], return_inverse=True)
        share = np.bincount(where, np.repeat(times, length), len(piece))
        found.append((piece, share / max(share.sum(), 1)))
    return found


def train_languages(texts: list[str], labels: list[str], epochs: int = 8, seed: int = 1) -> LanguageModel:
    """Fit a model on labelled texts; a fifth of them serves to calibrate it."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels], np.int64)
    order = rng.permutation(len(texts))
    held, used = order[:len(texts) // 5], order[len(texts) // 5:]
    # A few words of each text stand beside the whole, so that short texts are learned too.
    short = []
    for i in used:
        words = texts[i].split()
        begin = rng.integers(max(len(words) - 6, 1))
        short.append(" ".join(words[begin:begin + rng.integers(1, 9)]))
    bags = _bags([texts[i] for i in used] + short)
    wanted = np.concatenate((target[used], target[used]))

    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    linear, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps = epochs * len(bags)
    for step, i in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)] or [[]]).astype(int)):
        rate = 1.0 * (1 - step / steps)
        piece, share = bags[i]
        hidden = share @ embedding[piece]
        error = _softmax((hidden @ linear + bias)[None])[0]
        error[wanted[i]] -= 1
        # The shares of a long text are tiny; scaled by their norm, every text moves the embeddings alike.
        embedding[piece] -= rate * np.outer(share / max(share @ share, 1e-9) ** 0.5, linear @ error)
        linear -= 0.1 * rate * np.outer(hidden, error)
        bias -= 0.1 * rate * error

    model = LanguageModel(languages, (embedding @ linear).astype(np.float32), bias, 1.0, 0.0)
    if len(held) and len(languages) > 1:
        _calibrate(model, model.logits(pa.array([texts[i] for i in held], pa.string())), target[held])
    return model


def _calibrate(model: LanguageModel, logits: np.ndarray, target: np.ndarray, least_right: float = 0.98) -> None:
    """Set the temperature of least log loss, and the least score from which least_right of the texts are right."""
    rows = np.arange(len(target))
    loss = {t: -np.log(_softmax(logits / t)[rows, target] + 1e-12).mean() for t in np.geomspace(0.05, 20, 61)}
    model.temperature = float(min(loss, key=loss.get))
    chance = _softmax(logits / model.temperature)
    order = np.argsort(-chance.max(axis=1))
    right = np.cumsum((chance.argmax(axis=1) == target)[order]) / (rows + 1)
    good = np.flatnonzero(right >= least_right)
    model.least_score = float(chance.max(axis=1)[order][good[-1]]) if len(good) else 1.0


def fit_languages(df: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> LanguageModel:
    """Fit on about SAMPLE_PER_LANGUAGE labelled texts of each language, of at most SAMPLE_LONGEST characters each."""
    usable = df.where(F.col(text).isNotNull() & (F.length(text) <= SAMPLE_LONGEST))
    rows = balanced_sample(usable.select(key, text, label), label, key, SAMPLE_PER_LANGUAGE).select(text, label)
    found = sorted((r[0], r[1]) for r in rows.collect() if _LETTER.search(r[0]))
    return train_languages([t for t, _ in found], [str(x) for _, x in found])


def identify_languages(df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of every whole text.

    Returns (key, lang_pred, score, accepted): score is the calibrated
    probability, and accepted is false where it is too low to rely on. A null
    text and one without a letter are `und` with score 0. Repeated rows and
    null keys are kept as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # of fixed size for a set of languages
    added = [T.StructField("lang_pred", T.StringType(), False), T.StructField("score", T.DoubleType(), False),
             T.StructField("accepted", T.BooleanType(), False)]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for part in row_slices(batch, text):
                chance = model.probabilities(part[text]) if model.languages else np.zeros((len(part), 1))
                best, score = chance.argmax(axis=1), chance.max(axis=1)
                blank = np.array([not _LETTER.search(value.as_py() or "") for value in part[text]])
                best[blank | (not model.languages)], score[blank | (not model.languages)] = len(names) - 1, 0
                yield pa.RecordBatch.from_arrays(
                    [part[key], pa.array(names[best]), pa.array(score), pa.array((score >= model.least_score) & ~blank)],
                    [key, *(f.name for f in added)])

    return df.select(df[key], df[text]).mapInArrow(identify, T.StructType([df.schema[key], *added]))
