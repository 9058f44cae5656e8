"""Toxicity of whole texts, by a small recurrent network over overlapping windows.

A bidirectional gated recurrent network reads the words of a window. Each word
enters as the sum of learned vectors of its character pieces beside a vector of
the word itself, so inflected forms of a known word are recognised. Attention
weighs the states of both directions into one vector for the window, which
gives its logit. A text is as toxic as its worst window, and every word lies in
two windows, so no passage is cut in half.

Labels belong to texts, not windows: in a clean text every window is clean, and
of a toxic text the windows that look worst carry the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.subwords import Vocabulary, balanced_sample, read_vocabulary
from tarmac.llm.words import row_slices

WINDOW, STRIDE = 32, 16
SIZES = (4, 6, 8)
PIECE_BUCKETS, WORD_BUCKETS = 1 << 16, 1 << 14
PIECE_SIZE, WORD_SIZE, STATE = 12, 4, 8
SAMPLE_PER_LABEL = 1500
SAMPLE_LONGEST = 50_000
TRAINING_STEPS = 300
SETTLED_ERROR = 0.005
BATCH = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sums_by(where: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the columns of `values` that have the same number in `where`, as (number, row of values)."""
    return np.stack([np.bincount(where, row, size) for row in values], axis=1).astype(np.float32)


def windows_of(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, word positions) of all windows of rows whose words begin at `first`; -1 fills up the last window."""
    sizes = np.diff(first)
    count = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1, 0)
    row = np.repeat(np.arange(len(sizes)), count)
    begin = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE + first[row]
    at = begin.astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    return row, np.where(at < first[row + 1][:, None], at, np.int32(-1))


@dataclass
class ToxicityModel:
    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    cache: dict = field(default_factory=dict, repr=False)

    def word_inputs(self, words: Vocabulary) -> np.ndarray:
        """The input of each distinct word, then zeros for filled-up places."""
        p = self.weights
        pieces = words.sums(p["pieces"]) / np.sqrt(np.diff(words.bounds))[:, None].astype(np.float32)
        own = p["words"][(words.hashes >> np.uint64(20)) % np.uint64(WORD_BUCKETS)]
        return np.concatenate((np.column_stack((pieces, own)), np.zeros((1, PIECE_SIZE + WORD_SIZE))), dtype=np.float32)

    def gates(self, inputs: np.ndarray) -> list[np.ndarray]:
        """What each word adds to the gates of either direction, as (unit, word)."""
        p = self.weights
        return [np.ascontiguousarray((inputs @ p[f"in{way}"] + p[f"bias{way}"]).T) for way in (0, 1)]

    def forward(self, gates: list[np.ndarray], ids: np.ndarray, keep: bool = False) -> np.ndarray:
        """The logit of each window. ids: (window, place), words of `gates`; the last one is an empty place.

        Arrays are laid out as (unit, place, window), so that every step runs along the windows.
        """
        p, steps, places = self.weights, [], np.ascontiguousarray(ids.T)
        filled = (places != gates[0].shape[1] - 1).astype(np.float32)
        states = np.empty((2 * STATE, *places.shape), np.float32)
        for way in (0, 1):
            added = np.take(gates[way], places, axis=1)
            recurrent, h = p[f"state{way}"].T, np.zeros((STATE, len(ids)), np.float32)
            for t in range(WINDOW)[::1 - 2 * way]:
                x, u = added[:, t], recurrent @ h
                zr = _sigmoid(x[:2 * STATE] + u[:2 * STATE])
                z, r = zr[:STATE] * filled[t], zr[STATE:]
                new = np.tanh(x[2 * STATE:] + r * u[2 * STATE:])
                if keep:
                    steps.append((way, t, h, zr, z, r, u[2 * STATE:], new))
                h = h + z * (new - h)
                states[way * STATE:(way + 1) * STATE, t] = h
        appeal = np.tensordot(p["attend"], states, 1) + (filled - 1) * np.float32(1e9)
        share = np.exp(appeal - appeal.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,htb->hb", share, states)
        if keep:
            self.cache = {"steps": steps, "states": states, "share": share, "pooled": pooled, "filled": filled}
        return p["out"] @ pooled + p["out_bias"]

    def backward(self, inputs: np.ndarray, ids: np.ndarray, error: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weights behind the inputs, and of the inputs, for the last forward pass."""
        p, c = self.weights, self.cache
        states, share = c["states"], c["share"]
        grads = {"out": c["pooled"] @ error, "out_bias": error.sum(keepdims=True)}
        pooled = p["out"][:, None] * error
        pull = np.einsum("htb,hb->tb", states, pooled)
        appeal = share * (pull - (share * pull).sum(axis=0))
        grads["attend"] = np.einsum("tb,htb->h", appeal, states)
        onto = share * pooled[:, None] + p["attend"][:, None, None] * appeal
        to_inputs, places = np.zeros_like(inputs), ids.T
        for way in (0, 1):
            recurrent, dh = np.zeros_like(p[f"state{way}"]), np.zeros((STATE, len(ids)), np.float32)
            added = np.empty((3 * STATE, *places.shape), np.float32)
            for _, t, h, zr, z, r, u, new in reversed([s for s in c["steps"] if s[0] == way]):
                dh = dh + onto[way * STATE:(way + 1) * STATE, t]
                dnew = dh * z * (1 - new * new)
                dz = dh * (new - h) * c["filled"][t] * zr[:STATE] * (1 - zr[:STATE])
                dr = dnew * u * r * (1 - r)
                added[:2 * STATE, t], added[2 * STATE:, t] = np.concatenate((dz, dr)), dnew
                from_state = np.concatenate((dz, dr, dnew * r))
                recurrent += h @ from_state.T
                dh = dh * (1 - z) + p[f"state{way}"] @ from_state
            gates = _sums_by(places.ravel(), added.reshape(3 * STATE, -1), len(inputs))
            gates[-1] = 0
            grads |= {f"state{way}": recurrent, f"in{way}": inputs.T @ gates, f"bias{way}": gates.sum(axis=0)}
            to_inputs += gates @ p[f"in{way}"].T
        return grads, to_inputs

    def worst_windows(self, texts: pa.Array) -> np.ndarray:
        """The largest logit of each text's windows; minus infinity if it has no word."""
        words = read_vocabulary(texts, SIZES, PIECE_BUCKETS)
        gates, worst = self.gates(self.word_inputs(words)), np.full(len(texts), -np.inf)
        row, at = windows_of(words.first)
        ids = np.append(words.ids, len(words.hashes))[at]
        for begin in range(0, len(ids), BATCH):
            part = slice(begin, begin + BATCH)
            np.maximum.at(worst, row[part], self.forward(gates, ids[part]))
        return worst

    def scores(self, texts: pa.Array) -> np.ndarray:
        worst = self.worst_windows(texts)
        return np.where(np.isfinite(worst), _sigmoid(self.scale * np.where(np.isfinite(worst), worst, 0) + self.shift), 0)


def _new_model(rng: np.random.Generator) -> ToxicityModel:
    width = PIECE_SIZE + WORD_SIZE
    shapes = {"pieces": (PIECE_BUCKETS, PIECE_SIZE), "words": (WORD_BUCKETS, WORD_SIZE), "attend": (2 * STATE,),
              "out": (2 * STATE,), "out_bias": (1,)}
    for way in (0, 1):
        shapes |= {f"in{way}": (width, 3 * STATE), f"state{way}": (STATE, 3 * STATE), f"bias{way}": (3 * STATE,)}
    return ToxicityModel({
        k: (np.zeros(s) if "bias" in k else rng.normal(0, 0.1 if k in ("pieces", "words") else 0.4, s)).astype(np.float32)
        for k, s in shapes.items()})


def _subset(words: Vocabulary, chosen: np.ndarray) -> Vocabulary:
    """The vocabulary with only some of its words."""
    length = words.bounds[chosen + 1] - words.bounds[chosen]
    at = np.repeat(words.bounds[chosen] - (np.cumsum(length) - length), length) + np.arange(length.sum())
    return Vocabulary(words.first, words.ids, words.hashes[chosen], words.pieces[at], np.append(0, np.cumsum(length)))


def train_toxicity(texts: list[str], toxic: list[int], steps: int = TRAINING_STEPS, seed: int = 1) -> ToxicityModel:
    """Fit the network on labelled texts with Adam, then calibrate scores on the same texts.

    Training ends before `steps` once a pass over the toxic texts leaves a mean error below SETTLED_ERROR.
    """
    rng = np.random.default_rng(seed)
    model, label = _new_model(rng), np.array(toxic)
    words = read_vocabulary(pa.array(texts, pa.string()), SIZES, PIECE_BUCKETS)
    row, at = windows_of(words.first)
    ids = np.append(words.ids, -1).astype(np.int32)[at]
    bad = np.flatnonzero(np.bincount(row, minlength=len(texts)) * label)
    clean = np.flatnonzero(label[row] == 0)
    begin = np.searchsorted(row, np.arange(len(texts) + 1))
    moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in model.weights.items()}
    step, batches = 0, max(1, len(bad) // 16)
    for _ in range(-(-steps // batches) if len(bad) and len(clean) else 0):
        left = 0.0
        for some in np.array_split(rng.permutation(bad), batches):
            of_bad = np.concatenate([np.arange(begin[i], begin[i + 1]) for i in some])
            of_clean = rng.choice(clean, min(len(clean), max(len(of_bad), 500)), replace=False)
            used = np.concatenate((of_bad, of_clean))
            present, local = np.unique(ids[used], return_inverse=True)
            local = local.reshape(len(used), WINDOW)
            if present[0] < 0:  # empty places come last
                present, local = present[1:], np.where(local == 0, len(present) - 1, local - 1)
            part = _subset(words, present)
            inputs = model.word_inputs(part)
            logits = model.forward(model.gates(inputs), local, keep=True)
            error = np.empty(len(used), np.float32)
            for i in some:
                mine = np.flatnonzero(row[of_bad] == i)
                weight = np.exp(logits[mine] - logits[mine].max())
                weight /= weight.sum()
                error[mine] = (_sigmoid(weight @ logits[mine]) - 1) * weight
            error[len(of_bad):] = _sigmoid(logits[len(of_bad):]) * (4 * len(some) / len(of_clean))
            left += error[len(of_bad):].sum() / 4 - error[:len(of_bad)].sum()
            grads, to_inputs = model.backward(inputs, local, error / len(some))
            to_inputs = to_inputs[:-1]
            length = np.diff(part.bounds)
            spread = np.repeat(to_inputs[:, :PIECE_SIZE] / np.sqrt(length)[:, None], length, axis=0)
            own = ((part.hashes >> np.uint64(20)) % np.uint64(WORD_BUCKETS)).astype(np.int64)
            for name, where, value in (("pieces", part.pieces, spread), ("words", own, to_inputs[:, PIECE_SIZE:])):
                grads[name] = _sums_by(where, value.T, len(model.weights[name]))
            step += 1
            for name, grad in grads.items():
                m, v = moments[name]
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                model.weights[name] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        if left < SETTLED_ERROR * len(bad):
            break
    model.cache = {}
    _calibrate(model, np.concatenate([model.worst_windows(pa.array(texts[i:i + 200], pa.string()))
                                      for i in range(0, len(texts), 200)] or [np.zeros(0)]), label)
    return model


def _calibrate(model: ToxicityModel, worst: np.ndarray, label: np.ndarray) -> None:
    """Put score 0.5 halfway between the labels, where they part best."""
    seen = np.isfinite(worst)
    order = np.argsort(worst[seen])
    x, y = worst[seen][order], label[seen][order]
    if not 0 < y.sum() < len(y):
        model.shift = -10.0 if not y.any() else 0.0
        return
    # Share of each label that lies on the wrong side of a border after position i.
    wrong = np.cumsum(y) / y.sum() + 1 - np.cumsum(1 - y) / (1 - y).sum()
    best = int(np.argmin(wrong[:-1]))
    model.shift = -float(x[best] + x[best + 1]) / 2


def fit_toxicity(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Fit on about SAMPLE_PER_LABEL texts of each label, of at most SAMPLE_LONGEST characters each.

    labels: (key, label 0 or 1). Only the sample comes to the driver.
    """
    chosen = balanced_sample(labels.select(key, label), label, key, SAMPLE_PER_LABEL)
    usable = df.select(key, text).where(F.length(text) <= SAMPLE_LONGEST)
    rows = usable.join(F.broadcast(chosen), key).select(text, label).collect()  # the sample's size is fixed
    found = sorted((r[0], r[1]) for r in rows)
    return train_toxicity([t for t, _ in found], [y for _, y in found])


def score_toxicity(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every whole text: near 1 if toxic, 0 if it has no word or is null.

    Repeated rows and null keys are kept as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in row_slices(batch, text):
                yield pa.RecordBatch.from_arrays([part[key], pa.array(model.scores(part[text]))], [key, "score"])

    schema = T.StructType([df.schema[key], T.StructField("score", T.DoubleType(), False)])
    return df.select(df[key], df[text]).mapInArrow(score, schema)


def drop_toxic(df: DataFrame, model: ToxicityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows, with all columns, whose text scores below `least`."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, text):
                yield part.filter(pa.array(shared.value.scores(part[text]) < least))

    return df.mapInArrow(keep, df.schema)
