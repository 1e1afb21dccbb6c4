"""Toxicity scores by a small recurrent network.

Every word enters through what labelled texts tell about it: how much more
often toxic texts hold the word itself, and how much more often they hold its
groups of characters, so that unknown spellings get a signal too.  A gated
recurrent network reads a window of words in both directions, attention pools
its states, and the text's score is that of its worst window.  Windows overlap
by half and cover the whole text.

The network is trained in NumPy on the driver, on at most ``PER_CLASS`` texts
of each label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import text_or_empty
from starloom.llm.words import words_of

PER_CLASS = 2000
WINDOW = 32
STEP = WINDOW // 2
GRAM = 4
INPUTS = 5
STATES = 8
UPDATES = 600
BATCH = 128
#: Texts added to what is seen and to what is expected, so that a rare word tells little.
PRIOR = 3
LEAST_ODDS = 0.6
RATE = 0.01
#: Most words whose inputs one task remembers.
MEMORY = 500_000


def _grams(word: bytes) -> list[bytes]:
    word = b"<" + word + b">"
    return [word[i : i + GRAM] for i in range(max(1, len(word) - GRAM + 1))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Odds:
    """Log odds of toxic against other texts for words and for groups of characters."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray) -> None:
        share = float(toxic.mean()) if len(toxic) else 0.0

        def odds(parts: Callable[[bytes], set[bytes]]) -> dict[bytes, float]:
            clean, bad = Counter(), Counter()
            for text, y in zip(texts, toxic, strict=True):
                (bad if y else clean).update(parts(text))
            out = {}
            for x in chain(clean, (x for x in bad if x not in clean)):
                expected = share * (bad[x] + clean[x])
                above = np.log((bad[x] + PRIOR) / (expected + PRIOR)) - np.log((clean[x] + PRIOR) / (bad[x] + clean[x] - expected + PRIOR))
                if abs(above) > LEAST_ODDS:
                    out[x] = float(above)
            return out

        self.words = odds(lambda text: {*words_of(text)})
        self.grams = odds(lambda text: {g for x in {*words_of(text)} for g in _grams(x)})

    def inputs(self, word: bytes) -> tuple[float, ...]:
        grams = [self.grams.get(x, 0.0) for x in _grams(word)]
        return self.words.get(word, 0.0), max(grams), min(grams), sum(grams) / len(grams), 1.0


class Network:
    """A bidirectional gated recurrent network with attention pooling; ``weights`` hold one array per part."""

    def __init__(self) -> None:
        rng = np.random.default_rng(3)
        draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.weights = {"attend": draw(2 * STATES), "out": draw(2 * STATES), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(INPUTS, 3 * STATES), f"{way}_state": draw(STATES, 3 * STATES)}

    def states(self, gates: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """States of one direction after each word; ``gates`` is (words, windows, 3 * STATES)."""
        state = np.zeros((gates.shape[1], STATES), np.float32)
        out = np.empty((len(gates), *state.shape), np.float32)
        for t in range(len(gates)) if way == "ahead" else range(len(gates) - 1, -1, -1):
            inner = state @ self.weights[f"{way}_state"]
            gate = _sigmoid(gates[t, :, : 2 * STATES] + inner[:, : 2 * STATES])
            update, reset = gate[:, :STATES], gate[:, STATES:]
            new = np.tanh(gates[t, :, 2 * STATES :] + reset * inner[:, 2 * STATES :])
            if kept is not None:
                kept.append((t, state, update, reset, new, inner[:, 2 * STATES :]))
            state = state + update * (new - state)
            out[t] = state
        return out

    def pooled(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = states @ self.weights["attend"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        return weight, (states * weight[:, :, None]).sum(axis=0)

    def logits(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        states = np.concatenate([self.states(ahead, "ahead"), self.states(back, "back")], axis=2)
        return self.pooled(states)[1] @ self.weights["out"] + self.weights["bias"]

    def gradients(self, inputs: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ``inputs`` is (words, windows, INPUTS)."""
        w, kept, ways = self.weights, {"ahead": [], "back": []}, []
        for way, steps in kept.items():
            ways.append(self.states(inputs @ w[f"{way}_in"], way, steps))
        states = np.concatenate(ways, axis=2)
        weight, pooled = self.pooled(states)
        error = (_sigmoid(pooled @ w["out"] + w["bias"]) - toxic) / len(toxic)
        out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        by_pooled = error[:, None] * w["out"]
        by_weight = weight * ((states - pooled) * by_pooled).sum(axis=2)
        out["attend"] = (states * by_weight[:, :, None]).sum(axis=(0, 1))
        by_state = weight[:, :, None] * by_pooled + by_weight[:, :, None] * w["attend"]
        for i, (way, steps) in enumerate(kept.items()):
            into, recur = np.zeros_like(w[f"{way}_in"]), np.zeros_like(w[f"{way}_state"])
            carried = 0
            for t, before, update, reset, new, inner in reversed(steps):
                d = by_state[t, :, i * STATES : (i + 1) * STATES] + carried
                d_new = d * update * (1 - new**2)
                d_gates = np.concatenate([d * (new - before) * update * (1 - update), d_new * inner * reset * (1 - reset), d_new], axis=1)
                into += inputs[t].T @ d_gates
                d_gates[:, 2 * STATES :] *= reset
                recur += before.T @ d_gates
                carried = d * (1 - update) + d_gates @ w[f"{way}_state"].T
            out |= {f"{way}_in": into, f"{way}_state": recur}
        return out

    def fit(self, inputs: np.ndarray, toxic: np.ndarray) -> None:
        """Adam over random batches; ``inputs`` is (windows, words, INPUTS)."""
        rng = np.random.default_rng(4)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, UPDATES + 1):
            chosen = rng.integers(len(inputs), size=BATCH)
            for k, g in self.gradients(inputs[chosen].transpose(1, 0, 2), toxic[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = (self.weights[k] - RATE * change).astype(np.float32)


def _windows(n: int) -> np.ndarray:
    """Places of the words of each window; places past the end are -1."""
    starts = np.arange(0, max(1, n - STEP), STEP)
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < n, places, -1)


class Classifier:
    """Scores texts from 0 to 1."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray) -> None:
        self.odds, self.network, self.level = Odds(texts, toxic), Network(), np.float32(0)
        if not (0 < toxic.sum() < len(toxic)):
            return
        rng = np.random.default_rng(5)
        inputs, labels = [], []
        for text, y in zip(texts, toxic, strict=True):
            values = np.array([*map(self.odds.inputs, words_of(text)), (0.0,) * INPUTS], np.float32)[_windows(len(words_of(text)))]
            # A toxic text may hold a single toxic passage: learn from its most suspicious window.
            worst = int((values[:, :, 0] + values[:, :, 1]).max(axis=1).argmax())
            for i in {worst} if y else {worst, int(rng.integers(len(values)))}:
                inputs.append(values[i].copy())
                labels.append(y)
        self.network.fit(np.stack(inputs), np.array(labels, np.float32))
        logits = np.concatenate([self._logits(texts[i : i + 64]) for i in range(0, len(texts), 64)])
        self.forget()
        order = np.argsort(logits)
        right = np.cumsum(np.where(toxic[order], -1, 1))
        cut = int(right.argmax())
        self.level = (logits[order[cut]] + logits[order[min(cut + 1, len(order) - 1)]]) / 2

    def forget(self) -> None:
        """Drop the remembered words."""
        self.places: dict[bytes, int] = {}
        self.gates = np.zeros((1, 6 * STATES), np.float32)

    def _logits(self, texts: list[bytes]) -> np.ndarray:
        """Logit of each text's worst window."""
        if not hasattr(self, "places") or len(self.places) > MEMORY:
            self.forget()
        words = [words_of(x) for x in texts]
        new = [*{x for part in words for x in part}.difference(self.places)]
        if new:
            self.places.update(zip(new, range(len(self.gates), len(self.gates) + len(new)), strict=True))
            into = np.concatenate([self.network.weights["ahead_in"], self.network.weights["back_in"]], axis=1)
            self.gates = np.concatenate([self.gates, np.array([*map(self.odds.inputs, new)], np.float32) @ into])
        windows = []
        for part in words:
            at = np.fromiter(map(self.places.__getitem__, part), np.int64, len(part))
            windows.append(np.append(at, 0)[_windows(len(part))])
        firsts = np.cumsum([0, *map(len, windows)])[:-1]
        places = np.concatenate(windows).T
        logits = np.empty(places.shape[1], np.float32)
        for i in range(0, len(logits), 2048):
            gates = self.gates[places[:, i : i + 2048]]
            logits[i : i + 2048] = self.network.logits(gates[:, :, : 3 * STATES], gates[:, :, 3 * STATES :])
        return np.maximum.reduceat(logits, firsts)

    def __getstate__(self) -> dict:
        return {"odds": self.odds, "network": self.network, "level": self.level}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self._logits(texts).astype(float) - self.level) if texts else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = PER_CLASS) -> Classifier:
    """Fit a classifier on at most ``per_class`` labelled texts of each class, chosen by a hash of their id."""
    chosen = None
    for y in (0, 1):
        part = labels.where(F.col(label) == y).select(F.col(key).alias("_id"), F.col(label).cast("int").alias("_toxic")).distinct()
        part = part.orderBy(F.xxhash64("_id", F.lit(y)), "_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    body = text_or_empty(text).cast("binary")
    texts = docs.select(F.col(key).alias("_id"), body.alias("_bytes"))
    sample = texts.join(F.broadcast(chosen), "_id").orderBy("_id", "_bytes").toArrow()  # at most 2 * per_class ids
    return Classifier(sample.column("_bytes").to_pylist(), sample.column("_toxic").to_numpy().astype(int))


def with_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; higher is likelier toxic.

    NULL and empty texts are scored as a window without words.  All columns and
    repeated rows stay; a column already named ``score`` is replaced.  An empty
    table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = batch.tolist()
            parts = [shared.value.scores(values[i : i + 64]) for i in range(0, len(values), 64)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(score, scored(text_or_empty(text).cast("binary")))
