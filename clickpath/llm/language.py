"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in windows, once from either end, and gives
every position a probability for each language; a document's probabilities are
the means over its positions.  It is written in numpy and trained by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.columns import unused_name
from clickpath.llm.folds import held_out

UNITS = 8
WINDOW_BYTES = 128
WINDOWS_AT_ONCE = 1_024
DOCUMENTS_PER_LANGUAGE = 500
TRAINING_BYTES = 64
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def run_units(layer: dict[str, np.ndarray], symbols: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent layer, ``(steps, rows, units)``, for ``(steps, rows)`` bytes.

    Gate weights are stored halved, as the sigmoid is taken from tanh.  ``keep``
    collects what the backward pass needs.
    """
    units = layer["state"].shape[0]
    h = np.zeros((symbols.shape[1], units), np.float32)
    states = np.empty((*symbols.shape, units), np.float32)
    for t, column in enumerate(symbols):
        gates = h @ layer["gates"]
        gates += layer["gate_bytes"].take(column, axis=0)
        gates = _sigmoid(gates)
        reset, update = gates[:, :units], gates[:, units:]
        new = (h * reset) @ layer["state"]
        new += layer["state_bytes"].take(column, axis=0)
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((h, reset, update, new))
        h = h + update * (new - h)
        states[t] = h
    return states


def back_through_time(
    layer: dict[str, np.ndarray], symbols: np.ndarray, kept: list, slopes: np.ndarray
) -> dict[str, np.ndarray]:
    """Gradients of a layer's weights, given the loss gradient of each of its states."""
    units = layer["state"].shape[0]
    out = {k: np.zeros_like(v) for k, v in layer.items()}
    flow = np.zeros_like(slopes[0])
    inputs = np.empty((*symbols.shape, 3 * units), np.float32)
    for t in reversed(range(len(symbols))):
        h, reset, update, new = kept[t]
        flow = flow + slopes[t]
        d_new = flow * update * (1 - new**2)
        d_mixed = d_new @ layer["state"].T
        d_gates = np.concatenate(
            [d_mixed * h * reset * (1 - reset), flow * (new - h) * update * (1 - update)], axis=1
        )
        d_gates *= 2  # for the halved weights
        out["state"] += (h * reset).T @ d_new
        out["gates"] += h.T @ d_gates
        inputs[t] = np.concatenate([d_gates, d_new], axis=1)
        flow = flow * (1 - update) + d_mixed * reset + d_gates @ layer["gates"].T
    flat = inputs.reshape(-1, 3 * units)
    by_byte = np.stack([np.bincount(symbols.ravel(), c, minlength=256) for c in flat.T], axis=1)
    out["gate_bytes"], out["state_bytes"] = by_byte[:, : 2 * units], by_byte[:, 2 * units :]
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Two recurrent layers, one per reading direction, and a softmax over languages."""

    def __init__(self, languages: list[str], units: int = UNITS):
        rng = np.random.default_rng(3)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.layers = [
            {
                "gates": draw(units, 2 * units),
                "gate_bytes": draw(256, 2 * units),
                "state": draw(units, units),
                "state_bytes": draw(256, units),
            }
            for _ in range(2)
        ]
        self.output = {"weights": draw(2 * units, len(languages)), "bias": draw(len(languages)) * 0}

    def positions(self, symbols: np.ndarray, keep: tuple[list, list] | None = None):
        """Language probabilities at every position, and the states they come from."""
        ahead = run_units(self.layers[0], symbols, keep and keep[0])
        behind = run_units(self.layers[1], symbols[::-1], keep and keep[1])[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        return softmax(states @ self.output["weights"] + self.output["bias"]), states

    def train(self, symbols: np.ndarray, labels: np.ndarray, steps: int = 300, rows: int = 128) -> None:
        """Minimise the cross-entropy of all positions by Adam; ``symbols`` is (windows, bytes)."""
        rng = np.random.default_rng(5)
        parts = [*self.layers, self.output]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()} for p in parts]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(symbols), rows)
            batch, wanted = np.ascontiguousarray(symbols[pick].T), labels[pick]
            kept: tuple[list, list] = ([], [])
            slope, states = self.positions(batch, kept)
            slope[:, np.arange(rows), wanted] -= 1
            slope /= slope.shape[0] * rows
            flat = slope.reshape(-1, slope.shape[2])
            to_states = slope @ self.output["weights"].T
            units = len(self.layers[0]["state"])
            found = [
                back_through_time(self.layers[0], batch, kept[0], to_states[:, :, :units]),
                back_through_time(self.layers[1], batch[::-1], kept[1], to_states[::-1, :, units:]),
                {"weights": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0)},
            ]
            rate = 0.02 * (1 - step / (steps + 1))
            for part, slopes, moment in zip(parts, found, moments):
                for k, g in slopes.items():
                    mean, square = moment[k]
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    size = np.sqrt(square / (1 - 0.999**step)) + 1e-8
                    part[k] -= (rate * mean / (1 - 0.9**step) / size).astype(np.float32)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities over all positions of each text, in any length."""
        codes = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        lengths = np.array([len(c) for c in codes], np.int64)
        windows = -(-lengths // WINDOW_BYTES)
        owner = np.repeat(np.arange(len(texts)), windows)
        padded = np.zeros((len(owner), WINDOW_BYTES), np.uint8)
        first = np.cumsum(windows) - windows
        for code, at in zip(codes, first):
            padded.reshape(-1)[at * WINDOW_BYTES : at * WINDOW_BYTES + len(code)] = np.frombuffer(code, np.uint8)
        used = np.minimum(lengths[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW_BYTES, WINDOW_BYTES)
        total = np.zeros((len(texts), len(self.languages)))
        # Windows of equal length run together, so that no padding is read.
        order = np.argsort(used, kind="stable")
        for at in range(0, len(order), WINDOWS_AT_ONCE):
            rows = order[at : at + WINDOWS_AT_ONCE]
            reach = used[rows[-1]]
            chances, _ = self.positions(np.ascontiguousarray(padded[rows, :reach].T))
            chances *= (np.arange(reach)[:, None] < used[rows])[:, :, None]
            np.add.at(total, owner[rows], chances.sum(axis=0))
        return total / np.maximum(lengths, 1)[:, None]


def fit_language_model(docs: DataFrame) -> LanguageModel | None:
    """Train on documents that ``held_out`` leaves for learning and that name a language.

    About ``DOCUMENTS_PER_LANGUAGE`` documents of each language, picked by hash,
    give four windows each, spread over the whole text.  Returns None if there
    is nothing to learn from.
    """
    learn = docs.select("doc_id", "text", "lang").where(
        ~held_out() & F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    rows = learn.groupBy("lang").count()
    draw = F.pmod(F.xxhash64(F.lit("lang"), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chosen = learn.join(F.broadcast(rows), "lang").where(draw * F.col("count") < DOCUMENTS_PER_LANGUAGE)

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for doc_id, lang, text in zip(part["doc_id"], part["lang"], part["text"]):
                code = text.encode("utf-8", "surrogatepass").lower()
                for at in np.linspace(0, max(0, len(code) - TRAINING_BYTES), 4).astype(int):
                    found.append((doc_id, lang, code[at : at + TRAINING_BYTES].ljust(TRAINING_BYTES)))
            yield pd.DataFrame(found, columns=["doc_id", "lang", "window"])

    windows = (
        chosen.select("doc_id", "lang", "text")
        .mapInPandas(cut, "doc_id long, lang string, window binary")
        .toPandas()
        .sort_values(["lang", "doc_id"], kind="stable")
    )
    if windows.empty:
        return None
    languages = sorted(windows["lang"].unique())
    model = LanguageModel(languages)
    symbols = np.frombuffer(b"".join(windows["window"]), np.uint8).reshape(-1, TRAINING_BYTES)
    # Every language weighs the same, however few documents it has.
    labels = windows["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    counts = np.bincount(labels)
    even = np.concatenate([np.resize(np.flatnonzero(labels == i), counts.max()) for i in range(len(counts))])
    model.train(symbols[even], labels[even])
    return model


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Both come from the whole text alone.  A text that is null or has no letter
    gets ``und`` and score 0, and so does every text when there is no model.
    Repeated rows are predicted alike; other columns stay as they are.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
        for at in range(0, len(known), 256):
            rows = known[at : at + 256]
            chances = model.probabilities([texts.iloc[i] for i in rows])
            out.loc[rows, "lang_pred"] = [model.languages[i] for i in chances.argmax(axis=1)]
            out.loc[rows, "score"] = chances.max(axis=1).clip(0, 1)
        return out

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    prediction = unused_name(columns, "prediction")
    return docs.select(*columns, predict("text").alias(prediction)).select(*columns, f"{prediction}.*")
