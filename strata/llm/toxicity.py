"""A convolutional text classifier for toxicity, trained in numpy and applied by Spark.

Every word is the sum of two hashed embeddings, of the word and of its first
letters.  Filters of several widths slide over the text, each keeps its
strongest response (max pooling), and a logistic layer turns these into a
score.  Thresholds are calibrated per language on labelled texts that the
training did not see.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from strata.llm.words import coded_words, text_slices

WIDTHS = (1, 2, 3)
FILTERS = 6
SIZE = 8
STEM = 4
_PAD = max(WIDTHS) - 1
_PUNCTUATION = ".,;:!?\"'()[]{}*_-"


def _hashed(words: pa.Array, key: str) -> np.ndarray:
    """64-bit hashes of strings; each distinct string is hashed once."""
    coded = words.dictionary_encode()
    return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), hash_key=key,
                              categorize=False)[coded.indices.to_numpy()]


def _features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two embedding ids of each distinct word."""
    clean = pc.utf8_trim(pc.utf8_lower(distinct), characters=_PUNCTUATION)
    return _hashed(clean, "word-embedding-0"), _hashed(pc.utf8_slice_codeunits(clean, 0, STEM), "stem-embedding-0")


def _padded(codes: np.ndarray, offsets: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes with ``_PAD`` pads behind every text, and behind all; start of each text)."""
    texts = len(offsets) - 1
    starts = offsets[:-1] + _PAD * np.arange(texts)
    out = np.full(len(codes) + _PAD * (texts + 1), pad, np.int64)
    out[np.arange(len(codes)) + np.repeat(_PAD * np.arange(texts), np.diff(offsets))] = codes
    return out, starts


def _near(codes: np.ndarray, offsets: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leave out words that no filter can see together with a telling one.

    All other words have zero embeddings, so every remaining window gives the
    same response as in the whole text and the strongest one is unchanged.
    """
    seen = telling[codes]
    kept = seen.copy()
    for reach in range(1, _PAD + 1):
        kept[reach:] |= seen[:-reach]
        kept[:-reach] |= seen[reach:]
    return codes[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]


@dataclass
class Classifier:
    ids: np.ndarray  # sorted hashes of the words and stems that training moved
    vectors: np.ndarray  # their embeddings; all others are zero
    filters: dict[int, np.ndarray]  # width -> (width, SIZE, FILTERS)
    bias: np.ndarray
    output: np.ndarray
    output_bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.3

    def _embed(self, ids: np.ndarray) -> np.ndarray:
        if not len(self.ids):
            return np.zeros((len(ids), SIZE), np.float32)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where((self.ids[at] == ids)[:, None], self.vectors[at], np.float32(0))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each whole text is toxic."""
        distinct, codes, offsets = coded_words(texts)
        words, stems = _features(distinct)
        vectors = np.vstack([self._embed(words) + self._embed(stems), np.zeros((1, SIZE), np.float32)])
        padded, starts = _padded(*_near(codes, offsets, vectors.any(axis=1)), len(distinct))
        behind = np.flatnonzero(padded[:-_PAD] == len(distinct))
        pooled = []
        for width, weights in self.filters.items():
            n = len(padded) - _PAD
            # Each distinct word's response is computed once per place in the filter.
            responses = [vectors @ part for part in weights]
            found = responses[0][padded[:n]]
            for place in range(1, width):
                found += responses[place][padded[place:n + place]]
            found[behind] = 0  # windows that begin behind a text reach into the next one
            pooled.append(np.maximum.reduceat(found, starts, axis=0))
        hidden = np.maximum(np.hstack(pooled) + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.output + self.output_bias, -30, 30).astype(np.float64)))


def train(texts: pa.Array, toxic: np.ndarray, prior: float, steps: int = 2500, rate: float = 0.05,
          batch: int = 32, seed: int = 5) -> Classifier:
    """Fit a classifier; ``prior`` is the share of toxic texts outside the sample."""
    rng = np.random.default_rng(seed)
    distinct, codes, offsets = coded_words(texts)
    words, stems = _features(distinct)
    ids, compact = np.unique(np.concatenate([words, stems]), return_inverse=True)
    unknown = len(ids)
    feature = np.vstack([compact.reshape(2, -1).T, [[unknown, unknown]]])
    counts = np.diff(offsets)
    # Start from how much more often a feature occurs in toxic texts, so that pooling looks at telling words first.
    text_of = np.repeat(np.arange(len(counts)), counts)
    seen = np.unique(np.concatenate([text_of * (unknown + 1) + feature[codes, side] for side in (0, 1)]))
    by_class = [np.bincount(seen[toxic[seen // (unknown + 1)] == c] % (unknown + 1), minlength=unknown + 1)
                for c in (0, 1)]
    totals = [max(1, int((toxic == c).sum())) for c in (0, 1)]
    # Only features whose class shares differ beyond what chance gives among all of them (Chernoff's bound) get
    # an embedding; this keeps the noise of rare words out.
    found, share = np.maximum(by_class[0] + by_class[1], 1), [t / sum(totals) for t in totals]
    surprise = sum(n * np.log(np.maximum(n, 1e-9) / found / share[c]) for c, n in enumerate(by_class))
    telling = surprise >= np.log(unknown + 1)
    telling[unknown] = False
    feature[~telling[feature]] = unknown
    codes, offsets = _near(codes, offsets, (feature != unknown).any(axis=1))
    counts = np.diff(offsets)
    odds = np.log((by_class[1] + 0.5) / (totals[1] + 1)) - np.log((by_class[0] + 0.5) / (totals[0] + 1))
    vectors = rng.normal(0, 0.01, (unknown + 1, SIZE)).astype(np.float32)
    vectors[:, 0] = odds * 0.3
    vectors[~telling] = 0
    filters = {w: rng.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for weights in filters.values():
        weights[:, 0, :] = np.abs(weights[:, 0, :]) + 0.3 / len(weights)
    parts = [vectors, *filters.values(), np.full(FILTERS * len(WIDTHS), 0.1, np.float32),
             np.full(FILTERS * len(WIDTHS), 0.2, np.float32), np.zeros(1, np.float32)]
    squares = [np.full_like(p, 1e-3) for p in parts]
    bias, output, output_bias = parts[-3:]

    def step(i: int, gradient: np.ndarray, rows=slice(None)) -> None:
        squares[i][rows] += gradient ** 2
        parts[i][rows] -= rate * gradient / np.sqrt(squares[i][rows])

    for _ in range(-(-steps * batch // len(counts))):
        order = rng.permutation(len(counts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            local = np.concatenate([codes[offsets[d]:offsets[d + 1]] for d in chosen])
            padded, starts = _padded(local, np.concatenate(([0], np.cumsum(counts[chosen]))), len(distinct))
            rows = feature[padded]
            inputs = vectors[rows[:, 0]] + vectors[rows[:, 1]]
            n, best, pooled = len(padded) - _PAD, [], []
            behind = padded[:n] == len(distinct)
            texts_at = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, n)))
            for width, weights in filters.items():
                found = sum(inputs[p:n + p] @ weights[p] for p in range(width))
                found[behind] = 0
                top = np.maximum.reduceat(found, starts, axis=0)
                places = np.where(found == top[texts_at], np.arange(n)[:, None], n)
                first = np.minimum.reduceat(places, starts, axis=0)
                # From the last text's first pad on, a window sees nothing but pads.
                best.append(np.where(behind[first], n - _PAD, first))
                pooled.append(top)
            hidden = np.maximum(np.hstack(pooled) + bias, 0)
            raw = np.clip(hidden @ output + output_bias[0], -30, 30)
            error = (1 / (1 + np.exp(-raw)) - toxic[chosen]).astype(np.float32) / len(chosen)
            back = error[:, None] * output * (hidden > 0)
            moved, moves = [], []
            for i, (width, weights) in enumerate(filters.items()):
                share = back[:, i * FILTERS:(i + 1) * FILTERS]
                gradient = np.empty_like(weights)
                for p in range(width):
                    at_word = best[i] + p
                    gradient[p] = np.einsum("tfs,tf->sf", inputs[at_word], share)
                    change = (share[:, :, None] * weights[p].T[None]).reshape(-1, SIZE)
                    for side in (0, 1):
                        moved.append(rows[at_word, side].ravel())
                        moves.append(change)
                step(1 + i, gradient)
            touched, place = np.unique(np.concatenate(moved), return_inverse=True)
            gradient = np.zeros((len(touched), SIZE), np.float32)
            np.add.at(gradient, place, np.concatenate(moves))
            step(0, gradient, touched)
            vectors[unknown] = 0
            step(-3, back.sum(0))
            step(-2, hidden.T @ error)
            step(-1, error.sum(keepdims=True))
    share = np.clip(toxic.mean(), 0.01, 0.99)
    prior = np.clip(prior, 0.01, 0.99)
    shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    kept = telling[:-1]
    return Classifier(ids[kept], vectors[:-1][kept], filters, bias, output, float(output_bias[0] + shift))


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The threshold of the best F1; among equals, the one next to ``default``."""
    grid = np.arange(0.05, 0.96, 0.05)
    f1 = [2 * (toxic[scores >= t]).sum() / max(1, (scores >= t).sum() + toxic.sum()) for t in grid]
    return float(min((-round(f, 6), abs(t - default), t) for f, t in zip(f1, grid))[2])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        label: str = "toxic", per_class: int = 3000, default: float = 0.3) -> Classifier:
    """Fit on labelled documents: at most ``per_class`` toxic and as many clean ones, chosen by a hash.

    A fifth of them calibrates the thresholds.  Languages with fewer than 20
    toxic texts in it, NULL among them, use ``default``.  Rows without a label
    or key are not used; without any usable row every text scores the prior.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(
        F.max(label).cast("int").alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64(F.col(key))
    sample = usable.where("toxic = 1").orderBy(order).limit(per_class).union(
        usable.where("toxic = 0").orderBy(order).limit(per_class))
    rows = docs.select(key, F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).join(
        F.broadcast(sample), key).dropDuplicates([key]).select("text", "lang", "toxic", order.alias("order"))
    prior = totals.get(1, 0) / max(1, sum(totals.values()))
    # The bounded sample is learned in one task; only the small model comes back.
    trained = rows.repartition(1).sortWithinPartitions("order").mapInArrow(_learner(prior, default), "model binary").first()
    return pickle.loads(trained[0]) if trained else _constant(prior, default)


def _constant(prior: float, default: float) -> Classifier:
    """Scores every text by the share of toxic ones."""
    filters = {w: np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS}
    none, odds = np.zeros(FILTERS * len(WIDTHS), np.float32), np.clip(prior, 0.01, 0.99)
    return Classifier(np.zeros(0, np.uint64), np.zeros((0, SIZE), np.float32), filters, none, none,
                      float(np.log(odds / (1 - odds))), threshold=default)


def _learn(rows: pa.Table, prior: float, default: float) -> Classifier:
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    texts = rows["text"].combine_chunks().cast(pa.string())
    tested = np.arange(len(toxic)) % 5 == 0
    if len(set(toxic[~tested])) < 2:
        return _constant(prior, default)
    model = train(texts.filter(pa.array(~tested)), toxic[~tested], prior)
    model.threshold = default
    scores, truth = model.score(texts.filter(pa.array(tested))), toxic[tested]
    langs = np.array(rows["lang"].to_pylist(), object)[tested]
    for name in {x for x in langs if x is not None}:
        own = langs == name
        if truth[own].sum() >= 20:
            model.thresholds[name] = _best_threshold(scores[own], truth[own], default)
    return model


def _learner(prior: float, default: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            model = pickle.dumps(_learn(pa.Table.from_batches(found), prior, default))
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])
    return run


def _scorer(model: Classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 0):
                scores = pa.array(model.score(rows.column(0)))
                yield pa.RecordBatch.from_arrays([scores, *rows.columns[1:]], names=["0", *rows.schema.names[1:]])
    return run


def score(docs: DataFrame, model: Classifier, text: str = "text", lang: str = "lang",
          out: str = "score", verdict: str = "toxic") -> DataFrame:
    """Add ``out``, the score of the text, and ``verdict``: whether it reaches the threshold of the row's language.

    All columns stay.  NULL and empty texts are scored as texts without words.
    """
    fields = ", ".join([f"`{out}` double", *(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)])
    scored = docs.select(F.col(text).alias("0"), *[F.col(c) for c in docs.columns]).mapInArrow(_scorer(model), fields)
    pairs = [F.lit(x) for pair in model.thresholds.items() for x in pair]
    own = F.try_element_at(F.create_map(*pairs), F.col(lang)) if pairs else F.lit(None).cast("double")
    return scored.withColumn(verdict, F.col(out) >= F.coalesce(own, F.lit(model.threshold)))


def drop_toxic(docs: DataFrame, model: Classifier, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that the classifier doesn't reject, with their columns."""
    return score(docs, model, text, lang, "__score", "__toxic").where("not __toxic").select(*docs.columns)
