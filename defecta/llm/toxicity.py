"""Toxicity scores from subword-bag embeddings and a linear softmax, fitted jointly in numpy.

A word is the average of its character n-grams' embeddings, so a misspelling never seen
before shares most of its vectors with the known spelling. A few words make a text toxic
however long it is. Hence a text's logit is that of its most toxic words: a soft maximum in
training, the maximum in scoring. An average over the text would drown them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defecta.llm import subwords
from defecta.llm.samples import labelled_sample

ORDERS = (3, 4, 5)
BITS = 17
# Rows of each class to fit on.
MAX_SAMPLE = 1_500
# Pull of the embeddings toward zero, and the share of toxic texts to expect.
DECAY = 1e-6
PRIOR = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: for each hashed n-gram, its embedding times the difference of the two outputs."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        best = -np.inf
        for data in subwords.chunks(text):
            words = subwords.word_means(data, self.weights, ORDERS, BITS)
            best = max(best, words.max(initial=-np.inf))
        return float(1 / (1 + np.exp(-np.clip(best + self.bias, -30, 30))))


def _training_rows(batches):
    """Each text's distinct words."""
    for batch in batches:
        words = [sorted({w for data in subwords.chunks(t) for w in data.tobytes().split()}) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "words": words})


def _word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words in turn, and how many each word has."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    starts = np.flatnonzero((data[:-1] == 32) & (data[1:] != 32))
    at, ids = (np.concatenate(x) for x in zip(*subwords.grams(data, ORDERS, BITS)))
    word = np.searchsorted(starts, at, side="right") - 1
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> ToxicityModel | None:
    """Fit on at most ``max_sample`` texts of each class in ``labels`` (doc_id, toxic).

    Null and empty texts and null labels are left out. None unless both classes occur.
    """
    rows = pd.concat([labelled_sample(documents, labels, "toxic", max_sample, F.col("toxic") == c)
                      .mapInPandas(_training_rows, "doc_id long, toxic int, words array<binary>").toPandas()
                      for c in (0, 1)])
    rows = rows[rows["words"].map(len) > 0].sort_values("doc_id", kind="stable")
    return fit(rows["words"].to_list(), rows["toxic"].to_numpy()) if rows["toxic"].nunique() == 2 else None


def fit(texts: list[list[bytes]], toxic: np.ndarray, dims: int = 8, epochs: int = 120, decay: float = DECAY,
        prior: float = PRIOR, seed: int = 0) -> ToxicityModel:
    """Fit on the distinct words of each text; ``prior`` is the share of toxic texts to expect."""
    vocabulary, flat = np.unique(np.array([bytes(w) for t in texts for w in t], object), return_inverse=True)
    ids, sizes = _word_grams(vocabulary.tolist())
    per_doc = np.array([len(t) for t in texts])
    doc_starts, doc_of = np.r_[0, np.cumsum(per_doc)[:-1]], np.repeat(np.arange(len(per_doc)), per_doc)
    word_starts = np.r_[0, np.cumsum(sizes)[:-1]]
    toxic = toxic.astype(float)
    importance = np.where(toxic == 1, prior / toxic.sum(), (1 - prior) / (1 - toxic).sum())

    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.01, (1 << BITS, dims)).astype(np.float32),
              rng.normal(0, 1 / np.sqrt(dims), (dims, 2)).astype(np.float32), np.array([-2.0])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, epochs + 1):
        embed, out, bias = params
        direction = out[:, 1] - out[:, 0]
        words = (np.add.reduceat((embed @ direction)[ids], word_starts) / sizes)[flat]
        # The soft maximum hardens as training goes on.
        sharp = 1 + 3 * step / epochs
        top = np.maximum.reduceat(words, doc_starts)
        share = np.exp(sharp * (words - top[doc_of]))
        total = np.add.reduceat(share, doc_starts)
        logit = top + np.log(total / per_doc ** (1 - step / epochs)) / sharp + bias[0]
        error = (1 / (1 + np.exp(-logit)) - toxic) * importance
        per_word = np.bincount(flat, error[doc_of] * share / total[doc_of], len(sizes)) / sizes
        per_gram = np.bincount(ids, np.repeat(per_word, sizes), 1 << BITS).astype(np.float32)
        toward = embed.T @ per_gram
        grads = [np.outer(per_gram, direction) + decay * embed, np.stack([-toward, toward], axis=1),
                 np.array([error.sum()])]
        for p, g, m, v, rate in zip(params, grads, first, second, (0.05, 0.01, 0.05)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    embed, out, bias = params
    return ToxicityModel((embed @ (out[:, 1] - out[:, 0])).astype(np.float64), float(bias[0]))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic. Null and empty texts and a missing model give 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
