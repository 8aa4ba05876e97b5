"""Language identification by averaged hashed subword embeddings and a linear softmax.

The model is fitted by stochastic gradient descent in numpy on a bounded sample of labelled
texts. A part of the sample calibrates it: a temperature makes the winner's probability
match how often it is right, and predictions below ``min_score`` are marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defecta.llm import subwords
from defecta.llm.samples import labelled_sample

ORDERS = (3, 4)
BITS = 14
UNKNOWN = "und"
MAX_SAMPLE = 3_000


@dataclass(frozen=True)
class LanguageModel:
    """``logits`` holds, for each hashed n-gram, its embedding times the output weights.

    The average is linear, so averaging these rows equals averaging the embeddings first.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, text: str | None) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for data in subwords.chunks(text):
            for _, ids in subwords.grams(data, ORDERS, BITS):
                total += self.logits[ids].sum(axis=0)
                count += len(ids)
        return _softmax((total / max(count, 1) + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _training_rows(batches):
    for batch in batches:
        counts = [subwords.gram_counts(t, ORDERS, BITS) for t in batch["text"]]
        ids = [np.flatnonzero(c) for c in counts]
        yield pd.DataFrame({"lang": batch["lang"], "ids": ids,
                            "shares": [(c[i] / max(c.sum(), 1)).astype(np.float32) for c, i in zip(counts, ids)]})


def fit_language_model(labelled: DataFrame, max_sample: int = MAX_SAMPLE, dims: int = 16, epochs: int = 12,
                       seed: int = 0) -> LanguageModel | None:
    """Fit on at most ``max_sample`` rows of ``labelled`` (doc_id, text, lang).

    Rows with null text or lang are left out. None without labelled rows.
    """
    sample = labelled_sample(labelled, None, "lang", max_sample)
    rows = (sample.select("lang", "text").mapInPandas(_training_rows, "lang string, ids array<int>, shares array<float>")
            .toPandas().sort_values("lang", kind="stable").reset_index(drop=True))
    if rows.empty:
        return None
    languages = tuple(sorted(rows["lang"].unique()))
    target = np.searchsorted(languages, rows["lang"])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held = order[:len(rows) // 5]
    train = order[len(held):]

    embed = rng.normal(0, 0.1, (1 << BITS, dims)).astype(np.float32)
    out = rng.normal(0, 0.1, (dims, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)

    def dense(picked):
        x = np.zeros((len(picked), 1 << BITS), np.float32)
        for row, i in zip(x, picked):
            row[rows["ids"][i]] = rows["shares"][i]
        return x

    batch = 32
    steps = epochs * max(1, -(-len(train) // batch))
    for step in range(steps):
        picked = rng.choice(train, min(batch, len(train)), replace=False)
        x = dense(picked)
        hidden = x @ embed
        error = _softmax(hidden @ out + bias)
        error[np.arange(len(picked)), target[picked]] -= 1
        error /= len(picked)
        rate = 20.0 * (1 - step / steps)
        # A share is about one over the number of n-grams, so embeddings take larger steps.
        grad_out, grad_hidden = hidden.T @ error, error @ out.T
        embed -= rate * 10 * (x.T @ grad_hidden)
        out -= rate * 0.1 * grad_out
        bias -= rate * 0.01 * error.sum(axis=0)

    check = held if len(held) else train
    raw = np.concatenate([dense(check[i:i + 256]) @ embed @ out + bias for i in range(0, len(check), 256)])
    loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(check)), target[check]] + 1e-12).mean()
    temperature = min(np.geomspace(0.25, 8, 31), key=loss)
    return LanguageModel(languages, (embed @ out).astype(np.float64), bias.astype(np.float64), float(temperature))


def predict_language(text: Column, model: LanguageModel | None, min_score: float = 0.5) -> Column:
    """A struct of lang, score (its calibrated probability) and accepted.

    Null texts and texts without a letter get ``und`` and score 0, as does every text
    when there is no model.
    """
    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        scores = [model.scores(t) for t in texts]
        return pd.DataFrame({"lang": [model.languages[int(s.argmax())] for s in scores],
                             "score": [float(s.max()) for s in scores]})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    found = unknown if model is None else F.when(
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(text)).otherwise(unknown)
    return F.struct(found["lang"].alias("lang"), found["score"].alias("score"),
                    (found["score"] >= min_score).alias("accepted"))
