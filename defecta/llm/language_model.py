"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a unit from the two units before it. The most frequent words are units of
their own; every other word belongs to one of some ending classes, and its probability is its
class's, times its share of the class. So each word, even one never seen, has a normalised
probability over the same vocabulary as the unigram baseline.

Word counts, class totals and training cover every training text. Each task trains a copy of
the model on its own partition in numpy, and Spark averages the copies. Only the frequent
words' counts and the model, both of fixed size, pass through the driver. Rarer words' counts
reach the texts by a join, in which no word is hot, because the frequent ones are settled before.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defecta.llm.common import written

# The end of a text as a token; no word holds white space.
END = b"\n"
FREQUENT_WORDS = 150_000  # at most
WORD_UNITS = 768
CLASSES = 256
UNITS = WORD_UNITS + CLASSES
DIMS = 32
NOISE = 64
BATCH = 2_048
STEPS = 32
RATE = 0.05
# Distinct words that a task counts before it passes them on.
MAX_COUNTED = 500_000


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and its end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def word_counts(texts: DataFrame) -> DataFrame:
    """word (binary) and n over all texts, ends included."""
    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text))
                if len(counts) > MAX_COUNTED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts = Counter()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_class(word: bytes) -> int:
    return WORD_UNITS + zlib.crc32(word[-2:]) % CLASSES


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words with their counts, and the totals of each class of the other words."""

    index: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray
    class_totals: np.ndarray  # of (count + 1) over a class's words, and 1 for all unseen ones
    unit_counts: np.ndarray
    n_tokens: int
    n_words: int

    def places(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the frequent ones, -1 for others, and its unit."""
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int32, len(words))
        units = self.units[at]
        rare = np.flatnonzero(at < 0)
        units[rare] = [_word_class(words[i]) for i in rare.tolist()]
        return at, units


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """Take the frequent words and the totals from the table of all word counts."""
    # Counts in narrow ranges tell how far down one can go, so no task sends words in vain.
    level = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    fitting = sizes["level"][sizes["count"].cumsum() <= FREQUENT_WORDS]
    top = (counts.filter(level >= int(fitting.min())) if len(fitting) else counts.limit(0)).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    words = [bytes(w) for w in top["word"]]
    # The end of a text is always a unit of its own.
    own = set(words[:WORD_UNITS - 1]) | {END}
    own_words = [w for w in words if w in own]
    unit_of = {w: i for i, w in enumerate(own_words)}
    number = F.crc32(F.substring("word", -2, 2)) % CLASSES
    totals = (counts.filter(~F.col("word").isin(own_words)).groupBy(number.alias("class"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas())
    class_totals, unit_counts = np.ones(CLASSES), np.zeros(UNITS)
    class_totals[totals["class"]] += totals["n"] + totals["words"]
    unit_counts[WORD_UNITS + totals["class"].to_numpy(int)] = totals["n"]
    n = top["n"].to_numpy(float)
    for word, c in zip(words, n):
        if word in unit_of:
            unit_counts[unit_of[word]] = c
    whole = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    units = np.array([unit_of[w] if w in unit_of else _word_class(w) for w in words] + [0], np.int16)
    return Vocabulary({w: i for i, w in enumerate(words)}, np.append(n, 0), units, class_totals, unit_counts,
                      int(whole["n"] or 0), whole["words"])


def _summed(units: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every unit, the sum of its rows of ``values``."""
    width = values.shape[1]
    cells = (units.astype(np.int64)[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), UNITS * width).reshape(UNITS, width).astype(np.float32)


class Trainer:
    """Noise-contrastive steps with one shared set of noise units per batch.

    ``params``: one row per unit with its vectors as the unit before, as the one before
    that, and as the predicted unit, then its bias.
    """

    def __init__(self, params: np.ndarray, noise: np.ndarray, seed: int, rate: float):
        self.near, self.far, self.out = (params[:, i * DIMS:(i + 1) * DIMS].copy() for i in range(3))
        self.bias = params[:, -1:].copy()
        self.log_noise = np.log(NOISE * noise).astype(np.float32)
        self.cumulative, self.rng, self.rate = np.cumsum(noise), np.random.default_rng(seed), rate
        self.squares = [np.full((UNITS, 1), 1e-3, np.float32) for _ in range(4)]

    def step(self, far: np.ndarray, near: np.ndarray, unit: np.ndarray) -> None:
        drawn = np.minimum(np.searchsorted(self.cumulative, self.rng.random(NOISE)), UNITS - 1)
        shift = self.bias[:, 0] - self.log_noise
        context, own, noise = self.near[near] + self.far[far], self.out[unit], self.out[drawn]
        with np.errstate(over="ignore"):  # an infinite exponential gives the right limit, 0
            up = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, own) + shift[unit]))[:, None]
            down = -1 / (1 + np.exp(-(context @ noise.T + shift[drawn])))
        toward = up * own + down @ noise
        ids = np.concatenate([unit, drawn])
        self._update(2, self.out, ids, np.concatenate([up * context, down.T @ context]))
        self._update(3, self.bias, ids, np.concatenate([up, down.sum(axis=0)[:, None]]))
        self._update(0, self.near, near, toward)
        self._update(1, self.far, far, toward)

    def _update(self, which: int, table: np.ndarray, units: np.ndarray, grads: np.ndarray) -> None:
        grads, squares = _summed(units, grads), self.squares[which]
        squares += (grads * grads).mean(axis=1, keepdims=True)
        table += grads * (self.rate / np.sqrt(squares))

    def params(self) -> np.ndarray:
        return np.hstack([self.near, self.far, self.out, self.bias])


def train(texts: DataFrame, vocabulary: Vocabulary, rate: float = RATE) -> np.ndarray:
    """Train on every text in one pass, after which the tasks' copies are averaged.

    A copy counts by the number of its tokens. Returns the parameters, one row per unit.
    """
    rng = np.random.default_rng(0)
    noise = (vocabulary.unit_counts + 1) / (vocabulary.unit_counts + 1).sum()
    start = np.hstack([rng.normal(0, 0.05, (UNITS, 3 * DIMS)), np.log(noise)[:, None]]).astype(np.float32)
    end = vocabulary.units[vocabulary.index[END]] if END in vocabulary.index else 0

    def learn(batches):
        trainer, seen, waiting, held = Trainer(start, noise, 1, rate), 0, [], 0
        for batch in batches:
            for text in batch["text"]:
                _, units = vocabulary.places(tokens(text))
                waiting.append(np.concatenate([[end, end], units]))
                seen += len(units)
                held += len(units) + 2
                if held >= STEPS * BATCH:
                    _learn_from(trainer, waiting)
                    waiting, held = [], 0
        if waiting:
            _learn_from(trainer, waiting)
        if seen:
            yield pd.DataFrame({"unit": range(UNITS), "tokens": float(seen), "row": list(trainer.params() * seen)})

    copies = texts.select("text").mapInPandas(learn, "unit int, tokens double, row array<double>")
    columns = [F.sum(F.col("row")[i]).alias(f"c{i}") for i in range(start.shape[1])]
    rows = copies.groupBy("unit").agg(F.sum("tokens").alias("tokens"), *columns).toPandas().sort_values("unit")
    if rows.empty:
        return start
    return (rows.iloc[:, 2:].to_numpy() / rows[["tokens"]].to_numpy()).astype(np.float32)


def _learn_from(trainer: Trainer, texts: list[np.ndarray]) -> None:
    """As many steps as a full block takes, over the texts' positions in mixed order."""
    units = np.concatenate(texts)
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    inside = np.ones(len(units), bool)
    inside[starts] = inside[starts + 1] = False
    at = trainer.rng.permutation(np.flatnonzero(inside))
    for p in np.array_split(at, min(STEPS, len(at))):
        trainer.step(units[p - 2], units[p - 1], units[p])


@dataclass(frozen=True)
class Scorer:
    """Tables that give each token's normalised log10 probability by look-ups.

    The score of a unit is linear in each context unit, so both parts and the normaliser of
    every context fit in tables of units x units, made by batched matrix products.
    """

    near: np.ndarray
    far: np.ndarray
    norm: np.ndarray

    @staticmethod
    def of(params: np.ndarray) -> "Scorer":
        near, far, out = (params[:, i * DIMS:(i + 1) * DIMS] for i in range(3))
        near, far = near @ out.T + params[:, -1], far @ out.T
        norm = np.empty((UNITS, UNITS), np.float32)
        factors = np.exp(near - near.max(axis=1, keepdims=True)).T.copy()
        for i in range(0, UNITS, 128):  # sum over units of exp(far + near), as a product
            top = far[i:i + 128].max(axis=1, keepdims=True)
            norm[i:i + 128] = np.log(np.exp(far[i:i + 128] - top) @ factors) + top
        return Scorer(near, far, norm + near.max(axis=1))

    def log10(self, units: np.ndarray, end: int) -> np.ndarray:
        past = np.concatenate([[end, end], units])
        far, near = past[:-2], past[1:-1]
        return (self.near[near, units] + self.far[far, units] - self.norm[far, near]) / np.log(10)


def score_documents(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Score every whole text, learning from the rows where ``learn_from`` is true.

    One row per input row: doc_id, learnt_from, n_tokens, n_known, train_tokens, base_score
    (add-one unigram) and score, both log10 probabilities of the whole text. A null or empty
    text is its end alone. With nothing to learn from, the model is uniform over its units.
    Repeated rows are scored each; other columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learnt_from"))
    training = rows.filter("learnt_from")
    counts = written(word_counts(training), "word-counts")
    vocabulary = fit_vocabulary(counts)
    scorer = Scorer.of(train(training, vocabulary))
    end = int(vocabulary.units[vocabulary.index[END]]) if END in vocabulary.index else 0
    log_counts, log_totals = np.log10(vocabulary.counts + 1), np.log10(vocabulary.class_totals)
    log_all = float(np.log10(vocabulary.n_tokens + vocabulary.n_words + 1))

    def score(batches):
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = tokens(text)
                at, units = vocabulary.places(words)
                frequent, classed = at >= 0, units >= WORD_UNITS
                counted = log_counts[at]  # 0 for rare words: their counts are joined later
                by_class = counted[classed].sum() - log_totals[units[classed] - WORD_UNITS].sum()
                found.append((len(words), int(frequent.sum()), float(counted.sum() - len(words) * log_all),
                              float(scorer.log10(units, end).sum(dtype=float) + by_class),
                              [words[i] for i in np.flatnonzero(~frequent).tolist()]))
            columns = ["n_tokens", "n_frequent", "base", "model", "rare"]
            yield pd.concat([batch[["doc_id", "learnt_from"]].reset_index(drop=True),
                             pd.DataFrame(found, columns=columns)], axis=1)

    scored = written(rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        score, "doc_id string, learnt_from boolean, n_tokens long, n_frequent long, base double, model double, "
               "rare array<binary>").withColumn("row_id", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row_id", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score")))
    more = F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare").join(rare, "row_id", "left").select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), "learnt_from", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("model") + more).alias("score"))
