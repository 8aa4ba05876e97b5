"""Whiten embeddings from a covariance weighted by how often each distinct vector occurs.

Entries are first rounded down to multiples of 1/``steps``, as whole numbers. Equal vectors
then form one group, which enters the sums with its number of copies (or as one), is
whitened once and joined back to its rows. Sums of whole numbers are exact, so vectors are
centred before anything is multiplied and nothing cancels.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defecta.llm.common import finite, fingerprint, join_copies, written

COMPONENTS = 32
STEPS = 64
OFFSET = 1_000_000
# Entries from here on count as infinite, so that all whole numbers fit in 64 bits.
MAX_ENTRY = float(1 << 31)
# Tasks that add up products: each sends as many sums as a covariance matrix has entries.
FIT_TASKS = 2_048

WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with entry sums ``total``; columns of ``axes`` turn centred vectors into whitened ones."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    explained: list[float]

    def from_mean(self, x: np.ndarray) -> np.ndarray:
        """n times each vector's difference from the mean, in whole numbers."""
        return self.n * x - self.total

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.from_mean(x) / self.n @ self.axes


def _added_up(vectors: DataFrame, sums_of: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The flat sums that ``sums_of(x, weight)`` gives, added over all batches, for each length of vector.

    A task adds up its own batches first. What comes to the driver depends only on the length.
    """
    def partial(batches):
        sums = defaultdict(int)
        for batch in batches:
            for size, rows in batch.groupby(batch["x"].map(len)):
                sums[size] = sums[size] + sums_of(np.stack(rows["x"].to_list()), rows["weight"].to_numpy())
        for size, values in sums.items():
            yield pd.DataFrame({"size": size, "place": np.arange(len(values)), "value": values})

    cells = (vectors.select("x", "weight").coalesce(FIT_TASKS).mapInPandas(partial, f"size int, place int, value {kind}")
             .groupBy("size", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["size", "place"]))
    return {int(size): rows["value"].to_numpy() for size, rows in cells.groupby("size")}


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """One fit for each length of vector among ``vectors`` (x, an array of whole numbers, and weight)."""
    sums = _added_up(vectors, lambda x, w: np.append(w @ x, w.sum()), "long")
    means = {size: Whitening(int(s[-1]), s[:-1], np.eye(size), []) for size, s in sums.items()}

    def products(x, weight):
        centred = means[x.shape[1]].apply(x)
        return ((centred * weight[:, None]).T @ centred).ravel()

    fits = {}
    for size, cells in _added_up(vectors, products, "double").items():
        mean = means[size]
        values, axes = np.linalg.eigh(cells.reshape(size, size) / mean.n)
        order = [i for i in np.argsort(-values, kind="stable") if values[i] > values.max() * size * 1e-15][:components]
        # An axis may point either way; its largest entry is made positive, so that reruns agree.
        axes = axes[:, order] * np.sign(axes[np.abs(axes[:, order]).argmax(axis=0), order])
        fits[size] = Whitening(mean.n, mean.total, axes / np.sqrt(values[order]), (values[order] / values.sum()).tolist())
    return fits


def identity_errors(vectors: DataFrame, fits: dict[int, Whitening]) -> dict[int, float]:
    """The largest difference of the whitened vectors' covariance from the identity, for each length."""
    def products(x, weight):
        white = fits[x.shape[1]].apply(x)
        return ((white * weight[:, None]).T @ white).ravel()

    sums = _added_up(vectors, products, "double")
    return {size: float(np.abs(s.reshape(k := fits[size].axes.shape[1], k) / fits[size].n - np.eye(k)).max(initial=0))
            for size, s in sums.items()}


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS, steps: int = STEPS, offset: int = OFFSET,
                      count_copies: bool = True) -> DataFrame:
    """Whitened coordinates of every usable vector: one row per vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors fitted on),
    deviation (n squared times the squared distance from the mean, exact), whitened,
    explained (the component's share of the variance) and identity_error.

    An entry c becomes floor(steps * c) + offset. Null and empty vectors, and those with
    a null, non-finite or huge entry, are left out. Vectors of each length are fitted on their own. Directions
    without variance have no component, so equal vectors alone give no rows. Repeated rows
    are separate vectors; with ``count_copies=False`` each distinct vector is fitted on once.
    An empty table gives no rows; other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = finite(vector) & F.forall(vector, lambda c: F.abs(c) < MAX_ENTRY)
    rows = embeddings.filter(usable).select("vec_id", F.transform(
        vector, lambda c: F.floor(c * steps) + F.lit(offset).cast("long")).alias("x"))
    distinct = written(rows.groupBy("x").agg(F.count("*").alias("copies"))
                       .select("x", "copies", *fingerprint(F.col("x"))), "distinct-vectors")
    weighted = distinct.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    fits = fit_whitening(weighted, components)
    errors = identity_errors(weighted, fits)

    def whiten(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["x"].map(len)):
                x, fit = np.stack(part["x"].to_list()), fits[size]
                far = fit.from_mean(x)
                if np.abs(far).max() ** 2.0 * size > 2.0 ** 62:
                    far = far.astype(object)
                yield pd.DataFrame({"key_1": part["key_1"], "key_2": part["key_2"], "size": size,
                                    "deviation": [str(d) for d in (far * far).sum(axis=1)], "whitened": list(fit.apply(x))})

    white = distinct.select("x", "key_1", "key_2").mapInPandas(
        whiten, "key_1 long, key_2 long, size int, deviation string, whitened array<double>")
    about = embeddings.sparkSession.createDataFrame(
        [(size, fit.n, errors.get(size, 0.0), fit.explained) for size, fit in fits.items()],
        "size int, n long, identity_error double, explained array<double>")
    joined = join_copies(rows.select("vec_id", *fingerprint(F.col("x"))), white, distinct, "vec_id")
    return (joined.join(F.broadcast(about), "size")
            .select("vec_id", "n", F.col("deviation").cast("decimal(38,0)").alias("deviation"), "identity_error",
                    F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained",
                    "identity_error"))
