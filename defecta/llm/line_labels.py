"""Label lines as content or boilerplate with a linear-chain conditional random field.

A text's lines form a chain. Viterbi decoding finds the most likely labels, and a text is
kept when enough of its words stand in content lines and it passes two plain rules. The
field is fitted in numpy on a bounded sample of texts labelled good or bad: a text's label
serves as the label of its lines.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defecta.llm.samples import labelled_sample

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT = 0.5
MAX_SAMPLE = 3_000

FEATURES = ("bias", "symbols", "bars", "capitals", "repeated words", "repeated line", "few words", "marks")
# Label 1 is content. The starting point and centre of the fit, used as it is without labels.
PRIOR_WEIGHTS = np.array([2.0, -8.0, -4.0, -4.0, -6.0, -1.0, -0.5, -3.0])
PRIOR_MOVES = np.array([[0.5, -0.5], [-0.5, 0.5]])


def _line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and word counts of the lines that hold a word."""
    seen, rows, sizes = set(), [], []
    for line in text.split("\n"):
        words = line.encode("utf-8", "replace").split()
        if not words:
            continue
        n = len(words)
        letters = line.lower() != line and sum(w.isupper() and len(w) > 1 for w in words) / n
        rows.append((1.0, min(sum(map(line.count, SYMBOLS)) / n, 1.0), min(line.count("|") / n, 1.0), float(letters),
                     sum(a == b for a, b in zip(words, words[1:])) / n, float(line in seen), float(n < 4),
                     min(line.count("!") / n, 1.0)))
        sizes.append(n)
        seen.add(line)
    return np.array(rows).reshape(-1, len(FEATURES)), np.array(sizes, int)


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label sequence for per-line scores (lines x 2) and label transitions."""
    if not len(scores):
        return np.empty(0, int)
    (stay0, rise), (fall, stay1) = moves.tolist()
    (best0, best1), *rest = scores.tolist()
    back = [(0, 0)]
    for score0, score1 in rest:
        fell, rose = best1 + fall > best0 + stay0, best0 + rise > best1 + stay1
        back.append((int(fell), int(not rose)))
        best0, best1 = (score0 + (best1 + fall if fell else best0 + stay0),
                        score1 + (best0 + rise if rose else best1 + stay1))
    labels = np.empty(len(back), int)
    label = int(best1 >= best0)
    for i in range(len(back) - 1, -1, -1):
        labels[i] = label
        label = back[i][label]
    return labels


def _repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(windows)] |= twice
    return int(covered.sum())


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _training_rows(batches):
    for batch in batches:
        rows = [_line_features(t)[0] for t in batch["text"]]
        yield pd.DataFrame({"quality": batch["quality"], "lines": [r.ravel() for r in rows]})


def fit_line_field(documents: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE,
                   steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and transitions, fitted on at most ``max_sample`` texts that ``labels`` (doc_id, quality) rates.

    Gradient ascent on the labels' conditional likelihood, with the expected counts from the
    forward-backward recursion over all sampled texts at once, and a pull toward the prior
    weights. Without labelled rows the prior weights are returned.
    """
    rows = (labelled_sample(documents, labels, "quality", max_sample, F.col("quality").isin(0, 1))
            .mapInPandas(_training_rows, "quality int, lines array<double>").toPandas())
    chains, width = [], 64
    for quality, flat in zip(rows["quality"], rows["lines"]):
        lines = np.reshape(flat, (-1, len(FEATURES)))
        # A long text is several chains here; the cut only loses one transition each.
        chains += [(quality, lines[i:i + width]) for i in range(0, len(lines), width)]
    weights, moves = PRIOR_WEIGHTS.copy(), PRIOR_MOVES.copy()
    if not chains:
        return weights, moves
    size = np.array([len(x) for _, x in chains])
    x = np.zeros((len(chains), size.max(), len(FEATURES)))
    for row, (_, lines) in zip(x, chains):
        row[:len(lines)] = lines
    gold = np.array([q for q, _ in chains])
    real = np.arange(size.max()) < size[:, None]
    share = np.where(gold == 1, 0.5 / max((size[gold == 1]).sum(), 1), 0.5 / max((size[gold == 0]).sum(), 1))
    for step in range(steps):
        scores = np.stack([np.zeros(x.shape[:2]), x @ weights], axis=2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, x.shape[1]):
            forward[:, t] = scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1)
            into = scores[:, -t, None, :] + backward[:, -t, None, :] + moves
            backward[:, -t - 1] = np.where(real[:, -t, None], np.logaddexp.reduce(into, axis=2), 0)
        whole = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)
        content = np.exp(forward[..., 1] + backward[..., 1] - whole[:, None])
        error = (gold[:, None] - np.where(real, content, gold[:, None])) * share[:, None]
        pairs = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - whole[:, None, None, None])
        pairs *= (real[:, 1:] * share[:, None])[..., None, None]
        wanted = np.zeros((2, 2))
        for q in (0, 1):
            wanted[q, q] = (real[:, 1:].sum(axis=1) * share)[gold == q].sum()
        weights += 4.0 * (np.einsum("ct,ctf->f", error, x) - 1e-3 * (weights - PRIOR_WEIGHTS))
        moves += 1.0 * (wanted - pairs.sum(axis=(0, 1)) - 1e-1 * (moves - PRIOR_MOVES))
    return weights, moves


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "content_share double, base_failed boolean, kept boolean")


def line_quality(text: Column, field: tuple[np.ndarray, np.ndarray], min_content: float = MIN_CONTENT) -> Column:
    """A struct of a text's counts, the share of its words in content lines, and the verdict.

    ``base_failed``: under 50 words, or over half of them in repeated three-word windows.
    A null or empty text has no words and fails.
    """
    weights, moves = field

    def judge(text: str) -> tuple:
        words = text.encode("utf-8", "replace").split()
        lines, sizes = _line_features(text)
        labels = viterbi(np.stack([np.zeros(len(lines)), lines @ weights], axis=1), moves)
        repeated = _repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
        content = float((sizes * labels).sum() / max(len(words), 1))
        return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
                _repeated_lines(text), repeated, content, failed, not failed and content >= min_content)

    @F.pandas_udf(RESULT)
    def quality(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=[c.split()[0] for c in RESULT.split(", ")])

    return quality(F.coalesce(text, F.lit("")))
