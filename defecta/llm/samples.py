"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame | None, label: str, size: int,
                    where: Column | None = None) -> DataFrame:
    """doc_id, text and ``label`` for at most ``size`` ids that have a text and a label.

    Without ``labels``, the label is a column of ``documents``.

    Ids are chosen by a hash, so reruns choose the same. Only ids and labels are shuffled and
    sorted; the chosen ones, at most ``size``, are then sent to where the texts lie. An id with
    several texts or labels gives a row for each.
    """
    usable = F.col(label).isNotNull() if where is None else where
    present = documents.filter("text is not null")
    texts = present.select("doc_id", "text")
    if labels is None:
        known = present.filter(usable).select("doc_id", label)
    else:
        known = labels.filter(usable).select("doc_id", label).join(present.select("doc_id"), "doc_id", "left_semi")
    chosen = (known.distinct()
              .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id", label).limit(size))
    return texts.join(F.broadcast(chosen), "doc_id")
