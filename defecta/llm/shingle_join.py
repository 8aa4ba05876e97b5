"""Find near-duplicate texts by the Jaccard similarity of their word shingles.

The join uses a token-group matrix. Similar texts are partitioned into groups; each group's
union of shingles bounds the overlap that any of its texts can have with a query text; and
only groups whose bound allows a link are opened and compared exactly.

1. Each text becomes a set of hashed shingles. Texts with equal sets count once.
2. Min-hash bands put similar texts into common buckets. A text joins the group of the most
   crowded bucket within a few steps, so that a family of copies is one group and not one per
   bucket. Large groups are split. Two groups are compared if they share a bucket.
3. A task gets the texts of one pair of groups and returns one link per connected text, never
   all pairs.

Two texts at the least similarity of 0.85 miss each other in all 22 bands of 4 min-hashes with
a probability under one in a million.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defecta.llm.blocks import local_components
from defecta.llm.common import small_side, written
from defecta.llm.components import connected_components

WORDS = 4
MIN_PERCENT = 85
BANDS = 22
ROWS = 4
GROUP_SIZE = 512
# How often texts take over the most crowded bucket known to the texts they share a bucket with.
GATHERING_STEPS = 2
# Texts whose shingles are united in one row of the matrix, and columns handled at once.
UNION_SIZE = 16
COLUMNS = 8_192
_FACTORS = np.random.default_rng(4).integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words, A-Z in lower case.

    A text with fewer words has its whole sequence as its only shingle; none has no shingle.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(least, (short[i:i + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def text_signatures(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, digest of the whole set, and band keys; the last two null without shingles."""
    def sign(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, words)
                rows.append((doc_id, len(found), hashlib.blake2b(found, digest_size=16).digest(), _bands(found))
                            if len(found) else (doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _links(rows: pd.DataFrame, min_percent: int) -> np.ndarray:
    """Boolean matrix of the texts that link, for the texts of one or two groups."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    tokens, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1  # a shingle of one text is in no overlap
    owner, columns = owner[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    owner, columns = owner[order], columns[order]
    starts = np.arange(0, len(sets), UNION_SIZE)
    width = int(columns[-1]) + 1 if len(columns) else 0

    def parts():
        for at in range(0, width, COLUMNS):
            low, high = np.searchsorted(columns, [at, at + COLUMNS])
            present = np.zeros((len(sets), min(COLUMNS, width - at)), np.float32)
            present[owner[low:high], columns[low:high] - at] = 1
            yield present

    # How much of each text the union of each few texts holds: no text in it can share more.
    bound = np.zeros((len(sets), len(starts)), np.float32)
    for present in parts():
        bound += present @ np.maximum.reduceat(present, starts, axis=0).T
    open_ = 100 * bound.astype(float) >= min_percent * sizes[:, None]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for present in parts():
        for k, start in enumerate(starts):
            queries = np.flatnonzero(open_[:, k])
            if len(queries):
                overlap[queries, start:start + UNION_SIZE] += present[queries] @ present[start:start + UNION_SIZE].T
    overlap = overlap.astype(float)
    linked = 100 * overlap >= min_percent * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(linked, False)
    return linked | linked.T


def _compare(rows: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Links that connect the texts of one group, or the connected parts of two.

    Each group's own texts are connected by its own task, so two groups need one link for
    each part that the other group connects to something new.
    """
    linked = _links(rows, min_percent)
    ids, side = rows["rep"].to_numpy(), rows["side"].to_numpy()
    root, ends = local_components(linked), np.flatnonzero(linked.any(axis=1))
    if side.min() < side.max():
        ends = np.unique(local_components(linked & (side[:, None] == side)))
        ends = ends[root[ends] != ends]
    return pd.DataFrame({"a": ids[ends], "b": ids[root[ends]]})


def join_similar(documents: DataFrame, words: int = WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    Documents link when 100 times their common shingles are at least ``min_percent`` times
    their united ones; component_id is the smallest doc_id reachable by links. Null texts
    and texts without a word have no shingles and link with nothing. Repeated rows are
    equal texts. An empty table gives no rows; other columns are ignored.
    """
    signed = written(text_signatures(documents, words), "signatures")
    sets = (signed.filter("n_shingles > 0").groupBy("digest")
            .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")))
    banded = written(sets.select("rep", F.explode("bands").alias("bucket")), "bands")
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    placed = written(banded.join(crowded, "bucket"), "crowded")
    # The group: the most crowded bucket near the text, split by a hash if it is large.
    own = written(placed.groupBy("rep").agg(F.max(F.struct("n", "bucket")).alias("own")), "own")
    for _ in range(GATHERING_STEPS):
        known = placed.join(own, "rep").groupBy("bucket").agg(F.max("own").alias("own"))
        own = written(placed.join(known, "bucket").groupBy("rep").agg(F.max("own").alias("own")), "own")
    own = own.select("rep", F.col("own.bucket").alias("own"))
    members = own.groupBy("own").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("rep", F.lit("part")), F.ceil(F.col("members") / GROUP_SIZE))
    groups = written(own.join(members, "own").select("rep", F.xxhash64("own", part).alias("part")), "groups")
    meeting = placed.join(groups, "rep").select("bucket", "part").distinct()
    pairs = (meeting.join(meeting.withColumnRenamed("part", "other"), "bucket").filter("part <= other")
             .select("part", "other").distinct())

    def hashed(batches):
        for batch in batches:
            yield pd.DataFrame({"rep": batch["rep"], "part": batch["part"],
                                "shingles": [shingle_set(t, words).tobytes() for t in batch["text"]]})

    texts = documents.select(F.col("doc_id").cast("long").alias("rep"), "text").join(small_side(groups), "rep")
    contents = written(texts.mapInPandas(hashed, "rep long, part long, shingles binary"), "shingles")
    sides = pairs.select("part", "other", F.explode(F.array_distinct(F.array("part", "other"))).alias("side"))
    tasks = sides.join(contents.withColumnRenamed("part", "side"), "side").select(
        "part", "other", F.col("side"), "rep", "shingles")
    links = tasks.groupBy("part", "other").applyInPandas(
        lambda rows: _compare(rows, min_percent), "a long, b long")
    parts = connected_components(links).select(F.col("node").alias("rep"), "component")
    known = sets.select("digest", "rep").join(parts, "rep", "left").select(
        "digest", F.coalesce("component", "rep").alias("component"))
    return signed.join(known, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
