"""Align the tokens of two tokenizers over the same texts, each distinct text once.

Texts are shuffled whole, so that copies meet; a distinct text is tokenized and aligned once
and its token pairs count as often as it has copies. The measures are joined back to the
documents. Two tokens are linked when their bytes lie between the same two places at which
tokens of both vocabularies end.

Neither vocabulary has a token that reaches from another character into a following blank. So
a text can be cut before the blanks that follow other characters, and workers remember the
alignment of the stretches between.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import itertools
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defecta.llm.common import fingerprint, join_copies, small_side, written
from defecta.llm.packing import BYTE_LETTERS

# Stretches of text whose alignment a Python worker remembers; it starts again when they are full.
MAX_REMEMBERED = 400_000
ROWS_AT_ONCE = 100

_BLANK_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
ALIGNED = ("key_1 long, key_2 long, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, links array<long>")


def stretches(text: str) -> list[str]:
    """Cut a text that begins with a blank before each blank that follows something else than white space."""
    if _BLANK_AFTER_SPACE.search(text):
        return _CUT.split(text)
    return [" " + part for part in text[1:].split(" ")]


class Alignments(dict):
    """The alignment of stretches of text: token numbers, groups, links and groups as text; None if bytes differ.

    A link is one number: the first token's id times 2**32 plus the second's. Each group's text
    ends with a semicolon.
    """

    def __init__(self, byte_level_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        vocabulary = {i: token for token, i in self.first.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [vocabulary.get(i, "").translate(byte_of).encode("latin-1") for i in range(max(vocabulary) + 1)]
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.names = {end: np.array([f"{i}{end}" for i in ids], object) for end in ",|;"}
        self.blank = [self.second.piece_to_id("▁")]

    def learn(self, new: list[str]) -> None:
        """Align stretches that aren't known yet."""
        # Looking for reference cycles among that many small records would take a fifth of the time.
        gc.disable()
        try:
            self._learn(new)
        finally:
            gc.enable()

    def _learn(self, new: list[str]) -> None:
        firsts = self.first.encode_batch_fast(new, add_special_tokens=False)
        # The second tokenizer adds the leading blank by itself, but not to an empty text.
        seconds = self.second.encode([s[1:] for s in new], num_threads=1)
        same = []
        for stretch, encoding, b in zip(new, firsts, seconds):
            a, b, data = encoding.ids, b or self.blank, stretch.encode("utf-8", "replace")
            if b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b)):
                same.append((stretch, a, b))
            else:
                self[stretch] = None
        if not same:
            return
        # From here on all stretches are aligned at once, as if they were one text.
        known, a, b = zip(*same)
        n_a, n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a, b = (np.fromiter(itertools.chain.from_iterable(x), np.int64) for x in (a, b))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        # Each first token is linked to all second tokens of its group.
        partners = np.bincount(b_group)[a_group]
        begin = np.searchsorted(b_group, a_group)
        within = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        links = np.repeat(a, partners) << 32 | b[np.repeat(begin, partners) + within]
        last = lambda group: np.append(group[1:] != group[:-1], True)
        written = np.concatenate([np.where(last(a_group), self.names["|"][a], self.names[","][a]),
                                  np.where(last(b_group), self.names[";"][b], self.names[","][b])])
        written = written[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")].tolist()
        a_end, token_end = np.cumsum(n_a), np.cumsum(n_a + n_b).tolist()
        link_end, group_end = np.cumsum(partners)[a_end - 1].tolist(), (a_group[a_end - 1] + 1).tolist()
        at = token = group = 0
        for stretch, n, m, link, ends, groups in zip(known, n_a.tolist(), n_b.tolist(), link_end, token_end, group_end):
            self[stretch] = n, m, groups - group, links[at:link].tobytes(), "".join(written[token:ends])
            at, token, group = link, ends, groups

    def of_texts(self, texts: list[str]) -> list[tuple]:
        """For each text n_a, n_b, n_groups, n_links, groups_sha256, distinct links and how often each occurs."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
        parts = [stretches(" " + text) if text else [] for text in texts]
        self.learn(list(set(itertools.chain.from_iterable(parts)).difference(self)))
        return [self._measured([self[s] for s in p]) for p in parts]

    @staticmethod
    def _measured(parts: list[tuple | None]) -> tuple:
        if not parts or None in parts:
            return 0, 0, 0, 0, "", [], []
        n_a, n_b, n_groups, links, groups = zip(*parts)
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return (sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(),
                pairs, times)


@functools.lru_cache(maxsize=1)
def _alignments(byte_level_path: str, piece_path: str) -> Alignments:
    """One store per Python worker, kept from task to task."""
    return Alignments(byte_level_path, piece_path)


def align_documents(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How well the tokens of two vocabularies match in each document.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links to the token with
    which the first one is linked in most documents, ties included), count_sum (over links,
    the documents that have the link's pair) and groups_sha256 (digest of all groups).

    The first vocabulary is a byte-level one, the second a piece model that adds a blank before
    the text. Null and empty texts, and texts that a tokenizer doesn't give back byte by byte,
    have no tokens: zeros and an empty digest. Repeated rows are separate documents with
    equal measures. An empty table gives no rows; other columns are ignored.
    """
    def align(batches):
        store = _alignments(byte_level_path, piece_path)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at:at + ROWS_AT_ONCE]
                found = pd.DataFrame(store.of_texts(part["text"].to_list()),
                                     columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])
                yield pd.concat([part[["key_1", "key_2", "copies"]].reset_index(drop=True), found], axis=1)

    text = F.coalesce("text", F.lit(""))
    distinct = documents.groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
    aligned = written(distinct.select("text", "copies", *fingerprint(F.col("text"))).mapInPandas(align, ALIGNED), "aligned")

    first = F.shiftright("pair", 32)
    counts = written(aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair")
                     .agg(F.sum("copies").alias("documents")), "pair-counts")
    # At most one row for each token of the first vocabulary.
    most = F.broadcast(counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most")))
    rated = written(counts.withColumn("first", first).join(most, "first")
                    .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "rated-pairs")
    keys = ["key_1", "key_2"]
    sums = (aligned.select(*keys, F.explode(F.arrays_zip("pairs", "links")).alias("at"))
            .select(*keys, F.col("at.pairs").alias("pair"), F.col("at.links").alias("times"))
            .join(small_side(rated), "pair").groupBy(*keys)
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    measures = aligned.drop("pairs", "links", "copies").join(sums, keys, "left")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *fingerprint(text))
    zero = F.lit(0).cast("long")
    return join_copies(rows, measures, aligned.select(*keys, "copies"), "doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
