"""Pack tokenized documents into sequences of bounded length by minimum bin slack.

Packing needs only how many pieces have each length, at most ``capacity`` numbers. For one
sequence at a time, subset sums over the lengths still available are kept as the bits of one
integer; they show the fullest feasible combination. That combination is then removed as often
as its lengths allow. The resulting list of combinations is small however many pieces there
are, and each piece finds its place in it by its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import unicodedata
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defecta.llm.common import with_running_total, written

CAPACITY = 4096
END_ID = 1
# Words whose ids a Python worker remembers; it starts again when they are full.
MAX_REMEMBERED = 400_000
RANK_BUCKETS = 256
# Byte-level vocabularies write bytes that don't print, in their order, as the characters from 256 on.
BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict):
    """The token ids of words, as little-endian unsigned 32-bit integers.

    For a tokenizer that lower-cases, drops white space and never joins characters across
    it, so a text's ids are those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text.islower() and unicodedata.is_normalized("NFC", text):
            # The steps before the merges would leave lower-case letters as they are.
            ids = [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(BYTE_LETTERS))]
        elif word[-1:] in b".," and text[:-1].lower().isalpha():
            return self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def of_text(self, text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        # Special tokens are matched in their own case only.
        words = (data if b"<|" in data else data.lower()).split()
        if len(self) > MAX_REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """One store per Python worker, kept from task to task."""
    return WordIds(path)


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, ended by ``END_ID``, into pieces of at most ``capacity``.

    Columns: doc_id, piece, start, length, ids_crc32. A null or empty text is the end id alone.
    """
    def cut(batches):
        ids_of = _word_ids(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of.of_text(text or "") + end
                rows += [(doc_id, k, k * capacity, len(part) // 4, zlib.crc32(part)) for k, part in enumerate(
                    ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths, with their number, that fill one sequence best.

    The largest length is always part of it. ``counts`` must not be empty.
    """
    largest = max(counts)
    room = capacity - largest
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length] - (length == largest), room // length)
        take = 1
        while left > 0:  # 1, 2, 4 ... copies at once reach every number of copies
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left -= take
            take *= 2
        if reach >> room:
            break
    chosen, total = {largest: 1}, reach.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: ranges of ranks, ordered by length and first rank.

    Pieces first_rank .. of a length fill sequences from ``sequence`` on, ``copies`` in each,
    from ``offset`` on.
    """
    counts = {n: c for n, c in counts.items() if c}
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fullest_combination(counts, capacity)
        times, offset = min(counts[n] // k for n, k in chosen.items()), 0
        for length, copies in chosen.items():
            rows.append((length, used[length], sequence, copies, offset))
            used[length] += copies * times
            offset += length * copies
            counts[length] -= copies * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return (pd.DataFrame(rows, columns=["length", "first_rank", "sequence", "copies", "offset"], dtype="int64")
            .sort_values(["length", "first_rank"], ignore_index=True))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as it can.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only
    documents longer than a sequence are cut. Repeated rows are packed as separate
    documents; an empty table gives no rows; other columns are ignored.
    """
    pieces = written(tokenized_pieces(documents, tokenizer_path, capacity)
                     .withColumn("shuffled", F.xxhash64("doc_id", "piece"))
                     .withColumn("bucket", F.pmod("shuffled", F.lit(RANK_BUCKETS)))
                     .withColumn("one", F.lit(1)), "pieces")
    # One number for each possible length comes to the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    lengths, firsts = plan["length"].to_numpy(), plan["first_rank"].to_numpy()
    begins = np.searchsorted(lengths, np.arange(capacity + 2))
    targets = plan[["sequence", "copies", "offset"]].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.empty(len(length), int)
        for n in length.unique():
            own = (length == n).to_numpy()
            low, high = begins[n], begins[n + 1]
            row[own] = low + np.searchsorted(firsts[low:high], rank[own], side="right") - 1
        sequence, copies, offset = targets[row].T
        after = rank.to_numpy() - firsts[row]
        return pd.DataFrame({"sequence_id": sequence + after // copies,
                             "offset": offset + after % copies * length.to_numpy()})

    ranked = with_running_total(pieces, ["length"], "bucket", ["shuffled", "doc_id", "piece", "ids_crc32"], "one", "rank")
    return (ranked.withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
