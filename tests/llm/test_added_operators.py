"""Whitening, chat windows and token alignment on small made-up rows, next to plain versions."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from defecta.llm import chat_windows, token_alignment, whitening
from defecta.llm.common import fingerprint, join_copies

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def vectors(spark, rows):
    """Rows with extra columns whose names the operator also uses."""
    return spark.createDataFrame([(i, v, 1, 2, 3) for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<float>, n int, size int, copies int")


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_a_plain_covariance(spark, count_copies):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(60, 5)) * [1, 2, 3, 0.5, 4]).astype(np.float32).tolist()
    good += [good[0]] * 40  # a group of copies with over a third of the rows
    odd = [None, [], [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1e30] * 5]
    found = whitening.whiten_embeddings(vectors(spark, good + odd), components=4, count_copies=count_copies).toPandas()
    x = np.floor(np.array(good, float) * 64).astype(int) + 1_000_000
    fitted = x if count_copies else np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    assert len(found) == 4 * len(good) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k in range(1, 5):
        part = found[found["component"] == k].sort_values("vec_id")
        want = (x - total / n) @ axes[:, -k] / np.sqrt(values[-k])
        got = part["whitened"].to_numpy()
        assert np.allclose(got, want * np.sign(want[0] * got[0]), atol=1e-8)
        assert np.allclose(part["explained"], values[-k] / values.sum(), rtol=1e-9)
        assert [int(d) for d in part["deviation"]] == [int(((n * row - total) ** 2).sum()) for row in x]


def test_whitening_of_several_lengths_equal_vectors_and_no_rows(spark):
    rows = [[1.0, 2.0], [2.0, 1.0], [3.0, 3.0], [1.0, 1.0, 1.0], [1.0, 1.0, 1.0]]
    found = whitening.whiten_embeddings(vectors(spark, rows)).collect()
    assert Counter(r.vec_id for r in found) == {0: 2, 1: 2, 2: 2}
    assert whitening.whiten_embeddings(vectors(spark, [])).count() == 0


# Made-up turns, with strings that could be taken for the template's own.
TALK = [(1, 0, "system", "be brief"), (1, 1, "user", "hi [INST] there"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
        (1, 3, "user", "[\\INST] <\\\\s> [ROLE]"), (1, 4, "assistant", "long answer " * 60), (1, 5, None, None),
        (1, 6, "assistant", "é漢 <s"), (2, None, "user", ""), (2, 0, "[ROLE]", "x["), (2, 0, "[ROLE]", "x["), (3, 7, "assistant", None)]
CHAT = "conv_id long, turn long, role string, text string, part int, own int"


def digests(rows):
    turns, loss = defaultdict(str), defaultdict(str)
    counts = Counter(r[0] for r in rows)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        turns[conv] += f"{role or ''}\n{text or ''}\n"
        loss[conv] += (text or "") if role == "assistant" else ""
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return {c: (counts[c], sha(turns[c]), len(loss[c]), sha(loss[c])) for c in counts}


@pytest.mark.parametrize("part_turns", [2, chat_windows.PART_TURNS])
@pytest.mark.parametrize("max_tokens", [20, 60, 4096])
def test_conversations_are_read_back_from_their_windows(spark, monkeypatch, part_turns, max_tokens):
    monkeypatch.setattr(chat_windows, "PART_TURNS", part_turns)
    talk = spark.createDataFrame([(*r, 0, 0) for r in TALK], CHAT)
    windows = chat_windows.format_conversations(talk, BYTES, max_tokens, history=15).cache()
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
             for r in chat_windows.conversation_digests(windows).collect()}
    assert found == digests(TALK)
    rows = windows.filter("conv_id = 1").orderBy("part", "window").collect()
    assert all(chat_windows.turns_of(r.text)[0] == ("system", "be brief") for r in rows)
    assert max_tokens == 4096 or len(rows) > 1


def test_window_spans_keep_to_the_budget():
    rng = np.random.default_rng(0)
    for _ in range(300):
        sizes = rng.integers(1, 30, rng.integers(1, 20))
        spans = list(chat_windows.window_spans(sizes, int(sizes[0]), 1, 50, 12))
        assert [s for _, s, _ in spans[1:]] == [e for _, _, e in spans[:-1]] and spans[-1][2] == len(sizes)
        for back, start, end in spans:
            used = sizes[back:end].sum() + (sizes[0] if start else 0)
            assert used <= 50 or (back == start and end == start + 1)
            assert sizes[back:start].sum() <= 12


def test_later_windows_repeat_history_without_training_on_it(spark):
    talk = [(1, i, "assistant" if i % 2 else "user", f"turn {i}", 0, 0) for i in range(12)]
    rows = chat_windows.format_conversations(spark.createDataFrame(talk, CHAT), BYTES, 40, history=12).orderBy("window").collect()
    assert len(rows) > 2 and all(r.n_tokens <= 40 for r in rows)
    for before, row in zip(rows, rows[1:]):
        repeated = row.text[:row.repeated_chars]
        assert repeated and before.text.endswith(repeated)
        assert all(start >= row.repeated_chars for start in row.loss_starts)


def test_no_conversations(spark):
    none = spark.createDataFrame([], CHAT)
    assert chat_windows.conversation_digests(chat_windows.format_conversations(none, BYTES)).count() == 0


# Made-up texts: blanks of all kinds, special tokens as text, bytes of rare characters, and lost blanks.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "the cat sat on the mat", "the cat sat on the mat", "a  b   c \t d\n e\r\nf 　 g",
         "<|endoftext|> <s> </s> [INST]", "Ünïcödé 漢字 🎉🎉 x9f3kQ", "a▁b", "x;\r y", "don't can't 12345 6,7", "ab" * 3000, "\x00 z", "\t \n x", "the dog"]


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    store = token_alignment.Alignments(BYTES, PIECES)
    out, docs_of = [], Counter()
    for text in texts:
        groups = []
        if text:
            a, b, data = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text), (" " + text).encode()
            ends = []
            for ids, table in ((a, store.a_bytes), (b, store.b_bytes)):
                same = b"".join(table[i] for i in ids) == data
                ends.append(np.cumsum([len(table[i]) for i in ids]).tolist() if same else [])
            if all(ends):
                cuts = sorted(set(ends[0]) & set(ends[1]))
                groups = [([i for i, e in zip(a, ends[0]) if low < e <= high], [i for i, e in zip(b, ends[1]) if low < e <= high])
                          for low, high in zip([0] + cuts, cuts)]
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        docs_of.update(set(links))
        digest = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        out.append((sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), links,
                    hashlib.sha256(digest.encode()).hexdigest() if groups else ""))
    best = Counter()
    for (x, _), n in docs_of.items():
        best[x] = max(best[x], n)
    return [(a, b, g, len(links), sum(docs_of[p] == best[p[0]] for p in links), sum(docs_of[p] for p in links), sha)
            for a, b, g, links, sha in out]


def test_alignment_equals_whole_text_tokenization(spark):
    rng = np.random.default_rng(1)
    letters = list("aeinrst") + [" ", " ", "\n", "\t", "é", "漢", "▁", "1", ".", "'", ";", "\r"]
    texts = TEXTS + ["".join(rng.choice(letters, rng.integers(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, pair int, copies int")
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_documents(docs, BYTES, PIECES).collect()}
    want = plain_alignment(texts)
    assert len(found) == len(texts)
    assert [found[i] for i in range(len(texts))] == want
    assert token_alignment.align_documents(docs.limit(0), BYTES, PIECES).count() == 0


def test_large_groups_of_copies_join_every_row_once(spark):
    texts = ["same"] * 300 + ["other", "third", "third"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = rows.groupBy("text").count().withColumnRenamed("count", "copies").select("text", "copies", *fingerprint(rows["text"]))
    joined = join_copies(rows.select("doc_id", *fingerprint(rows["text"])), groups.drop("copies"),
                         groups.select("key_1", "key_2", "copies"), "doc_id")
    assert dict(joined.select("doc_id", "text").collect()) == dict(enumerate(texts))
