"""Corpus operators on small made-up rows, next to brute-force versions, round trips and held-out rows."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from defecta.llm import (components, embedding_duplicates, language_id, language_model, line_labels, packing,
                         personal_data, shingle_join, source_mix, toxicity, web_archive)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, row_id long"
# Made-up texts: odd rows first, then a family of near copies.
ODD = [None, "", " \n\t ", "word", "a b c", "É ñ 漢字 x", "x" * 50_000, "Same text here again and again", "Same text here again and again"]
BASE = [f"w{i % 97}x{i * i % 89}" for i in range(300)]
COPIES = [" ".join(BASE[:k] + ["changed"] + BASE[k + 1:]) for k in (5, 100, 200)] + [" ".join(BASE), " ".join(BASE[150:] + BASE[:40])]


def documents(spark, texts, **columns):
    """Rows with extra columns whose names the operators also use."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", [None] * len(texts))[i], None, 0.5, 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_every_operator_takes_an_empty_table(spark, scratch):
    none = documents(spark, [])
    assert source_mix.mix_sources(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert packing.pack_documents(none, tokenizer()).count() == 0
    assert shingle_join.join_similar(none).count() == 0
    assert language_model.score_documents(none, F.lit(True)).count() == 0
    assert language_id.fit_language_model(none) is None
    assert toxicity.fit_toxicity_model(none, none.withColumn("toxic", F.lit(1))) is None
    assert (line_labels.fit_line_field(none, none.withColumn("quality", F.lit(1)))[0] == line_labels.PRIOR_WEIGHTS).all()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_duplicates.link_embeddings(vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_pages(pages, web_archive.write_archives(pages, scratch), scratch).count() == 0


def test_components_equal_a_search(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (200, 200), (50, 70), (70, 60)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**{i: 1 for i in range(1, 41)}, 90: 90, 100: 90, 200: 200, 50: 50, 60: 50, 70: 50}


@pytest.mark.parametrize("group_size", [2, shingle_join.GROUP_SIZE])
def test_similar_texts_equal_brute_force(spark, monkeypatch, group_size):
    monkeypatch.setattr(shingle_join, "GROUP_SIZE", group_size)
    texts = ODD + COPIES
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    first = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.product(range(len(texts)), repeat=2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                first[a] = first[b] = min(first[a], first[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_similar(documents(spark, texts)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, first))}
    assert len({first[i] for i in range(9, 13)}) == 1 and first[13] == 13


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 16))
    vectors = np.concatenate([base, base[:10] + rng.normal(0, 0.15, (10, 16)), base[:3]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 10 // 5) for i, v in enumerate(vectors)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = {i: sum(j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93 for j in range(33)) for i in range(33)}
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, rows[0][1], None), (94, [], 1), (95, [1.0], 0)]
    schema = "vec_id long, embedding array<float>, label int"
    got = embedding_duplicates.link_embeddings(spark.createDataFrame(rows + odd, schema)).collect()
    assert {r.vec_id: r.n_links for r in got} == want | {i: 0 for i in range(90, 96)}
    assert all(r.kept == (r.component_id == r.vec_id) for r in got)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_keeps_every_token_without_gaps(spark):
    from tokenizers import Tokenizer

    texts = ODD + COPIES + ["Ünïcode STRASSE it's <|endoftext|> <|ENDOFTEXT|> don't. é Σας 12,5."]
    rows = packing.pack_documents(documents(spark, texts), tokenizer(), capacity=64).toPandas()
    encode = Tokenizer.from_file(tokenizer()).encode
    for doc_id, text in enumerate(texts):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = rows[rows["doc_id"] == doc_id].sort_values("piece")
        assert own["length"].sum() == len(ids)
        assert list(own["ids_crc32"]) == [zlib.crc32(ids[s:s + 64].tobytes()) for s in own["start"]]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64


def test_fullest_combination_equals_all_subsets():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 30, 8).tolist()
        chosen = packing.fullest_combination({n: lengths.count(n) for n in lengths}, 40)
        rest = list(lengths)
        rest.remove(max(lengths))
        best = max(s for k in range(8) for c in itertools.combinations(rest, k) if (s := sum(c) + max(lengths)) <= 40)
        assert sum(n * k for n, k in chosen.items()) == best


@pytest.mark.parametrize("block", [1, 2, web_archive.BLOCK_CAPTURES])
def test_archives_round_trip(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", block)
    long = "<p>é</p>" * 300
    rows = [(1, "http://a.example.org/x?q=1", long), (2, "http://b.example.org/", long), (3, None, None), (4, "http://[bad", "\r\n\r\nx"),
            (5, "http://a.example.org/x?q=1", "short"), (6, "http://c.org", "short"), (6, "http://c.org", "short"),
            *[(i, "http://hot.org/", f"page {i}") for i in range(10, 25)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archive.write_archives(pages, scratch, 3)
    found = web_archive.read_pages(pages, archives, scratch).collect()
    assert sorted(r.page_id for r in found) == sorted(r[0] for r in rows)
    got = {r.page_id: r for r in found}
    assert {i for i, r in got.items() if r.record_type == "revisit"} == {1}
    assert got[1].refers_to == 2 and got[1].payload_bytes == len(long.encode())
    assert all(got[i].html == (html or "") for i, _, html in rows if i != 1)
    ids = lambda url: [r["warc-record-id"] for r in web_archive.look_up(archives, scratch, url)]
    assert ids("http://a.example.org/x?q=1") == ["<urn:page:1>", "<urn:page:5>"]
    assert ids("http://hot.org/") == [f"<urn:page:{i}>" for i in range(10, 25)]
    assert ids("http://absent.org/") == []


def test_record_types_equal_brute_force(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(int(i), f"http://{h}.org/", "ab"[k] * n) for i, h, k, n in zip(
        rng.permutation(120), rng.choice(list("xyz"), 120), rng.integers(0, 2, 120), rng.choice([999, 1000, 1001], 120))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archive.write_archives(pages, scratch)
    got = {r.page_id: (r.refers_to, r.payload_bytes, r.payload_digest) for r in web_archive.read_pages(pages, archives, scratch).collect()}
    for i, _, html in rows:
        last = max(j for j, _, other in rows if other == html)
        assert got[i] == (last if len(html) >= 1000 and i != last else None, len(html), hashlib.sha1(html.encode()).hexdigest())


def test_personal_data_spans_and_mask(spark):
    # Invented addresses and numbers; the card and account numbers only pass their checksums.
    text = "é a.b@mail.example.com 10.0.0.1 999.1.1.1 4539578763621486 +1 (017) 555-7713 IBAN GB82 WEST 1234 5698 7654 32."
    spans = personal_data.personal_spans(F.col("text"))
    rows = documents(spark, [text, None, ""]).select(personal_data.described(spans).alias("s"),
                                                     personal_data.redacted(F.col("text")).alias("m")).collect()
    for part in ("email:2:22", "ip:23:31", "card:42:58", "phone:59:76", "iban:82:109"):
        assert part in rows[0].s.split(",")
    assert rows[0].m == "é [EMAIL] [IP] 999.1.1.1 [CARD] [PHONE] IBAN [IBAN]."
    assert [r.s for r in rows[1:]] == ["", ""] and [r.m for r in rows[1:]] == [None, ""]


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def plain_spans(text):
    """The basic kinds by their plain patterns and checks."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    keep = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
            "card": lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)), "phone": lambda m: 10 <= len(digits(m)) <= 15}
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(personal_data.PLAIN_PATTERNS.items())
             for m in re.finditer(pattern, text) if keep[kind](m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_basic_spans_equal_plain_patterns_also_in_long_texts(spark):
    rng = np.random.default_rng(8)
    pieces = ["a@b.c", "4539578763621486", "4539 5787 6362 1486", "10.0.0.1", "1.2.3.4.5.6.7.8", "+1 (017) 555-7713", "+", "@", ".", " ", "  ", "-",
              "7", "12345678901234", "x", "Ж ", "word ", "\n", "A1 B2 ", "é", "(", ")", "_%", "300.1.1.1", "٣"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 40))) for _ in range(400)]
    texts += ["".join(rng.choice(pieces, 3000)) for _ in range(6)] + ["4 " * 9000, "a@b.c " * 4000, "x" * 30_000]
    basic = F.filter(personal_data.personal_spans(F.col("text")), lambda s: s["basic"])
    found = documents(spark, texts).select("doc_id", personal_data.described(basic)).collect()
    assert [s for _, s in sorted(map(tuple, found))] == [plain_spans(t) for t in texts]


def test_ids_of_words_equal_the_tokenizer():
    from tokenizers import Tokenizer

    rng = np.random.default_rng(9)
    letters = list("abzIİıßçÉé") + ["\u0301", "\u0307", "ﬁ", "漢", ".", ",", "'", "1", "-", "Σ", "ς", "<|", "🎉"]
    words = ["TARİHİ.", "İ,", "i̇.", "ǅ.", "the.", "THE,", *("".join(rng.choice(letters, rng.integers(1, 7))) for _ in range(6000))]
    ids, plain = packing.WordIds(tokenizer()), Tokenizer.from_file(tokenizer())
    for word in words:
        assert np.frombuffer(ids.of_text(word), "<u4").tolist() == plain.encode(word, add_special_tokens=False).ids, word


def test_mix_reaches_targets_and_repeats_at_most_three_times(spark):
    texts = ["w " * (i % 17) for i in range(400)] + [None]
    sources = ["a" if i % 20 == 0 else "b" if i % 3 else None for i in range(401)]
    got = source_mix.taken_words(source_mix.mix_sources(documents(spark, texts, source=sources), slots=512)).toPandas()
    assert len(got) == 401 and (got["taken"] <= 3 * got["size"]).all()
    totals = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (totals["target"] - totals["taken"]).abs().max() <= 1
    assert totals["target"].sum() == pytest.approx(got["size"].sum())


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(3)
    for n in range(1, 7):
        scores, moves = rng.normal(size=(n, 2)), rng.normal(size=(2, 2))
        value = lambda p: scores[np.arange(n), list(p)].sum() + sum(moves[a, b] for a, b in zip(p, p[1:]))
        assert tuple(line_labels.viterbi(scores, moves)) == max(itertools.product((0, 1), repeat=n), key=value)


def test_quality_counts_and_odd_texts(spark):
    good = "\n".join(" ".join(BASE[i:i + 10]) + "." for i in range(0, 300, 10))
    texts = ODD + [good, " ".join(w + "###" for w in BASE), "a b c a b c"]
    field = (line_labels.PRIOR_WEIGHTS, line_labels.PRIOR_MOVES)
    rows = documents(spark, texts).select(line_labels.line_quality(F.col("text"), field).alias("v")).select("v.*").collect()
    assert [r.kept for r in rows] == [False] * len(ODD) + [True, False, False]
    assert rows[-1].n_repeat_words == 6 and rows[0].n_words == 0 and rows[-2].n_symbols == 900


def test_models_on_held_out_texts(spark):
    """Two made-up languages and one made-up insult with unseen endings."""
    rng = np.random.default_rng(5)
    words = {"xx": ["kalo", "mira", "tuna", "sope"], "yy": ["grucht", "schlip", "brond", "flerk"]}
    texts, langs, toxic = [], [], []
    for i in range(240):
        lang = ("xx", "yy")[i % 2]
        toxic.append(int(i % 4 < 2))
        langs.append(lang)
        texts.append(" ".join([*rng.choice(words[lang], 30), *([f"zworpq{i}"] if toxic[-1] else [])]))
    rows = documents(spark, texts, lang=langs).withColumn("toxic", F.element_at(F.array(*map(F.lit, toxic)), F.col("doc_id").cast("int") + 1))
    train, test = rows.filter("doc_id < 160"), rows.filter("doc_id >= 160")
    language, insult = language_id.fit_language_model(train), toxicity.fit_toxicity_model(train, train)
    found = test.select("lang", "toxic", language_id.predict_language(F.col("text"), language)["lang"].alias("l"),
                        toxicity.toxicity_score(F.col("text"), insult).alias("t")).collect()
    assert all(r.lang == r.l and r.toxic == (r.t >= 0.5) for r in found)
    odd = documents(spark, [None, "", "12 !"]).select(language_id.predict_language(F.col("text"), language)["lang"]).collect()
    assert [r[0] for r in odd] == ["und"] * 3
    scores = language_model.score_documents(rows, F.col("doc_id") < 160).filter("not learnt_from").toPandas()
    assert scores["score"].sum() > scores["base_score"].sum()


def test_language_model_is_normalised():
    rng = np.random.default_rng(6)
    scorer = language_model.Scorer.of(rng.normal(size=(language_model.UNITS, 3 * language_model.DIMS + 1)))
    units = np.arange(language_model.UNITS)
    total = np.exp(scorer.near[3, units] + scorer.far[5, units] - scorer.norm[5, 3]).sum()
    assert total == pytest.approx(1, abs=1e-4)
