"""The corpus jobs over whole tables with odd rows, and what they shuffle."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from defecta.llm import queries, samples, source_mix

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def fold(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


def test_language_model_counts_equal_brute_force(spark, texts):
    words = {i: [w.lower() for w in t.encode().split()] + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if fold(i, 7) != 2 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in queries.language_model_scores(spark, FOLDER).collect():
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(r.doc_id, 7) == 2, len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel=1e-9)


def test_quality_counts_equal_brute_force(spark, texts):
    for r in queries.document_quality(spark, FOLDER).collect():
        text = texts[r.doc_id]
        words, lines = text.encode().split(), [x for x in text.split("\n") if x.encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_classifiers_tell_held_out_rows(spark, texts):
    langs = queries.document_languages(spark, FOLDER).collect()
    toxic = queries.document_toxicity(spark, FOLDER).collect()
    assert len(langs) == len(toxic) == len(texts)
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in langs)
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.5) for r in toxic)


def test_samples_are_drawn_without_shuffling_texts(spark, capsys):
    docs, labels = (spark.read.parquet(f"{FOLDER}/{n}.parquet") for n in ("documents", "labels"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with labels too many to broadcast
    try:
        sample = samples.labelled_sample(docs, labels, "quality", 50, F.col("quality") == 1)
        sample.explain("formatted")
        nodes = [part.strip().split("\n") for part in capsys.readouterr().out.split("\n\n")]
        shuffled = [node[1] for node in nodes if node[0].endswith(") Exchange")]
        assert shuffled and not any("text#" in line for line in shuffled)
        rows = sample.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 < len(rows) <= 50 + 5 and all(r.text is not None and r.quality == 1 for r in rows)


def plain_targets(sizes):
    """Targets by source, filling up one full source after the other."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weights, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        open_ = {s: left * w / sum(w for o, w in weights.items() if o not in full) for s, w in weights.items() if s not in full}
        above = {s: 3 * sizes[s] for s, t in open_.items() if t > 3 * sizes[s]}
        if not above:
            return full | open_
        full |= above


def test_mix_targets_equal_repeated_resharing_and_reruns_agree(spark):
    rng = np.random.default_rng(4)
    names = ["b", "a", None, "Ж", "é", "zz", "z"]
    rows = [(i, "w " * int(rng.integers(0, 30)), names[min(int(rng.exponential(1.5)), 6)]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    mix = lambda df: sorted(map(tuple, source_mix.taken_words(source_mix.mix_sources(df, slots=2048)).collect()))
    found = mix(docs)
    want, source_of = plain_targets(sizes), {i: s for i, _, s in rows}
    taken = Counter()
    for doc_id, size, source_size, target, words in found:
        assert target == pytest.approx(want[source_of[doc_id]]) and words <= 3 * size and source_size == sizes[source_of[doc_id]]
        taken[source_of[doc_id]] += words
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert found == mix(docs.repartition(7))


def test_pipeline_keeps_good_distinct_documents(spark, texts):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, FOLDER), "stage")
        assert docs.columns == spark.read.parquet(f"{FOLDER}/documents.parquet").columns and docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, FOLDER)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096
