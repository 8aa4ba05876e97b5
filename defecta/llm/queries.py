"""The corpus operators applied to a folder of tables, each a function of session and folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defecta.llm import (chat_windows, embedding_duplicates, language_id, language_model, line_labels, packing,
                         personal_data, shingle_join, source_mix, token_alignment, toxicity, web_archive, whitening)
from defecta.llm.common import id_remainder, written
from defecta.session import work_folder
from defecta.sources.tables import table_path

WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every text, learning from six sevenths of them."""
    documents = _table(spark, folder, "documents")
    scores = language_model.score_documents(documents, id_remainder(F.col("doc_id"), 7) != 2)
    return scores.withColumn("held_out", ~F.col("learnt_from")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learning from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language_id.fit_language_model(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"),
                             language_id.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts and a digest of the basic spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    basic = F.filter("spans", lambda s: s["basic"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["basic"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.BASIC],
                        F.sha2(personal_data.described(basic), 256).alias("base_sha256"),
                        personal_data.described(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rules and the line-label verdict for every text."""
    documents = _table(spark, folder, "documents")
    field = line_labels.fit_line_field(documents, _table(spark, folder, "labels"))
    verdict = line_labels.line_quality(F.col("text"), field)
    return documents.select("doc_id", verdict.alias("v")).select(
        "doc_id", "v.n_words", "v.word_chars", "v.n_symbols", "v.n_dup_lines", "v.n_repeat_words", "v.base_failed",
        "v.kept", "v.content_share")


def fitted_line_field(documents: DataFrame, labels: DataFrame):
    """Line weights and transitions fitted on the rated documents."""
    return line_labels.fit_line_field(documents, labels)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and read all records back."""
    archives = work_folder(spark, "archives")
    pages = _table(spark, folder, "pages")
    directory = web_archive.write_archives(pages, archives)
    return web_archive.read_pages(pages, directory, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of one label."""
    return embedding_duplicates.link_embeddings(_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by their four-word shingles."""
    return shingle_join.join_similar(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learning from four fifths of the labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    score = toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity_model(documents, labels.filter(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return source_mix.taken_words(source_mix.mix_sources(_table(spark, folder, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings on the 32 components with the largest variance."""
    white = whitening.whiten_embeddings(_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations in windows, write them, and digest what is read back."""
    windows = chat_windows.format_conversations(conversations, tokenizer_path(BYTE_TOKENIZER))
    return chat_windows.conversation_digests(written(windows, "chat-windows"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary match in every document."""
    return token_alignment.align_documents(_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER),
                                           tokenizer_path(PIECE_TOKENIZER))
