"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm import class_lm, exact_dedup, jaccard_join, language_id, line_runs, packing, quality, sampled_pieces, sanitise, source_divergence, token_counts
from tezgah.llm.folds import in_fold
from tezgah.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; the folder is the same on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat an earlier text, checked against a new digest index that the run fills."""
    index = exact_dedup.create_index(spark, f"text_digests_{uuid.uuid4().hex}")
    return exact_dedup.match_documents(read_table(spark, tables_dir, "documents"), index)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a window of 2048."""
    return token_counts.measure_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of every document lies in the training sequences, with a checksum per piece."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by models that a third of the documents is held out from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    models = language_id.train(docs.filter(~held_out))
    return language_id.with_language(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score", "language.accepted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes line-first cleaning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.with_quality(docs, clean_text=False).select("doc_id", "quality.*")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a class-based model that a seventh is held out from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    model = class_lm.train(docs.filter(~held_out))
    return class_lm.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                        "train_tokens", "base_score", "score")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are linked by at least 80 percent of their five-word shingles."""
    return jaccard_join.near_copies(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the words that would give it away."""
    return sanitise.find_personal_data(read_table(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document: their pieces, and whether these decode to the text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sampled = sampled_pieces.with_samples(docs, tokenizer_file(PIECE_MODEL))
    # Each document has a sample. The outer form spares a filter on empty lists, which would draw all samples twice.
    return sampled.select("doc_id", "text", F.posexplode_outer("samples").alias("sample", "s")).select(
        "doc_id", "sample", (F.octet_length("s.ids") / 4).cast("long").alias("n_pieces"), F.crc32("s.ids").alias("ids_crc32"),
        "s.log_prob", "s.inclusion", "s.ids",
        (sampled_pieces.decoded("s.ids", tokenizer_file(PIECE_MODEL)) == F.coalesce("text", F.lit(""))).alias("decodes"))


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set a source apart."""
    return source_divergence.divergences(read_table(spark, tables_dir, "documents"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many documents share, as line counts and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = line_runs.LineIndex(f"lines_{uuid.uuid4().hex}")
    line_runs.load_corpus(docs, index)
    return line_runs.drop_common_lines(docs, index).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
