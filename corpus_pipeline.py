"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm import exact_dedup, jaccard_join, language_id, packing, sanitise
from tezgah.llm.jobs import WORD_TOKENIZER, tokenizer_file
from tezgah.llm.storage import stored
from tezgah.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that no learned language explains, and those without a letter."""
    models = language_id.train(docs)
    found = language_id.with_language(docs.select(F.struct("*").alias("doc"), "text"), models)
    return found.filter("language.accepted").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, by a digest index of this run."""
    return exact_dedup.drop_copies(docs, exact_dedup.create_index(spark, f"text_digests_{uuid.uuid4().hex}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return jaccard_join.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and the words that would give it away."""
    return sanitise.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and cut them into sequences that need no padding."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
