"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus table directory.
Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tasteloom.llm.corpus import Corpus
from tasteloom.llm.jaccard import JaccardJoin
from tasteloom.llm.language import LanguageModel, filter_known_languages
from tasteloom.llm.packing import Packer
from tasteloom.llm.pii import fit_tagger, redact_personal_data
from tasteloom.llm.quality import fit_quality, filter_by_quality
from tasteloom.llm.queries import SEQUENCE_TOKENS, training_pieces
from tasteloom.session import work_folder


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages."""
    return filter_known_languages(docs, LanguageModel.fit(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the corpus labels."""
    return filter_by_quality(docs, fit_quality(docs, Corpus(spark, sf_dir).labels()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return JaccardJoin(width=5, threshold=0.8).drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    redacted = redact_personal_data(docs, fit_tagger(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    packed = Packer(SEQUENCE_TOKENS).pack(training_pieces(docs))
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language", filter_language),
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet in the shared directory."""
    work_dir = work_folder(spark, "corpus")
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
