"""Queries that run the corpus operators with production settings on the standard corpus tables.

Each query takes a Spark session and a directory containing ``documents``, ``labels``, ``pages`` and
``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from tasteloom.llm.corpus import Corpus
from tasteloom.llm.jaccard import JaccardJoin
from tasteloom.llm.language import LanguageModel, identify_language
from tasteloom.llm.neighbors import nearest_neighbors
from tasteloom.llm.packing import Packer
from tasteloom.llm.pii import find_personal_data, fit_tagger
from tasteloom.llm.pii.patterns import PATTERN_KINDS
from tasteloom.llm.quality import fit_quality, score_quality
from tasteloom.llm.sentence_pieces import PieceModel, encode_pieces
from tasteloom.llm.tokens import WordVocabulary, token_pieces, vocabulary_path
from tasteloom.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tasteloom.llm.warc import Archive
from tasteloom.session import work_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))]) AS shingle
    FROM worded),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 90 * (a.n + b.n - common.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reach JOIN links ON one = reach.other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM measured
"""


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).components(
        Corpus(spark, sf_dir).documents()
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = Corpus(spark, sf_dir).documents().withColumn("held_out", _is_held_out())
    predictions = identify_language(
        docs, LanguageModel.fit(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by ``URL_RULES`` or models trained on them."""
    classified = classify_urls(
        Corpus(spark, sf_dir).pages().select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's pattern match counts and digest, plus all PII spans as a string."""
    docs = Corpus(spark, sf_dir).documents()

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings by inner product for each row whose id is divisible by 20."""
    vectors = Corpus(spark, sf_dir).embeddings()
    return nearest_neighbors(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load(vocabulary_path("piece_bpe_32k.model"), "bpe")
    encoded = encode_pieces(Corpus(spark, sf_dir).documents(), model, verify=True)
    n_tokens = array_size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return their positions and checksums."""
    chunks = training_pieces(Corpus(spark, sf_dir).documents())
    return Packer(SEQUENCE_TOKENS).pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set's labels."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.documents().withColumn("held_out", _is_held_out())
    scored = score_quality(
        docs, fit_quality(docs, corpus.labels().filter(~_is_held_out()))
    )
    return scored.select("doc_id", "held_out", "score", "predicted")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to a new WARC archive, then read it back and return the record metadata."""
    archive = Archive(spark, work_folder(spark, "archive")).write(
        Corpus(spark, sf_dir).pages()
    )
    return archive.read().select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def training_pieces(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode the documents as chunks of token ids using the training vocabulary."""
    vocabulary = WordVocabulary.load(
        vocabulary_path("word_bpe_49k.json", vocabulary_dir)
    )
    return token_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
