"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from salesops.llm import byte_bpe, language_id
from salesops.llm.embedding_dedup import near_duplicate_vectors
from salesops.llm.jaccard_join import similar_documents
from salesops.llm.lattice import Vocabulary
from salesops.llm.line_dedup import drop_duplicate_lines
from salesops.llm.lm_scoring import score_documents
from salesops.llm.packing import pack_documents
from salesops.llm.quality import score_quality, train_quality_model
from salesops.llm.secret_scan import scan_secrets
from salesops.llm.starter_findings import train_baseline_model
from salesops.llm.vocabularies import resolve_tokenizer_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (by `doc_id`) and each web page (by `page_id`).

    The text model is trained on the documents' labels, so those are not reused as a signal.
    Pages also supply their markup and URL as signals, and documents their source.
    """
    documents = _read_table(spark, data_dir, "documents")
    pages = _read_table(spark, data_dir, "pages").select(
        "page_id",
        # Rows of a hot host are salted by id, so pages need one, even when they share a URL.
        col("page_id").alias("doc_id"),
        language_id.extract_visible_text(col("html")).alias("text"),
        col("url").alias("address"),
        language_id.extract_declared_language(col("html")).alias("declared"),
    )
    combined = documents.selectExpr("doc_id", "text", "source AS address").unionByName(
        pages, True
    )
    model = language_id.train_trigram_model(documents)
    predictions = language_id.identify_languages(
        combined, model, col("address"), col("declared")
    )
    doc_id_expr = "IF(page_id IS NULL, doc_id, NULL) AS doc_id"
    return predictions.selectExpr(
        doc_id_expr, "page_id", "language", "confidence", "accepted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and of the decoded bytes."""
    documents = _read_table(spark, data_dir, "documents")
    return byte_bpe.encode(
        documents, resolve_tokenizer_path(BYTE_RANKS), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = drop_duplicate_lines(_read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and component, at Jaccard >= 0.85 on 4-word shingles."""
    return similar_documents(
        _read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = reached.doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    documents = _read_table(spark, data_dir, "documents")
    return pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a subword model fitted on a 90% split."""
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(SUBWORD_VOCABULARY)
    )
    return score_documents(
        _read_table(spark, data_dir, "documents"), vocabulary, _fold_index(10) == 0
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels from two of three folds."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = _fold_index(3) == 1
    trusted = _read_table(spark, data_dir, "labels").where(
        ~held_out & (col("quality") == 1)
    )
    return score_quality(documents, train_quality_model(documents, trusted)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its credentials redacted, along with their positions."""
    documents = _read_table(spark, data_dir, "documents")
    return scan_secrets(
        documents, train_baseline_model(documents), col("source")
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and component within its label, at a cosine threshold of 0.93."""
    return near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
