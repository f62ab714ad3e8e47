"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are materialized as Parquet
between stages, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from salesops.llm.jaccard_join import drop_near_duplicates
from salesops.llm.language_id import identify_languages, train_trigram_model
from salesops.llm.line_dedup import drop_duplicate_lines
from salesops.llm.packing import pack_documents
from salesops.llm.queries import PACKING_TOKENIZER
from salesops.llm.secret_scan import scan_secrets
from salesops.llm.starter_findings import train_baseline_model
from salesops.llm.vocabularies import resolve_tokenizer_path
from salesops.sources.scratch import discard, materialize, shuffles_released

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language can be identified, and set `lang` to the detected language.

    The input `lang` is both the training label and the declared language. Null and empty texts
    are dropped. If no document is labeled, the model has no languages and all rows are dropped.
    """
    identified_df = identify_languages(
        docs, train_trigram_model(docs), col("source"), col("lang")
    )
    return (
        identified_df.where("accepted")
        .withColumn("lang", col("language"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, and drop documents that become blank as a result."""
    deduplicated_df = drop_duplicate_lines(docs)
    return _with_length(
        deduplicated_df.where((col("n_removed") == 0) | col("text").rlike(r"\S"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _with_length(scan_secrets(docs, train_baseline_model(docs), col("source")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2048-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_outputs = []
    with shuffles_released(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            discard(*previous_outputs)
            previous_outputs = [docs]
    return docs


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
