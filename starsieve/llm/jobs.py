"""Jobs that each apply a single operator to a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm import packing, toxicity
from starsieve.llm.chats import format_chats
from starsieve.llm.chunks import resolve_tokenizer_path
from starsieve.llm.decontamination import flag_contamination
from starsieve.llm.embeddings import cluster_embeddings
from starsieve.llm.expressions import text_bytes
from starsieve.llm.licenses import scan_licenses
from starsieve.llm.repeats import remove_duplicate_substrings
from starsieve.llm.simhash import cluster_by_simhash
from starsieve.llm.token_counts import count_tokens
from starsieve.llm.urls import classify_urls, train_url_model
from starsieve.sources.inputs import read_table, repartition_small_input

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` columns of the documents table."""
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def read_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a severity model on the ordinal or binary ``toxic`` column of ``labels``."""
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return toxicity.train_severity(read_table(spark, data_dir, "documents"), labels_df)


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked using a model trained on ``url_labels``."""
    model = train_url_model(read_table(spark, data_dir, "url_labels"))
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), model
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return flag_contamination(read_documents(spark, data_dir), benchmark_df)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag toxic documents."""
    model = read_severity_model(spark, data_dir)
    graded_df = toxicity.grade_severity(read_documents(spark, data_dir), model)
    return graded_df.select("doc_id", "toxic", "severity", "grade", "toxic_probability")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each license notice with its coverage and span; documents with no match get nulls."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    return scanned_df.select("doc_id", F.inline_outer("licenses"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return per-document removal stats and the remaining text's hash."""
    documents_df = read_table(spark, data_dir, "documents").select(
        "doc_id", text_bytes()
    )
    with_size_df = documents_df.withColumn("n_bytes", F.length("text").cast("long"))
    return remove_duplicate_substrings(with_size_df, whole_characters=False).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("text")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each training sequence to its document segment, with a checksum of the token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    segments_df = packing.tokenize_and_split(
        read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    checksums_df = segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens"
    )
    return packing.bucket_by_length(checksums_df).select(
        *checksums_df.columns,
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_no"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate cluster."""
    clusters_df = cluster_by_simhash(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
