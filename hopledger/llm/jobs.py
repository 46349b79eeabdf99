"""Jobs that run each operator with its production settings on full tables from a folder of `NAME.parquet` files."""

import warnings
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sha2

from hopledger.business import TODAY
from hopledger.llm.chat import audit_formatting, format_text_turns
from hopledger.llm.collocations import mine_collocations
from hopledger.llm.columns import split_words
from hopledger.llm.conversation_repair import repair_conversations, build_repair_report
from hopledger.llm.decontamination import flag_contamination
from hopledger.llm.embedding_dedup import group_similar_vectors
from hopledger.llm.jaccard_join import group_near_duplicates
from hopledger.llm.license_model import train_license_model
from hopledger.llm.licenses import scan_licenses, build_training_examples
from hopledger.llm.line_dedup import remove_duplicate_lines
from hopledger.llm.mixing import plan_mix
from hopledger.llm.pseudonyms import pseudonymize
from hopledger.llm.quality import LINE_RULES, assess_quality
from hopledger.llm.substring_dedup import remove_repeated_passages
from hopledger.llm.web_archives import locate_records, read_records, write_packages
from hopledger.sources.scratch import new_scratch_path, temporary_tables

# Source weights cycle through 5, 2 and 1. The budget is 150% of the total word count; no document is sampled more than twice.
TRAINING_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}

PSEUDONYM_KEY_SETTING = "spark.hopledger.pseudonymSecret"
PUBLIC_TRIAL_KEY = "public trial key"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, and its source's target."""
    plan = plan_mix(read_table(spark, folder, "documents"), **TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation of plain-text turns as one training example with a loss mask."""
    return format_text_turns(read_table(spark, folder, "conversations"))


def chat_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and digests of the content parsed back from each row of `chat_examples`."""
    return audit_formatting(chat_examples(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    deduplicated = remove_duplicate_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_exact_lines", "n_near_lines", "text"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words removed from each document as repeated passages, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = sha2(array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in `spark.hopledger.pseudonymSecret`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_TRIAL_KEY)
    if key == PUBLIC_TRIAL_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(read_table(spark, folder, "documents"), key)
    return pseudonymized.select("doc_id", "n_pseudonyms", "pseudonyms", "text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("lost_chars", *(f"n_{rule}_lines" for rule in LINE_RULES)),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_ids",
        "n_short_items",
        "n_partial_items",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license notices in each document using a classifier trained for this corpus."""
    docs = read_table(spark, folder, "documents")
    with temporary_tables(spark):
        model = train_license_model(build_training_examples(docs))
    return scan_licenses(docs, model).select("doc_id", "license", "licenses", "notices")


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages in ZIP packages, then read the records back and return their metadata."""
    pages = read_table(spark, folder, "pages")
    captured_at = datetime.combine(TODAY, time())
    packages = write_packages(
        pages, output_dir or new_scratch_path(spark, "archives"), captured_at
    )
    records = read_records(locate_records(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's defects and the minimum-cost edits that make it a well-formed dialogue."""
    return build_repair_report(
        repair_conversations(read_table(spark, folder, "conversations"))
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most strongly associated collocations for each language."""
    return mine_collocations(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to a near-duplicate group among the vectors with the same label."""
    return group_similar_vectors(read_table(spark, folder, "embeddings"))
