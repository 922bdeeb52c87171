"""Queries that apply the operators to the tables in a corpus folder and return compact per-row reports.

The folder contains `NAME.parquet` for `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `quality`),
`benchmark` (`item_id`, `text`) and `pages` (`page_id`, `url`, `html`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.llm import (
    classifier,
    decontamination,
    near_duplicates,
    packing,
    quality_rules,
    repeats,
    sharding,
    warc,
)
from forgelake.llm.rows import text_bytes
from forgelake.llm.tokenization import load_tokenizer
from forgelake.scratch import materialize_result, scratch_folder
from forgelake.session import use_small_batches
from forgelake.sources.exports import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality labels, excluding the holdout set."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    results = quality_rules.evaluate_quality(read_table(spark, folder, "documents"))
    counts = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *counts,
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("reasons")
    )


def shard_assignments(
    spark: SparkSession, folder: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, with its stored size and checksum.

    The balancing strategy (`law`) is `rows`: shard row counts differ by at most one. `grown_shard` is null because
    the id alone does not determine the shard.
    """
    size = F.octet_length(text_bytes()).cast("long") + 1
    checksum = F.crc32(text_bytes())
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(manifest, num_shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least half of the item's five-word shingles."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(documents, benchmark)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    tokenizer = load_tokenizer(PACKING_TOKENIZER, tokenizer_folder)
    pieces = packing.tokenize_and_split(
        read_table(spark, folder, "documents"), tokenizer
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a scratch WARC archive, read it back and return each record's metadata."""

    def round_trip() -> DataFrame:
        path = scratch_folder(spark, "archive")
        warc.write_archive(read_table(spark, folder, "pages"), path)
        records = warc.read_archive(spark, path).withColumn(
            "payload_bytes", F.octet_length("payload").cast("long")
        )
        resolved = warc.resolve_revisits(
            records.drop("payload", "url", "file"), "payload_bytes"
        )
        return resolved.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )

    return materialize_result(spark, round_trip)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a neural network trained on the labels outside the holdout set."""
    documents = read_table(spark, folder, "documents")
    scored = classifier.score_documents(
        documents, classifier.fit_classifier(documents, training_labels(spark, folder))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 0.8 on word bigrams."""
    use_small_batches(spark)
    similarity = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.near_duplicate_groups(
        read_table(spark, folder, "documents"), similarity
    )


def repeat_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in repeated substrings of at least 400 bytes, with a digest of the rest."""
    use_small_batches(spark)
    size = F.octet_length(text_bytes()).cast("long")
    return repeats.annotate_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
