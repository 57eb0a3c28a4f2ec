"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from playlake.llm import warc
from playlake.llm.decontamination import find_contamination
from playlake.llm.jaccard.join import find_near_duplicates
from playlake.llm.jaccard.shingles import Similarity
from playlake.llm.line_dedup import deduplicate_chunks
from playlake.llm.packing import tokenize_and_split, pack_best_fit
from playlake.llm.pii.kinds import ENTITY_TYPES
from playlake.llm.pii.spans import find_personal_data
from playlake.llm.quality_classifier import score_quality
from playlake.llm.quality_rules import evaluate_quality
from playlake.llm.substring_dedup import remove_repeated_substrings
from playlake.llm.token_counts import count_tokens
from playlake.llm.vocabulary import Vocabulary
from playlake.storage import scratch

COUNTING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
QUALITY_SCORE_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, then read back each record's metadata."""
    archive_dir = scratch.create_temp_folder(spark, "archives").path
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir).withColumn("sha1", sha1("payload"))
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        warc.parse_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(_base32("sha1"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        warc.parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document: counts and a digest of the base spans, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(name: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.base
        ),
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and the number of overlapping words."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        "n_overlap_words",
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact token count and whether it exceeds the context length."""
    vocabulary = Vocabulary(spark, COUNTING_VOCABULARY, word_by_word=True)
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    return deduplicate_chunks(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(words=4, threshold=0.85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document, holding out a quarter of the labels for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position and token checksum."""
    vocabulary = Vocabulary(spark, TRAINING_VOCABULARY, word_by_word=True)
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), vocabulary, END_ID, SEQUENCE_TOKENS
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def _base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex SHA-1 digest to RFC 4648 base32."""
    groups = (
        lpad(conv(substring(sha1_col, start + 1, 10), 16, 32), 8, "0")
        for start in range(0, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
