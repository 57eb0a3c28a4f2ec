"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including extra ones. Stages accept nulls in any column, duplicate rows and
text of any length. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playlake.llm.decontamination import drop_contaminated
from playlake.llm.frames import materialize_step
from playlake.llm.jaccard.join import drop_near_duplicates
from playlake.llm.jaccard.shingles import Similarity
from playlake.llm.line_dedup import drop_repeated_chunks
from playlake.llm.packing import tokenize_and_split, pack_best_fit
from playlake.llm.quality_rules import filter_by_quality
from playlake.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    TRAINING_VOCABULARY,
    read_table,
)
from playlake.llm.vocabulary import Vocabulary
from playlake.storage import scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that also appear in a document with a smaller id, and recompute `n_chars`.

    Documents that lose all their text are dropped. Documents that had no text and duplicate rows are kept.
    """
    deduped_df = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster and drop duplicate rows. Documents with no words are kept."""
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and its position in a packed sequence.

    A document with no text produces a single end token.
    """
    vocabulary = Vocabulary(spark, TRAINING_VOCABULARY, word_by_word=True)
    return pack_best_fit(
        tokenize_and_split(docs, vocabulary, END_ID, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to shared scratch space as Parquet and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs
