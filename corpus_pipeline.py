"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return exactly the ``documents`` columns, recomputing ``n_chars`` if they modify the text.
Empty input produces empty output. Null languages, sources and ids pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.frames import materialize
from scoreloom.llm.line_dedup import dedup_lines
from scoreloom.llm.mixing import mix_documents
from scoreloom.llm.near_dedup import drop_near_duplicates
from scoreloom.llm.packing import packing_layout
from scoreloom.llm.quality import score_quality_with_labels
from scoreloom.operators.core.frames import spread
from scoreloom.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same outcome."""
    return (
        score_quality_with_labels(docs, read_table(spark, sf_dir, "labels"))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, then drop documents with no words. Duplicate rows get the same result."""
    return _recompute_n_chars(
        dedup_lines(docs).filter("n_lines > n_equal_lines + n_similar_lines")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per cluster of exact or near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, preserving their ids. Texts with no words are dropped."""
    return _recompute_n_chars(mix_documents(docs.select(*DOCUMENT_COLUMNS)))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk. Every copy of a document is packed, and null text is treated as empty."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
