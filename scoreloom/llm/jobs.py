"""Jobs that run the corpus operators on full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.line_dedup import dedup_lines
from scoreloom.llm.mixing import plan_mix
from scoreloom.llm.near_dedup import near_duplicate_classes
from scoreloom.llm.packing import packing_layout
from scoreloom.llm.quality import score_quality_with_labels
from scoreloom.llm.secret_scan import BASE_RULES, scan_secrets
from scoreloom.llm.top_k import quantize_vector, top_inner_products
from scoreloom.llm.toxicity import fit_toxicity, score_toxicity
from scoreloom.llm.warc import read_warc, write_warc
from scoreloom.operators.core.frames import spread
from scoreloom.sources.tables import read_table
from scoreloom.sources.workspace import new_scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within a few edits or one word of an earlier line, and return every document with line counts."""
    return dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics, base rule results, likelihood ratio and keep/drop decision."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return score_quality_with_labels(docs, read_table(spark, data_dir, "labels")).drop(
        "text"
    )


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One fifth of the IDs are ``held_out``, and their labels are never used."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).drop("text")


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, then read back the record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    content_length = F.col("http_fields")["content-length"].cast("long")
    return read_warc(spark, archive_dir).select(
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        F.coalesce(F.length("payload"), content_length).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
        "url",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences using best-fit bin packing."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_file)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking texts whose five-word shingles align with a similarity of at least 0.8."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, with vectors quantized to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_spans(findings: Column) -> Column:
    spans = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return F.array_join(spans, ",")


def find_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find credential spans in every document. Pass a previous run's ``ledger_dir`` to scan only new texts.

    The counts and ``base_sha256`` cover the three base rules, and ``spans`` lists the findings of all rules.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(docs, ledger_dir or new_scratch_path(spark, "ledger")).select(
        "doc_id",
        *[
            F.size(_filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(_format_spans(_filter_findings(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("findings")).alias("spans"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document word quotas using source weights 1, 2, 3, 1, ... and at most three epochs per source."""
    return plan_mix(_read_documents(spark, data_dir))
