"""Tests for export ingestion, checked against a character-by-character reference CSV parser."""

import math
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from scoreloom.plans.development import ingest_csv_folder, ingest_label_transactions
from scoreloom.sources.store import MissingInputError, Store
from scoreloom.sources.tables import EXPORT_FIELDS
from scoreloom.streaming.transactions import stream_ingest_transactions
from tests.support import assert_same_rows, load, save


def parse_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" or character == '"':
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return fields if state != "quoted" and len(fields) == len(EXPORT_FIELDS) else None


def parse_value(field: str, data_type: str):
    try:
        if data_type == "string":
            return None if field in ("", "NA", "N/A", "NaN", "null") else field
        if data_type == "timestamp_ntz":
            timestamp = datetime.fromisoformat(field)
            return (
                timestamp if field in (str(timestamp), str(timestamp.date())) else None
            )
        if re.search("[^-+.0-9eE]", field):
            return None
        if data_type == "bigint":
            return int(field) if -(2**63) <= int(field) < 2**63 else None
        return float(field) if math.isfinite(float(field)) else None
    except ValueError:
        return None


def read_exports(data_dir: str) -> list[tuple[dict, str, dict | None]]:
    results = []
    for line in (
        pq.read_table(f"{data_dir}/export_lines.parquet").sort_by("line_id").to_pylist()
    ):
        if line["line_no"] == 1 or not line["line_text"]:
            results.append((line, "skipped_lines", None))
        elif fields := parse_fields(line["line_text"]):
            row = {
                name: parse_value(field, dtype)
                for field, (name, dtype) in zip(fields, EXPORT_FIELDS.items())
            }
            repayment_rate = row["loan_repayment_rate"]
            repay_days = row["loan_repay_days"]
            is_good_loan = (
                None not in (repayment_rate, repay_days)
                and repayment_rate >= 100
                and repay_days <= 10
            )
            results.append(
                (
                    line,
                    "loaded_rows",
                    {
                        "line_id": line["line_id"],
                        **row,
                        "target": int(not is_good_loan),
                    },
                )
            )
        else:
            results.append((line, "quarantined_lines", None))
    return results


def test_every_line_is_skipped_quarantined_or_loaded(spark, data_dir, tmp_path):
    expected = read_exports(data_dir)
    store = Store(spark, str(tmp_path))
    ingest_label_transactions(spark, data_dir, str(tmp_path))
    labelled = (
        ingest_label_transactions(spark, data_dir, str(tmp_path))
        .toArrow()
        .sort_by("line_id")
        .to_pylist()
    )
    assert labelled == [row for _, _, row in expected if row]
    quarantined = store.read("quarantine").toArrow().sort_by("line_id").to_pylist()
    assert quarantined == [
        line for line, status, _ in expected if status == "quarantined_lines"
    ]
    report = store.notes("ingestion_report")
    assert (report["rows"], report["bad_rows"]) == (
        len(labelled),
        sum(row["target"] for row in labelled),
    )


def test_streaming_ingestion_audits_each_file_and_matches_batch_output(
    spark, data_dir, tmp_path
):
    expected = Counter()
    for line, status, row in read_exports(data_dir):
        has_null_date = row and None in (
            row["transaction_date"],
            row["first_funded_date"],
        )
        audit_flags = {
            "n_lines": True,
            status: True,
            "bad_rows": row and row["target"],
            "undated_rows": has_null_date,
        }
        expected.update(
            (line["file_name"], name) for name, is_set in audit_flags.items() if is_set
        )
    audit = stream_ingest_transactions(spark, data_dir, str(tmp_path))
    assert (
        Counter(
            {
                (row[0], name): row[name]
                for row in audit.collect()
                for name in audit.columns[1:]
            }
        )
        == expected
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/labelled_stream"),
        ingest_label_transactions(spark, data_dir),
    )


def test_csv_ingestion_preserves_line_numbers_across_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    # Synthetic records; every 50th line is deliberately truncated.
    records = [
        f"01,M,{i},2024-01-01,1,2024-02-01,A,1,1,100,0,0" if i % 50 else f"cut,{i}"
        for i in range(2, 301)
    ]
    (tmp_path / "csv").mkdir()
    for name, line_ending in (("unix.csv", "\n"), ("dos.csv", "\r\n")):
        (tmp_path / "csv" / name).write_bytes(
            line_ending.join([",".join(EXPORT_FIELDS), *records]).encode()
        )
    labelled = ingest_csv_folder(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert (
        labelled.filter("customer_id = '01' AND loan_shortfall = 0")
        .select("line_id")
        .distinct()
        .count()
        == 2 * 293
    )
    quarantined = (
        Store(spark, str(tmp_path / "out")).read("quarantine").drop("line_id").collect()
    )
    expected = {
        (name, i, f"cut,{i}")
        for name in ("unix.csv", "dos.csv")
        for i in range(50, 301, 50)
    }
    assert set(map(tuple, quarantined)) == expected


def test_missing_or_empty_input_raises_without_writing_output(spark, odd_dir, tmp_path):
    empty_table_dir = save(
        tmp_path / "empty", export_lines=load(odd_dir, "export_lines").head(0)
    )
    (tmp_path / "no_files").mkdir()
    cases = [
        (ingest_label_transactions, empty_table_dir),
        (ingest_label_transactions, f"{tmp_path}/absent"),
    ]
    cases += [
        (ingest_csv_folder, f"{tmp_path}/no_files"),
        (ingest_csv_folder, f"{tmp_path}/absent"),
    ]
    for job, source_dir in cases:
        with pytest.raises(MissingInputError):
            job(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_header_only_export_does_not_overwrite_existing_table(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    row_count = ingest_label_transactions(spark, odd_dir, output_dir).count()
    header_only_dir = save(
        tmp_path / "in",
        export_lines=load(odd_dir, "export_lines").query("line_no == 1"),
    )
    with pytest.raises(MissingInputError):
        ingest_label_transactions(spark, header_only_dir, output_dir)
    assert Store(spark, output_dir).read("labelled").count() == row_count > 0
