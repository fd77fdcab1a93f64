"""Parse CSV export lines into typed, labelled transactions. Supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from scoreloom.functions.csv_fields import is_valid_record, split_record, cast_field
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.labels import with_target
from scoreloom.sources.tables import EXPORT_FIELDS

_IS_DATA_LINE = "(line_no <> 1 AND coalesce(line_text, '') <> '')"
_IS_WELL_FORMED = is_valid_record("line_text", len(EXPORT_FIELDS))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines."""
    return lines.filter(_IS_DATA_LINE)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that have invalid quoting or the wrong number of fields."""
    return filter_data_lines(lines).filter(f"NOT {_IS_WELL_FORMED}")


def _with_parsed_fields(lines: DataFrame, line_expr: str) -> DataFrame:
    field_exprs = {
        column: cast_field(f"fields[{position}]", data_type)
        for position, (column, data_type) in enumerate(EXPORT_FIELDS.items())
    }
    split_lines = lines.select("*", *aliased_columns(fields=split_record(line_expr)))
    return with_target(
        split_lines.select(*lines.columns, *aliased_columns(field_exprs))
    )


def parse_labelled_records(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into a typed, labelled row. Unparseable values become null."""
    records = _with_parsed_fields(
        filter_data_lines(lines).filter(_IS_WELL_FORMED), "line_text"
    )
    return records.select("line_id", *EXPORT_FIELDS, "target")


def file_audit(lines: DataFrame) -> DataFrame:
    """Count the skipped, quarantined and loaded lines in each file."""
    status_expr = f"CASE WHEN NOT {_IS_DATA_LINE} THEN 'skipped' WHEN {_IS_WELL_FORMED} THEN 'loaded' ELSE 'quarantined' END"
    classified_lines = lines.select(
        "file_name", "line_text", *aliased_columns(fate=status_expr)
    )
    records = _with_parsed_fields(
        classified_lines, "if(fate = 'loaded', line_text, NULL)"
    )
    return records.groupBy("file_name").agg(
        *aliased_columns(
            n_lines="count(*)",
            skipped_lines="count_if(fate = 'skipped')",
            quarantined_lines="count_if(fate = 'quarantined')",
            loaded_rows="count_if(fate = 'loaded')",
            bad_rows="count_if(fate = 'loaded' AND target = 1)",
            undated_rows="count_if(fate = 'loaded' AND (transaction_date IS NULL OR first_funded_date IS NULL))",
        )
    )
