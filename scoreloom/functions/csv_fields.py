"""SQL expressions for strict CSV parsing and type casting.

Spark's CSV parser repairs malformed quoting and parses dates and numbers leniently. For lending
data, malformed lines should be quarantined and invalid values set to null rather than guessed.
"""

from scoreloom.functions.numeric import finite_or_null
from scoreloom.functions.sql import text

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Regexes for a single RFC 4180 field and for the accepted format of each data type.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_TYPE_PATTERNS = {"bigint": _INTEGER, "double": _DECIMAL, "timestamp_ntz": _TIMESTAMP}


def _matches(value: str, pattern: str) -> str:
    anchored_pattern = text(r"\A" + pattern + r"\z")
    return f"({value} RLIKE {anchored_pattern})"


def is_valid_record(line: str, field_count: int) -> str:
    """Check for valid quoting and exactly ``field_count`` fields. Lines without quotes skip the regex."""
    matches_record = _matches(line, f"{_FIELD}(?:,{_FIELD}){{{field_count - 1}}}")
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
    return f"""if(contains({line}, '"'), {matches_record}, {comma_count} = {field_count - 1})"""


def split_record(line: str) -> str:
    """Split a well-formed line into an array of unquoted fields."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {text(f'({_FIELD}),')}, 1)"
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""


def cast_field(field: str, data_type: str) -> str:
    """Cast the field to ``data_type``, returning null for missing or invalid values."""
    if data_type == "string":
        return f"if({field} IN ({', '.join(map(text, NULL_TOKENS))}), NULL, {field})"
    value = f"try_cast(if({_matches(field, _TYPE_PATTERNS[data_type])}, {field}, NULL) AS {data_type})"
    return finite_or_null(value) if data_type == "double" else value
