"""Tests for secret scanning, checked against Python regular expressions. All credentials here are fake test data."""

import hashlib
import random
import re
from dataclasses import replace

from scoreloom.llm import jobs, jobs_sql
from tests.llm.support import create_df, generate_text, uses_python_udf
from tests.support import assert_same_rows, run_sql

# Base secret type -> (reference regex, capture group containing the secret, minimum secret length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
VERSIONS_SCHEMA = "path string, revision int, text string"


def base_spans(text: str | None) -> str:
    spans = [
        (match.start(), rule_index, f"{secret_type}:{match.start()}:{match.end()}")
        for rule_index, (secret_type, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(spans))


def test_spans_have_exact_code_point_offsets(spark, tmp_path):
    rng = random.Random(0)
    parts = ["Token=", "API_KEY' : \"", "secret:", "AKIA", "ZZZZ9999", "0123456789ab"]
    parts += ["x", " ", "\n", "😀é", "to\N{KELVIN SIGN}en="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600)]
    texts += [
        None,
        "",
        texts[0],
        "token=" + "ab" * 12,
        generate_text(1, 50_000) + " passwd=hunter22" * 5000,
    ]
    create_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.find_secrets(spark, str(tmp_path))
    assert not uses_python_udf(result)
    for text, row in zip(texts, sorted(result.collect()), strict=True):
        assert (
            row.spans == base_spans(text)
            and row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        )
    assert_same_rows(
        result.drop("base_sha256", "spans"),
        run_sql(jobs_sql.SECRET_COUNTS, str(tmp_path)),
    )
