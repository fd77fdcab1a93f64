"""End-to-end tests for the corpus pipeline, using synthetic documents that each exercise a specific stage."""

import pandas as pd
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from scoreloom.llm.frames import materialize
from tests.llm.support import (
    create_df,
    generate_text,
    generate_words,
    with_clashing_columns,
    words_of,
)
from tests.support import to_pandas, save

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "all of these words may be shared freely"


@pytest.fixture(scope="module")
def labels_dir(tmp_path_factory) -> str:
    return save(
        tmp_path_factory.mktemp("labels"),
        labels=pd.DataFrame({"doc_id": range(30), "quality": 1}),
    )


def test_each_stage_processes_previous_stage_output(spark, labels_dir):
    texts = {
        doc_id: f"{generate_text(doc_id, 100)}\n{FOOTER} {doc_id}"
        for doc_id in range(60)
    }
    texts |= {
        60: "### ".join(generate_words(60, 100)),
        61: None,
        62: "",
        63: texts[1],
        64: generate_text(2, 100) + " and more words",
    }
    rows = [
        (doc_id, text, None, (None, "a")[doc_id % 2], None)
        for doc_id, text in texts.items()
    ]
    docs = create_df(
        spark, [*rows, rows[3], (None, generate_text(70, 3000), "en", "a", 0)], SCHEMA
    )
    results = {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, with_clashing_columns(docs), labels_dir), name)
        results[name] = to_pandas(docs).fillna({"doc_id": -1})
    filtered, stripped, deduped, mixed, packed = results.values()
    assert all(
        tuple(result.columns) == DOCUMENT_COLUMNS
        for result in (filtered, stripped, deduped, mixed)
    )
    assert sorted(filtered.doc_id) == sorted([*range(-1, 60), 3, 63, 64])
    assert sorted(stripped.doc_id) == sorted([*range(-1, 60), 3, 64])
    assert list(stripped.doc_id[stripped.text.str.contains(FOOTER)]) == [0]
    assert sorted(deduped.doc_id) == list(range(-1, 60))
    n_words = mixed.text.map(words_of).map(len).groupby(mixed.source.isna()).sum()
    assert n_words[True] == pytest.approx(
        2 * n_words[False], rel=0.02
    ) and mixed.n_chars.equals(mixed.text.str.len())
    assert sorted(packed.doc_id[packed.piece == 0]) == sorted(mixed.doc_id)


def test_pipeline_handles_empty_corpus(spark, labels_dir):
    create_df(spark, [], SCHEMA).write.parquet(f"{labels_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, labels_dir).collect() == []
