"""Synthetic data generators and brute-force reference implementations shared by the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "document",
    "node",
    "size",
    "place",
    "lines",
    "score",
    "Kept",
    "state",
    "payload",
    "odd.`name",
)

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeioué"]


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'extra' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS]
    )


def generate_words(seed: int, length: int) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        for _ in range(length)
    ]


def generate_text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(
    items: Sequence, n_edits: int, alphabet: Sequence, rng: random.Random
) -> list:
    """Return a copy of ``items`` with ``n_edits`` random insertions, deletions or substitutions applied."""
    items = list(items)
    for _ in range(n_edits):
        position = rng.randrange(len(items) + 1)
        n_deleted, n_inserted = rng.choice(((0, 1), (1, 0), (1, 1)))
        items[position : position + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return items


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
