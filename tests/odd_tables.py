"""Small synthetic tables of edge-case rows for the tests.

They cover nulls, NaN, infinities, values on window and bin boundaries, constant and all-null columns, and a hot
key and a group of duplicates that each make up a third of the rows. Each table is split across several files.
"""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.sources.tables import EXPORT_FIELDS, MODEL_FEATURES, SCHEMAS

FILES_PER_TABLE = 3
FUNDED_AT = datetime(2024, 3, 31, 2, 30)
LOAN_TYPES = [
    "STOCK",
    "STOCK",
    "STOCK",
    "stock",
    "TILL ",
    "",
    "N/A",
    "d'Étal \\ ${x}",
    None,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def declared(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the named table's schema in SCHEMAS."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _pick(rng: np.random.Generator, choices: list):
    return choices[rng.integers(len(choices))]


def _inject_invalid_values(
    rng: np.random.Generator, values: np.ndarray, fraction: float = 0.06
) -> list:
    return [
        _pick(rng, [None, nan, inf, -inf]) if rng.random() < fraction else float(value)
        for value in values
    ]


def _generate_transactions(rng: np.random.Generator) -> pa.Table:
    outcomes = [
        (100.0, 10.0),
        (100.0, -3.0),
        (120.0, 0.0),
        (100.0, 11.0),
        (99.9, 0.0),
        (None, 0.0),
        (nan, 5.0),
    ]
    outcomes += [
        (inf, 1.0),
        (100.0, -inf),
        (100.0, 2.0),
        (100.0, 3.0),
        (100.0, 4.0),
        (100.0, 5.0),
    ]

    def make_txn(customer_id, lookback, amount, funded_at=FUNDED_AT, loan_index=None):
        txn_time = None if lookback is None else FUNDED_AT - lookback
        loan_index = (customer_id or 0) if loan_index is None else loan_index
        received_at = (txn_time or FUNDED_AT) + timedelta(
            days=_pick(rng, [0, 1, 1, 1, 45, 260])
        )
        merchant_id = _pick(rng, ["M1"] * 5 + ["m1 ", None])
        txn_id = _pick(rng, [None, *range(30)])
        loan_fields = (
            LOAN_TYPES[loan_index % len(LOAN_TYPES)],
            900.0,
            nan,
            *outcomes[loan_index % len(outcomes)],
            -0.0,
        )
        return (
            customer_id,
            merchant_id,
            txn_id,
            txn_time,
            amount,
            funded_at,
            *loan_fields,
            received_at,
        )

    def sample_lookback():
        return timedelta(minutes=90 * int(rng.integers(-200, 5000)))

    boundaries = [
        timedelta(days=days, microseconds=offset)
        for days in (-1, 0, 7, 8, 30, 31, 91, 180, 181)
        for offset in (-1, 0)
    ]
    rows = [
        make_txn(1, sample_lookback(), amount)
        for amount in _inject_invalid_values(rng, rng.normal(500, 900, 500).round(2))
    ]
    amounts = _inject_invalid_values(rng, rng.exponential(90, 900).round())
    rows += [
        make_txn(int(rng.integers(10, 90)), sample_lookback(), amount)
        for amount in amounts
    ]
    rows += [
        make_txn(2, lookback, 10.0 + index)
        for index, lookback in enumerate(
            [*boundaries, FUNDED_AT - datetime(2024, 2, 1)]
        )
    ]
    rows += [make_txn(3, timedelta(days=2), 0.1) for _ in range(3)]
    rows += [
        make_txn(4, timedelta(days=day), amount)
        for day, amount in ((1, 0.1), (40, 0.2), (50, -0.3))
    ]
    rows += [
        make_txn(5, None, 5.0),
        make_txn(5, timedelta(days=3), None, funded_at=None),
        make_txn(None, timedelta(days=3), 1.0),
    ]
    rows += [
        make_txn(6, timedelta(days=-4), 0.0),
        make_txn(7, timedelta(hours=1), -8.0),
    ]
    rows += [
        make_txn(8, timedelta(days=20), 3.0, FUNDED_AT + timedelta(days=shift), shift)
        for shift in (-15, 0, 75)
    ]
    return declared("merchant_txns", rows + rows[::17])


def _generate_export_lines(rng: np.random.Generator) -> pa.Table:
    valid_row = (
        "007,M1,12,2024-02-29 23:59:59,1.5,2024-03-01,STOCK,900,900,100,10,0".split(",")
    )
    variants = {
        1: [
            '"a,b"',
            '"say ""hi"""',
            '""',
            '"N/A"',
            " NA",
            "NULL",
            "é😀",
            "a\\",
            '"x"y',
            'x"y',
            '"open',
            '""""' * 3000,
        ],
        2: [
            "+7",
            "-7",
            "1.0",
            "1e3",
            " 7",
            "9223372036854775807",
            "9223372036854775808",
            "٣",
            "null",
        ],
        3: [
            "2023-02-29",
            "2024-2-3",
            "2024-02-03T10:00:00",
            "2024-02-03 24:00:00",
            "2024-02-03 10:00",
            "0000-01-01",
        ],
        4: [
            "1e3",
            "-.5",
            "+2.",
            "1e999",
            "inf",
            "Infinity",
            "NaN",
            "1d",
            "0x10",
            "1_0",
            '"1,250"',
            "1.5 ",
            ".",
        ],
        5: ["", "2024-03-31 02:30:00", "2024-03-01 10:00:60", '"2024-03-01"'],
        9: ["99.99", "NA", "1E2"],
        11: ["", "0,surplus", "0\n"],
    }
    texts = [
        ",".join([*valid_row[:i], field, *valid_row[i + 1 :]])
        for i in variants
        for field in variants[i]
    ]
    texts += [
        None,
        "",
        " ",
        "," * 11,
        ",".join(valid_row[:5]),
        ",".join(valid_row),
        ",".join(valid_row),
    ]
    files = {
        "a.csv": texts,
        "A.csv": [_pick(rng, texts) for _ in range(30)],
        "header_only.csv": [],
    }
    lines = [
        (name, *line)
        for name, body in files.items()
        for line in enumerate([",".join(EXPORT_FIELDS), *body], 1)
    ]
    return declared(
        "export_lines", [(line_id, *line) for line_id, line in enumerate(lines)]
    )


def _generate_features(
    rng: np.random.Generator, target: np.ndarray
) -> dict[str, pa.Array]:
    size = len(target)
    samplers = [
        lambda: rng.poisson(3 + 2 * target),
        lambda: rng.normal(-0.6 * target).round(1),
        lambda: rng.lognormal(0.5 * target, 1.5),
        lambda: rng.exponential(2, size) * (rng.random(size) < 0.4),
    ]
    columns = {
        name: _inject_invalid_values(rng, samplers[index % 4]())
        for index, name in enumerate(MODEL_FEATURES)
    }
    edge_cases = [
        [None] * size,
        [0.1] * size,
        columns[MODEL_FEATURES[2]],
        _inject_invalid_values(rng, rng.random(size) < 0.3),
    ]
    columns |= dict(zip(MODEL_FEATURES[-4:], edge_cases))
    n_copies = size // 3
    return {
        name: pa.array(values[:1] * n_copies + values[n_copies:], pa.float64())
        for name, values in columns.items()
    }


def _generate_labelled_table(
    rng: np.random.Generator, size: int, first_id: int, **column_factories
) -> pa.Table:
    target = (rng.random(size) < 0.25).astype(np.int32)
    ids = {
        "row_id": first_id + 3 * rng.permutation(size),
        "customer_id": rng.integers(0, 50, size),
    }
    extra_columns = {
        name: factory(target) for name, factory in column_factories.items()
    }
    loan_type = [
        _pick(rng, LOAN_TYPES[3 * int(is_bad and rng.random() < 0.5) :])
        for is_bad in target
    ]
    return pa.table(
        ids
        | _generate_features(rng, target)
        | extra_columns
        | {"loan_type": loan_type, "target": target}
    )


def _generate_borrowers(rng: np.random.Generator) -> pa.Table:
    size = 400
    return _generate_labelled_table(
        rng,
        size,
        -100,
        merchant_id=lambda _: [_pick(rng, ["M1", "NA", ""]) for _ in range(size)],
        bureau_score=lambda _: [
            float(row) if row < 20 else None for row in range(size)
        ],
        flat_where_scored=lambda _: [
            1e6 + 0.1 if row < 20 else float(row) for row in range(size)
        ],
        large_and_close=lambda _: 1e4 + rng.integers(0, 4000, size) / 8,
        rare_giants=lambda _: np.where(
            np.arange(size) % 150 == 149, 1e12, rng.normal(size=size)
        ),
        signed_zeros=lambda _: [_pick(rng, [0.0, -0.0, inf]) for _ in range(size)],
        good_rows_only=lambda target: np.where(target, nan, rng.normal(size=size)),
        loan_total_due=lambda _: _inject_invalid_values(
            rng, rng.integers(1, 9, size) * 100
        ),
        loan_shortfall=lambda target: target * rng.integers(1, 90, size).astype(float),
    )


def _generate_applications(rng: np.random.Generator) -> pa.Table:
    size = 150
    features = pa.table(_generate_features(rng, rng.random(size) < 0.4)).to_pylist()
    monday = datetime(2025, 1, 6)
    timestamps = [
        None,
        monday - timedelta(seconds=1),
        monday,
        datetime(2025, 2, 1),
        datetime(2025, 3, 30),
    ]
    rows = [
        (
            row // 3,
            1 + row % 3,
            _pick(rng, [None, 1, 2]),
            _pick(rng, timestamps),
            FUNDED_AT,
            *values.values(),
        )
        + (_pick(rng, [*LOAN_TYPES, "NEW"]),)
        for row, values in enumerate(features)
    ]
    return declared("loan_applications", rows + rows[::7] + rows[-1:] * 80)


def _scores(rng: np.random.Generator) -> pa.Table:
    models = {
        "logistic_regression": lambda is_bad: 1
        / (1 + np.exp(rng.normal(1 - 2 * is_bad))),
        "decision_tree": lambda is_bad: _pick(
            rng, [0.0, -0.0, 0.1, 1 / 3, 0.5, 0.7, 1.0][2 * is_bad :]
        ),
        "Crowded ": lambda is_bad: 0.5
        + (rng.integers(0, 400) + 90 * is_bad) * 2.0**-30,
        "constant": lambda is_bad: 0.2,
        "broken": lambda is_bad: _pick(rng, [None, nan, 1.5, -0.1]),
    }
    rows = []
    for name, score in models.items():
        for split in ("train", "cv", "test"):
            for index in range(160):
                is_bad = int(rng.random() < 0.3)
                fold = (
                    _pick(rng, [None, 1, 2, 3, 3 if is_bad else 4])
                    if split == "cv"
                    else None
                )
                label = is_bad if rng.random() < 0.95 else _pick(rng, [None, 2])
                rows.append(
                    (
                        name,
                        split,
                        index,
                        fold,
                        label,
                        _pick(rng, [is_bad, is_bad, 0, 1, None, 7]),
                        score(is_bad),
                    )
                )
    rows += [("one_class", "test", index, None, 0, 0, index / 9) for index in range(10)]
    rows += [("one_row", "train", 0, None, 1, 1, 0.0)]
    return declared("model_scores", rows + rows[::11] + rows[330:331] * 1200)


def _build_settings_tables() -> dict[str, pa.Table]:
    first, second, third, fourth, fifth, sixth = MODEL_FEATURES[:6]
    rules = [
        (first, "numerical", 3, "ascending", None),
        (second, "numerical", 14, "descending", []),
        (third, "numerical", 4, "peak", [5.0, 0.5, 0.5, 0.51, 2.0, 40.0]),
        (fourth, "numerical", 2, "ascending", [1e6, 2e6]),
        (fifth, "numerical", 2, None, [3.0]),
        (MODEL_FEATURES[-4], "numerical", 5, "descending", [0.0, 1.0]),
        ("no_such_column", "numerical", 5, "ascending", None),
        ("loan_type", "categorical", 2, "ascending", None),
    ]
    bins = [
        (9, first, 0.0, 2.0, None, 0.8),
        (2, first, 2.0, 4.0, None, 0.1),
        (3, first, 5.0, 7.0, None, -0.9),
        (4, second, None, 0.0, None, -0.4),
        (5, second, -1.0, 1.0, None, 0.3),
        (6, second, 0.5, None, None, 0.6),
        (7, sixth, 0.0, 9.0, None, 0.2),
        (10, "loan_type", None, None, None, 2.0),
        (11, "loan_type", None, None, "STOCK", 0.3),
        (12, "loan_type", None, None, "STOCK", 0.9),
        (13, "loan_type", None, None, "", -0.2),
        (14, "loan_type", None, None, LOAN_TYPES[-2], -0.7),
    ]
    weights = [
        ("intercept", -1.4),
        (first, -0.9),
        (second, -0.5),
        ("loan_type", -1.1),
        (third, -0.3),
    ]
    rows_by_table = {
        "binning_rules": rules,
        "scorecard_bins": bins,
        "scorecard_weights": weights,
    }
    return {name: declared(name, rows) for name, rows in rows_by_table.items()}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = np.random.default_rng(seed)
    flags = {
        "review_flag": lambda target: (np.arange(len(target)) < 3).astype(np.int32)
    }
    tables = {
        "merchant_txns": _generate_transactions(rng),
        "export_lines": _generate_export_lines(rng),
        "borrower_features": _generate_borrowers(rng),
        "model_train": _generate_labelled_table(
            rng, 420, -50, currency_code=lambda target: 0 * target + 9, **flags
        ),
        "model_test": _generate_labelled_table(
            rng, 120, 0, currency_code=lambda target: target + 9, **flags
        ),
        "loan_applications": _generate_applications(rng),
        "model_scores": _scores(rng),
        **_build_settings_tables(),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(table.num_rows), FILES_PER_TABLE)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
