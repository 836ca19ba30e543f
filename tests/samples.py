"""Small tables for the tests. Every value here is made up, and the broken ones are broken on purpose."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fraudsieve.layout import FEATURES, MEASURES

NAN, INF = math.nan, math.inf
START = datetime(2025, 3, 3)
MODEL_TABLES = ("forest_nodes", "dense_units")
HEADER = ",".join(["Time", *(name.upper() for name in MEASURES), "Amount", "Class"])

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_PARAMS = pa.list_(pa.struct({"param_name": _TEXT, "param_value": _TEXT}))
_COLUMNS = {
    "card_transactions": dict(
        txn_id=_LONG,
        merchant_id=_LONG,
        arrived_at=_TIME,
        **dict.fromkeys(FEATURES, _DOUBLE),
        fraud_class=_INT,
    ),
    "transaction_lines": dict(
        line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT
    ),
    "scoring_requests": dict(
        request_id=_LONG,
        caller_id=_LONG,
        endpoint=_TEXT,
        received_at=_TIME,
        payload=_TEXT,
    ),
    "feature_records": dict(
        record_id=_LONG, batch_id=_LONG, received_at=_TIME, features=pa.list_(_DOUBLE)
    ),
    "score_log": dict(
        score_id=_LONG,
        txn_id=_LONG,
        model_name=_TEXT,
        model_kind=_TEXT,
        scored_at=_TIME,
        score=_DOUBLE,
        true_class=_INT,
    ),
    "training_runs": dict(
        run_id=_LONG,
        experiment=_TEXT,
        run_name=_TEXT,
        run_status=_TEXT,
        started_at=_TIME,
        ended_at=_TIME,
        params=_PARAMS,
    ),
    "run_metric_log": dict(
        run_id=_LONG,
        metric_name=_TEXT,
        step_no=_INT,
        metric_value=_DOUBLE,
        logged_at=_TIME,
    ),
    "batch_losses": dict(
        run_id=_LONG,
        epoch_no=_INT,
        batch_no=_INT,
        batch_rows=_INT,
        loss=_DOUBLE,
        logged_at=_TIME,
    ),
    "forest_nodes": dict(
        node_id=_LONG,
        tree_no=_INT,
        node_no=_INT,
        feature_pos=_INT,
        split_at=_DOUBLE,
        left_no=_INT,
        right_no=_INT,
        normal_weight=_DOUBLE,
        fraud_weight=_DOUBLE,
    ),
    "dense_units": dict(
        unit_id=_LONG,
        model_name=_TEXT,
        layer_no=_INT,
        unit_no=_INT,
        bias=_DOUBLE,
        weights=pa.list_(_DOUBLE),
    ),
    "embeddings": dict(vec_id=_LONG, embedding=pa.list_(pa.float32())),
}


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = _COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table directory as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_file = data_dir / "unfinished.parquet"
    pq.write_table(table(name, rows), staging_file)
    staging_file.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def _random_timestamp(rng: random.Random, days: float = 4) -> datetime:
    return START + timedelta(minutes=rng.randrange(int(days * 24 * 60)))


def vector(rng: random.Random, shift: float = 0.0) -> list[float]:
    return [
        round(rng.gauss(shift if position < 6 else 0, 1), 2) for position in range(30)
    ]


def transactions(count: int, seed: int = 1, fraud_share: float = 0.15) -> list[tuple]:
    """Generate valid transactions where fraud rows have a shifted mean in the first six features."""
    rng, rows = random.Random(seed), []
    for txn_id in range(1, count + 1):
        label = int(rng.random() < fraud_share)
        rows.append(
            (
                txn_id,
                rng.choice([7, 7, 8, 9, None]),
                _random_timestamp(rng),
                *vector(rng, 1.5 * label),
                label,
            )
        )
    return rows


def edge_case_transactions(count: int = 150) -> list[tuple]:
    """Generate rows with a constant and a shifted feature, invalid values and labels, an outlier, and near-duplicates."""
    rows = [list(row) for row in transactions(count)]
    for row in rows:
        row[3 + 10] = 0.1
        row[3 + 11] += 1e6
    for index, value in enumerate([None, NAN, INF, -INF]):
        rows[index][3 + 7 * index] = value
    for index, label in enumerate([None, -1, 2], 4):
        rows[index][-1] = label
    rows[7][-2], rows[8][-2], rows[9][3] = 1e12, NAN, -0.0
    near_duplicates = [
        [txn_id, *rows[20][1:-1], label]
        for txn_id, label in [(-5, 0), (0, 1), (2**62, 0)]
    ]
    return [tuple(row) for row in rows + near_duplicates]


def csv_line(first_field: str = "1", label: str = "0", fields: int = 31) -> str:
    return ",".join(
        [first_field, *(f"{position / 4}" for position in range(fields - 2)), label]
    )


GOOD_LINES = [
    csv_line(),
    csv_line(),
    csv_line('"2.5"', '"1"'),
    csv_line("  -3 ", " 1 "),
    csv_line(' " 4e-2" '),
    csv_line("+.5E+1"),
    csv_line("7."),
]
BAD_LINES = [
    "",
    "   ",
    HEADER,
    ",".join(f'"{name}"' for name in HEADER.split(",")),
    *(
        csv_line(value)
        for value in [
            "",
            "NA",
            "NaN",
            "Inf",
            "-Inf",
            "1e999",
            "1d",
            "0x10",
            "−1",
            "١",
            "1 2",
            ".",
        ]
    ),
    csv_line('"1,5"'),
    csv_line('"1'),
    csv_line("\t1"),
    *(csv_line(label=label) for label in ["2", "1.0", "01", "", "fraud"]),
    csv_line(fields=30),
    csv_line(fields=32),
    csv_line().replace(",", ";"),
    ",".join([csv_line()] * 200),
]


def _edge_case_lines() -> list[tuple]:
    files = {
        "mixed.csv": [HEADER, *GOOD_LINES, *BAD_LINES],
        "header only.csv": [HEADER],
        "ganzzählig.csv": [
            BAD_LINES[3],
            *(csv_line(str(i), str(i % 2)) for i in range(9)),
        ],
        "gaps.csv": [HEADER, csv_line(""), csv_line("", "NaN"), HEADER],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(reversed(lines))]


def single_payload(features: object, **extra: object) -> str:
    return json.dumps({**extra, "features": features})


def batch_payload(*vectors: object) -> str:
    return json.dumps(
        {"transactions": [{"features": features} for features in vectors]}
    )


def edge_case_payloads() -> list[tuple[str, str | None]]:
    rng = random.Random(2)
    normal, high_risk = vector(rng), vector(rng, 3)
    single_payloads = [
        *(single_payload(vector(rng, shift)) for shift in (0, 0, 2, 4)),
        single_payload([str(value) for value in high_risk]),
        single_payload(
            [*normal[:29], "1e-2"],
            note='say "features": [1] 再送',
            meta={"features": 1},
            transactions=5,
            _seal=[],
        ),
        json.dumps({"features": [1] * 30}, indent=2),
        single_payload(normal[:10]),
        single_payload([]),
        *(
            single_payload([*normal[:29], value])
            for value in [None, True, "n/a", "NaN", "1d", "0x1p3", "", [1], {"a": 1}]
        ),
        single_payload(normal).replace("]", ", 1e999]"),
        json.dumps({"features": ["x"], "other": normal}),
        *(
            single_payload(features)
            for features in [None, 5, "[1]", {"features": normal}]
        ),
        single_payload(normal).replace("features", "Features"),
        single_payload(normal).replace('"', "'"),
        single_payload(normal)[:-1],
        single_payload(normal) + " trailing",
        single_payload(normal) + single_payload(normal),
        f"{single_payload(normal)},{single_payload(normal)}",
        single_payload(normal) + ',"more":1',
        f"[{single_payload(normal)}]",
        batch_payload(normal),
        *[None, "", " ", "{}", "null", "5", "features=1"],
    ]
    batch_payloads = [
        batch_payload(normal, high_risk, normal),
        batch_payload(normal, normal[:29], [], [str(value) for value in high_risk]),
        batch_payload(normal[:3]),
        batch_payload(*(vector(rng, i % 3) for i in range(40))),
        batch_payload(),
        batch_payload(normal, None),
        batch_payload(normal, [*normal[:29], False]),
        *(
            json.dumps({"transactions": items})
            for items in [None, [None], [{}], [5], [[]], {"features": normal}]
        ),
        json.dumps({"transactions": [5], "other": [{"features": normal}]}),
        batch_payload(normal, normal)[:-20],
        single_payload(normal),
        None,
    ]
    other_endpoint_requests = [("/Predict", single_payload(normal)), ("/health", None)]
    return (
        [("/predict", text) for text in single_payloads]
        + [("/predict/batch", text) for text in batch_payloads]
        + other_endpoint_requests
    )


def _edge_case_requests() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (
            request_id,
            rng.choice([1, 1, 2, None]),
            endpoint,
            _random_timestamp(rng, 0.3),
            payload,
        )
        for request_id, (endpoint, payload) in enumerate(edge_case_payloads(), -3)
    ]
    return rows + rows[::4] + rows[:1] * 30


def _edge_case_records() -> list[tuple]:
    rng = random.Random(4)
    valid = vector(rng)
    invalid_vectors = [
        None,
        [],
        valid[:29],
        valid + [0.0],
        valid * 40,
        *([*valid[:29], value] for value in (None, NAN, INF, -INF)),
    ]
    vectors = (
        [vector(rng, i % 3) for i in range(300)]
        + [valid, valid, [1e150] * 30, [0.0] * 30]
        + invalid_vectors
    )
    rows = [
        (i * 3 - 50, rng.choice([1, 1, 2, 3, None]), _random_timestamp(rng), v)
        for i, v in enumerate(vectors)
    ]
    rows += [
        (2**60 + i, 99, _random_timestamp(rng), features)
        for i, features in enumerate(invalid_vectors)
    ]
    rng.shuffle(rows)
    return rows


def _edge_case_scores() -> list[tuple]:
    rng, rows = random.Random(5), []
    edge_scores = [
        0.0,
        -0.0,
        0.07,
        0.1,
        0.3,
        0.29,
        0.5,
        0.50004,
        0.57,
        0.7,
        1.0,
        1e-300,
        None,
        NAN,
        -0.1,
        1.5,
        INF,
    ]
    models = [
        ("net", "network"),
        ("Net", "network"),
        ("forêt", "forest"),
        ("😀", "logistic"),
        ("～", "Network"),
    ]
    for score_id in range(900):
        name, kind = rng.choice(models)
        label = 0 if name == "forêt" else rng.choice([0, 0, 0, 0, 1, 1, None, 2])
        score = (
            rng.choice(edge_scores)
            if rng.random() < 0.5
            else round(rng.random() ** (0.5 if label else 2), 3)
        )
        txn_id = rng.choice([None, 1, 9, 10**6, rng.randrange(160), rng.randrange(160)])
        rows.append(
            (
                score_id,
                txn_id,
                name,
                kind,
                START + timedelta(hours=9 * rng.randrange(6)),
                score,
                label,
            )
        )
    return rows + [
        (900, 3, "all fraud", "forest", START, 0.2, 1),
        (901, 3, "unusable", "forest", START, NAN, 1),
    ]


def _edge_case_runs() -> dict[str, list[tuple]]:
    rng = random.Random(6)
    param_sets = [
        None,
        [],
        [
            ("b", "2"),
            ("a", "9"),
            ("a", "10"),
            ("a", "9"),
            (None, "x"),
            ("c", None),
            None,
            ("a!", ""),
        ],
    ]
    runs = [
        (
            run_id,
            rng.choice(["x", "x", "X", "x "]),
            rng.choice(["A", None]),
            status,
            START,
            None,
            param_sets[run_id % 3],
        )
        for run_id, status in enumerate(["FINISHED"] * 40 + ["finished", "FAILED"])
    ]

    def random_value() -> float | None:
        return rng.choice([0.5, 0.5, 0.75, 0.9, rng.random(), None, NAN, INF])

    def random_logged_at() -> datetime:
        return START + timedelta(seconds=rng.randrange(2))

    metric_names = ["f1", "F1", "roc_auc", "roc_auc", "recall", "train_loss"]
    metrics = [
        (
            rng.randrange(45),
            rng.choice(metric_names),
            rng.choice([0, 4, 9]),
            random_value(),
            random_logged_at(),
        )
        for _ in range(300)
    ]
    losses = [
        (
            rng.randrange(9),
            rng.randrange(11),
            rng.randrange(3),
            512,
            random_value(),
            random_logged_at(),
        )
        for _ in range(500)
    ]
    return {
        "training_runs": runs,
        "run_metric_log": metrics + metrics[:20],
        "batch_losses": losses + losses[:20],
    }


def forest_nodes() -> list[tuple]:
    """Generate unbalanced trees with non-contiguous numbering, including a single-leaf tree."""
    rng, nodes = random.Random(7), []

    def build_subtree(tree_no: int, node_no: int, depth: int) -> None:
        if not depth:
            nodes.append(
                (
                    tree_no,
                    node_no,
                    0,
                    0.0,
                    -1,
                    -1,
                    rng.choice([0.0, 1.0, 3.7]),
                    rng.choice([0.1, 2.9]),
                )
            )
            return
        left, right = 3 * node_no + 2, 3 * node_no + 1
        feature_pos = rng.choice([1, 2, 3, 30])
        split_at = rng.choice([0.0, 0.5, 1.0])
        nodes.append((tree_no, node_no, feature_pos, split_at, left, right, 5.0, 5.0))
        build_subtree(tree_no, left, depth - 1)
        build_subtree(tree_no, right, rng.randrange(depth) // 2)

    for tree_no, depth in [(-2, 3), (0, 0), (1, 10), (5, 4), (6, 2)]:
        build_subtree(tree_no, 0, depth)
    rng.shuffle(nodes)
    return [(node_id, *node) for node_id, node in enumerate(nodes)]


def dense_units() -> list[tuple]:
    rng = np.random.default_rng(8)
    layer_specs = [
        ("logistic", 1, 1, 30),
        ("network", 1, 64, 30),
        ("network", 2, 32, 64),
        ("network", 3, 1, 32),
    ]
    units = [
        (
            name,
            layer_no,
            unit_no,
            rng.normal() / 4,
            (rng.normal(size=num_inputs) / num_inputs**0.5).tolist(),
        )
        for name, layer_no, num_units, num_inputs in layer_specs
        for unit_no in range(1, num_units + 1)
    ]
    return [(unit_id, *unit) for unit_id, unit in enumerate(reversed(units))]


def edge_case_tables() -> dict[str, list[tuple]]:
    embeddings = [
        [1, 5, 0.1],
        [2, 5, 0.2],
        [4, 5, 0.4],
        [1, None, 3],
        [1, 2, NAN],
        *[[1, 2, 3, 4]] * 5,
        *[[]] * 6,
        None,
    ]
    return {
        "card_transactions": edge_case_transactions(),
        "transaction_lines": _edge_case_lines(),
        "scoring_requests": _edge_case_requests(),
        "feature_records": _edge_case_records(),
        "score_log": _edge_case_scores(),
        **_edge_case_runs(),
        "forest_nodes": forest_nodes(),
        "dense_units": dense_units(),
        "embeddings": list(enumerate(embeddings)),
    }
