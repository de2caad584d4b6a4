"""Small input tables covering edge cases. All data, including the malformed strings, is synthetic."""

import itertools
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
NUMBER = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float32())
MAP = pa.map_(pa.string(), pa.string())
CONDITIONS_TYPE = pa.list_(pa.struct([("attr", TEXT), ("op", TEXT), ("operand", TEXT)]))

# name: (dim, index type, metric, parameters, record count before adding edge cases)
COLLECTIONS = {
    "shop-photos": (8, "HNSW", "L2", {"M": "16", "dim": "shadowed"}, 600),
    "outlet-photos": (8, "FLAT", "L2", {}, 60),
    "Shop/Photos *": (17, "HNSW", "COSINE", {"M": "many"}, 400),
    "tastes": (5, "HNSW", "IP", {"M": "0"}, 400),
    "grid": (2, "HNSW", "L2", {}, 80),
    "it's 一": (1, "HNSW", "COSINE", {}, 3),
    "empty": (3, "HNSW", "L2", {}, 0),
}
EDGE_CASE_KEYS = [
    "",
    " ",
    "k1 ",
    "K1",
    "a\nb",
    'q"uo,te',
    "k*",
    "é",
    "é",
    "￿",
    "😀",
    "\\",
]
PATTERNS = [
    None,
    None,
    "*",
    "k1*",
    "k?",
    "*[^0-4]",
    "?",
    "a?b",
    "k\\*",
    "[",
    "[z-a]*",
    "",
    "[\\\\-]",
]


def write_table(
    output_dir: Path, name: str, columns: dict[str, pa.DataType], rows: list[tuple]
) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)


class _Sampler:
    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)
        self.centres = {
            name: self.random.normal(size=(9, spec[0]))
            for name, spec in COLLECTIONS.items()
        }

    def pick(self, values: list):
        return values[self.random.integers(len(values))]

    def collection(self) -> str | None:
        return self.pick(
            [
                *COLLECTIONS,
                *["shop-photos"] * 3,
                "Shop/Photos *",
                "tastes",
                "unlisted",
                None,
            ]
        )

    def key(self) -> str | None:
        rare_key = f"k{self.random.integers(700)}"
        common_key = f"k{self.random.integers(40)}"
        return self.pick(
            ["k0", "k0", rare_key, common_key, self.pick([*EDGE_CASE_KEYS, None])]
        )

    def moment(self) -> datetime:
        return datetime(2025, 3, 8) + timedelta(
            minutes=30 * int(self.random.integers(150))
        )

    def any_moment(self) -> datetime | None:
        return self.pick([self.moment()] * 9 + [None])

    def vector(self, name: str | None) -> list[float]:
        centres = self.centres.get(name, self.centres["tastes"])
        vector = self.pick(centres) + 0.25 * self.random.normal(size=centres.shape[1])
        return (
            (np.round(3 * vector) if name == "grid" else vector)
            .astype(np.float32)
            .tolist()
        )

    def odd_vectors(self, name: str | None) -> list:
        tail = self.vector(name)[1:]
        special_value_vectors = [
            [head, *tail] for head in (None, math.nan, math.inf, -math.inf, 1e-40, -0.0)
        ]
        return [
            None,
            [],
            [1.0, 1.0, *tail],
            [0.0] * (len(tail) + 1),
            *special_value_vectors,
        ]

    def any_vector(self, name: str | None) -> list | None:
        return (
            self.vector(name)
            if self.random.random() < 0.85
            else self.pick(self.odd_vectors(name))
        )

    def text(self, name: str | None) -> str | None:
        valid_csv = ",".join(f"{element:.4e}" for element in self.vector(name))
        zeros_csv = ",".join("-0" for _ in valid_csv.split(","))
        malformed = [
            f"[{valid_csv}]\n",
            f"[ {valid_csv}]",
            f"«{valid_csv}»",
            f"[{valid_csv},-NaN]",
            f"[{valid_csv}99]",
        ]
        edge_cases = [None, "", "[]", "é", *malformed, f"[{zeros_csv}]"]
        return (
            f"[{valid_csv}]" if self.random.random() < 0.75 else self.pick(edge_cases)
        )

    def attrs(self) -> dict[str, str]:
        values = {
            "label": self.pick(["red", "blue", "", None, None, None]),
            "owner": self.pick(
                ["big", "big", "", f"o{self.random.integers(30)}", None]
            ),
            "price": self.pick(["5", "29.5", "30", "1e2", "1e999", " 7", "NaN", None]),
            "state": self.pick(["live", "Live", None]),
        }
        return {name: value for name, value in values.items() if value is not None}


def _records(sampler: _Sampler) -> list[tuple]:
    rows = []
    for name, count in {
        "unlisted": 5,
        **{name: spec[-1] for name, spec in COLLECTIONS.items() if spec[-1]},
    }.items():
        vectors = [sampler.vector(name) for _ in range(count)]
        if count > 50:
            duplicates = [vectors[0]] * (count // 3)
            near_duplicates = (
                vectors[1]
                + 0.004 * sampler.random.normal(size=(count // 4, len(vectors[1])))
            ).tolist()
            chain = [
                [vectors[2][0] + 0.06 * step, *vectors[2][1:]] for step in range(1, 30)
            ]
            vectors += duplicates + near_duplicates + chain + sampler.odd_vectors(name)
        if name == "outlet-photos":
            vectors.append([3e30] * len(vectors[0]))
        keys = itertools.chain(
            ["k0", "k1", "0", "1"],
            EDGE_CASE_KEYS,
            (f"k{i}" for i in itertools.count(2)),
        )
        rows += [
            (name, key, vector, sampler.attrs()) for key, vector in zip(keys, vectors)
        ]
    return [rows[index] for index in sampler.random.permutation(len(rows))]


def write_sample_tables(output_dir: Path, seed: int = 7) -> None:
    sampler = _Sampler(seed)
    pick = sampler.pick

    def make_rows_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row(row_id, sampler.collection()) for row_id in range(count)]
        return rows + rows[::9]

    def make_field_write(row_id: int, name: str | None) -> tuple:
        field = pick(["VECTOR", "VECTOR", "VECTOR", "label", "vector", "", None])
        value = (
            sampler.text(name)
            if field == "VECTOR"
            else pick(["red", "green", "", None])
        )
        return (
            3 * row_id,
            row_id // 3,
            name,
            sampler.key(),
            field,
            value,
            sampler.any_moment(),
            sampler.moment(),
        )

    def make_knn_request(row_id: int, name: str | None) -> tuple:
        topk = pick([10, 10, 10, 1, 3, 40, 1500, 0, -1, None])
        ef_search = pick([None, 0, 8, 40, 100, 200, 400])
        return (
            row_id,
            pick([1, 1, row_id // 2, None]),
            name,
            topk,
            sampler.any_vector(name),
            ef_search,
            sampler.any_moment(),
        )

    def make_lookup_request(row_id: int, name: str | None) -> tuple:
        fields = pick(
            [None, [], ["VECTOR"], ["label", "VECTOR", "label", None, "vector", ""]]
        )
        return row_id, name, sampler.key(), fields, sampler.any_moment()

    def make_saved_scan(row_id: int, name: str | None) -> tuple:
        price_filter = ("price", "<", "30")
        label_filter = ("label", "!=", "red")
        conditions = [
            price_filter,
            ("price", ">=", "x"),
            label_filter,
            ("label", "=", ""),
            ("label", "~", "r"),
            None,
        ]
        radius_filter = sampler.any_vector(name), pick(
            [0.0, 0.05, 0.3, 1.0, 2.0, -2.0, math.inf, math.nan, None]
        )
        pattern = pick(PATTERNS)
        radius_filter = pick([radius_filter, radius_filter, (None, None)])
        return (
            row_id,
            name,
            pattern,
            *radius_filter,
            pick([None, [], [pick(conditions)], [price_filter, label_filter]]),
        )

    name_columns = {"collection_name": TEXT}
    key_columns = {**name_columns, "record_key": TEXT}
    spec_columns = {"dim": INT, "index_type": TEXT, "metric": TEXT, "params": MAP}
    write_table(
        output_dir,
        "vec_collections",
        name_columns | spec_columns,
        [(name, *spec[:-1]) for name, spec in COLLECTIONS.items()],
    )
    write_table(
        output_dir,
        "vec_records",
        {**key_columns, "vector": VECTOR, "attrs": MAP},
        _records(sampler),
    )

    columns = {
        "seq": NUMBER,
        "call_id": NUMBER,
        **key_columns,
        "field_name": TEXT,
        "field_value": TEXT,
    }
    write_table(
        output_dir,
        "field_writes",
        {**columns, "written_at": TIME, "logged_at": TIME},
        make_rows_with_duplicates(make_field_write, 600),
    )
    columns = {
        "request_id": NUMBER,
        "session_id": NUMBER,
        **name_columns,
        "topk": INT,
        "vector": VECTOR,
        "ef_search": INT,
    }
    write_table(
        output_dir,
        "knn_requests",
        {**columns, "requested_at": TIME},
        make_rows_with_duplicates(make_knn_request, 240),
    )
    columns = {
        "lookup_id": NUMBER,
        **key_columns,
        "field_names": pa.list_(TEXT),
        "requested_at": TIME,
    }
    write_table(
        output_dir,
        "lookup_requests",
        columns,
        make_rows_with_duplicates(make_lookup_request, 200),
    )
    columns = {
        "scan_id": NUMBER,
        **name_columns,
        "key_pattern": TEXT,
        "vector": VECTOR,
        "max_dist": pa.float64(),
    }
    write_table(
        output_dir,
        "saved_scans",
        {**columns, "conditions": CONDITIONS_TYPE},
        make_rows_with_duplicates(make_saved_scan, 120)[:120],
    )

    lines = make_rows_with_duplicates(
        lambda row_id, name: (row_id, name, sampler.key(), sampler.text(name)), 150
    )[:150]
    write_table(
        output_dir,
        "vector_lines",
        {"line_id": NUMBER, **key_columns, "vector_text": TEXT},
        lines,
    )
    targets = enumerate(["empty", "shop-photos", "unlisted", "empty", "tastes"])
    matrix_rows = [
        (load_id, name, pos, sampler.any_vector(name))
        for load_id, name in targets
        for pos in range(30 - 5 * load_id)
    ]
    columns = {"load_id": NUMBER, **name_columns, "pos": NUMBER, "vector": VECTOR}
    write_table(output_dir, "matrix_rows", columns, matrix_rows + matrix_rows[::7])

    def make_catalog_command(row_id: int, name: str | None) -> tuple:
        spec = (
            pick([4, 4, 4, 0, None]),
            pick(["FLAT", "HNSW", "HNSW", "TREE"]),
            pick(["L2", "IP", "IP", None]),
        )
        params = pick([None, {"M": "8", "void": None}])
        verb = pick(["CREATE", "CREATE", "DROP", "LIST", "drop"])
        return row_id, verb, name, *spec, params, pick([None, "*s", "[", "*\\*"])

    columns = {
        "command_id": NUMBER,
        "verb": TEXT,
        **name_columns,
        **spec_columns,
        "name_pattern": TEXT,
    }
    write_table(
        output_dir,
        "catalog_commands",
        columns,
        make_rows_with_duplicates(make_catalog_command, 80),
    )

    vectors = [
        None,
        [1.0],
        [math.nan] * 64,
        *sampler.random.integers(2, size=(30, 64)).astype(float).tolist(),
    ]
    embeddings = [
        (vec_id, vector, pick([3, None])) for vec_id, vector in enumerate(vectors)
    ]
    write_table(
        output_dir,
        "embeddings",
        {"vec_id": NUMBER, "embedding": VECTOR, "label": INT},
        embeddings,
    )
    documents = [
        (doc_id, "words", pick(["en", "", None]), "web", pick([5, None]))
        for doc_id in range(10, 50)
    ]
    columns = {
        "doc_id": NUMBER,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": NUMBER,
    }
    write_table(output_dir, "documents", columns, documents)
