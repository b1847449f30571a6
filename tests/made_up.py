"""Builders for small test tables. All names, values, addresses and malformed text are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starforge.functions.delimited import BYTE_ORDER_MARK
from starforge.plans.layouts import ENERGY_SOURCES
from starforge.sources.layouts import SourceSchema

BASE_TIMESTAMP = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_OPERATORS = [
    "Alpha",
    "alpha",
    " ALPHA",
    "A  b",
    "a b",
    'Q"x";y',
    "L\nM",
    "É",
    "𝒜",
    "ｚ",
    "",
    None,
]
_DEPARTMENTS = ["01", "01", "2A", "971", "1", "", None]
_REGIONS = [
    "11",
    "11",
    "04",
    "4",
    "11.0",
    " 11 ",
    "1.1e1",
    "-1",
    "0",
    "XX",
    "2F",
    "1d",
    "",
    None,
]
_EDGE_CASES_BY_COLUMN = {
    "operateur": _OPERATORS,
    "annee": [2018, 2019, 2019, 2020, 2020, 2022, None],
    "date_annee": [2020, 2024, None],
    "filiere": [
        "Electricité",
        "Electricité",
        "Gaz",
        "Gaz",
        "gaz",
        "unknown",
        "Unknown",
        None,
    ],
    "id_filiere": [100, 200, -1, None],
    "code_naf": [10, 11, 12, 13, 14, 15, 16, -1, None],
    "code_categorie_consommation": ["ENT", "FOY", "-1", "", None],
    "code_grand_secteur": ["I", "T", None],
    "libelle_secteur_naf2": ["Food", "0", "UNKNOWN_SECTOR", None],
    "domaine_de_tension": ["BT", "HTA", "hta", "", None],
    "code_departement": _DEPARTMENTS,
    "code_officiel_departement": _DEPARTMENTS,
    "code_insee_departement": [*_DEPARTMENTS, "-", " "],
    "code_officiel_region": [*_REGIONS, "11.7"],
    "date": [
        "2019-01",
        "2019-12",
        "2020-01-31",
        "2020-02",
        "2020-02-29",
        "2022-07",
        None,
    ],
    "id_unique_projet": ["S1", "S2", "s1", None],
}
_EDGE_CASES_BY_TYPE = {
    "string": ["x", "x", "NA", "", None],
    "bigint": [0, 1, 4, 4, 11, 11, -1, None],
    "double": [0.0, -0.0, 0.25, 1.5, 1.5, -3.0, 12345678.5, float("nan"), None],
}
_MALFORMED_VALUES = [
    "NA",
    "#N/A N/A",
    "",
    "12,5",
    "secret",
    "10.0",
    "11.7",
    " 7 ",
    "1e2",
    "\\",
    "2020-13",
]


def write_table(path: Path, source_schema: SourceSchema, rows: list[dict]) -> str:
    """Write rows to a single Parquet file, filling missing columns with null."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in source_schema.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)
    return str(path)


def make_landing_tables(
    *files: tuple[str, list[str]], first_id: int = 1
) -> dict[str, list[dict]]:
    """Build both landing tables from (source name, lines) pairs, with files landed an hour apart."""
    tables = {"landed_files": [], "landed_records": []}
    for file_id, (source, (header, *records)) in enumerate(files, start=first_id):
        tables["landed_files"].append(
            {
                "file_id": file_id,
                "delivery_id": 1,
                "source_name": source,
                "url": f"https://files.example/{file_id}.csv",
                "landed_at": BASE_TIMESTAMP + timedelta(hours=file_id),
                "header_text": header,
            }
        )
        tables["landed_records"] += [
            {"file_id": file_id, "record_no": record_no, "record_text": text}
            for record_no, text in enumerate(records, start=1)
        ]
    return tables


def make_csv_lines(source_schema: SourceSchema, rows: list[dict]) -> list[str]:
    """Format rows as well-formed, semicolon-delimited CSV lines, starting with the header."""
    records = [[row.get(name) for name in source_schema.columns] for row in rows]
    return [
        ";".join(map(_format_csv_field, values))
        for values in [source_schema.columns, *records]
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all eleven tables from small pools of edge-case values to force key collisions."""
    rng = random.Random(seed)
    sources = {
        name: _generate_edge_case_rows(rng, source_schema, 40)
        for name, source_schema in ENERGY_SOURCES.items()
    }
    sources["prod_elec_region"] = sources["prod_elec_region"][:4]
    return {
        **sources,
        **_generate_landing_tables(rng),
        **_generate_university_tables(rng),
    }


def _generate_edge_case_rows(
    rng: random.Random, source_schema: SourceSchema, n_rows: int
) -> list[dict]:
    def generate_value(name: str, dtype: str) -> object:
        if name == "code_region" and dtype == "string":
            return rng.choice(_REGIONS)
        if name.startswith("libelle") and rng.random() < 0.8:
            return "Label"
        return rng.choice(_EDGE_CASES_BY_COLUMN.get(name, _EDGE_CASES_BY_TYPE[dtype]))

    columns = source_schema.possible_columns.items()
    rows = [
        {name: generate_value(name, dtype) for name, dtype in columns}
        for _ in range(n_rows)
    ]
    return [*rows, *rows[:2], {}]


def _format_csv_field(value: object, always_quote: bool = False) -> str:
    text = "" if value is None else str(value)
    if always_quote or any(char in text for char in ';"\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_edge_case_csv(
    rng: random.Random, source_schema: SourceSchema, rows: list[dict]
) -> list[str]:
    names = rng.sample(list(source_schema.columns), len(source_schema.columns))
    if "date" in names and rng.random() < 0.4:
        names[names.index("date")] = "date_annee"
    names += rng.choice(
        [[], [], ["remark"], [names[0]], ["date_annee"], ["", "Zed", "Zed"]]
    )
    if rng.random() < 0.15:
        names[1] = names[1].upper()
    always_quote = rng.random() < 0.3
    header = ";".join(
        _format_csv_field(rng.choice([name, name, f" {name} "]), always_quote)
        for name in names
    )

    records = []
    for row in rng.sample(rows, rng.randrange(len(rows))):
        values = [row.get(name) for name in names]
        if rng.random() < 0.4:
            values[rng.randrange(len(values))] = rng.choice(_MALFORMED_VALUES)
        fields = [_format_csv_field(value, always_quote) for value in values]
        records.append(
            ";".join(rng.choice([*[fields] * 6, fields[:3], [*fields, ""], []]))
        )
    if rng.random() < 0.2:
        records.append(header)
    return [rng.choice(["", BYTE_ORDER_MARK]) + header, *records]


def _generate_landing_tables(rng: random.Random) -> dict[str, list[dict]]:
    files = [("weather", ["b;a;b", "1;2;3", "1"]), ("conso_region", ["", "", "x", ";"])]
    for source_schema in ENERGY_SOURCES.values():
        rows = _generate_edge_case_rows(rng, source_schema, 8)
        files += [
            (source_schema.name, _generate_edge_case_csv(rng, source_schema, rows))
            for _ in range(7)
        ]
    tables = make_landing_tables(*files)
    for file in tables["landed_files"]:
        file["delivery_id"] = rng.choice([1, 1, 2, 2, 3])
        file["landed_at"] = BASE_TIMESTAMP + timedelta(
            seconds=rng.choice([0, 0.5, 86400.9, 86401])
        )
    return tables


def _generate_university_tables(rng: random.Random) -> dict[str, list[dict]]:
    domain_lists = [
        ["a.example"],
        ["A.example , b.example", None],
        ["c.example", "b.example"],
        [""],
        [],
    ]
    values_by_field = {
        "country": ["Aland", "Aland", "aland", "", None],
        "alpha_two_code": ["NA", "𝒜𝒜", "", None],
        "name": ["One", "Two", 'A "B", \\C', " line\r\nbreak ", "大" * 255, "", None],
        "state-province": ["North", "", None],
        "domains": [*domain_lists, ["d.example"], None],
        "web_pages": [["https://a.example/?q=1,2"], ["it's"], [None], None],
    }

    def generate_record() -> dict:
        return {name: rng.choice(values) for name, values in values_by_field.items()}

    def generate_response_body() -> str:
        records = [
            dict(rng.sample(list(generate_record().items()), 5), extra={})
            for _ in range(4)
        ]
        ensure_ascii = rng.random() < 0.5
        return json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=ensure_ascii
        )

    bodies = [generate_response_body() for _ in range(8)]
    bodies += [
        bodies[0],
        bodies[1][:-9],
        bodies[2] + " trailing",
        None,
        "",
        "[]",
        "[{}]",
        "null",
    ]
    bodies += [
        "<html>busy</html>",
        '{"name": "Lone"}',
        "[null]",
        '[{"name": "x"}, 1]',
        "[[]]",
    ]
    bodies += [
        '[{"name": "ok"}, {"alpha_two_code": "ABC"}]',
        json.dumps([{"name": "n" * 256}]),
    ]
    responses = [
        {
            "response_id": 100 - 3 * i,
            "url": "https://directory.example/search",
            "fetched_at": BASE_TIMESTAMP + timedelta(days=rng.randrange(3)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    rows = [{**generate_record(), "id": 7 * i - 10} for i in range(30)]
    for row in rows:
        row["state_province"] = row.pop("state-province")
    return {"university_responses": responses, "university_table": [*rows, {"id": 500}]}
