"""Generate a small synthetic edge-case dataset that is far dirtier than real data.

It includes widespread missing values, ties, duplicate and late-arriving rows, skewed keys (one
student and one course with a third of the rows), and every file defect the readers must handle.
"""

import math
import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staycourse.columns import (
    CLASSES,
    FEATURES,
    FLAG_COLUMNS,
    HEADERS,
    INTEGER_COLUMNS,
    INTEGER_FEATURES,
    RAW_COLUMNS,
)
from staycourse.functions.cells import BOM

TARGETS = [
    *CLASSES * 6,
    None,
    "",
    "dropout",
    " Enrolled",
    "Échange",
    "\N{GRADUATION CAP}",
    "\N{FULLWIDTH TILDE}",
]
NOTES = [
    None,
    "",
    "  padded  ",
    'said "maybe", then left',
    '"',
    '""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines\n",
    "\n",
    "carriage\rreturn",
    "both\r\nkinds",
    " ",
    "\t",
    f"{BOM}marked",
    "nul\0byte",
    "next\x85line\N{LINE SEPARATOR}\N{GRADUATION CAP}",
    "NA",
    "NULL",
    "#remark",
    "a;b|c\td",
    "conceição 学生",
    "long, " * 4_000,
]
NUMBER_FORMATS = ["{}", "{}", "{}", "{}", " {} ", "+{}", "{}e0", "0{}"]
INVALID_NUMBERS = [
    "12,5",
    "n/a",
    " ",
    "Infinity",
    "1d",
    "0x10",
    "1 2",
    ".",
    "-",
    "1e",
    "٣",
    "\t4",
    "nan",
]
NON_NULL_COLUMNS = ("gender", "daytime", "marital_status", "application_mode")
START = datetime(2025, 9, 29, 22, tzinfo=UTC)


def _random_value(
    rng: random.Random, name: str, gap_rate: float = 0.05
) -> float | None:
    is_integer = name in INTEGER_COLUMNS + INTEGER_FEATURES
    if name == "international":
        return None
    if name not in NON_NULL_COLUMNS and rng.random() < gap_rate:
        return None if is_integer else rng.choice([None, math.nan])
    if name in (*FLAG_COLUMNS, "gender"):
        return rng.randint(0, 1)
    if name == "daytime":
        return 1
    if name == "course":
        return rng.choice([33, 33, 171, 8014, 9500, -1])
    if name == "application_mode":
        return rng.randint(0, 70)
    if is_integer:
        return rng.randint(-1, 8)
    return rng.choice([0.0, -0.0, 0.5, 0.75, 1.0, 12.5, round(rng.uniform(-3, 160), 2)])


def _random_records(
    rng: random.Random, columns: tuple[str, ...], num_rows: int, **kwargs
) -> list[dict]:
    records = [
        {name: _random_value(rng, name, **kwargs) for name in columns}
        for _ in range(num_rows)
    ]
    return records + records[:3]


def _format_line(rng: random.Random, fields: list[str], delimiter: str) -> str:
    def format_field(field: str) -> str:
        should_quote = any(char in field for char in ',;\t|"\n') or rng.random() < 0.01
        return '"' + field.replace('"', '""') + '"' if should_quote else field

    return delimiter.join(map(format_field, fields))


def _random_cell(rng: random.Random, name: str, gap_rate: float) -> str:
    if name == "target":
        return rng.choice(TARGETS) or ""
    if name.startswith("Advisor"):
        return rng.choice(["", "called", "two\nlines\n", '"so"\r\n\r\n1,2;3', "\n"])
    if name not in HEADERS:
        return rng.choice(
            [note for note in NOTES if note and not {"\r", "\n"} & set(note)]
        )
    if name in FLAG_COLUMNS and rng.random() < 0.1:
        return rng.choice(["1.9", "-0.5", ".5", "1."])
    value = _random_value(rng, name, gap_rate)
    if value is None or math.isnan(value):
        return rng.choice(["", "NA", "N/A", "NaN", "NULL"])
    return rng.choice(NUMBER_FORMATS).format(abs(value))


def _random_file_lines(
    rng: random.Random, columns: list[str], delimiter: str, num_rows: int, defect: str
) -> list:
    """Generate the numbered lines of a CSV file, injecting the defect into every fifth row."""
    headers = [HEADERS.get(name, name) for name in columns]
    headers = [
        rng.choice(
            [header] * 5
            + [f"{header}\t", f" {BOM}{header}", header.replace(" ", "\xa0 ")]
        )
        for header in headers
    ]
    lines = [rng.choice(["", BOM]) + _format_line(rng, headers, delimiter)]
    for row_index in range(num_rows):
        fields = [
            _random_cell(rng, name, 0 if name in FLAG_COLUMNS else 0.03)
            for name in columns
        ]
        has_defect = row_index % 5 == 1
        if has_defect and "long" in defect:
            fields.append("")
        if has_defect and "text" in defect:
            fields[columns.index("age")] = INVALID_NUMBERS[
                row_index // 5 % len(INVALID_NUMBERS)
            ]
        if has_defect and "flag" in defect:
            fields[columns.index("debtor")] = "NA"
        if has_defect and "short" in defect:
            fields = fields[:-2]
        lines += [_format_line(rng, fields, delimiter)] + [""] * (row_index % 7 == 3)
    line_ending = rng.choice(["", "\r"])
    return [
        {"line_no": 1 + i**2, "line": line + line_ending}
        for i, line in enumerate(lines)
    ]


def _random_uploads(rng: random.Random) -> tuple[list[dict], list[dict]]:
    raw_columns = list(RAW_COLUMNS)
    feature_columns = list(FEATURES)
    file_specs = [
        ("raw", raw_columns, 60, ""),
        ("raw", ["Note, free", *reversed(raw_columns), "target"], 8, ""),
        ("raw", [*raw_columns, "Remark", "REMARK", ""], 8, "short"),
        ("raw", raw_columns, 8, "short"),
        ("raw", [*raw_columns, "PredictedOutcome"], 3, ""),
        ("engineered", [*sorted(feature_columns), "target"], 12, "flag"),
        ("engineered", feature_columns, 1, ""),
        ("raw", raw_columns, 0, ""),
        ("raw", [*raw_columns, "gdp"], 3, "long"),
        ("raw", ["COURSE", *raw_columns[5:]], 3, ""),
        ("raw", feature_columns, 3, ""),
        ("engineered", raw_columns, 3, ""),
        ("raw", ["Only one column"], 3, ""),
        ("raw", raw_columns, 12, "long text"),
        ("raw", raw_columns, 70, "text flag"),
        ("engineered", feature_columns, 3, "text"),
        ("raw", raw_columns, 12, "flag"),
    ]
    uploads, lines = [], []
    for upload_id, (file_kind, columns, num_rows, defect) in enumerate(
        [*file_specs, ("raw", [], 0, "")]
    ):
        threshold = [None, 0.0, 1.0, 0.35][upload_id % 4]
        uploads.append(
            {
                "upload_id": upload_id,
                "file_name": "students.csv",
                "uploaded_at": START,
                "file_kind": file_kind,
                "risk_threshold": threshold,
            }
        )
        if columns:
            file_lines = _random_file_lines(
                rng, columns, ",;\t|"[upload_id % 4], num_rows, defect
            )
            lines += [{"upload_id": upload_id, **line} for line in file_lines]
    return uploads, lines


def _random_inbox_files(rng: random.Random) -> list[dict]:
    labelled_columns = [*RAW_COLUMNS, "target"]
    file_specs = [
        (labelled_columns, 12, "long flag"),
        (["Advisor note", *reversed(labelled_columns)], 70, "text"),
        ([*rng.sample(labelled_columns, 37), "Advisor\nnote", "TARGET"], 12, "short"),
        (["target", *RAW_COLUMNS], 12, "short"),
        (labelled_columns[2:-1], 2, ""),
        ([*labelled_columns, "gdp"], 2, ""),
        (labelled_columns, 0, ""),
        ([*FEATURES, "Advisor note"], 5, ""),
    ]
    contents = [
        "\n".join(
            row["line"]
            for row in _random_file_lines(
                rng, columns, ",;\t|"[i % 4], num_rows, defect
            )
        )
        for i, (columns, num_rows, defect) in enumerate(file_specs)
    ]
    contents += [f"{contents[2]}\n", f'{contents[2]}\n"cut\noff', "", BOM]
    return [
        {
            "inbox_id": inbox_id,
            "arrived_at": START,
            "file_kind": "engineered" if inbox_id == 7 else "raw",
            "content": content.removesuffix("\r"),
        }
        for inbox_id, content in enumerate(contents)
    ]


def _random_roster(rng: random.Random) -> list[dict]:
    rows = [
        {
            **record,
            "row_id": row_id,
            "student_no": rng.choice([7] * 20 + [None] * 3 + list(range(100, 140))),
            "recorded_at": rng.choice(
                [None, *(START + timedelta(hours=h) for h in range(0, 90, 5))]
            ),
            "received_at": START
            + timedelta(days=rng.choice([0, 1, 32, 300]), hours=row_id % 4),
            "target": rng.choice(TARGETS),
            "advisor_note": NOTES[row_id % len(NOTES)],
        }
        for row_id, record in enumerate(_random_records(rng, RAW_COLUMNS, 150))
    ]
    return rows + rows[::9] + [rows[4]] * 30


def write_edge_case_tables(folder: Path, template_dir: str) -> None:
    """Write the edge-case tables to ``folder``, using the schemas and model in ``template_dir``."""
    rng = random.Random(7)
    uploads, upload_lines = _random_uploads(rng)
    row_counts_by_defect = {
        "": 20,
        "long": 12,
        "text": 70,
        "flag": 12,
        "short": 12,
        "empty": 0,
    }
    profiles = [
        {
            **record,
            "profile_id": profile_id,
            "submitted_at": START,
            "use_typical": [None, True, False][profile_id % 3],
        }
        for profile_id, record in enumerate(
            _random_records(rng, FEATURES, 20, gap_rate=0.7) + [{}] * 3
        )
    ]
    tables = {
        "students": [
            {**record, "record_id": record_id, "target": rng.choice(TARGETS)}
            for record_id, record in enumerate(_random_records(rng, RAW_COLUMNS, 300))
        ],
        "roster_rows": _random_roster(rng),
        "prepared_rows": [
            {**record, "row_id": row_id}
            for row_id, record in enumerate(_random_records(rng, FEATURES, 30) + [{}])
        ],
        "whatif_profiles": profiles + profiles[:4],
        "uploads": uploads,
        "upload_lines": upload_lines,
        "export_lines": [
            {"file_id": file_id, **line}
            for file_id, (defect, num_rows) in enumerate(row_counts_by_defect.items())
            for line in _random_file_lines(
                rng, [*RAW_COLUMNS, "target"], ";", num_rows, defect
            )
        ],
        "inbox_files": _random_inbox_files(random.Random(8)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    for path in Path(template_dir).glob("model_*.parquet"):
        shutil.copyfile(path, folder / path.name)
