"""Generate a small dataset with a high density of edge cases and invalid values.

All data is synthetic, including the deliberately corrupted text. Keys are skewed: one candidate and one
school each account for about a third of the rows. Row numbers reach both ends of the 64-bit range.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from marksheet.schema.relational import REAL, Table
from marksheet.schema.sheet import SHEET_COLUMNS
from marksheet.schema.tables import DATA_MODEL
from tests.brute_force import script_text
from tests.builders import make_records, workbook, write_dataset

NAN = float("nan")
HOT_CANDIDATE_ID = 999_999_999

# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_TEXT = [
    None,
    None,
    "",
    " \u00a0",
    "\u200b",
    "NULL",
    "a;b),(\\'\n--",
    "x" * 600,
    "ă" * 9,
    "\uff21",
    "\U0001d11e",
]
_EDGE_CASE_MARKS = [
    None,
    None,
    NAN,
    -1.0,
    -2.0,
    -3.0,
    0.0,
    10.5,
    85.0,
    1.0,
    10.0,
    22 / 3,
]
_PADDING = [" ", "\t", "\r\n", "\u0085", "\u00a0", "\u2009", "\u3000"]
_STATUSES = ["Promovat", "Promovat", "Promovat", "Nepromovat", "Absent", "promovat"]
_SUBJECTS = [
    "Istorie",
    "ISTORIE",
    "Fizică",
    "Fizica\u0306",
    "Studiul „minții”",
    'Studiul  "mintii"',
]
_TEXT_VALUES_BY_COLUMN = {
    "sex": ["F", "M"],
    "education_form": ["Zi", "Seral"],
    "class": ["XII A", "XII „A”", "XII ‘B’", "d'Arc", "12"],
    "promotion_year": ["2024-2025", "2023-2024", "2019"],
    "modern_language": ["Engleză", "Franceză"],
    "siiir_code": ["0040"] * 12
    + [f"{code:03d}" for code in range(20)]
    + ["40", "0’4", "0'4"],
    "residency_area": ["URBAN", "RURAL"],
    "specialization_name": [
        "Științe",
        "Stiinte",
        "ȘTIINȚE",
        "Litere",
        "Litre",
        "Arte și meserii",
        "Ar",
    ],
    "profile": ["Real", "Uman"],
    "track": ["Teoretică", "Tehnologică"],
    "subject": _SUBJECTS,
    "subject_name": _SUBJECTS,
    "exam_code": ["ea", "eb", "ec", "ed"],
    "exam_session": ["iunie_2024", "iunie_2024", "sesiunea2_2024", "speciala_2024"],
    "status": _STATUSES,
    "final_status": _STATUSES,
    "contest": ["Da", "Nu", "Nu"],
}
_NUMERIC_STRINGS = (
    "12.0|007|7,50|+7|-2|1e1|lipsă|７|8.55|.5|5.|nan|NaN|| 9\u00a0|012.00|1.5".split(
        "|"
    )
    + [
        "9" * 18,
        "9" * 19,
        None,
    ]
)
_ROW_COUNTS = {
    "schools": 30,
    "specializations": 14,
    "exam_subjects": 16,
    "candidates": 90,
    "exam_results": 560,
}


class _DataGenerator(random.Random):
    def value(self, column_name: str, data_type):
        if data_type == REAL:
            return (
                self.choice(_EDGE_CASE_MARKS)
                if self.random() < 0.25
                else self.randrange(4, 41) / 4
            )
        if column_name == "digital_score":
            return self.choice([None, -1, 101, 0, 100, *range(40, 60)])
        if column_name == "candidate_id":
            return (
                HOT_CANDIDATE_ID if self.random() < 1 / 3 else self.randrange(-2, 150)
            )
        if column_name == "sirues_code":
            return self.choice(
                [None, "0" * self.randrange(3) + str(self.randrange(900))]
            )
        if self.random() < 0.1:
            return self.choice(_EDGE_CASE_TEXT)
        text = self.choice(
            _TEXT_VALUES_BY_COLUMN.get(column_name)
            or _TEXT_VALUES_BY_COLUMN[column_name[:-3]]
        )
        return (
            self.choice(_PADDING + [""] * 60) + text + self.choice(_PADDING + [""] * 60)
        )

    def positions(self, count: int) -> list[int]:
        boundary_values = [-(2**63), -(2**40), 2**53 + 1, 2**63 - 1]
        row_numbers = boundary_values + self.sample(
            range(-70, count), count - len(boundary_values)
        )
        return self.sample(row_numbers, count)

    def entry(self) -> dict:
        return {
            column.name: self.value(column.entry_name, column.type)
            for column in SHEET_COLUMNS
        }

    def sheet(self, count: int) -> list[dict]:
        return [{"row_no": row_no, **self.entry()} for row_no in self.positions(count)]

    def feed(self, count: int) -> list[dict]:
        start = datetime(2025, 7, 1, tzinfo=UTC)
        versions = [self.entry() for _ in range(4)]
        sessions = ["iunie_2025", "iunie_2025 ", "sesiunea2_2025"] * 3 + [
            "speciala_2025",
            "a/b=%",
            "",
            None,
        ]
        return [
            {
                **(self.choice(versions) if self.random() < 0.7 else self.entry()),
                "arrival_no": arrival_no,
                "received_at": start
                + timedelta(
                    hours=self.randrange(99), milliseconds=self.choice([0, 1, 999])
                ),
                "changed_at": self.choice(
                    [None] + [start + timedelta(hours=hour) for hour in range(0, 96, 8)]
                ),
                "exam_session": self.choice(sessions),
                "cod_unic_candidat": self.choice(
                    [None] + [self.value("candidate_id", None)] * 12
                ),
            }
            for arrival_no in self.positions(count)
        ]

    def stored(self, table: Table) -> list[dict]:
        parent_tables = {key.column: key.parent.name for key in table.foreign_keys}
        rows = []
        for row_id in range(1, _ROW_COUNTS[table.name] + 1):
            row = {}
            for field in table.fields:
                if field.name == "candidate_id":
                    row[field.name] = self.choice(
                        [None] + [self.value(field.name, field.type)] * 15
                    )
                elif field.name == table.key:
                    row[field.name] = self.choice(
                        [None, 0, 3, 3, 3, 2**62] + [row_id] * 24
                    )
                elif field.name in parent_tables:
                    parent_id = self.randrange(
                        _ROW_COUNTS[parent_tables[field.name]] + 2
                    )
                    row[field.name] = self.choice(
                        [None, None, 5, 5, 5, parent_id, parent_id]
                    )
                else:
                    row[field.name] = self.value(field.name, field.type)
            rows.append(row)
        return rows + self.sample(rows, len(rows) // 6) + [rows[-1]] * (len(rows) // 4)

    def workbook(self, count: int) -> bytes:
        columns = [SHEET_COLUMNS[0], *self.sample(SHEET_COLUMNS[1:], 32)]
        self.shuffle(columns)
        rows = [[column.header for column in columns] + ["Sala"]]
        for entry in (self.entry() for _ in range(count)):
            entry["medie"] = self.choice(
                [entry["medie"], self.choice(_NUMERIC_STRINGS)]
            )
            entry["clasa"] = self.choice([entry["clasa"], 12, 12.0, 12.5])
            rows.append(
                [
                    None if entry[column.name] is NAN else entry[column.name]
                    for column in columns
                ]
            )
        return workbook([*rows, [], [""]])


def write_edge_case_dataset(folder: Path, seed: int = 5) -> str:
    generator = _DataGenerator(seed)
    tables = {table.name: generator.stored(table) for table in DATA_MODEL}
    contents = [generator.workbook(count) for count in (40, 0, 9, 25)]
    contents += [
        contents[0][:-30],
        workbook([["Cod unic candidat", "Sex"], [1, "F"], [None, "M"]]),
    ]
    sessions = [
        "iunie_2025",
        "iunie_2025",
        " ",
        " sesiunea2_2025",
        "iunie_2025",
        "iunie_2025",
    ]
    script = script_text({name: rows[:40] for name, rows in tables.items()})
    overlapping_script = script_text(
        {name: rows[5:45][::-1] for name, rows in tables.items()}
    ).replace('"', "''")
    overlapping_script = f"INSERT INTO specializations (specialization_id, profile) VALUES ('x', 'Real'); -- it's text\n{overlapping_script}"
    numeric_columns = [
        column.name for column in SHEET_COLUMNS if column.type.typeName() != "string"
    ]
    return write_dataset(
        folder,
        files=3,
        june_sheet=[
            row | {"observatii": generator.choice(_EDGE_CASE_TEXT)}
            for row in generator.sheet(420)
        ],
        second_sheet=[
            row | {"unitate_sirues": generator.choice([None, generator.randrange(900)])}
            for row in generator.sheet(130)
        ],
        untyped_sheet=[
            row | {name: generator.choice(_NUMERIC_STRINGS) for name in numeric_columns}
            for row in generator.sheet(60)
        ],
        late_rows=generator.feed(240),
        workbooks=make_records(
            "workbook_id file_name exam_session content",
            *zip([7, 2, -4, 2**50, 3, 5], "abcdef", sessions, contents, strict=True),
        ),
        sql_scripts=make_records(
            "script_id file_name script_text",
            *zip(
                [1, 2, 3, -7],
                "abcd",
                [script, script[:-300], script, overlapping_script],
                strict=True,
            ),
        ),
        **tables,
    )
