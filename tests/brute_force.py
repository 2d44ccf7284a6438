"""Naive single-machine reference implementations of queries that are hard to express in SQL."""

import io
import math
import re
import sqlite3
import unicodedata
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import closing
from itertools import batched
from statistics import fmean
from xml.etree import ElementTree

import numpy as np

from marksheet.schema.relational import INTEGER, TEXT
from marksheet.schema.sheet import PAPERS, SHEET_COLUMNS
from marksheet.schema.tables import DATA_MODEL, SUBJECT_ID_COLUMNS
from tests.builders import read_table
from tests.compare import run_reference_sql

TO_ASCII_QUOTES = str.maketrans("“”„‘’", '"""\'\'')
TO_APOSTROPHES = str.maketrans(dict.fromkeys('"“”„‘’', "'"))


def is_missing(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def is_mark(value) -> bool:
    return value is not None and 1 <= value <= 10


def to_sql_literal(value, quote_map: dict = TO_ASCII_QUOTES) -> str:
    if is_missing(value):
        return "NULL"
    if isinstance(value, str):
        return "'{}'".format("''".join(value.translate(quote_map).split("'")))
    return str(value).removesuffix(".0")


def build_insert_batches(tables: dict[str, list[dict]], quote_map: dict) -> list[dict]:
    batches = []
    for table in DATA_MODEL:
        lines = [
            "  ({})".format(
                ", ".join(
                    to_sql_literal(row[name], quote_map) for name in table.columns
                )
            )
            for row in tables[table.name]
        ]
        prefix = "INSERT INTO {} ({}) VALUES\n".format(
            table.name, ", ".join(table.columns)
        )
        batches += [
            dict(
                table_name=table.name,
                batch_no=batch_no,
                row_count=len(rows),
                statement=prefix + ",\n".join(rows) + ";",
            )
            for batch_no, rows in enumerate(batched(lines, 500), 1)
        ]
    return batches


def script_text(tables: dict[str, list[dict]]) -> str:
    return "\n\n".join(
        [
            *(
                batch["statement"]
                for batch in build_insert_batches(tables, TO_ASCII_QUOTES)
            ),
            "COMMIT;\n",
        ]
    )


def export_sqlite_script(folder: str) -> list[dict]:
    def sort_key(row: dict) -> list:
        return [
            (True, 0) if is_missing(value) else (False, value) for value in row.values()
        ]

    tables = {
        table.name: sorted(read_table(folder, table.name), key=sort_key)
        for table in DATA_MODEL
    }
    return build_insert_batches(tables, TO_ASCII_QUOTES)


def verify_exported_script(folder: str) -> list[dict]:
    return [
        dict(
            table_name=row["tabela"],
            expected_rows=row["total"],
            missing_rows=0,
            surplus_rows=0,
            faults="",
            ok=True,
        )
        for row in run_reference_sql("table_counts", folder)
    ]


def export_oracle_script(folder: str) -> list[dict]:
    tables = {
        table.name: sorted(
            run_reference_sql(f"build_{table.name}", folder),
            key=lambda row: next(iter(row.values())),
        )
        for table in DATA_MODEL
    }
    entries = sorted(
        run_reference_sql("cleaned_sheets", folder), key=lambda row: row["stack_no"]
    )
    first_seen_order = _assign_ids(row["cod_unic_candidat"] for row in entries)
    tables["candidates"].sort(key=lambda row: first_seen_order[row["candidate_id"]])
    return build_insert_batches(tables, TO_APOSTROPHES)


def validate_new_load(folder: str) -> list[dict]:
    sessions_by_candidate = defaultdict(list)
    for row in run_reference_sql("cleaned_sheets", folder):
        sessions_by_candidate[row["cod_unic_candidat"]].append(row["exam_session"])
    checks = {
        row["check_name"]: (0, 0)
        for row in run_reference_sql("run_validation_suite", folder)
    }
    checks["candidati_in_ambele_sesiuni"] = (
        sum(len(set(sessions)) == 2 for sessions in sessions_by_candidate.values()),
        sum(len(sessions) > 1 for sessions in sessions_by_candidate.values()),
    )
    checks["results_for_source_rows"] = (
        sum(map(len, sessions_by_candidate.values())),
    ) * 2
    code_counts = Counter(
        row["siiir_code"] and row["siiir_code"].translate(TO_ASCII_QUOTES)
        for row in run_reference_sql("build_schools", folder)
    )
    checks["rows_that_prevent_publishing"] = (
        sum(count for code, count in code_counts.items() if count > 1 or not code),
        0,
    )
    return [
        dict(
            check_name=name,
            observed=observed,
            expected=expected,
            ok=observed == expected,
        )
        for name, (observed, expected) in checks.items()
    ]


def _load_scripts_into_sqlite(folder: str) -> Iterator[tuple[int, sqlite3.Connection]]:
    """Run each complete script's INSERTs in a new in-memory SQLite database and yield its ID and connection."""
    for script in sorted(
        read_table(folder, "sql_scripts"), key=lambda script: script["script_id"]
    ):
        text = script["script_text"]
        if text.rstrip().endswith("\nCOMMIT;"):
            with closing(sqlite3.connect(":memory:")) as connection:
                connection.row_factory = sqlite3.Row
                for table in DATA_MODEL:
                    connection.execute(
                        f"CREATE TABLE {table.name} ({', '.join(table.columns)})"
                    )
                connection.executescript("BEGIN;" + text[text.index("INSERT INTO") :])
                yield script["script_id"], connection


def restore_sql_scripts(folder: str) -> list[dict]:
    query = (
        "SELECT exam_result_id, candidate_id, exam_session, grade_ea, grade_eb, grade_ec,"
        " grade_ed, digital_score, final_average, final_status, class, siiir_code FROM exam_results"
        " LEFT JOIN candidates USING (candidate_id) LEFT JOIN schools USING (school_id)"
    )
    return [
        dict(row, script_id=script_id)
        for script_id, connection in _load_scripts_into_sqlite(folder)
        for row in connection.execute(query)
    ]


def consolidate_archives(folder: str) -> list[dict]:
    surrogate_keys = defaultdict(dict)
    candidate_fks = {None: (None, None)}
    results = []
    for script_id, connection in _load_scripts_into_sqlite(folder):
        id_maps = {}
        for table, key_length in (
            ("schools", 1),
            ("specializations", 3),
            ("exam_subjects", 2),
        ):
            id_maps[table] = {None: None}
            for old_id, *values in connection.execute(
                f"SELECT * FROM {table} ORDER BY rowid"
            ):
                natural_key = tuple(
                    value and value.translate(TO_APOSTROPHES)
                    for value in values[:key_length]
                )
                id_maps[table].setdefault(
                    old_id,
                    surrogate_keys[table].setdefault(
                        natural_key, len(surrogate_keys[table]) + 1
                    ),
                )
        for row in connection.execute("SELECT * FROM candidates ORDER BY rowid"):
            foreign_keys = id_maps["schools"].get(row["school_id"]), id_maps[
                "specializations"
            ].get(row["specialization_id"])
            candidate_fks.setdefault(row["candidate_id"], foreign_keys)
        for row in connection.execute("SELECT * FROM exam_results ORDER BY rowid"):
            results.append(
                {
                    "exam_result_id": len(results) + 1,
                    "script_id": script_id,
                    "archived_id": row["exam_result_id"],
                }
                | {
                    name: row[name]
                    for name in (
                        "candidate_id",
                        "exam_session",
                        "final_average",
                        "final_status",
                    )
                }
                | {
                    name: id_maps["exam_subjects"].get(row[name])
                    for name in SUBJECT_ID_COLUMNS
                }
            )
    for row in results:
        row["school_id"], row["specialization_id"] = candidate_fks.get(
            row["candidate_id"], (None, None)
        )
    return results


def _read_first_sheet(content: bytes) -> dict[int, dict[str, str | float]] | None:
    """Return non-empty cells keyed by row number and column letters, or None if the file is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.rpartition("/")[2]: ElementTree.fromstring(archive.read(name))
        for name in archive.namelist()
    }
    first_sheet_attrs = parts["workbook.xml"].find(".//{*}sheet").attrib.values()
    (sheet_path,) = (
        rel.get("Target")
        for rel in parts["workbook.xml.rels"]
        if rel.get("Id") in first_sheet_attrs
    )
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("sharedStrings.xml", [])
    ]
    rows = defaultdict(dict)
    for cell in parts[sheet_path.rpartition("/")[2]].findall(".//{*}c"):
        letters, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
        text = "".join(cell.itertext())
        text = shared_strings[int(text)] if cell.get("t") == "s" else text
        if text:
            rows[int(row_no)][letters] = text if cell.get("t") else float(text)
    return rows


def _cast_cell(cell: str | float | None, data_type):
    if data_type == TEXT:
        return str(cell).removesuffix(".0") if isinstance(cell, float) else cell
    if isinstance(cell, str):
        cell = (
            float(cell.strip())
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell.strip())
            else None
        )
    if data_type == INTEGER and cell is not None:
        return int(cell) if cell % 1 == 0 and abs(cell) < 2**63 else None
    return cell


def _parse_sheet_rows(sheet: dict) -> list[dict]:
    letters_by_header = {
        header: letters for letters, header in sheet.get(1, {}).items()
    }
    return [
        {"row_no": row_no}
        | {
            column.name: _cast_cell(
                cells.get(letters_by_header.get(column.header)), column.type
            )
            for column in SHEET_COLUMNS
        }
        for row_no, cells in sheet.items()
        if row_no > 1
    ]


def check_workbooks(folder: str) -> list[dict]:
    expected_headers = {column.header for column in SHEET_COLUMNS}
    results = []
    for workbook in read_table(folder, "workbooks"):
        verdict, metrics = "unreadable", [None] * 4
        if (sheet := _read_first_sheet(workbook["content"])) is not None:
            headers = set(sheet.get(1, {}).values())
            codes = [row["cod_unic_candidat"] for row in _parse_sheet_rows(sheet)]
            verdict = "missing_code" if None in codes else "ok" if codes else "empty"
            metrics = [
                len(codes),
                codes.count(None),
                sorted(expected_headers - headers),
                sorted(headers - expected_headers),
            ]
        metric_names = [
            "row_count",
            "rows_without_code",
            "missing_headers",
            "extra_headers",
        ]
        metadata = {name: workbook[name] for name in ("workbook_id", "file_name")}
        results.append(
            dict(zip(metric_names, metrics, strict=True), verdict=verdict, **metadata)
        )
    return results


def read_workbooks(folder: str) -> list[dict]:
    accepted_rows = []
    for workbook in sorted(
        read_table(folder, "workbooks"), key=lambda workbook: workbook["workbook_id"]
    ):
        rows = _parse_sheet_rows(_read_first_sheet(workbook["content"]) or {})
        if all(row["cod_unic_candidat"] is not None for row in rows):
            accepted_rows += [
                row | {name: workbook[name] for name in ("workbook_id", "exam_session")}
                for row in rows
            ]
    return accepted_rows


def _read_cleaned_workbook_rows(folder: str) -> list[dict]:
    return [
        {
            name: value.strip() or None if isinstance(value, str) else value
            for name, value in row.items()
        }
        for row in read_workbooks(folder)
    ]


def _assign_ids(values) -> dict:
    return {value: new_id for new_id, value in enumerate(dict.fromkeys(values), 1)}


def rebuild_from_workbooks(folder: str) -> list[dict]:
    def specialization_key(row: dict) -> tuple:
        return row["specializare"], row["profil"], row["fileira"]

    rows = _read_cleaned_workbook_rows(folder)
    school_ids = _assign_ids(row["unitate_siiir"] for row in rows)
    specialization_ids = _assign_ids(map(specialization_key, rows))
    subject_ids = _assign_ids(
        (p, row[f"subiect_{p}"]) for p in PAPERS for row in rows if row[f"subiect_{p}"]
    )
    first_row_by_candidate = {row["cod_unic_candidat"]: row for row in reversed(rows)}
    published = len(
        {code.translate(TO_ASCII_QUOTES) for code in school_ids if code}
    ) == len(school_ids)
    return [
        {
            "exam_result_id": result_id,
            "exam_session": row["exam_session"],
            "candidate_id": row["cod_unic_candidat"],
            "school_id": school_ids[
                first_row_by_candidate[row["cod_unic_candidat"]]["unitate_siiir"]
            ],
            "specialization_id": specialization_ids[
                specialization_key(first_row_by_candidate[row["cod_unic_candidat"]])
            ],
            **{
                f"subject_{p}_id": subject_ids.get((p, row[f"subiect_{p}"]))
                for p in PAPERS
            },
            **{
                f"grade_{p}": None if row[f"nota_{p}"] in (-1, -2) else row[f"nota_{p}"]
                for p in PAPERS
            },
            "final_average": row["medie"],
            "final_status": row["status"] and row["status"].translate(TO_ASCII_QUOTES),
            "published": published,
        }
        for result_id, row in enumerate(rows, 1)
    ]


def workbook_run_log(folder: str) -> list[dict]:
    def normalize_session(row: dict) -> str | None:
        return (row["exam_session"] or "").strip().translate(TO_ASCII_QUOTES) or None

    rows = _read_cleaned_workbook_rows(folder)
    totals = Counter()
    for workbook, check_result in zip(
        read_table(folder, "workbooks"), check_workbooks(folder), strict=True
    ):
        is_accepted = check_result["verdict"] in ("ok", "empty")
        totals["workbooks_read", normalize_session(workbook)] += is_accepted
        totals["workbooks_refused", normalize_session(workbook)] += not is_accepted
        totals["source_rows", normalize_session(workbook)] += (
            check_result["row_count"] if is_accepted else 0
        )
    for paper in PAPERS:
        totals["sentinels", f"nota_{paper}"] = sum(
            row[f"nota_{paper}"] in (-1, -2) for row in rows
        )
    tables = {
        "schools": {row["unitate_siiir"] for row in rows},
        "specializations": {
            (row["specializare"], row["profil"], row["fileira"]) for row in rows
        },
        "exam_subjects": {
            (p, row[f"subiect_{p}"])
            for p in PAPERS
            for row in rows
            if row[f"subiect_{p}"]
        },
        "candidates": {row["cod_unic_candidat"] for row in rows},
        "exam_results": rows,
    }
    totals.update(
        {("table_rows", name): len(table_rows) for name, table_rows in tables.items()}
    )
    attempt_counts = Counter(
        row["cod_unic_candidat"] for row in rows if normalize_session(row)
    )
    totals["repeated_candidates", "all"] = sum(
        count > 1 for count in attempt_counts.values()
    )
    published = all(row["published"] for row in rebuild_from_workbooks(folder))
    return [
        dict(measure=measure, name=name, total=total, published=published)
        for (measure, name), total in totals.items()
    ]


def stream_workbook_ingest(folder: str) -> list[dict]:
    groups = defaultdict(list)
    for row in _read_cleaned_workbook_rows(folder):
        groups[row["exam_session"], row["unitate_siiir"]].append(row)
    return [
        {
            "exam_session": session,
            "siiir_code": school_code,
            "workbooks": len({row["workbook_id"] for row in rows}),
            "result_rows": len(rows),
            "passed": sum(row["status"] == "Promovat" for row in rows),
        }
        for (session, school_code), rows in groups.items()
    ]


def normalize_spelling(spelling: str | None) -> str | None:
    base_chars = (
        c
        for c in unicodedata.normalize("NFD", spelling or "")
        if not 0x300 <= ord(c) <= 0x36F
    )
    return spelling and " ".join(
        "".join(base_chars).lower().translate(TO_APOSTROPHES).split()
    )


def spelling_variants(folder: str) -> list[dict]:
    entries = run_reference_sql("cleaned_sheets", folder)
    variant_groups = defaultdict(dict)
    for column in ("specializare", *(f"subiect_{paper}" for paper in PAPERS)):
        for spelling, count in Counter(
            row[column] for row in entries if row[column]
        ).items():
            variant_groups[column, normalize_spelling(spelling)][spelling] = count
    return [
        dict(
            column_name=column,
            spelling=spelling,
            row_count=count,
            preferred=max(sorted(counts), key=counts.get),
        )
        for (column, _), counts in variant_groups.items()
        for spelling, count in counts.items()
        if len(counts) > 1
    ]


def edit_distance(text: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, char in enumerate(text, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def find_nearest_name(
    name: str, known_names: set[str]
) -> tuple[int | None, str | None]:
    candidates = (
        other
        for other in known_names
        if abs(len(other.lower()) - len(name.lower())) <= 3
    )
    distances = (
        (edit_distance(name.lower(), other.lower()), other) for other in candidates
    )
    return min((pair for pair in distances if pair[0] <= 3), default=(None, None))


def match_misspelt_specializations(folder: str) -> list[dict]:
    known_names = {
        row["specialization_name"] for row in read_table(folder, "specializations")
    } - {None}
    matches = []
    for name, count in Counter(
        row["specializare"] for row in run_reference_sql("cleaned_sheets", folder)
    ).items():
        if name and name not in known_names:
            distance, nearest = find_nearest_name(name, known_names)
            matches.append(
                dict(
                    sheet_name=name,
                    row_count=count,
                    stored_name=nearest,
                    distance=distance,
                )
            )
    return matches


def subject_difficulty(folder: str) -> list[dict]:
    attempts = [
        {
            (paper, row[f"subiect_{paper}"]): row[f"nota_{paper}"]
            for paper in PAPERS
            if row[f"subiect_{paper}"] and is_mark(row[f"nota_{paper}"])
        }
        for row in run_reference_sql("cleaned_june_sheet", folder)
    ]
    attempts = [grades for grades in attempts if len(grades) >= 2]
    grades_by_subject = defaultdict(dict)
    for attempt_idx, grades in enumerate(attempts):
        for subject, grade in grades.items():
            grades_by_subject[subject][attempt_idx] = grade
    difficulty = dict.fromkeys(grades_by_subject, 0.0)
    for _ in range(10):
        ability = [
            fmean([grade + difficulty[subject] for subject, grade in attempt.items()])
            for attempt in attempts
        ]
        for subject, grades in grades_by_subject.items():
            difficulty[subject] = fmean(
                [ability[attempt_idx] - grade for attempt_idx, grade in grades.items()]
            )
    return [
        {
            "exam_code": paper,
            "subject_name": name,
            "grades": len(grades),
            "mean_grade": fmean(grades.values()),
            "difficulty": difficulty[paper, name],
        }
        for (paper, name), grades in grades_by_subject.items()
    ]


def fit_elective_grade_models(folder: str) -> list[dict]:
    samples_by_subject, models = defaultdict(list), []
    for row in read_table(folder, "exam_results"):
        grades = [row["grade_ea"], row["grade_ec"], row["grade_ed"]]
        if row["subject_ed_id"] is not None and all(map(is_mark, grades)):
            samples_by_subject[row["subject_ed_id"]].append([1.0, *grades])
    for subject_id, rows in samples_by_subject.items():
        if len(rows) >= 30:
            features = np.array(rows)[:, :3]
            target = np.array(rows)[:, 3]
            weights, _, rank, _ = np.linalg.lstsq(features, target, rcond=1e-10)
            rmse = math.sqrt(np.mean((features @ weights - target) ** 2))
            values = [*weights.tolist(), rmse] if rank == 3 else [None] * 4
            names = ["intercept", "weight_ea", "weight_ec", "rmse"]
            models.append(
                dict(
                    zip(names, values, strict=True),
                    subject_id=subject_id,
                    results=len(rows),
                )
            )
    return models
