"""Six synthetic rows: a duplicate candidate (20), a retake at another school (10), whitespace and sentinel values."""

from marksheet.schema.sheet import SHEET_COLUMNS
from tests.builders import make_records, workbook

_CANDIDATES = make_records(
    "row_no cod_unic_candidat sex clasa unitate_siiir unitate_sirues mediu_candidat specializare profil fileira",
    (1, 30, " F ", "XII „A”", "0020", None, "URBAN", "Mate-Info", "Real", "Teoretică"),
    (2, 10, "M", "d’Arc", "0020", "777", "RURAL", "Filologie", None, "Teoretică"),
    (3, 20, " ", None, "0010", "555", "RURAL", "Filologie", "", "Teoretică"),
    (4, 20, "F", "XII B", "0010", "555", "RURAL", "Filologie", None, "Teoretică"),
    (1, 10, "M", "XIII", "0030", 999, "URBAN", "Tehnician", "Tehnic", "Tehnologică"),
    (2, 40, "F", None, "0010", 555, "RURAL", "Mate-Info", "Real", "Teoretică"),
)
_RESULTS = make_records(
    "subiect_ea subiect_eb subiect_ec subiect_ed nota_ea nota_eb nota_ec nota_ed status_ea medie status",
    ("Română", None, "Matematică", "Fizică", 9, None, 8, 7, "Promovat", 8, "Promovat"),
    (
        "Română ",
        "Maghiară",
        "Istorie",
        "Logică",
        4,
        6,
        5,
        5,
        "Nepromovat",
        None,
        "Nepromovat",
    ),
    (None, None, "Istorie", "Istorie", -2, -2, -2, -2, None, -2, "Absent"),
    ("Română", None, "Istorie", "Logică", -1, None, 6, 6, "Eliminat", None, "Eliminat"),
    (
        "Română",
        "Maghiară",
        "Istorie",
        "Logică",
        7,
        6,
        6,
        7,
        "Promovat",
        6.5,
        "Promovat",
    ),
    (
        "Română",
        None,
        "Matematică",
        "Fizică",
        8.5,
        None,
        None,
        9,
        "Promovat",
        8.75,
        "Promovat ",
    ),
)
_SHEET_ROWS = [
    candidate | result for candidate, result in zip(_CANDIDATES, _RESULTS, strict=True)
]

JUNE_ROWS = _SHEET_ROWS[:4]
SECOND_ROWS = _SHEET_ROWS[4:]


def build_workbook(rows: list[dict]) -> bytes:
    """Build an XLSX file from sheet rows, with the full header row."""
    cells = [[row.get(column.name) for column in SHEET_COLUMNS] for row in rows]
    return workbook([[column.header for column in SHEET_COLUMNS], *cells])
