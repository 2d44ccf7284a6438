"""Schema of the result sheet: one wide row per candidate and session."""

from typing import NamedTuple

from pyspark.sql.types import DataType, StructField, StructType

from marksheet.schema.relational import INTEGER, REAL, TEXT

# The four exam papers: Romanian, a paper few candidates take, the compulsory paper and the elective.
PAPERS = ("ea", "eb", "ec", "ed")
# Papers taken by all candidates.
SHARED_PAPERS = ("ea", "ec", "ed")

# Sentinel and status values used in the sheets.
SENTINELS = (-1, -2)
PASSED = "Promovat"
APPEALED = "Da"

# Session labels, in chronological order.
PREVIOUS_JUNE_SESSION = "iunie_2024"
JUNE_SESSION = "iunie_2025"
SECOND_SESSION = "sesiunea2_2025"
SESSION_ORDER = (
    PREVIOUS_JUNE_SESSION,
    "sesiunea2_2024",
    "speciala_2024",
    JUNE_SESSION,
    SECOND_SESSION,
)

# Sort key for input order: the source's position in the source list, then the row number within it.
POSITION_COLUMNS = ("source_no", "row_no")


class SheetColumn(NamedTuple):
    """A sheet column with its workbook header and its name after cleaning."""

    name: str
    type: DataType
    header: str
    entry_name: str


def _per_paper_columns(
    name_prefix: str, data_type: DataType, header_template: str, entry_prefix: str
) -> list[SheetColumn]:
    return [
        SheetColumn(
            f"{name_prefix}_{paper}",
            data_type,
            header_template.format(paper=paper, PAPER=paper.upper()),
            f"{entry_prefix}_{paper}",
        )
        for paper in PAPERS
    ]


CANDIDATE_CODE = SheetColumn(
    "cod_unic_candidat", INTEGER, "Cod unic candidat", "candidate_id"
)

# Headers are matched exactly, so they must keep the exam centres' spelling.
SHEET_COLUMNS = (
    CANDIDATE_CODE,
    SheetColumn("sex", TEXT, "Sex", "sex"),
    SheetColumn("forma_de_invatamant", TEXT, "Forma de învățământ", "education_form"),
    SheetColumn("clasa", TEXT, "Clasa", "class"),
    SheetColumn("promotie", TEXT, "Promoție", "promotion_year"),
    SheetColumn("limba_moderna", TEXT, "Limba modernă", "modern_language"),
    SheetColumn("unitate_siiir", TEXT, "Unitate (SIIIR)", "siiir_code"),
    SheetColumn("unitate_sirues", TEXT, "Unitate (SIRUES)", "sirues_code"),
    SheetColumn("mediu_candidat", TEXT, "Mediu candidat", "residency_area"),
    SheetColumn("specializare", TEXT, "Specializare", "specialization_name"),
    SheetColumn("profil", TEXT, "Profil", "profile"),
    SheetColumn("fileira", TEXT, "Fileira", "track"),
    *_per_paper_columns("subiect", TEXT, "Subiect {paper}", "subject"),
    *_per_paper_columns("nota", REAL, "NOTA_{PAPER}", "grade"),
    *_per_paper_columns("status", TEXT, "STATUS_{PAPER}", "status"),
    *_per_paper_columns("contestatie", TEXT, "CONTESTATIE_{PAPER}", "contest"),
    *_per_paper_columns(
        "nota_contestatie", REAL, "NOTA_CONTESTATIE_{PAPER}", "contest_grade"
    ),
    SheetColumn("punctaj_digitale", INTEGER, "PUNCTAJ DIGITALE", "digital_score"),
    SheetColumn("medie", REAL, "Medie", "final_average"),
    SheetColumn("status", TEXT, "STATUS", "final_status"),
)

SHEET_SCHEMA = StructType(
    [StructField(column.name, column.type) for column in SHEET_COLUMNS]
)
ENTRY_NAMES = {column.name: column.entry_name for column in SHEET_COLUMNS}

# Sentinels are removed only from these columns. Averages, appeal grades and scores keep them.
SHEET_GRADE_COLUMNS = tuple(f"nota_{paper}" for paper in PAPERS)
