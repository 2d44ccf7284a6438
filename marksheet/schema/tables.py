"""Definitions of the five related tables, including text widths and constraint names for SQL exports."""

from marksheet.schema.relational import INTEGER, REAL, TEXT, Field, ForeignKey, Table
from marksheet.schema.sheet import PAPERS

GRADE_COLUMNS = tuple(f"grade_{paper}" for paper in PAPERS)
SUBJECT_ID_COLUMNS = tuple(f"subject_{paper}_id" for paper in PAPERS)

SCHOOLS = Table(
    "schools",
    (
        Field("school_id", INTEGER),
        Field("siiir_code", TEXT, 50, required=True, unique=True),
        Field("sirues_code", TEXT, 50),
        Field("residency_area", TEXT, 100),
    ),
)

SPECIALIZATIONS = Table(
    "specializations",
    (
        Field("specialization_id", INTEGER),
        Field("specialization_name", TEXT, 500),
        Field("profile", TEXT, 100),
        Field("track", TEXT, 100),
    ),
)

EXAM_SUBJECTS = Table(
    "exam_subjects",
    (
        Field("subject_id", INTEGER),
        Field("exam_code", TEXT, 10, required=True),
        Field("subject_name", TEXT, 500, required=True),
    ),
)

CANDIDATES = Table(
    "candidates",
    (
        Field("candidate_id", INTEGER),
        Field("sex", TEXT, 10),
        Field("education_form", TEXT, 100),
        Field("class", TEXT, 200),
        Field("promotion_year", TEXT, 20),
        Field("modern_language", TEXT, 200),
        Field("school_id", INTEGER),
        Field("specialization_id", INTEGER),
    ),
    foreign_keys=(
        ForeignKey("fk_cand_school", "school_id", SCHOOLS),
        ForeignKey("fk_cand_spec", "specialization_id", SPECIALIZATIONS),
    ),
)


def _appeal_fields(paper: str) -> tuple[Field, Field]:
    return Field(f"contest_{paper}", TEXT, 10), Field(f"contest_grade_{paper}", REAL)


EXAM_RESULTS = Table(
    "exam_results",
    (
        Field("exam_result_id", INTEGER),
        Field("candidate_id", INTEGER, required=True),
        *(Field(name, INTEGER) for name in SUBJECT_ID_COLUMNS),
        Field("exam_session", TEXT, 50),
        *(Field(name, REAL) for name in GRADE_COLUMNS),
        *(Field(f"status_{paper}", TEXT, 100) for paper in PAPERS),
        *(field for paper in PAPERS for field in _appeal_fields(paper)),
        Field("digital_score", INTEGER),
        Field("final_average", REAL),
        Field("final_status", TEXT, 100),
    ),
    foreign_keys=(
        ForeignKey("fk_res_candidate", "candidate_id", CANDIDATES),
        *(
            ForeignKey(f"fk_res_subject_{paper}", f"subject_{paper}_id", EXAM_SUBJECTS)
            for paper in PAPERS
        ),
    ),
    partition_by="exam_session",
)

# Load order: parent tables come before the tables that reference them.
DATA_MODEL = (SCHOOLS, SPECIALIZATIONS, EXAM_SUBJECTS, CANDIDATES, EXAM_RESULTS)
