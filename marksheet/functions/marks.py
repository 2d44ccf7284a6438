"""Column expressions for mark validation, pass status and appeals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marksheet.functions import ColumnOrName, as_column
from marksheet.schema.sheet import APPEALED, PASSED

LOWEST_MARK, HIGHEST_MARK = 1, 10
PASS_MARK = 5
MAX_SCORE = 100


def is_valid_mark(value: ColumnOrName) -> Column:
    """Check whether a value is within the grading scale. NaN and sentinel values are invalid."""
    return as_column(value).between(LOWEST_MARK, HIGHEST_MARK)


def valid_mark(value: ColumnOrName) -> Column:
    """Return the value if it is within the grading scale, otherwise null."""
    return F.when(is_valid_mark(value), as_column(value))


def valid_score(value: ColumnOrName) -> Column:
    """Return the digital-skills score if it is between 0 and ``MAX_SCORE``, otherwise null."""
    score = as_column(value)
    return F.when(score.between(0, MAX_SCORE), score)


def effective_grade(grade: ColumnOrName, appeal_grade: ColumnOrName) -> Column:
    """Return the appeal grade if valid, falling back to the original grade; null if neither is valid."""
    return F.coalesce(valid_mark(appeal_grade), valid_mark(grade))


def has_passed(status: ColumnOrName = "final_status") -> Column:
    """Check whether the status exactly matches ``PASSED``. Never returns null."""
    return as_column(status).eqNullSafe(PASSED)


def was_appealed(appeal_flag: ColumnOrName) -> Column:
    """Check whether the appeal flag equals ``APPEALED``. Never returns null."""
    return as_column(appeal_flag).eqNullSafe(APPEALED)
