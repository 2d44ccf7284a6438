"""Integer sequences with gaps: consecutive renumbering and gap detection.

Both operations first pack the integers into a bitmap of 64-bit words. That aggregation shrinks the
data up to 64 times before anything is shuffled or sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import ColumnOrName
from marksheet.operators.ordering import (
    add_row_numbers,
    add_running_total,
    with_adjacent_value,
)


class PositionIndex:
    """Bitmap index that maps unique (source, row number) positions to consecutive numbers 1..N.

    A row's number is the count of positions in earlier words plus the bits set up to its own, so
    the wide rows need only a join. No word matches more than 64 rows, so the join is not skewed.
    """

    def __init__(
        self, frame: DataFrame, position: Sequence[str], *, packed: bool = False
    ):
        """Index the positions in ``frame``.

        If ``packed``, ``frame`` already has one ``bitmap_agg`` row per source and ``word_index_column``.
        """
        self._source, self._row = position
        words = frame if packed else _pack_into_words(frame, self._source, self._row)
        self._words = add_running_total(
            words, [self._source, "_word"], F.bit_count("_bits"), "_earlier_rows"
        )

    def count(self) -> int:
        """Return the number of indexed positions."""
        return self.total(F.bit_count("_bits"))

    def total(self, column: ColumnOrName) -> int:
        """Sum ``column`` over the packed words, which may carry additional columns."""
        return self._words.gathered().agg(F.sum(column)).first()[0] or 0

    def number(self, frame: DataFrame, output_col: str, after: int = 0) -> DataFrame:
        """Prepend ``output_col`` to the indexed rows, numbering them from ``after + 1``."""
        return self._with_words(frame).select(
            (self._rank() + after).alias(output_col), *frame.columns
        )

    def pick(self, frame: DataFrame, output_col: str) -> DataFrame:
        """Filter ``frame`` to the indexed rows and add their row number as ``output_col``."""
        indexed = self._with_words(frame).where(
            f"getbit(_bits, int({self._row} & 63)) = 1"
        )
        return indexed.select(self._rank().alias(output_col), *frame.columns)

    def _with_words(self, frame: DataFrame) -> DataFrame:
        return frame.select("*", word_index_column(self._row)).join(
            self._words.join_side(), [self._source, "_word"], "left"
        )

    def _rank(self) -> Column:
        return F.expr(
            f"_earlier_rows + bit_count(shiftleft(_bits, 63 - int({self._row} & 63)))"
        )


def word_index_sql(value_col: str) -> str:
    """Return SQL for the index of the 64-bit word that holds an integer's bit."""
    return f"shiftright({value_col}, 6)"


def word_index_column(value_col: str) -> Column:
    """Return ``word_index_sql`` as ``_word``, the grouping column for packed words."""
    return F.expr(f"{word_index_sql(value_col)} AS _word")


def bitmap_agg(value_col: str) -> Column:
    """Aggregate integers that share a word index into a 64-bit bitmap."""
    return F.expr(f"bit_or(shiftleft(1L, int({value_col} & 63)))").alias("_bits")


def find_missing_ranges(frame: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Find each group's ranges of missing integers between 1 and its maximum ``value_col``.

    Returns ``group_col``, ``gap_start`` and ``gap_end``; both bounds are inclusive.
    """
    words = _pack_into_words(frame.where(F.col(value_col) >= 1), group_col, value_col)
    word_max = F.expr("_word * 64 + (length(bin(_bits)) - 1)")
    with_previous = with_adjacent_value(
        add_row_numbers(words, [group_col, "_word"], "_word_no").frame,
        "_word_no",
        F.struct(F.col(group_col).alias("owner"), word_max.alias("highest")),
        "_previous",
    )
    same_group = F.col("_previous.owner") == F.col(group_col)
    previous_max = F.when(same_group, F.col("_previous.highest")).otherwise(0)
    word_values = F.expr(
        "transform(filter(sequence(0, 63), bit -> getbit(_bits, bit) = 1), bit -> _word * 64 + bit)"
    )
    gap_candidates = with_previous.where(
        (F.col("_bits") != -1) | (previous_max != F.col("_word") * 64 - 1)
    ).select(
        group_col,
        F.array_prepend(word_values, previous_max).alias("lower"),
        word_values.alias("upper"),
    )
    return (
        gap_candidates.select(group_col, F.inline(F.arrays_zip("lower", "upper")))
        .where(F.col("upper") - F.col("lower") > 1)
        .select(
            group_col,
            (F.col("lower") + 1).alias("gap_start"),
            (F.col("upper") - 1).alias("gap_end"),
        )
    )


def _pack_into_words(frame: DataFrame, group_col: str, value_col: str) -> DataFrame:
    return frame.groupBy(group_col, word_index_column(value_col)).agg(
        bitmap_agg(value_col)
    )
