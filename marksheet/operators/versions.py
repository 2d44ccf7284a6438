"""Build a version history with validity intervals (SCD Type 2) from a full-row change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marksheet.operators.joins import find_hot_keys, lookup
from marksheet.operators.materialize import materialize
from marksheet.operators.ordering import add_row_numbers, with_adjacent_value
from marksheet.operators.reshape import union_all


def build_version_history(
    change_log: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per change of a key's ``value_cols``, with ``version_no``, ``valid_from`` and ``valid_to``.

    Keys must not be null. ``order_by`` must be unique within a key and begin with the change
    timestamp. A row that repeats the previous values does not start a new version. Regular keys
    use a single window; the history of a hot key is distributed across many tasks.
    """
    change_log = change_log.select(*keys, *order_by, *value_cols)
    hot_keys = materialize(find_hot_keys(change_log, keys).drop("count"))
    if hot_keys.rows == 0:
        histories = [_versions_by_window(change_log, keys, order_by, value_cols)]
    else:
        histories = [
            _versions_by_window(
                lookup(change_log, hot_keys, keys, how="anti"),
                keys,
                order_by,
                value_cols,
            ),
            _versions_by_global_row_number(
                lookup(change_log, hot_keys, keys, how="semi"),
                keys,
                order_by,
                value_cols,
            ),
        ]
    output_cols = [
        *keys,
        F.col("version_no").cast("bigint"),
        F.col(order_by[0]).alias("valid_from"),
        "valid_to",
        *value_cols,
    ]
    return union_all(history.select(*output_cols) for history in histories)


def _versions_by_window(
    change_log: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    state = F.struct(*value_cols)
    return (
        change_log.withColumn("_repeats", state.eqNullSafe(F.lag(state).over(window)))
        .where(~F.col("_repeats"))
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "valid_to": F.lead(order_by[0]).over(window),
            }
        )
    )


def _versions_by_global_row_number(
    change_log: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    state = F.struct(*keys, *value_cols)
    changes = add_row_numbers(change_log, [*keys, *order_by], "_change_no").frame
    version_starts = (
        with_adjacent_value(changes, "_change_no", state, "_previous")
        .where(~state.eqNullSafe(F.col("_previous")))
        .drop("_previous")
    )
    numbered = add_row_numbers(version_starts, ["_change_no"], "_start_no").frame
    key_bounds = numbered.groupBy(*keys).agg(
        F.min("_start_no").alias("_first"), F.max("_start_no").alias("_last")
    )
    with_next = with_adjacent_value(
        numbered, "_start_no", F.col(order_by[0]), "_next", following=True
    )
    return lookup(with_next, key_bounds, keys).withColumns(
        {
            "version_no": F.col("_start_no") - F.col("_first") + 1,
            "valid_to": F.when(F.col("_start_no") < F.col("_last"), F.col("_next")),
        }
    )
