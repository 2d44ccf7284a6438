"""A stateful operator that emits a changelog of each key's latest value.

Spark's built-in aggregations emit a key's new value but not the previous one, which running totals need to
retract. This operator keeps each key's latest value in the state store. One stateful Python call costs as
much as processing hundreds of keys, so keys are hashed into groups that share a state entry. A batch accesses
only the groups that contain its keys.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_MIN_LONG = -(2**63)
_EDIT_COLUMNS = ("key", "time", "sequence", "value")
_STATE_SCHEMA = (
    "key array<string>, time array<long>, sequence array<long>, value array<string>"
)


def track_latest_value_changes(
    stream: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    sequence: Column,
    values: Sequence[str],
    num_groups: int = 8_192,
) -> DataFrame:
    """Emit ``values`` with a ``sign``: 1 when they become a key's latest, and -1 when they are superseded.

    Rows are ordered by the ``event_time`` timestamp, nulls first, and then by the integer ``sequence``. Keys must
    not be null. Each task deduplicates its rows before the shuffle to reduce skew from hot keys.

    ``num_groups`` does not affect results, but must stay the same for the lifetime of a checkpoint. A group's state
    is read and written in full, so use enough groups to limit each to a few thousand keys.
    """
    edits = stream.select(
        F.pmod(F.xxhash64(*keys), F.lit(num_groups)).alias("group"),
        F.to_json(F.struct(*keys)).alias("key"),
        F.coalesce(F.unix_micros(event_time), F.lit(_MIN_LONG)).alias("time"),
        F.coalesce(sequence, F.lit(_MIN_LONG)).alias("sequence"),
        F.to_json(F.struct(*values)).alias("value"),
    )

    def deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            yield chunk.sort_values(["time", "sequence"]).drop_duplicates(
                "key", keep="last"
            )

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = {edit[0]: edit for edit in zip(*state.getOption or (), strict=True)}
        incoming = {}
        for chunk in chunks:
            for edit in zip(
                *(chunk[name].tolist() for name in _EDIT_COLUMNS), strict=True
            ):
                incoming[edit[0]] = max(edit, incoming.get(edit[0], edit))
        updates = {
            key: edit
            for key, edit in incoming.items()
            if key not in stored or edit[:3] > stored[key][:3]
        }
        if updates:
            state.update(
                tuple(map(list, zip(*(stored | updates).values(), strict=True)))
            )
        if changed_keys := [
            key
            for key, edit in updates.items()
            if key not in stored or edit[3] != stored[key][3]
        ]:
            added = [updates[key][3] for key in changed_keys]
            retracted = [stored[key][3] for key in changed_keys if key in stored]
            yield pd.DataFrame(
                {
                    "value": added + retracted,
                    "sign": [1] * len(added) + [-1] * len(retracted),
                }
            )

    changelog = (
        edits.mapInPandas(deduplicate_chunks, edits.schema)
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            "value string, sign long",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changelog.withColumn(
        "value", F.from_json("value", stream.select(*values).schema)
    ).select("value.*", "sign")
