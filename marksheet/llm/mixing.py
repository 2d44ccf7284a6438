"""Mixes sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its shuffled documents, repeated once per allowed epoch. An entry's virtual finish
time is its source's cumulative word count through that entry, divided by the source's target. Sorting all
entries by finish time interleaves the sources proportionally in every prefix, and the mix is the prefix that
fits the budget.

Only DataFrame functions are used. Running totals come from range sorts, never from a window per source, so a
source of any size is spread over all tasks. Document text is only joined back when the mix is written out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    deduplicate_by_document_key,
    nest_input_columns,
    unnest_input_columns,
)
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint, materialize
from marksheet.operators.ordering import add_row_numbers, add_running_total

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_column: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.zeroifnull(F.regexp_count(text_column, F.lit(r"\S+"))).cast("long")


class CorpusMix:
    """A weighted mix of ``documents``, available as a sampling report or as the sampled rows.

    ``weights`` maps source names to weights; unlisted sources get 0. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. ``budget`` times the total word count is allocated by weight.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed. A source's
    sampled word count is within about one document of its target. Results are deterministic for a given ``seed``.

    Null is treated as a separate source. Documents with null or blank text have size 0 and are never sampled.
    Documents are never truncated, whatever their length. The integer ids may be null or duplicated, and every row
    counts as a document. Ties in finish time are broken by source. Empty input produces an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        *,
        budget: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        values = weights.values() if isinstance(weights, Mapping) else weights
        if not values or min(values) < 0 or budget < 0 or max_epochs < 1:
            raise ValueError(
                "A mix needs weights and a budget that are not negative, and at least one epoch"
            )
        owner, text_key = build_document_key(id_column, text_column)
        source = F.col(source_column).cast("string")
        self._rows = nest_input_columns(
            documents,
            owner,
            F.xxhash64(text_key, source, source.isNull()).alias("text_key"),
        )
        document_sizes = self._rows.select(
            *DOCUMENT_KEY_COLUMNS,
            F.col(f"row.{id_column}").alias("doc_id"),
            F.col(f"row.{source_column}").cast("string").alias("source"),
            word_count(f"row.{text_column}").alias("size"),
        )
        self._entries = _build_sampling_schedule(
            checkpoint(document_sizes), weights, budget, max_epochs, seed
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        report_columns = ["doc_id", "size", "source_size", "target"]
        sampled_words = F.sum(F.when(F.col("is_taken"), F.col("size")).otherwise(0))
        per_document = self._entries.groupBy("number", "source", *report_columns).agg(
            sampled_words.alias("taken")
        )
        return per_document.select(*report_columns, "taken", "source")

    def documents(self, position: str | None = None) -> DataFrame:
        """Return the input rows in mix order, once for each time they are sampled.

        If ``position`` is given, a column of that name holds the number of words before each row. Rows with the
        same id, text and source all use a single representative row.
        """
        samples = self._entries.where("is_taken").select(
            *DOCUMENT_KEY_COLUMNS, "position"
        )
        duplicate_keys = materialize(
            self._entries.where("epoch = 0")
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .count()
            .where("count > 1")
            .drop("count")
        )
        unique_rows = (
            lookup(self._rows, duplicate_keys, DOCUMENT_KEY_COLUMNS, how="anti")
            if duplicate_keys.rows
            else self._rows
        )
        mixed = lookup(
            unique_rows, samples, DOCUMENT_KEY_COLUMNS, how="inner", may_be_skewed=False
        )
        if duplicate_keys.rows:
            deduplicated = deduplicate_by_document_key(
                lookup(self._rows, duplicate_keys, DOCUMENT_KEY_COLUMNS, how="semi")
            )
            mixed = mixed.unionByName(
                lookup(samples, deduplicated, DOCUMENT_KEY_COLUMNS, how="inner")
            )
        return unnest_input_columns(
            mixed.orderBy("position"),
            **({position: F.col("position")} if position else {}),
        )


def _build_sampling_schedule(
    document_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Build one entry per document and epoch, with its queue ``position`` and an ``is_taken`` flag."""
    size = F.col("size")
    sort_keys = [
        "source",
        F.xxhash64(F.lit(seed), *DOCUMENT_KEY_COLUMNS),
        *DOCUMENT_KEY_COLUMNS,
    ]
    ordered = checkpoint(
        add_running_total(document_sizes, sort_keys, size, "before").frame.withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    sources = ordered.groupBy("source").agg(
        F.min("before").alias("source_start"), F.sum(size).alias("source_size")
    )
    targets, word_budget = _allocate_budget(
        _with_weights(sources, weights), budget, max_epochs
    )

    cumulative_words = (
        F.col("epoch") * F.col("source_size")
        + F.col("before")
        - F.col("source_start")
        + size
    )
    entries = (
        lookup(ordered, targets, ["source"], match_nulls=True)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("finish", F.try_divide(cumulative_words, "target"))
    )
    queue = add_running_total(
        entries, [F.asc_nulls_last("finish"), "before"], size, "position"
    ).frame
    is_taken = (
        (size > 0) & F.isnotnull("finish") & (F.col("position") + size <= word_budget)
    )
    return queue.withColumn("is_taken", is_taken)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, Mapping):
        numbered = add_row_numbers(
            sources, [F.asc_nulls_last("source")], "turn", after=-1
        ).frame
        weight = F.get(
            F.lit([float(value) for value in weights]),
            (F.col("turn") % len(weights)).cast("int"),
        )
        return numbered.withColumn("weight", weight).drop("turn")
    named_weights = {
        name: float(value) for name, value in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        F.try_element_at(weight_map, "source")
    )
    return checkpoint(sources.withColumn("weight", F.zeroifnull(weight)))


def _allocate_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return the sources with a ``target`` column added, and the total word budget of the mix.

    Each iteration caps the sources that exceed their limit and redistributes the remaining budget to the others.
    """
    limit = max_epochs * F.col("source_size")
    weight = F.col("weight")
    word_budget = round(budget * (sources.agg(F.sum("source_size")).first()[0] or 0))
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > limit
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, limit))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (word_budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(limit.cast("double"), weight * words_per_weight)
    return sources.withColumn("target", target).drop("weight"), (
        word_budget if uncapped_weight else capped_words
    )
