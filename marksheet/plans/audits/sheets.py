"""Audits of sheet entries: conflicting values a load would silently drop, spelling variants and key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import sum_if
from marksheet.functions.text import normalized_text_key, strip_leading_zeros
from marksheet.operators.counts import value_counts
from marksheet.operators.edit_distance import fuzzy_match_names
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint
from marksheet.operators.reshape import union_all
from marksheet.schema.sheet import ENTRY_NAMES, PAPERS, POSITION_COLUMNS

_SCHOOL_COLUMNS = ("unitate_sirues", "mediu_candidat")
_CANDIDATE_COLUMNS = (
    "sex",
    "forma_de_invatamant",
    "clasa",
    "promotie",
    "limba_moderna",
    "unitate_siiir",
    "specializare",
    "profil",
    "fileira",
)
_NAME_COLUMNS = ("specializare", *(f"subiect_{paper}" for paper in PAPERS))
_KEY_COLUMNS = ("cod_unic_candidat", "unitate_siiir", "specializare", "clasa")


def find_first_row_conflicts(entries: DataFrame) -> DataFrame:
    """Find school and candidate attributes where later rows conflict with the first row."""
    schools = _count_variants(
        entries.dropna(subset="siiir_code"), "siiir_code", _SCHOOL_COLUMNS
    )
    # One sheet stores this code as a number, so a difference in leading zeros is not a conflict.
    schools = schools.withColumn(
        "unitate_sirues", strip_leading_zeros("unitate_sirues")
    )

    # Most candidates have the same attributes on every row. A hash finds the others without shuffling text.
    row_hash = F.xxhash64(
        *(F.coalesce(ENTRY_NAMES[name], F.lit("")) for name in _CANDIDATE_COLUMNS)
    )
    candidate_flags = entries.groupBy("candidate_id").agg(
        (F.min(row_hash) != F.max(row_hash)).alias("varies")
    )
    inconsistent_entries = lookup(
        entries,
        candidate_flags.where("varies").drop("varies"),
        ["candidate_id"],
        how="semi",
    )
    candidates = _count_variants(
        inconsistent_entries, "candidate_id", _CANDIDATE_COLUMNS
    )
    return union_all(
        [_find_conflicts(schools, "school"), _find_conflicts(candidates, "candidate")]
    )


def find_spelling_variants(entries: DataFrame) -> DataFrame:
    """Find names that differ from another only in accents, case, quotes or spacing.

    Each is returned with its ``row_count`` and the ``preferred`` (most frequent) spelling.
    """
    spellings = checkpoint(
        _unpivot_cells(entries, _NAME_COLUMNS, "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("family", normalized_text_key("spelling"))
    )
    variant_groups = (
        spellings.groupBy("column_name", "family")
        .agg(
            _most_frequent("spelling", "row_count").alias("preferred"),
            F.count("*").alias("size"),
        )
        .where(F.col("size") > 1)
    )
    return lookup(
        spellings, variant_groups, ["column_name", "family"], how="inner"
    ).select("column_name", "spelling", "row_count", "preferred")


def find_misspelt_specializations(
    entries: DataFrame, specializations: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Fuzzy-match each unknown specialization name to the closest stored name."""
    name_col = "specialization_name"
    known_names = specializations.select(name_col).distinct()
    unknown_names = value_counts(
        entries.dropna(subset=name_col), name_col, "row_count"
    ).join(known_names, name_col, "anti")
    matches = fuzzy_match_names(unknown_names, name_col, known_names, max_distance)
    return matches.toDF("sheet_name", "row_count", "stored_name", "distance")


def find_frequent_keys(entries: DataFrame, inverse_support: int = 1250) -> DataFrame:
    """Find key values that occur in at least ``1 / inverse_support`` of the rows, with their row counts.

    A fixed-size frequent-items sketch per column selects the values to count. Only those are
    counted, so the many rare values are never shuffled.
    """
    keys = entries.select(*_alias_to_sheet_names(_KEY_COLUMNS))
    sketch = keys.stat.freqItems(_KEY_COLUMNS, support=1 / (2 * inverse_support)).toDF(
        *_KEY_COLUMNS
    )
    frequent_items = sketch.unpivot([], None, "column_name", "values").select(
        "column_name", F.explode("values").alias("key_value")
    )
    return (
        _unpivot_cells(entries, _KEY_COLUMNS, "key_value")
        .transform(lookup, frequent_items, ["column_name", "key_value"], how="semi")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .where(
            F.col("estimated_rows") * inverse_support
            >= entries.agg(F.count("*")).scalar()
        )
    )


def _alias_to_sheet_names(columns: tuple[str, ...]) -> list[Column]:
    return [F.col(ENTRY_NAMES[name]).cast("string").alias(name) for name in columns]


def _unpivot_cells(
    entries: DataFrame, columns: tuple[str, ...], value_col: str
) -> DataFrame:
    """Unpivot sheet columns into ``column_name`` and a string ``value_col``, dropping nulls."""
    cells = entries.select(*_alias_to_sheet_names(columns)).unpivot(
        [], None, "column_name", value_col
    )
    return cells.where(F.isnotnull(value_col))


def _most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
    )[value_col]


def _count_variants(
    entries: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    """Return the distinct value combinations per ``key`` and source, with their row count and first position."""
    source_col, row_col = POSITION_COLUMNS
    return entries.groupBy(
        F.col(key).alias("key"), source_col, *_alias_to_sheet_names(columns)
    ).agg(F.count("*").alias("rows"), F.min(row_col).alias(row_col))


def _find_conflicts(variants: DataFrame, entity: str) -> DataFrame:
    by_value = (
        variants.unpivot(
            ["key", "rows", *POSITION_COLUMNS], None, "column_name", "value"
        )
        .groupBy("key", "column_name", "value")
        .agg(
            F.sum("rows").alias("rows"),
            F.min(F.struct(*POSITION_COLUMNS)).alias("position"),
        )
    )
    by_column = by_value.groupBy("key", "column_name").agg(
        F.min_by(F.struct("value", "rows"), "position").alias("kept"),
        _most_frequent("value", "rows").alias("usual_value"),
        sum_if(F.isnotnull("value"), "rows").alias("filled"),
    )
    matching_count = F.when(F.isnull("kept.value"), 0).otherwise(F.col("kept.rows"))
    return by_column.select(
        F.lit(entity).alias("entity"),
        F.col("key").cast("string").alias("entity_key"),
        "column_name",
        F.col("kept.value").alias("kept_value"),
        "usual_value",
        (F.col("filled") - matching_count).alias("differing_rows"),
    ).where(F.col("differing_rows") > 0)
