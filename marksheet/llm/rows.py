"""Helpers for building document keys and passing input columns through operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOCUMENT_KEY_COLUMNS = ("owner", "text_key")

_NULL_ID_SENTINEL = 2**63 - 1


def build_document_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``, which are never null and define the document sort order.

    Null ids sort last. Different texts with the same id are distinct documents, ordered by hash.
    """
    doc_id = F.col(id_column).cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("owner"),
        F.xxhash64(text_column, doc_id.isNull(), F.isnull(text_column)).alias(
            "text_key"
        ),
    ]


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary")


def sanitize_text(text_column: str) -> Column:
    """Replace null with an empty string and malformed bytes with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(F.col(text_column), F.lit("")))


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(is_finite, F.lit(False))


def nest_input_columns(frame: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    return frame.select(F.struct("*").alias("row"), *extra_columns)


def unnest_input_columns(frame: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``outputs``, replacing any input columns of the same names."""
    structs_df = frame.select(
        "row",
        F.struct(*(value.alias(name) for name, value in outputs.items())).alias(
            "outputs"
        ),
    )
    # The qualifier keeps a nested input column named "row" from being mistaken for the struct.
    columns = {
        name.lower(): F.col(f"_stowed.{field.name}").getField(name).alias(name)
        for field in structs_df.schema
        for name in field.dataType.names
    }
    return structs_df.alias("_stowed").select(*columns.values())


def deduplicate_by_document_key(nested_df: DataFrame) -> DataFrame:
    """Keep the first row per document key, ordered by ``row`` as JSON. Tasks deduplicate locally before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(F.to_json("row"))
    )
    return nested_df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / 2**53


def bounded_sample(
    frame: DataFrame,
    sample_hash: Column,
    row_count: int,
    max_rows: int,
    distinct: bool = False,
) -> DataFrame:
    """Sample at most ``max_rows`` of roughly ``row_count`` rows for model fitting, using the 64-bit ``sample_hash``.

    A pre-filter keeps about twice ``max_rows``, so the final sort stays small regardless of input size.
    """
    candidates = frame.where(
        hash_to_unit_interval(sample_hash) < 2 * max_rows / max(row_count, 1)
    )
    return (
        (candidates.distinct() if distinct else candidates)
        .orderBy(hash_to_unit_interval(sample_hash))
        .limit(max_rows)
    )
