"""Parse table rows from archived SQL load scripts.

A scripts DataFrame has ``script_id``, ``file_name`` and ``script_text``. A script may span several rows of complete
statements, ordered by an optional ``part`` column. No SQL is executed. Regular expressions split the text into
statements, which are distributed across the cluster so that a long script is parsed in parallel, and then into
rows and values. Comments and byte-order marks outside string literals are treated as whitespace.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksheet import settings
from marksheet.functions.literals import literal_content, typed_content
from marksheet.functions.text import WHITE_SPACE_CLASS
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import (
    checkpoint,
    checkpoint_as_parquet,
    materialize,
)
from marksheet.operators.ordering import add_row_numbers, add_running_total
from marksheet.operators.reshape import union_all
from marksheet.schema.relational import TEXT, Table

# All quantifiers are possessive, which keeps matching linear and avoids stack overflows.
_SPACE = f"{WHITE_SPACE_CLASS}*+"
_NAME = r"\w++"
_TEXT = r"'(?:[^']++|'')*+'"
_NUMBER = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"
_VALUE = f"(?:{_TEXT}|{_NUMBER}|(?i:NULL))"


def _comma_separated_pattern(item: str) -> str:
    return f"{_SPACE}{item}{_SPACE}(?:,{_SPACE}{item}{_SPACE})*+"


_COMMENT = r"--[^\r\n]*+|/\*(?:[^*]++|\*(?!/))*+\*/|\x{FEFF}"
_CODE = r"[^';/\x{FEFF}-]++|'[^']*+'|-(?!-)|/(?!\*)"
_CODE_THEN_COMMENT = rf"\G((?:{_CODE}|;)*+)(?:{_COMMENT}|/\*(?s:.*+))"
_COMPLETE_STATEMENTS = (
    rf"\A(?:(?:{_CODE}|{_COMMENT})*+;)*+(?:{WHITE_SPACE_CLASS}|{_COMMENT})*+\z"
)
_STATEMENT = f"\\G{_SPACE}((?:[^';]++|'[^']*+'?+)++;?+|;)"
_COMMIT = rf"\A(?i:COMMIT){_SPACE};\z"
_INSERT = r"\A(?i:INSERT)\b"
_CONTAINS_INSERT = rf"(?i:INSERT{WHITE_SPACE_CLASS}++INTO)\b"
_INSERT_HEAD = rf"{_INSERT}{_SPACE}(?i:INTO)\b{_SPACE}({_NAME}){_SPACE}\(({_comma_separated_pattern(_NAME)})\){_SPACE}(?i:VALUES)"
_WELL_FORMED_INSERT = (
    _INSERT_HEAD
    + _comma_separated_pattern(rf"\({_comma_separated_pattern(_VALUE)}\)")
    + r";\z"
)
_VALUES_TUPLE = r"\((?:[^')]++|'[^']*+')*+\)"

# Files are read in chunks that end just before this delimiter.
_SPLIT_DELIMITER = "\nINSERT INTO "

# One prefix for each possible lexer state at a chunk boundary: between statements, in a statement,
# in a string literal, in a comment between statements, and in a comment inside a statement.
_LEXER_STATE_PREFIXES = ("", "x ", "' ", "/* ", "x /* ")
# The first matching pattern gives a text's end state. If none matches, it ends in the last state.
_END_STATE_PATTERNS = (
    _COMPLETE_STATEMENTS,
    rf"\A(?:{_CODE}|{_COMMENT}|;)*+\z",
    rf"\A(?:{_CODE}|{_COMMENT}|;)*+'",
    _COMPLETE_STATEMENTS.removesuffix(r"\z") + r"/\*",
)


class ParsedScripts(NamedTuple):
    """The result of parsing SQL scripts.

    ``placed_tables`` holds the rows of all accepted scripts, each with its ``script_id`` and its position in the
    script (``place``). ``refused`` lists the rejected scripts with a ``reason``, and ``unfit_cells`` the values
    set to null because they do not fit their column type. ``statements`` summarizes all scripts: ``table_name``
    and ``row_count`` for an INSERT, and the statement text in ``other`` for anything else.
    """

    placed_tables: dict[str, DataFrame]
    refused: DataFrame
    unfit_cells: DataFrame
    statements: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: df.drop("place") for name, df in self.placed_tables.items()}


def read_script_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read UTF-8 scripts and assign IDs in file name order. A folder's ``part-*`` files form one script.

    Each file is read in parallel, with roughly one INSERT per row, provided INSERTs are uppercase and start a line.
    If such a line is inside a string literal or a comment, the row extends to the next split between statements.
    """
    path = F.col("_metadata.file_path")
    position = F.struct(
        path, "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    chunks = checkpoint_as_parquet(
        spark.read.text(list(paths), lineSep=_SPLIT_DELIMITER).select(
            path.alias("path"), position.alias("place"), "value"
        )
    )
    files = checkpoint(
        chunks.groupBy(
            "path", F.regexp_replace("path", r"/part-\d[^/]*\z", "").alias("file_name")
        ).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    script_ids = add_row_numbers(
        files.select("file_name").distinct(), ["file_name"], "script_id"
    )
    # A file's first chunk continues the script's most recent chunk that started at a delimiter.
    script_window = Window.partitionBy("file_name").orderBy("path")
    last_split = F.max(F.when(F.col("last") > F.col("first"), F.col("last")))
    continued_part = F.coalesce(
        last_split.over(script_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("first").over(script_window),
    )
    files = lookup(
        files.withColumn("continued", continued_part),
        script_ids,
        ["file_name"],
        may_be_skewed=False,
    )

    is_first_chunk = F.col("place") == F.col("first")
    parts = checkpoint(
        _concat_chunks(
            lookup(chunks, files, ["path"]),
            F.when(is_first_chunk, F.col("continued")).otherwise(F.col("place")),
            F.when(is_first_chunk, F.col("value")).otherwise(
                F.concat(F.lit(_SPLIT_DELIMITER), "value")
            ),
        )
    )
    incomplete_parts = parts.where(~F.col("script_text").rlike(_COMPLETE_STATEMENTS))
    ids_to_repair = materialize(incomplete_parts.select("script_id").distinct())
    if not ids_to_repair.rows:
        return parts
    first_parts = files.groupBy("script_id").agg(F.min("first").alias("opening"))
    return _merge_split_statements(
        parts,
        lookup(
            first_parts, ids_to_repair, ["script_id"], how="semi", may_be_skewed=False
        ),
    )


def parse_scripts(scripts: DataFrame, model: Sequence[Table]) -> ParsedScripts:
    """Parse the rows that the scripts insert into the model's tables.

    Each script is accepted or rejected as a whole. It is rejected if it does not end in COMMIT, or if any INSERT
    is malformed or does not start a statement. Columns omitted from an INSERT are null.
    """
    records = checkpoint(_parse_statements(_split_statements(scripts), model))
    is_statement_start = F.zeroifnull("place.row_no") == 0
    ends_with_commit = F.max_by("other", "place").rlike(_COMMIT)
    rejected = materialize(
        records.where(is_statement_start | F.col("malformed"))
        .groupBy("script_id", "file_name")
        .agg(
            F.when(ends_with_commit, F.when(F.bool_or("malformed"), "malformed_insert"))
            .otherwise("no_commit")
            .alias("reason")
        )
        .where(F.isnotnull("reason"))
    )
    accepted = lookup(records, rejected.select("script_id"), ["script_id"], how="anti")
    tables, invalid_cells = {}, []
    for table in model:
        table_df = accepted.where(F.col("table_name") == table.name)
        cells = {
            field: F.get("cells", index) for index, field in enumerate(table.fields)
        }
        typed = {
            field: typed_content(cell, field.type) for field, cell in cells.items()
        }
        tables[table.name] = table_df.select(
            "script_id", "place", *(typed[field].alias(field.name) for field in cells)
        )
        failed_casts = (
            F.when(typed[field].isNull(), cell).alias(field.name)
            for field, cell in cells.items()
            if field.type != TEXT
        )
        id_columns = ["script_id", "table_name"]
        invalid_cells.append(
            table_df.select(*id_columns, *failed_casts)
            .unpivot(id_columns, None, "column_name", "value")
            .dropna(subset="value")
        )
    statements = records.where(is_statement_start).select(
        "script_id", "place", "table_name", "row_count", "other"
    )
    return ParsedScripts(tables, rejected.frame, union_all(invalid_cells), statements)


def _concat_chunks(chunks: DataFrame, part: Column, text: Column) -> DataFrame:
    ordered_texts = F.sort_array(F.collect_list(F.struct("place", text.alias("text"))))[
        "text"
    ]
    return chunks.groupBy("script_id", "file_name", part.alias("part")).agg(
        F.array_join(ordered_texts, "").alias("script_text")
    )


def _merge_split_statements(parts: DataFrame, first_parts: DataFrame) -> DataFrame:
    """Merge parts that were split inside a statement or comment, for the scripts in ``first_parts``."""
    keys = ["script_id", "part"]
    # Reset the lexer state at the start of each script, regardless of how the previous one ended.
    has_previous = F.col("part") != F.col("opening")
    prefixed_texts = (
        F.concat(F.when(has_previous, prefix).otherwise(""), "script_text")
        for prefix in _LEXER_STATE_PREFIXES
    )
    transitions = lookup(parts, first_parts, ["script_id"], how="inner").select(
        *keys,
        has_previous.alias("follows"),
        F.array(*map(_lexer_end_state, prefixed_texts)).alias("move"),
    )
    is_continuation = F.col("follows") & (F.col("state") != 0)
    fragments = checkpoint(
        _with_lexer_states(checkpoint(transitions), keys).where(
            is_continuation | (F.get("move", "state") != 0)
        )
    )
    start_flag = (~is_continuation).cast("int")
    spans = add_running_total(fragments, keys, start_flag, "earlier").frame
    spans = materialize(
        spans.select(
            *keys,
            F.min("part")
            .over(Window.partitionBy(start_flag + F.col("earlier")))
            .alias("to"),
        )
    )
    chunks = lookup(
        parts, spans, keys, how="inner", may_be_skewed=False
    ).withColumnRenamed("part", "place")
    complete_parts = lookup(parts, spans, keys, how="anti", may_be_skewed=False)
    return union_all(
        [complete_parts, _concat_chunks(chunks, F.col("to"), F.col("script_text"))]
    )


def _lexer_end_state(text: Column) -> Column:
    matches = (
        F.when(text.rlike(pattern), state)
        for state, pattern in enumerate(_END_STATE_PATTERNS)
    )
    return F.coalesce(*matches, F.lit(len(_END_STATE_PATTERNS)))


def _with_lexer_states(transitions: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each chunk's starting lexer ``state``. A chunk's ``move`` array maps start states to end states.

    Chunks are processed in blocks of bounded size. Only one transition per block is collected to chain them.
    """

    def compose_transition(states: Column, chunk: Column) -> Column:
        return F.transform(states, lambda state: F.get(chunk["move"], state))

    def append_next_state(states: Column, chunk: Column) -> Column:
        return F.concat(states, F.array(F.get(chunk["move"], F.element_at(states, -1))))

    block_id = F.expr(
        f"int((piece_no - 1) div {settings.get_hot_key_threshold(transitions.sparkSession)})"
    )
    blocks = checkpoint(
        add_row_numbers(transitions, order_by, "piece_no")
        .frame.groupBy(block_id.alias("run"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("piece_no", *transitions.columns))
            ).alias("pieces")
        )
    )
    identity = F.lit(list(range(len(_LEXER_STATE_PREFIXES)))).cast("array<int>")
    block_transitions = sorted(
        blocks.select(
            "run", F.aggregate("pieces", identity, compose_transition).alias("move")
        ).collect()
    )
    block_start_states = accumulate(
        block_transitions, lambda state, block: block.move[state], initial=0
    )
    initial_state = F.array(
        F.get(F.expr(f"array({', '.join(map(str, block_start_states))})"), "run")
    )
    states = F.slice(
        F.aggregate("pieces", initial_state, append_next_state), 1, F.size("pieces")
    )
    return blocks.select(
        F.inline(F.arrays_zip("pieces", states.alias("state")))
    ).select("pieces.*", "state")


def _split_statements(scripts: DataFrame) -> DataFrame:
    """Split scripts into one row per ``statement``. Text with no statements yields one null statement."""
    code = F.regexp_replace("script_text", _CODE_THEN_COMMENT, "$1 ")
    exploded = F.posexplode_outer(
        F.regexp_extract_all(code, F.lit(_STATEMENT), 1)
    ).alias("statement_no", "statement")
    if "part" in scripts.columns:
        return scripts.select("script_id", "file_name", "part", exploded)
    statements = scripts.select(
        "script_id", "file_name", F.lit(0).alias("part"), exploded
    )
    return statements.repartition("script_id", "statement_no")


def _parse_statements(statements: DataFrame, model: Sequence[Table]) -> DataFrame:
    """Return one record per inserted row, with ``cells`` in schema order, and one per remaining statement."""
    statement = F.col("statement")
    is_insert = statement.rlike(_INSERT)
    columns_by_table = F.create_map(
        *(F.lit(item) for table in model for item in (table.name, table.columns))
    )
    column_list = F.lower(F.regexp_extract(statement, _INSERT_HEAD, 2))
    classified = statements.withColumns(
        {
            "table_name": F.when(
                is_insert, F.lower(F.regexp_extract(statement, _INSERT_HEAD, 1))
            ),
            "columns": F.regexp_extract_all(column_list, F.lit(_NAME), 0),
            "other": F.when(~is_insert, statement),
            "malformed": F.when(
                is_insert, ~statement.rlike(_WELL_FORMED_INSERT)
            ).otherwise(F.regexp_replace(statement, _TEXT, "").rlike(_CONTAINS_INSERT)),
        }
    )
    after_columns = F.substr(statement, F.instr(statement, ")"))
    tuples = F.when(
        is_insert & ~F.col("malformed"),
        F.regexp_extract_all(after_columns, F.lit(_VALUES_TUPLE), 0),
    )
    column_indices = F.transform(
        F.try_element_at(columns_by_table, "table_name"),
        lambda name: F.array_position("columns", name).cast("int") - 1,
    )
    rows = (
        classified.withColumns(
            {"places": column_indices, "width": F.size("columns"), "tuples": tuples}
        )
        .withColumn("row_count", F.array_size("tuples"))
        .select("*", F.posexplode_outer("tuples").alias("row_no", "tuple"))
        .withColumn("literals", F.regexp_extract_all("tuple", F.lit(_VALUE), 0))
    )
    return rows.select(
        "script_id",
        "file_name",
        F.struct("part", "statement_no", "row_no").alias("place"),
        "table_name",
        "row_count",
        "other",
        (F.col("malformed") | (F.array_size("literals") != F.col("width"))).alias(
            "malformed"
        ),
        F.transform(
            "places", lambda index: literal_content(F.get("literals", index))
        ).alias("cells"),
    )
