"""Tests for writing and parsing SQL scripts. The malformed scripts are synthetic."""

import sqlite3

import pytest
from pyspark.sql import functions as F
from marksheet.schema.tables import EXAM_RESULTS, DATA_MODEL
from marksheet.sources.scripts import parse_scripts, read_script_files
from tests.builders import frame
from tests.compare import collect_sorted_tuples


def make_numbered_rows(spark, table, num_rows: int):
    columns = [F.col("id").cast(field.type).alias(field.name) for field in table.fields]
    return spark.range(1, num_rows + 1).repartition(3).select(*columns)


def restore_from_scripts(spark, *scripts: str):
    rows = (
        (script_id, f"{script_id}.sql", script)
        for script_id, script in enumerate(scripts)
    )
    return parse_scripts(
        frame(spark, "script_id bigint, file_name string, script_text string", *rows),
        DATA_MODEL,
    )


def test_parses_all_inserts_despite_comments_and_byte_order_mark(spark, tmp_path):
    insert = "INSERT INTO schools (school_id, siiir_code) VALUES"
    script = (
        f"\N{BYTE ORDER MARK}{insert} (1, '-- a');\n-- don't; stop\n"
        f"{insert} (2, /* it's; */ '/* b'), -- two\n(-3, 'c');"
        f"\n{insert} (4, ';\n{insert}');/*\n{insert} (9, 'no');\n*/\n{insert} (5, 'e');\nCOMMIT; -- done"
    )
    (tmp_path / "commented.sql").write_text(script, encoding="utf-8")
    expected = [(-3, "c"), (1, "-- a"), (2, "/* b"), (4, f";\n{insert}"), (5, "e")]
    for archive in (
        restore_from_scripts(spark, script),
        parse_scripts(read_script_files(spark, str(tmp_path)), DATA_MODEL),
    ):
        assert (
            collect_sorted_tuples(archive.tables["schools"], "school_id", "siiir_code")
            == expected
        )


@pytest.mark.parametrize("session", ["spark", "stretched_spark"])
def test_spurious_splits_merge_only_up_to_next_statement_boundary(
    request, session, tmp_path
):
    insert = "\nINSERT INTO schools (school_id, siiir_code) VALUES"
    simple_sql = f"{insert} (1, 'a');"
    edge_cases = [
        f"{insert} (2, 'it''s;{insert} (0, ''/*'');{insert} -- ');",
        f"{insert} (3, 'b'); /* don't{simple_sql}{simple_sql} */ -- it's /*",
        f"{insert} (4, /* '{simple_sql} */ '*/{insert}');",
        f"{insert} (5, 'no semicolon') /*{simple_sql} */{simple_sql}",
    ]
    scripts = [
        [
            f"/*{simple_sql} */",
            *(part for statement in edge_cases for part in (statement, simple_sql)),
            *edge_cases,
            f"{simple_sql}\nCOMMIT;",
        ],
        ["BEGIN;", simple_sql, f"{insert} (6, 'cut off{insert}"],
        [
            "BEGIN;",
            simple_sql,
            edge_cases[0],
            simple_sql,
            f"{simple_sql} /* never closed{simple_sql}",
        ],
        ["BEGIN;", simple_sql, simple_sql],
    ]
    for index, parts in enumerate(scripts):
        (tmp_path / f"{index}.sql").write_text("".join(parts), encoding="utf-8")
    actual = (
        read_script_files(request.getfixturevalue(session), str(tmp_path))
        .orderBy("script_id", "part")
        .collect()
    )
    expected = [
        (script_id, part)
        for script_id, parts in enumerate(scripts, 1)
        for part in parts
    ]
    assert [(row.script_id, row.script_text) for row in actual] == expected


def test_type_mismatches_are_reported(spark):
    archive = restore_from_scripts(
        spark,
        "INSERT INTO exam_results (candidate_id, grade_ea) VALUES ('abc', NULL), (1.5, 2); COMMIT;",
    )
    assert collect_sorted_tuples(archive.unfit_cells) == [
        (0, "exam_results", "candidate_id", value) for value in ("1.5", "abc")
    ]


def test_string_literals_are_preserved(spark):
    values = [
        "a;b",
        "),(",
        "line\nbreak\r\n",
        "-- no comment",
        "NULL",
        "COMMIT;",
        "back\\",
        "it's",
        "",
        "'",
        " ",
    ]
    values.append("';" * 100_000)
    values_sql = ", ".join(
        "({}, '{}')".format(school_id, value.replace("'", "''"))
        for school_id, value in enumerate(values)
    )
    archive = restore_from_scripts(
        spark,
        f"INSERT INTO schools (school_id, siiir_code) VALUES {values_sql}; COMMIT;",
    )
    assert collect_sorted_tuples(
        archive.tables["schools"], "school_id", "siiir_code"
    ) == list(enumerate(values))


def test_parser_accepts_any_case_whitespace_and_column_order(spark):
    archive = restore_from_scripts(
        spark,
        "create table t (x);;insert\tinto EXAM_Results(Grade_EA,exam_result_id , other,exam_session)values"
        "(-.5,12.0,1,null),( 1E-4 , 9007199254740993,NULL,2024 ) ;INSERT INTO t (x) VALUES (1);\ncommit ;\n\n",
    )
    results_df = archive.tables["exam_results"]
    assert (
        results_df.drop("script_id").schema.simpleString()
        == EXAM_RESULTS.schema.simpleString()
    )
    assert collect_sorted_tuples(
        results_df, "exam_result_id", "grade_ea", "exam_session", "candidate_id"
    ) == [
        (12, -0.5, None, None),
        (9007199254740993, 0.0001, "2024", None),
    ]


def test_script_load_is_atomic(spark):
    valid_sql = "INSERT INTO schools (school_id, siiir_code) VALUES (1, 'a');"
    insert = "INSERT INTO candidates (candidate_id, class) VALUES"
    reason_by_suffix = {
        "": "no_commit",
        "COMMIT": "no_commit",
        "COMMIT; SELECT 1;": "no_commit",
        f"{insert} (1, 'cut off; COMMIT;": "no_commit",
        f"{insert} (1, 'a') COMMIT;": "no_commit",
        f"{insert} (1, 'a'), (2); COMMIT;": "malformed_insert",
        f"{insert} (1, upper('a')); COMMIT;": "malformed_insert",
        f"{insert} (1, 'a') (2, 'b'); COMMIT;": "malformed_insert",
        f"{insert}; COMMIT;": "malformed_insert",
        "INSERT INTO candidates VALUES (1); COMMIT;": "malformed_insert",
        f"# no comment in SQL\n{insert} (1, 'a'); COMMIT;": "malformed_insert",
        f"/* never closed; {insert} (1, 'a'); COMMIT;": "no_commit",
        "-- COMMIT;": "no_commit",
    }
    archive = restore_from_scripts(
        spark,
        valid_sql + "COMMIT;",
        *(valid_sql + suffix for suffix in reason_by_suffix),
        "",
    )
    assert collect_sorted_tuples(archive.refused, "script_id", "reason") == list(
        enumerate([*reason_by_suffix.values(), "no_commit"], 1)
    )
    assert collect_sorted_tuples(archive.tables["schools"], "script_id") == [(0,)]
    assert archive.tables["candidates"].isEmpty()
