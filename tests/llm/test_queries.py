"""Check corpus query schemas on the sample data, and compare results with reference SQL where it exists."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marksheet.llm import queries
from tests.compare import assert_same_rows, run_reference_sql

EXPECTED_OUTPUTS = {
    queries.sentencepiece_round_trip: (
        "documents",
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    ),
    queries.simhash_near_dedup: (
        "documents",
        "doc_id bigint, fingerprint string, component_id bigint",
    ),
    queries.source_mix: (
        "documents",
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string",
    ),
    queries.html_extraction: (
        "pages",
        "page_id bigint, url string, title string, text string",
    ),
    queries.quality_scores: (
        "documents",
        "doc_id bigint, quality_score double, accepted boolean, content_score double, metadata_score double",
    ),
    queries.secret_scan: (
        "documents",
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    ),
    queries.suffix_array_dedup: (
        "documents",
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    ),
}


@pytest.mark.parametrize("query", EXPECTED_OUTPUTS, ids=lambda query: query.__name__)
def test_returns_expected_schema_and_one_row_per_input_row(spark, sample_folder, query):
    table, expected_schema = EXPECTED_OUTPUTS[query]
    result_df = query(spark, sample_folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    assert sorted(row[0] for row in result_df.collect()) == sorted(
        pq.read_table(f"{sample_folder}/{table}.parquet")[0].to_pylist()
    )


def test_secret_scan_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials, used only for testing.
    expected = {
        f'😀 Token = "{"ab12" * 6}" AKIA{"X7" * 8}': "assign:2:35,hex:11:35,access:37:57",
        "secret=short api_key': 'abcdef'": "assign:13:30",
        None: "",
    }
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": list(expected)}),
        tmp_path / "documents.parquet",
    )
    for row, base_spans in zip(
        sorted(queries.secret_scan(spark, tmp_path).collect()),
        expected.values(),
        strict=True,
    ):
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(base_spans.count, ("assign", "access", "hex"))
        )
        assert row.base_sha256 == sha256(base_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("crf")
            )
            == base_spans
        )


def test_substring_dedup_matches_reference_sql(spark, sample_folder):
    assert_same_rows(
        queries.substring_dedup(spark, sample_folder),
        run_reference_sql("substring_dedup", sample_folder),
    )


@pytest.mark.parametrize(
    "query",
    [queries.embedding_near_dedup, queries.exact_top_k],
    ids=lambda query: query.__name__,
)
def test_vector_queries_match_reference_sql(spark, sample_folder, tmp_path, query):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet")
    rng = np.random.default_rng(0)
    neighbours = [
        row
        | {
            "vec_id": 10_000 + index,
            "embedding": (
                row["embedding"] + rng.normal(0, 0.022, len(row["embedding"]))
            ).tolist(),
        }
        for index, row in enumerate(table[:50].to_pylist() * 3)
    ]
    invalid_rows = [
        {"vec_id": 20_000, "label": 1},
        {"vec_id": 20_050, "label": 1, "embedding": [float("nan")] * 64},
    ]
    pq.write_table(
        pa.concat_tables(
            [table, pa.Table.from_pylist(neighbours + invalid_rows, table.schema)]
        ),
        tmp_path / "embeddings.parquet",
    )
    assert_same_rows(
        query(spark, tmp_path), run_reference_sql(query.__name__, tmp_path)
    )
