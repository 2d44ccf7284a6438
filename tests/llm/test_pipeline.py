"""End-to-end pipeline tests on a small corpus. The low-quality documents and the credential are synthetic."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from marksheet.llm.queries import TOKENIZER
from marksheet.llm.sentence_pieces import read_model
from tests.builders import frame
from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

SECRET = "9f3b" * 10
JUNK_DOC_IDS = range(100, 130)
DUPLICATE_DOC_IDS = range(200, 220)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    suffixes = ["", "", f' Use token = "{SECRET}" or so.']
    clean_rows = [
        (doc_id, generate_prose(rng, rng.randint(50, 300)) + suffixes[doc_id % 3])
        for doc_id in range(100)
    ]
    rows = clean_rows + [
        (doc_id, generate_prose(rng, rng.randint(50, 300)).upper().replace(" ", "!! "))
        for doc_id in JUNK_DOC_IDS
    ]
    rows += [
        (doc_id, clean_rows[doc_id - 200][1]) for doc_id in DUPLICATE_DOC_IDS
    ] + generate_edge_case_rows()
    labels = [(doc_id, int(doc_id not in JUNK_DOC_IDS)) for doc_id in range(60, 120)]
    frame(spark, "doc_id long, quality int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    corpus_df = with_clashing_columns(
        documents(spark, rows), "scores", "secrets", "position", "ids"
    )
    results = {"input": corpus_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, corpus_df, str(data_dir)).write.parquet(f"{data_dir}/{name}")
        corpus_df = spark.read.parquet(f"{data_dir}/{name}")
        results[name] = corpus_df.collect()
    return results


def count_doc_ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(stages):
    assert len({tuple(rows[0].asDict()) for rows in list(stages.values())[:-1]}) == 1


def test_quality_filter_drops_junk_and_empty_texts_and_keeps_clean_documents(stages):
    retained_ids = count_doc_ids(stages["quality_classifier"]).keys()
    assert retained_ids >= {
        *range(100),
        *DUPLICATE_DOC_IDS,
        1008,
    } and not retained_ids & {*JUNK_DOC_IDS, 1001, 1002, 1003}


def test_dedup_removes_duplicate_texts_and_rows(stages):
    before = count_doc_ids(stages["quality_classifier"])
    after = count_doc_ids(stages["simhash_near_dedup"])
    assert (before - after).keys() - {None} == {*DUPLICATE_DOC_IDS, 1008} and set(
        after.values()
    ) == {1}


def test_secret_scan_redacts_only_secrets(stages):
    before = {
        row.doc_id: row.text
        for row in stages["simhash_near_dedup"]
        if row.doc_id != 1007
    }
    after = {
        row.doc_id: row.text for row in stages["secret_scan"] if row.doc_id != 1007
    }
    assert after == {
        doc_id: text.replace(SECRET, "[REDACTED]") for doc_id, text in before.items()
    }
    assert all(row.n_chars == len(row.text) for row in stages["secret_scan"])


def test_source_mix_upsamples_some_documents_and_drops_others(stages):
    doc_counts = count_doc_ids(stages["source_mix"])
    assert (
        max(doc_counts.values()) in (2, 3)
        and doc_counts.keys() < count_doc_ids(stages["secret_scan"]).keys()
    )


def test_tokenizer_encodes_every_mixed_row(stages):
    processor = SentencePieceProcessor(model_proto=read_model(TOKENIZER))
    expected = Counter(
        (row.doc_id, *processor.encode(row.text, add_bos=True, add_eos=True))
        for row in stages["source_mix"]
    )
    assert (
        Counter((row.doc_id, *row.ids) for row in stages["sentencepiece"]) == expected
    )
    assert all(
        row.round_trips == (row.doc_id != 1005) for row in stages["sentencepiece"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
