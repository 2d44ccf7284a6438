import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from marksheet.llm.queries import TOKENIZER
from marksheet.llm.sentence_pieces import (
    OUTPUT_TYPES,
    decode,
    encode,
    read_model,
    validate_word_boundaries,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    generate_overlapping_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model():
    return read_model(TOKENIZER)


@pytest.mark.parametrize("block_bytes", [3_000, 10_000_000])
def test_token_ids_and_decoded_text_match_sentencepiece(spark, model, block_bytes):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "a",
        "the",
        "é",
        "😀",
        "<s>",
        "<0x41>",
        "12",
        "\0",
        "語",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)
    ]
    rows = [
        *enumerate(generate_overlapping_texts(0) + random_texts),
        *generate_edge_case_rows(),
    ]
    processor = SentencePieceProcessor(model_proto=model)
    expected = Counter(
        (
            doc_id,
            len(ids),
            tuple(ids),
            struct.pack(f"<{len(ids)}I", *ids),
            processor.decode(ids),
        )
        for doc_id, text in rows
        for ids in [processor.encode(text or "", add_bos=True, add_eos=True)]
    )
    encoded_df = encode(
        documents(spark, rows),
        model,
        outputs=list(OUTPUT_TYPES),
        block_bytes=block_bytes,
    )
    actual = encoded_df.withColumn("again", decode("ids", model)).collect()
    assert (
        Counter(
            (
                row.doc_id,
                row.n_tokens,
                tuple(row.ids),
                bytes(row.packed_ids),
                row.decoded,
            )
            for row in actual
        )
        == expected
    )
    assert all(row.again == row.decoded for row in actual)


def test_encode_reuses_block_shuffle(spark, model):
    encoded_df = encode(documents(spark, [(1, "a few words")]), model)
    encoded_df.collect()
    assert "ReusedExchange" in get_physical_plan(encoded_df)


def test_null_and_empty_texts_have_no_tokens_without_bos_and_eos(spark, model):
    encoded_df = encode(
        documents(spark, [(1, None), (2, "")]), model, add_begin=False, add_end=False
    )
    assert sorted(map(tuple, encoded_df.collect())) == [(1, []), (2, [])]


def test_missing_ids_decode_to_empty_string(spark, model):
    ids_df = spark.createDataFrame([(None,), ([],), ([None, 1],)], "ids array<int>")
    assert [text for (text,) in ids_df.select(decode("ids", model)).collect()] == [
        "",
        "",
        "",
    ]


def test_handles_passthrough_column_name_collisions(spark, model):
    corpus_df = with_clashing_columns(documents(spark, [(1, "")]), "ids", "block")
    (row,) = encode(corpus_df, model, keep=["row", "ids", "block", "text"]).collect()
    assert row.asDict() == {"row": "mine", "ids": [1, 2], "block": "mine", "text": ""}


def test_empty_input_returns_no_rows(spark, model):
    assert encode(documents(spark, []), model).collect() == []


def test_rejects_piece_spanning_word_boundary():
    validate_word_boundaries(["▁▁", "▁of", "of"])
    with pytest.raises(ValueError, match="spans two"):
        validate_word_boundaries(["▁of▁the"])
