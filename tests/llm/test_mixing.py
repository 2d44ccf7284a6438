import random
import re
from collections import Counter, defaultdict

import pytest

from marksheet.llm.mixing import CorpusMix
from tests.builders import frame
from tests.compare import get_physical_plan
from tests.llm.corpus import documents, generate_edge_case_rows, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"


def generate_skewed_rows(count: int = 900) -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["Z", "a", "b", "c", "é", "😀", "\uffee", None],
        [40, 2, 1, 20, 14, 5, 9, 9],
        k=count,
    )
    return [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]


def water_fill(
    sizes: dict, weights: dict, word_budget: float, max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (word_budget - sum(capped.values()))
            * weight
            / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_valid_mixture(report: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in report) == Counter(
        doc_sizes
    )
    sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for row in report:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        assert row.taken in {epochs * row.size for epochs in range(4)}
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_fill(
        sizes,
        {source: 1 + index % 3 for index, source in enumerate(sources)},
        sum(sizes.values()),
    )
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in report
    )
    max_doc_size = max(row.size for row in report)
    assert all(
        abs(sampled_words[source] - targets[source]) <= 2 * max_doc_size
        for source in sizes
    )
    assert (
        sum(sizes.values()) - max_doc_size
        < sum(sampled_words.values())
        <= sum(sizes.values())
    )


def test_mix_meets_targets_and_is_independent_of_partitioning(spark, stretched_spark):
    rows = generate_skewed_rows()
    report_df = CorpusMix(frame(spark, SCHEMA, *rows), (1, 2, 3)).report()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    assert_valid_mixture(report := sorted(report_df.collect()), rows)
    assert any(row.target == 3 * row.source_size for row in report)
    assert (
        sorted(
            CorpusMix(frame(stretched_spark, SCHEMA, *rows).repartition(5), (1, 2, 3))
            .report()
            .collect()
        )
        == report
    )


def test_every_prefix_of_mix_has_target_proportions(spark):
    mix = CorpusMix(
        frame(spark, SCHEMA, *generate_skewed_rows()),
        {"Z": 1, None: 3, "absent": 5},
        budget=0.25,
        seed=7,
    )
    sampled_words = Counter()
    for row in mix.documents(position="position").collect():
        assert row.position == sampled_words.total()
        sampled_words[row.source] += len(row.text.split())
        assert abs(sampled_words["Z"] - sampled_words.total() / 4) <= 30
    assert sampled_words.keys() == {"Z", None}
    assert sampled_words.total() == sum(row.taken for row in mix.report().collect())


def test_oversized_budget_repeats_each_document_max_epochs_times(spark):
    mix = CorpusMix(
        frame(spark, SCHEMA, (1, "a b", "x"), (2, "c", "y")),
        (1, 1),
        budget=9,
        max_epochs=2,
    )
    assert sorted(row.doc_id for row in mix.documents().collect()) == [1, 1, 2, 2]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [row for row in generate_edge_case_rows() if row[0] != 1006] * 2
    corpus_df = with_clashing_columns(
        documents(spark, rows), "position", "target", "epoch"
    )
    mix = CorpusMix(corpus_df, (1, 2, 3))
    report = mix.report().collect()
    mixed_df = mix.documents()
    assert_valid_mixture(
        report,
        [tuple(row) for row in corpus_df.select("doc_id", "text", "source").collect()],
    )
    assert mixed_df.columns == corpus_df.columns
    expected = Counter(
        (row.doc_id, row.source)
        for row in report
        if row.taken
        for _ in range(row.taken // row.size)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == expected


def test_single_long_document_is_sampled_in_full(spark):
    (row,) = (
        CorpusMix(frame(spark, SCHEMA, (1, "word " * 500_000, None)), (1,))
        .report()
        .collect()
    )
    assert row.size == row.taken == row.target == 500_000


@pytest.mark.parametrize("rows", [[], [(1, None, "x"), (2, " ", None)]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    mix = CorpusMix(frame(spark, SCHEMA, *rows), (1, 2, 3))
    assert [(row.target, row.taken) for row in mix.report().collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix.documents().collect() == []
