"""Generate small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "owner",
    "text_key",
    "data",
    "spans",
    "size",
    "bucket",
    "node",
    "root",
    "key",
    "count",
    "a.b",
)

_SYLLABLES = [
    "ta",
    "re",
    "mi",
    "son",
    "lé",
    "ku",
    "da",
    "ber",
    "ño",
    "vi",
    "or",
    "pa",
    "the",
    "and",
    "sch",
    "ü",
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate about ``count`` words, split into sentences and lines."""
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 16))).capitalize()
        for _ in range(max(1, count // 10))
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def generate_overlapping_texts(
    seed: int, count: int = 40, length: int = 150
) -> list[str]:
    """Generate texts with exact duplicates, near-duplicates, a shared passage and within-document repetition."""
    rng = random.Random(seed)
    passage, texts = generate_prose(rng, 90), []
    for _ in range(count):
        text = generate_prose(rng, rng.randint(5, length))
        draw = rng.random()
        if texts and draw < 0.15:
            text = rng.choice(texts)
        elif texts and draw < 0.4:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = "edited"
            text = " ".join(words)
        elif draw < 0.6:
            text = f"{text} {passage[rng.randrange(40) :]}\t\n{generate_prose(rng, 20)}"
        elif draw < 0.7:
            text = " ".join(
                [" ".join(generate_words(rng, rng.randint(1, 30)))] * rng.randint(2, 90)
            )
        texts.append(text)
    return texts


def generate_edge_case_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate (doc_id, text) rows with nulls, blanks, special characters, a very long text and a duplicate row."""
    rng = random.Random(seed)
    duplicate_text = generate_prose(rng, 120)
    null_id_text = generate_prose(rng, 120)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "one"),
        (1005, "  no\u00a0break  wide\u3000space \x00nul \x1fsep ▁marker ▁▁ 😀 İ K  "),
        (1006, generate_prose(rng, 40_000)),
        (1007, "a" * 3_000),
        (1008, duplicate_text),
        (1008, duplicate_text),
        (None, null_id_text),
        (-5, null_id_text + " tail"),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows. The generated metadata columns also include nulls."""
    sources = ["web", "books", None, "code"]
    document_rows = [
        (
            doc_id,
            text,
            ["en", None][n_chars % 2],
            sources[n_chars % 4],
            None if text is None else n_chars,
        )
        for doc_id, text in rows
        for n_chars in [len(text or "")]
    ]
    return spark.createDataFrame(document_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with the operators' intermediate columns and ``output_columns``."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns])
        ),
    )


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
