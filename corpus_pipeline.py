"""Convert raw documents to token ids: filter by quality, drop near duplicates, redact secrets, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves the input columns. Handling of null, empty and duplicate rows is documented on the operator each stage
calls; in short, the first stage drops texts with no words and the second drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksheet.llm.mixing import CorpusMix
from marksheet.llm.quality import filter_documents_by_quality, train_quality_model
from marksheet.llm.queries import SOURCE_WEIGHTS, TOKENIZER, read_table
from marksheet.llm.secret_scan import redact_secrets, train_secret_tagger
from marksheet.llm.sentence_pieces import encode, read_model
from marksheet.llm.simhash import drop_near_duplicates
from marksheet.operators.materialize import checkpoint_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and the ``labels`` table, then drop the documents it rejects."""
    return filter_documents_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_secrets(docs, train_secret_tagger(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight and return them in mix order. Each appears zero to three times."""
    return CorpusMix(docs, SOURCE_WEIGHTS).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``source``, ``n_tokens``, ``ids`` and the decoded text's SHA-256.

    ``round_trips`` is true when the decoded text matches the input text.
    """
    text_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    encoded_df = encode(
        docs.select("doc_id", "source", "text", text_sha256),
        read_model(TOKENIZER),
        keep=["doc_id", "source", "text_sha256"],
        outputs=["n_tokens", "ids", "decoded"],
    ).withColumn("decoded_sha256", F.sha2("decoded", 256))
    round_trips = (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trips")
    return encoded_df.select(
        "doc_id", "source", "n_tokens", "ids", "decoded_sha256", round_trips
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs
