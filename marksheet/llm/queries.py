"""Queries that run each corpus operator on its full table in a data folder, with production settings.

Long outputs are reported as SHA-256 digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksheet.llm.embedding_dedup import find_near_duplicate_vectors
from marksheet.llm.html_text import extract_text
from marksheet.llm.kd_search import quantise, top_inner_products
from marksheet.llm.mixing import CorpusMix
from marksheet.llm.quality import score_quality, train_quality_model
from marksheet.llm.secret_scan import PATTERNS, find_secrets, train_secret_tagger
from marksheet.llm.sentence_pieces import encode, read_model
from marksheet.llm.simhash import find_near_duplicate_groups
from marksheet.llm.substring_dedup import remove_repeated_passages
from marksheet.llm.suffix_dedup import remove_repeated_bytes

TOKENIZER = "piece_bpe_32k.model"

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word sequences that occurred earlier, and summarise each document's remaining text."""
    result = remove_repeated_passages(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return encode(
        documents, read_model(TOKENIZER), outputs=["n_tokens", "packed_ids", "decoded"]
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's near-duplicate links and group within its label, at cosine similarity 0.98 or higher."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, at Hamming distance 4 or less."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, capped at three epochs."""
    return CorpusMix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).report()


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth vector, after quantising to steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("embedding")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "title", "text"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model on the folder's labels and score every document."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_model(documents, read_table(spark, folder, "labels"))
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", "quality_score", "accepted", "content_score", "metadata_score"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    documents = read_table(spark, folder, "documents")
    return find_secrets(
        documents, train_secret_tagger(documents), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and summarise each document's remaining bytes."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
