"""Ready-made jobs over a folder with the corpus tables ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import contamination, html_text, jaccard, packing, pii, quality, repeats, sentencepieces, topk, vector_codes, warc
from tidewater.llm import token_counts as tokens
from tidewater.shipping import ship_package


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to plan training budgets."""
    return tokens.document_token_counts(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return jaccard.near_duplicates(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a hash of the rest."""
    return repeats.repeats_removed(table(spark, tables_dir, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return topk.top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to compressed web archives and read back from them."""
    return warc.pages_through_archives(table(spark, tables_dir, "pages"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learned from labelled ones."""
    return quality.scored_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of test items."""
    return contamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, decoded again to prove that none is lost."""
    return sentencepieces.encoded_documents(table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return pii.personal_data(table(spark, tables_dir, "documents"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into sequences that need no padding, with checksums."""
    return packing.sequence_layout(packing.packed_sequences(table(spark, tables_dir, "documents")))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, and what the codes lose."""
    return vector_codes.code_report(table(spark, tables_dir, "embeddings"))
