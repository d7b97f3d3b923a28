"""The corpus pipeline on the smallest tables: each stage takes effect."""

from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import contamination, jaccard
from tidewater.llm.queries import table
from tidewater.llm.sentencepieces import text_of_pieces


def test_pipeline_keeps_clean_texts_once_and_encodes_them(spark, sf001):
    documents = table(spark, sf001, "documents")
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == [*documents.columns, "piece_ids"]
    kept = documents.join(result.select("doc_id"), "doc_id", "left_semi")
    assert 0.5 * documents.count() < result.count() == kept.count() < documents.count()
    groups = jaccard.near_duplicates(kept).filter("n_shingles > 0")
    assert groups.count() == groups.select("component_id").distinct().count()
    assert contamination.contaminated(kept, table(spark, sf001, "benchmark")).isEmpty()
    assert result.filter(text_of_pieces(F.col("piece_ids")) != F.coalesce("text", F.lit(""))).isEmpty()
