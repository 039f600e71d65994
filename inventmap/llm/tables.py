"""Corpus table schemas. Each table is a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from inventmap.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "warc_records": "record binary",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, which may have more columns or wider types than :data:`SCHEMAS` lists."""
    return spark.read.parquet(table_path(data_dir, name))
