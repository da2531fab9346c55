"""Readers for the corpus Parquet tables in a data directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality (0 or 1)
benchmark      item_id, text
embeddings     vec_id, embedding
pages          page_id, url
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from tonewire.sources.tables import repartition_if_small, table_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a single Parquet file or a directory of Parquet files."""
    return spark.read.parquet(table_folder(spark, data_dir, name).path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so text processing uses all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(documents, table_folder(spark, data_dir, "documents"))
