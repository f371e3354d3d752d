"""Schemas and a Parquet reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from msgscan.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, casting those declared in its schema to their declared types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema_fields = (
        field for field in StructType.fromDDL(SCHEMAS[name]) if field.name in df.columns
    )
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in schema_fields}
    )
