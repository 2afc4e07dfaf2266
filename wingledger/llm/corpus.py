"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from wingledger.operators.skew import estimated_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

_REPARTITION_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with the table's predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from one row-group-sized file, which would otherwise run as a single task."""
    if estimated_bytes(df) in _REPARTITION_SIZE_RANGE and len(df.inputFiles()) == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
