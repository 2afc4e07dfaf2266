"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
corpus directory. Every stage except the last preserves its input columns, including extra columns of any name. All
stages process the full text without truncation and return an empty DataFrame for empty input.

Run it with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.llm import (
    decontamination,
    near_duplicates,
    pieces,
    quality,
    secret_scan,
)
from wingledger.llm.corpus import (
    repartition_single_file,
    read_table,
    get_tokenizer_path,
)
from wingledger.llm.piece_model import PieceModel
from wingledger.llm.queries import PIECE_MODEL
from wingledger.llm.steps import run_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or far from every language profile fitted on ``docs``.

    Nulls in other columns are allowed. Languages with too few documents to fit a profile are checked for length and
    repetition only.
    """
    docs = repartition_single_file(docs)
    return quality.drop_low_quality(docs, quality.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest ``doc_id``. Rows with no words or a null ID are kept."""
    return near_duplicates.drop_near_duplicates(repartition_single_file(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose text overlaps an item in the corpus's benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        repartition_single_file(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    redacted_df = repartition_single_file(docs).withColumn(
        "text", secret_scan.redacted("text")
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip flag for each row. Null texts have no tokens."""
    return pieces.tokenize(
        repartition_single_file(docs), PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents. Each stage's output is written as Parquet and read by the next."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_stages(read_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    """Write the training tokens of a corpus folder to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
