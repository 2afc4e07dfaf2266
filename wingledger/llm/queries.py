"""Predefined queries that run each operator on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.llm import (
    decontamination,
    licenses,
    main_text,
    near_duplicates,
    paragraph_dedup,
    pieces,
    quality,
    secret_scan,
    token_counts,
    url_filter,
)
from wingledger.llm.corpus import (
    repartition_single_file,
    read_table,
    get_tokenizer_path,
)
from wingledger.llm.license_templates import get_builtin_templates
from wingledger.llm.piece_model import PieceModel

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
NEAR_DEDUP_CONFIG = near_duplicates.SimilarityConfig(threshold=0.85)

# Crawl policy: (verdict, host, path) rules, plus a blocklist of spam domains that applies when no rule matches.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the full corpus."""
    docs = _read_documents(spark, data_dir)
    return quality.evaluate_quality(docs, quality.fit_language_profiles(docs))


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of pattern matches, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    pattern_spans = filter_spans(*secret_scan.PATTERN_KINDS)
    return secret_scan.scan(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_confirmed"),
    )


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    vocabulary = token_counts.Vocabulary.load(get_tokenizer_path(BYTE_VOCABULARY))
    counts = token_counts.count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag one document per cluster to keep."""
    return near_duplicates.find_duplicate_clusters(
        _read_documents(spark, data_dir), NEAR_DEDUP_CONFIG
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece IDs and check whether they decode to the original text."""
    return pieces.tokenize(
        _read_documents(spark, data_dir),
        PieceModel.load(get_tokenizer_path(PIECE_MODEL)),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items quoted in each document."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier text in the corpus."""
    return paragraph_dedup.remove_duplicate_paragraphs(_read_documents(spark, data_dir))


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked under the crawl policy."""
    rules = _create_literal_df(spark, URL_RULES).toDF("verdict", "host", "path")
    blocklist = _create_literal_df(
        spark, tuple((domain,) for domain in BLOCKED_DOMAINS)
    ).toDF("domain")
    return url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, blocklist
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length, using a block classifier fitted on the same crawl."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract(
        repartition_single_file(pages), main_text.fit_block_model(pages)
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan(_read_documents(spark, data_dir), get_builtin_templates())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_single_file(read_table(spark, data_dir, "documents"))


def _create_literal_df(
    spark: SparkSession, rows: tuple[tuple[str, ...], ...]
) -> DataFrame:
    """Create a DataFrame from literals so that reading it does not require a Python worker."""
    return spark.tvf.inline(
        F.array([F.struct([F.lit(value) for value in row]) for row in rows])
    )
