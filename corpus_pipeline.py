"""Pipeline that turns raw documents into mixed, tokenised training data.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables.
All stages except the last preserve the schema of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from isotherm.llm import mixing, quality, queries, secret_scan, simhash
from isotherm.workspace import materialize, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows are all kept or all dropped.
    """
    model = queries.fit_default_quality_model(spark, sf_dir)
    return quality.keep_good_documents(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster by SimHash (3-word shingles, Hamming distance <= 2) and keep each lowest id.

    Null and blank texts form one cluster, and identical rows are deduplicated too.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so each source has its target share of words.

    Null counts as a separate source. Rows with the same id, source and text are sampled together.
    """
    return mixing.apply_mix(docs, queries.plan_default_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and their digests; null text has no ids."""
    return queries.with_token_digests(docs).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet.

    An empty table gives an empty result, and extra columns are passed through.
    """
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
