"""LLM data operators with production settings, given a SparkSession and a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from isotherm.llm import (
    bpe,
    language,
    mixing,
    quality,
    secret_scan,
    simhash,
    vector_search,
)
from isotherm.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from isotherm.llm.repeats import replicate_rows
from isotherm.llm.token_counts import load_token_counter, with_token_count
from isotherm.llm.vocabularies import vocabulary_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = [1, 2, 3]
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
QUALITY_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir).withColumn("held_out", _fold(5) == 0)
    filters = language.fit_language_filters(docs.filter(~col("held_out")))
    return language.with_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = with_token_digests(read_table(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each row contributes to the mix, with its source's size and target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = replicate_rows(plan_default_mix(read_table(spark, data_dir)))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context limit."""
    counter = load_token_counter(vocabulary_path(COUNTING_TOKENIZER))
    return with_token_count(read_table(spark, data_dir), counter).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return vector_search.search(
        vector_search.build_index(vectors), queries, NUM_NEIGHBOURS
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    score = quality.quality_score(fit_default_quality_model(spark, data_dir))
    scored = read_table(spark, data_dir).select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood under a model fitted on the whole corpus."""
    docs = read_table(spark, data_dir)
    scored = with_pseudo_likelihood(docs, fit_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "token_loss")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per rule, a digest of those matches, and all spans."""
    secrets = col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.with_secrets(
        read_table(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def fit_default_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Fit the quality classifier on the training labels, with text length as the only metadata."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    metadata = quality.Metadata(numbers=[zeroifnull(length("text"))])
    return quality.fit_quality_model(
        read_table(spark, data_dir), labels, metadata=metadata
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 1, 2 and 3, and at most three epochs per source."""
    sizes = mixing.measure_documents(docs)
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and digests for verifying the encode/decode round trip."""
    codec = bpe.BytePairCodec(vocabulary_path(RANK_FILE))
    check_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        bpe.with_round_trip(docs, codec)
        .withColumns(check_columns)
        .drop("packed_ids", "decoded")
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold(4) == 2
