"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

A document's score is the sum of each symbol's log-probability given its left and right context.
A symbol is a token or a subword of a rare token. The network is trained on every symbol in the
corpus: texts are split into segments, the segments are randomly assigned to equal-sized shards,
one replica is trained per shard, and the replicas' parameter deltas are averaged periodically.
A larger corpus increases the number of replicas, not the shard size.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from isotherm.filesystem import discard
from isotherm.llm.batches import (
    with_batch_columns,
    slice_by_size,
    to_binary_array,
    to_byte_buffer,
    segment_arange,
    to_list_array,
    sizes_to_offsets,
    sum_segments,
)
from isotherm.llm.lexicon import SYMBOL_DTYPE, Lexicon, build_lexicon
from isotherm.llm.window_network import Architecture, WindowNetwork
from isotherm.workspace import materialize, release, scratch_folder

# Words and symbols are looked up once per batch, so larger batches reduce the cost per token.
TEXT_BATCH_BYTES = 4 << 20
SEGMENT_TOKENS = 128
SEGMENTS_PER_BLOCK = 10_000
MAX_REPLICAS_PER_TASK = 32
PARAMETERS_PER_CHUNK = 1 << 15
# ``changed`` is a bitmask over the chunk's parameters, and ``values`` holds one delta per set bit.
CHUNK_COLUMNS = "chunk long, tokens long, changed binary, values binary"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for data-parallel training.

    In each of an epoch's ``phases``, replicas train on ``shard_tokens`` each and are then averaged.
    A replica's deltas are much larger than its shard, so each task trains several replicas
    sequentially and emits only their mean. The means are combined by tree aggregation, with at most
    ``fan_in`` inputs per chunk in one task.
    """

    epochs: int = 1
    phases: int = 4
    shard_tokens: int = 2_000_000
    batch_tokens: int = 8192
    learning_rate: float = 0.1
    seed: int = 0
    fan_in: int = 256


@dataclass(frozen=True)
class MaskedModel:
    lexicon: Lexicon
    network: WindowNetwork

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and total conditional log-probability."""
        symbols, offsets, token_counts = self.lexicon.encode(texts)
        log_probs = self.network.log_probabilities(*self._padded(symbols, offsets))
        return token_counts, sum_segments(log_probs, offsets, float)

    def segments(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into short symbol segments, including the context needed at both ends."""
        context_size = self.network.architecture.reach
        symbols, offsets, _ = self.lexicon.encode(texts)
        stream, positions = self._padded(symbols, offsets)
        counts = -(-np.diff(offsets) // SEGMENT_TOKENS)
        starts = (
            np.repeat(offsets[:-1], counts) + segment_arange(counts) * SEGMENT_TOKENS
        )
        sizes = (
            np.minimum(np.repeat(offsets[1:], counts) - starts, SEGMENT_TOKENS)
            + 2 * context_size
        )
        segment_symbols = stream[
            np.repeat(positions[starts] - context_size, sizes) + segment_arange(sizes)
        ]
        return to_list_array(
            to_binary_array(
                segment_symbols, sizes_to_offsets(sizes) * SYMBOL_DTYPE.itemsize
            ),
            sizes_to_offsets(counts),
        )

    def _padded(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one stream with padding around each text, and the symbols' positions in it."""
        context_size = self.network.architecture.reach
        padding_offsets = np.repeat(
            np.arange(1, len(offsets)) * context_size, np.diff(offsets)
        )
        positions = np.arange(len(symbols)) + padding_offsets
        stream = np.full(
            len(symbols) + len(offsets) * context_size, self.network.edge, SYMBOL_DTYPE
        )
        stream[positions] = symbols
        return stream, positions


def fit_masked_model(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_count: int = 5,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Build a lexicon and train a network on the full text of every row, including duplicates.

    Tokens seen at least ``min_count`` times get their own symbol; the rest are split into subwords.
    The model therefore grows with the corpus and must fit in each Python worker's memory.

    ``key`` is only used to spread duplicate texts across shards, and may be null. Null and empty
    texts are ignored; if there are no tokens, the model predicts a uniform distribution over bytes.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    if training.fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = docs.sparkSession
    with _shuffle_cleanup(spark):
        lexicon = build_lexicon(docs, text, min_count)
    pa.default_memory_pool().release_unused()
    network = WindowNetwork.untrained(lexicon.counts, architecture, training.seed)
    scratch_dir = scratch_folder(spark)
    # Segmentation needs the network's architecture but not its weights.
    segmenter = MaskedModel(lexicon, network.with_parameters(np.empty(0)))
    segments = _materialize_segments(docs, key, text, segmenter, training, scratch_dir)
    num_replicas = math.ceil(
        lexicon.counts.sum() / (training.phases * training.shard_tokens)
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        num_replicas,
        num_cores * math.ceil(num_replicas / (num_cores * MAX_REPLICAS_PER_TASK)),
    )
    for step in range(training.epochs * training.phases if num_replicas else 0):
        shuffle_key = xxhash64("draw", lit(step))
        shards = (
            segments.filter(col("phase") == step % training.phases)
            .withColumn("shard", pmod(shuffle_key, lit(num_replicas)).cast("int"))
            .repartitionById(num_tasks, col("shard") % num_tasks)
            .sortWithinPartitions("shard", shuffle_key)
            .select("shard", "segment")
        )
        learning_rate = training.learning_rate / math.sqrt(step + 1)
        broadcast_network = spark.sparkContext.broadcast(network)
        with _shuffle_cleanup(spark):
            chunks = _train_phase(
                shards, broadcast_network, learning_rate, training.batch_tokens
            )
            mean_deltas = materialize(
                _mean_of_replicas(chunks, num_tasks, training.fan_in)
            )
        broadcast_network.destroy()
        for row in mean_deltas.toLocalIterator():
            chunk = network.parameters[row["chunk"] * PARAMETERS_PER_CHUNK :][
                :PARAMETERS_PER_CHUNK
            ]
            chunk += _unpack_deltas(row["changed"], row["values"])[: len(chunk)]
        release(mean_deltas)
    discard(spark, scratch_dir)
    return MaskedModel(lexicon, network)


def with_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the total ``log_likelihood`` in nats, and the mean ``token_loss``.

    Lower loss means the text is more similar to the corpus. Null or blank text has zero tokens, a
    log-likelihood of 0 and a null loss. Rows are scored independently and without truncation, so
    duplicates are preserved and empty input gives empty output. Existing columns with these three
    names are overwritten; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "n_tokens long, log_likelihood double"
    scored_docs = with_batch_columns(
        docs,
        text,
        lambda texts: broadcast_model.value.score(texts),
        output_schema,
        TEXT_BATCH_BYTES,
    )
    return scored_docs.withColumn(
        "token_loss", try_divide(-col("log_likelihood"), "n_tokens")
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query so files do not accumulate across phases."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _materialize_segments(
    docs: DataFrame,
    key: str,
    text: str,
    model: MaskedModel,
    training: TrainingConfig,
    scratch_dir: str,
) -> DataFrame:
    """Tokenise once and write segments partitioned by phase, so each phase reads one partition."""
    input_df = docs.select(col(key).alias("key"), col(text).alias("text"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "segments array<binary>"
    segmented_docs = with_batch_columns(
        input_df,
        "text",
        lambda texts: (broadcast_model.value.segments(texts),),
        output_schema,
        TEXT_BATCH_BYTES,
    )
    segment_hash = xxhash64("key", "place", "segment", lit(training.seed))
    segments = (
        segmented_docs.select("key", posexplode("segments").alias("place", "segment"))
        .select("segment", segment_hash.alias("draw"))
        .withColumn("phase", pmod("draw", lit(training.phases)))
    )
    path = f"{scratch_dir}/segments"
    segments.write.partitionBy("phase").option(
        "parquet.enable.dictionary", False
    ).parquet(path)
    broadcast_model.destroy()
    return docs.sparkSession.read.schema(segments.schema).parquet(path)


def _train_phase(
    shards: DataFrame, broadcast_network: Broadcast, rate: float, batch_tokens: int
) -> DataFrame:
    """Train on each shard and return each partition's mean deltas in chunks, as one ``replica``."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's pool retains memory freed by counting and tokenising; release it for the replicas.
        pa.default_memory_pool().release_unused()
        deltas, num_tokens = _train_replicas(
            broadcast_network.value, batches, rate, batch_tokens
        )
        for chunk_id, start in enumerate(range(0, len(deltas), PARAMETERS_PER_CHUNK)):
            yield _pack_deltas(
                chunk_id, num_tokens, deltas[start : start + PARAMETERS_PER_CHUNK]
            )

    return shards.mapInArrow(train_partition, CHUNK_COLUMNS).withColumn(
        "replica", spark_partition_id()
    )


def _mean_of_replicas(chunks: DataFrame, replicas: int, fan_in: int) -> DataFrame:
    """Tree-aggregate replicas ``fan_in`` at a time; the result is empty if none saw any tokens."""
    while replicas > 1:
        regrouped_chunks = chunks.withColumn("replica", expr(f"replica div {fan_in:d}"))
        chunks = regrouped_chunks.groupBy("chunk", "replica").applyInArrow(
            _average_replica_deltas, f"{CHUNK_COLUMNS}, replica long"
        )
        replicas = -(-replicas // fan_in)
    return chunks


def _train_replicas(
    network: WindowNetwork,
    batches: Iterator[pa.RecordBatch],
    rate: float,
    batch_tokens: int,
) -> tuple[np.ndarray, int]:
    """Train one replica per shard; return the symbol-weighted mean deltas and the symbol count."""
    mean_deltas = np.empty(0, np.float32)
    total_tokens = 0
    for _, shard_batches in groupby(
        _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    ):
        segments = pa.concat_arrays([batch["segment"] for batch in shard_batches])
        starts = range(0, len(segments), SEGMENTS_PER_BLOCK)
        blocks = (segments.slice(start, SEGMENTS_PER_BLOCK) for start in starts)
        deltas, num_tokens = _train_replica(network, blocks, rate, batch_tokens)
        if total_tokens:
            deltas -= mean_deltas
            deltas *= num_tokens / (total_tokens + num_tokens)
            mean_deltas += deltas
        else:
            mean_deltas = deltas
        total_tokens += num_tokens
        # Each replica is as large as the model, so free it before allocating the next.
        del deltas
    return mean_deltas, total_tokens


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at shard boundaries. The input must be sorted by shard."""
    for batch in batches:
        _, starts, sizes = np.unique(
            batch["shard"], return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _train_replica(
    network: WindowNetwork, blocks: Iterable[pa.Array], rate: float, batch_tokens: int
) -> tuple[np.ndarray, int]:
    """Run one AdaGrad pass and return the parameter deltas and the number of symbols processed."""
    replica = network.with_parameters(network.parameters)
    context_size = network.architecture.reach
    adagrad_state = network.blank_history()
    num_tokens = 0
    for segments in blocks:
        data, offsets = to_byte_buffer(segments)
        stream = data.view(SYMBOL_DTYPE)
        offsets = offsets // SYMBOL_DTYPE.itemsize
        sizes = np.diff(offsets) - 2 * context_size
        for batch_slice in slice_by_size(sizes, batch_tokens):
            positions = np.repeat(
                offsets[batch_slice] + context_size, sizes[batch_slice]
            ) + segment_arange(sizes[batch_slice])
            replica.learn(stream, positions, rate, adagrad_state)
        num_tokens += int(sizes.sum())
    return (
        np.subtract(replica.parameters, network.parameters, out=replica.parameters),
        num_tokens,
    )


def _average_replica_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally compute the token-weighted mean of one chunk's deltas across replicas."""
    weighted_sum = np.zeros(PARAMETERS_PER_CHUNK)
    total_tokens = 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        weighted_sum += (
            _unpack_deltas(row["changed"], row["values"]).astype(float) * row["tokens"]
        )
        total_tokens += row["tokens"]
    mean_batch = _pack_deltas(
        row["chunk"], total_tokens, (weighted_sum / total_tokens).astype(np.float32)
    )
    yield mean_batch.append_column("replica", pa.array([row["replica"]]))


def _pack_deltas(chunk_id: int, num_tokens: int, changes: np.ndarray) -> pa.RecordBatch:
    is_changed = changes != 0
    row = [
        chunk_id,
        num_tokens,
        np.packbits(is_changed).tobytes(),
        changes[is_changed].tobytes(),
    ]
    return pa.record_batch(
        [[value] for value in row], ["chunk", "tokens", "changed", "values"]
    )


def _unpack_deltas(bitmask: bytes, values: bytes) -> np.ndarray:
    """Decode a chunk's sparse deltas into a dense array, zero-padded to the full chunk size."""
    bits = np.unpackbits(np.frombuffer(bitmask, np.uint8), count=PARAMETERS_PER_CHUNK)
    deltas = np.zeros(PARAMETERS_PER_CHUNK, np.float32)
    deltas[bits.view(bool)] = np.frombuffer(values, np.float32)
    return deltas
