"""Maximum inner product search using one-bit quantisation and exact reranking of candidates.

Every vector is indexed. The index is partitioned into shards and the queries into blocks, and each
(block, shard) pair is a tile of bounded size. Within a tile, a query's top estimates are scored
exactly to set a threshold; other vectors are scored only if their estimate plus error bound reaches
it. A tile returns at most ``k`` rows per query, regardless of how many vectors are duplicates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from isotherm.functions.numbers import is_finite
from isotherm.llm.batches import (
    make_arrow_udf,
    rows_to_binary,
    to_byte_buffer,
    flatten_list_array,
)
from isotherm.llm.bit_codes import QuantisedVectors, Quantiser
from isotherm.llm.draws import bounded_sample
from isotherm.operators.ranking import top_per_group
from isotherm.workspace import materialize, release

TILE_SIDE_BYTES = 48 << 20
# Error bounds this wide force every vector to be scored exactly.
EXACT_SEARCH_CONFIDENCE = 1e30
CODE_TYPE = "struct<bits: binary, scale: double, offset: double, error: double>"


@dataclass(frozen=True)
class VectorIndex:
    """``entries`` is a materialized table of ``id``, ``vector`` and ``code`` with ``size`` rows."""

    entries: DataFrame
    size: int
    quantiser: Quantiser


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    bits: int = 256,
    sample_rows: int = 4096,
    seed: int = 0,
) -> VectorIndex:
    """Quantise all valid vectors, centred on the median of at most ``sample_rows`` of them.

    A row is dropped if its integer key is null, or its vector is null, all zeros, or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by key, keeping the
    lexicographically largest vector. Other columns are ignored; empty input gives an empty index.
    """
    rows = materialize(_select_valid_vectors(vectors, key, vector))
    size, dim = rows.agg(count("*"), coalesce(F.max(F.size("vector")), lit(1))).first()
    sample = _to_matrix(
        bounded_sample(rows, ["id"], sample_rows).toArrow()["vector"], dim
    )
    centre = np.median(sample, axis=0) if len(sample) else np.zeros(dim)
    quantiser = Quantiser.around(centre, bits, seed)

    def encode(column):
        codes = quantiser.encode(_to_matrix(column, dim))
        fields = [rows_to_binary(codes.bits), codes.scale, codes.offset, codes.error]
        return pa.StructArray.from_arrays(fields, ["bits", "scale", "offset", "error"])

    entries = materialize(
        rows.withColumn("code", make_arrow_udf(encode, CODE_TYPE)("vector"))
    )
    release(rows)
    return VectorIndex(entries, size, quantiser)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_own: bool = True,
    confidence: float = 2.5,
    tile_side_bytes: int = TILE_SIDE_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are double-precision inner products of the original vectors, with ties broken by the
    smaller id. ``exclude_own`` skips the entry with the same key as the query. Queries are
    validated as in :func:`build_index`; a query with fewer than ``k`` candidates returns them all.
    A true neighbour is missed only if its estimate is ``confidence`` standard errors too low.
    """
    quantiser = index.quantiser
    valid_queries = materialize(_select_valid_vectors(queries, key, vector))
    dim, bits = quantiser.rotation.shape
    rows_per_side = max(tile_side_bytes // (8 * dim + 4 * bits), 1)
    num_shards = max(math.ceil(index.size / rows_per_side), 1)
    cores = valid_queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(valid_queries.count() / rows_per_side), math.ceil(cores / num_shards)
    )

    def group_by_tile(
        rows: DataFrame, buckets: int, stride: int, replicas: int, copy_stride: int
    ):
        """Hash each row to a bucket on one axis of the tile grid and replicate along the other."""
        copies = rows.withColumn("copy", explode(sequence(lit(0), lit(replicas - 1))))
        tile = pmod(xxhash64("id"), lit(buckets)) * stride + col("copy") * copy_stride
        return (
            copies.withColumn("tile", tile)
            .repartition(4 * cores, "tile")
            .groupBy("tile")
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(quantiser, block, shard, k, exclude_own, confidence)

    tiles = group_by_tile(valid_queries, num_blocks, num_shards, num_shards, 1).cogroup(
        group_by_tile(index.entries, num_shards, 1, num_blocks, num_shards)
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def measure_recall(index: VectorIndex, queries: DataFrame, k: int, **options) -> float:
    """Return recall@k of :func:`search` with ``options``, or 1 if there are no true neighbours.

    The ground truth requires scoring every vector exactly, so keep the query set small.
    """
    join_keys = ["query_id", "vec_id"]
    retrieved = search(index, queries, k, **options).select(
        *join_keys, lit(1).alias("found")
    )
    exact = search(
        index, queries, k, **options | {"confidence": EXACT_SEARCH_CONFIDENCE}
    )
    return (
        exact.join(retrieved, join_keys, "left")
        .agg(avg(zeroifnull("found")))
        .fillna(1)
        .first()[0]
    )


def _select_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    )
    all_finite = forall("vector", lambda value: value.isNotNull() & is_finite(value))
    is_valid = (
        col("id").isNotNull() & all_finite & exists("vector", lambda value: value != 0)
    )
    return rows.filter(is_valid).groupBy("id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``dim`` components.

    Truncation is safe because extra components would only multiply the index's zero padding.
    """
    values, offsets = flatten_list_array(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), max(dim, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]


def _search_tile(
    quantiser: Quantiser,
    block: pa.Table,
    shard: pa.Table,
    k: int,
    exclude_own: bool,
    confidence: float,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if block.num_rows and shard.num_rows:
        dim = len(quantiser.centre)
        queries = _to_matrix(block["vector"], dim)
        vectors = _to_matrix(shard["vector"], dim)
        packed, *scalars = shard["code"].combine_chunks().flatten()
        codes = QuantisedVectors(
            to_byte_buffer(packed)[0].reshape(len(vectors), -1),
            *map(np.asarray, scalars)
        )
        ids = shard["id"].to_numpy()
        query_estimates = zip(
            block["id"].to_numpy(), queries, quantiser.estimate(queries, codes)
        )
        for query_id, query, (estimates, errors) in query_estimates:
            if exclude_own:
                estimates[ids == query_id] = np.nan
            rows, scores = _rerank(query, vectors, estimates, confidence * errors, k)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    margins: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of top-``k`` candidates, excluding NaN estimates."""

    def compute_exact_scores(rows):
        # Unlike a matrix product, this rounds duplicate vectors identically, so their scores tie.
        return (vectors[rows] * query).sum(axis=1)

    if len(estimates) <= 2 * k:
        rows = np.flatnonzero(~np.isnan(estimates))
    else:
        shortlist = np.argpartition(-estimates, 2 * k - 1)[: 2 * k]
        is_candidate = (
            estimates + margins >= np.sort(compute_exact_scores(shortlist))[-k]
        )
        is_candidate[shortlist] = True
        rows = np.flatnonzero(is_candidate)
    return rows, compute_exact_scores(rows)
