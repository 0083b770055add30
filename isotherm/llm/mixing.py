"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame functions.

If a source's target is 1.4 times its size, each document needs 1.4 copies in expectation. The
integer part is guaranteed, and the fraction becomes a *mass* of 0.4 times the document's word
count. Mass is transferred between pairs of documents, in a random direction that preserves both
expectations, until one is rounded up to its full size or down to zero (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998). Total mass is
conserved, so each source ends within half a document of its target.

Rounding runs as a tree reduction over blocks of about ``fan_in`` documents. Each block passes one
unresolved document to the next level, so no task ever holds more than one block of a source.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from isotherm.functions.numbers import is_finite
from isotherm.llm.batches import WORD_PATTERN
from isotherm.llm.draws import uniform
from isotherm.llm.repeats import skew_join
from isotherm.operators.joins import lookup_join
from isotherm.workspace import materialize

_IDENTITY_COLUMNS = ["doc_id", "source", "digest"]
_SOURCE_STAT_COLUMNS = ["group", "source_size", "target", "rate"]


def measure_documents(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``source``, text ``digest``, ``size`` in words and ``rows`` per document.

    Null text has zero words, and null is a valid key or source. Rows with different text are
    distinct documents even if they share a key. Duplicates on key, source and text are counted in
    ``rows``; each contributes to the source's word count, and all get the same number of copies.
    """
    word_count = zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")
    grouped_docs = docs.select(
        *_build_identity_columns(key, source, text), word_count.alias("size")
    ).groupBy(_IDENTITY_COLUMNS)
    return materialize(
        grouped_docs.agg(F.max("size").alias("size"), count("*").alias("rows"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, sorted with nulls last."""
    sorted_sources = sizes.select("source").distinct().orderBy(asc_nulls_last("source"))
    partitioned_sources = materialize(
        sorted_sources.withColumn("range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned_sources.groupBy("range")
        .count()
        .select("range", preceding_count.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy(asc_nulls_last("source"))
    )
    cycle_index = (col("start") + row_number - 1) % len(cycle)
    weight = get(lit([float(weight) for weight in cycle]), cycle_index.cast("int"))
    # The offsets are safe to broadcast: there is only one row per shuffle partition.
    return partitioned_sources.join(broadcast(partition_offsets), "range").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Add ``copies`` and the per-source ``source_size`` and ``target`` to measured documents.

    ``budget`` times the total word count is allocated to sources by ``weight`` (summed if a source
    is listed twice). Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. A source without a positive, finite weight gets no copies,
    and a document with no words gets only the integer part of its sampling rate. Sampling depends
    only on the documents and ``seed``, so it is deterministic under any partitioning. Empty input
    produces an empty plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    units = sizes.select(
        struct("source").alias("group"),
        struct("doc_id", "digest", "size", "rows").alias("document"),
        (col("size") * col("rows")).alias("size"),
    )
    source_stats = _with_targets(
        _join_source_weights(units, weights), budget, max_epochs
    )
    num_leaf_blocks = ceil(col("documents") / fan_in)
    mass = col("rate") % 1 * col("size")
    unresolved_units = lookup_join(units, source_stats, ["group"], "document").select(
        *_SOURCE_STAT_COLUMNS,
        pmod(xxhash64("document", lit(seed)), num_leaf_blocks).alias("block"),
        struct("document", "size", mass.alias("mass")).alias("unit"),
    )
    num_blocks = source_stats.agg(F.max(num_leaf_blocks)).first()[0] or 1
    resolved_dfs = []
    while num_blocks > 1:
        level_df = materialize(
            _run_pivotal_round(unresolved_units, seed, len(resolved_dfs))
        )
        resolved_dfs.append(level_df.filter(~col("open")))
        unresolved_units = level_df.filter("open").withColumn(
            "block", expr(f"block div {fan_in:d}")
        )
        num_blocks = -(-num_blocks // fan_in)
    resolved_dfs.append(_run_pivotal_round(unresolved_units, seed, len(resolved_dfs)))
    # Resolved units have full or zero mass; each source's remaining unit is rounded to the nearest.
    extra_copy = (2 * col("unit.mass") > col("unit.size")).cast("int")
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        "unit.document.*",
        "group.source",
        "source_size",
        "target",
        (floor("rate") + extra_copy).cast("int").alias("copies"),
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each row of ``docs`` by its planned number of copies, preserving all columns."""
    join_key = struct(*_build_identity_columns(key, source, text)).alias("document")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    selected_docs = plan.filter("copies > 0").select(
        struct(_IDENTITY_COLUMNS).alias("document"), "rows", "copies"
    )
    copy_number = explode(sequence(lit(1), "copies"))
    return (
        skew_join(keyed_docs, selected_docs, "document")
        .select("row", copy_number)
        .select("row.*")
    )


def _build_identity_columns(key: str, source: str, text: str) -> list[Column]:
    columns = (col(key), col(source), xxhash64(text))
    return [column.alias(name) for column, name in zip(columns, _IDENTITY_COLUMNS)]


def _join_source_weights(units: DataFrame, weights: DataFrame) -> DataFrame:
    """Join weights to per-source totals, using a struct join key so null sources also match."""
    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & is_finite(weight))
        .groupBy(struct("source").alias("group"))
        .agg(F.sum(weight).alias("weight"))
    )
    source_totals = units.groupBy("group").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    return materialize(
        source_totals.join(valid_weights, "group", "left").fillna({"weight": 0.0})
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add targets by water-filling: raise words per unit weight until no new source is capped."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * weight >= max_epochs * size
        num_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            budget * F.sum(size)
            - max_epochs * F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped
    target = least(words_per_weight * weight, (max_epochs * size).cast("double"))
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, size))}
    )


def _run_pivotal_round(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Round each block's units pairwise in random order, marking the unresolved one ``open``."""
    sort_key, draw = (
        uniform("unit.document", "group", lit(f"{purpose}/{seed}/{level}"))
        for purpose in ("order", "draw")
    )
    candidate = struct(sort_key.alias("order"), draw.alias("draw"), "unit")
    blocks = units.groupBy(*_SOURCE_STAT_COLUMNS, "block").agg(
        sort_array(collect_list(candidate)).alias("entrants")
    )

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        """Apply one pivotal step, keeping the unresolved unit first in the accumulator."""
        updated_pair = _pivotal_step(acc[0], candidate.unit, candidate.draw)
        return concat(updated_pair, F.slice(acc, 2, F.size(acc)))

    candidates = col("entrants")
    processed_units = aggregate(
        F.slice(candidates, 2, F.size(candidates)),
        array(candidates[0].unit),
        merge_candidate,
    )
    results = blocks.select(
        *_SOURCE_STAT_COLUMNS,
        "block",
        posexplode(processed_units).alias("place", "unit"),
    )
    return results.withColumn("open", col("place") == 0).drop("place")


def _pivotal_step(left: Column, right: Column, draw: Column) -> Column:
    """Transfer mass between two units; return the unresolved unit, then the resolved one."""
    total_mass = left.mass + right.mass
    max_mass = least(left["size"], total_mass)
    min_mass = greatest(lit(0.0), total_mass - right["size"])

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        def with_mass(unit: Column, mass: Column) -> Column:
            return unit.withField("mass", mass.cast("double"))

        recipient_full = array(
            with_mass(donor, total_mass - recipient["size"]),
            with_mass(recipient, recipient["size"]),
        )
        donor_empty = array(with_mass(recipient, total_mass), with_mass(donor, lit(0)))
        return when(total_mass >= recipient["size"], recipient_full).otherwise(
            donor_empty
        )

    left_is_recipient = draw * (max_mass - min_mass) < left.mass - min_mass
    return when(left_is_recipient, transfer_mass(left, right)).otherwise(
        transfer_mass(right, left)
    )
