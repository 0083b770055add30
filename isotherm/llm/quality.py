"""A document quality classifier: a factorisation machine over words, structure and metadata.

Words and categorical metadata are hashed into sparse features. Structure statistics and numeric
metadata are standardised. The model captures pairwise feature interactions, so a high symbol ratio
can lower the score for prose without penalising source code.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    size,
    xxhash64,
)

from isotherm.llm.batches import (
    MAX_BATCH_BYTES,
    make_arrow_udf,
    slice_by_size,
    sizes_to_offsets,
    sanitize_text,
)
from isotherm.llm.draws import bounded_sample, uniform
from isotherm.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from isotherm.llm.text_profile import STATISTICS, WORD_FEATURES, profile
from isotherm.workspace import materialize, release

CATEGORY_FEATURES = 1 << 12
HASHED_FEATURES = WORD_FEATURES + CATEGORY_FEATURES
MAX_DEVIATIONS = 4

# A row's hashed feature indices, their values, and its unscaled numeric features.
DocumentFeatures = tuple[np.ndarray, np.ndarray, np.ndarray]
_DOCUMENT_FEATURES_TYPE = (
    "struct<features: array<int>, values: array<float>, numbers: array<float>>"
)


@dataclass(frozen=True)
class Metadata:
    """Categorical and numeric columns or expressions used as features alongside the text."""

    categories: Sequence[Column | str] = ()
    numbers: Sequence[Column | str] = ()

    def inputs(self, text: str) -> list[Column]:
        category_indices = [
            pmod(xxhash64(lit(position), category), lit(CATEGORY_FEATURES))
            + WORD_FEATURES
            for position, category in enumerate(self.categories)
        ]
        return [
            sanitize_text(text),
            array(*category_indices).cast("array<int>"),
            array(*map(asinh, self.numbers)).cast("array<float>"),
        ]


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each numeric feature in the training set."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Scaling":
        is_finite = np.isfinite(values)
        counts = is_finite.sum(axis=0).clip(1)
        means = np.where(is_finite, values, 0).sum(axis=0) / counts
        variances = (np.where(is_finite, values - means, 0) ** 2).sum(axis=0) / counts
        return cls(means, np.sqrt(variances).clip(0.01))

    def rows(self, doc_features: list[DocumentFeatures]) -> SparseRows:
        numeric_indices = HASHED_FEATURES + np.arange(len(self.means), dtype=np.int32)
        indices = [numeric_indices[:0]]
        values = [np.empty(0, np.float32)]
        numeric_values = np.reshape(
            [numeric for _, _, numeric in doc_features], (-1, len(numeric_indices))
        )
        z_scores = np.nan_to_num((numeric_values - self.means) / self.deviations)
        z_scores = z_scores.clip(-MAX_DEVIATIONS, MAX_DEVIATIONS).astype(np.float32)
        for (hashed_indices, hashed_values, _), scaled_values in zip(
            doc_features, z_scores
        ):
            indices += [hashed_indices, numeric_indices]
            values += [hashed_values, scaled_values]
        sizes = [
            len(hashed_indices) + len(numeric_indices)
            for hashed_indices, _, _ in doc_features
        ]
        return SparseRows(
            np.concatenate(indices), np.concatenate(values), sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class QualityModel:
    metadata: Metadata
    scaling: Scaling
    machine: FactorisationMachine


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    metadata: Metadata = Metadata(),
    max_rows: int = 20_000,
    max_entries: int = 10_000_000,
) -> QualityModel:
    """Train on the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_rows`` documents are sampled, then downsampled further if their per-document
    distinct word counts sum to more than ``max_entries``. Null keys, non-binary labels and keys
    with conflicting labels are dropped, and rows are deduplicated by key. With no training data,
    the model scores every document 0.5.
    """
    valid_labels = materialize(
        labels.select(col(key).alias("key"), col(label).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("key")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select(col(key).alias("key")), "key", "left_semi")
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, ["key"], max_rows))
    input_cols = ["text", "categories", "numbers"]
    labelled_docs = (
        docs.select(key, *metadata.inputs(text))
        .toDF("key", *input_cols)
        .join(sampled_labels, "key")
    )
    features_col = make_arrow_udf(_extract_features_as_struct, _DOCUMENT_FEATURES_TYPE)(
        *input_cols
    )
    examples = materialize(
        labelled_docs.select("key", "label", features_col.alias("description"))
        .groupBy("key", "label")
        .agg(F.min("description").alias("description"))
    )
    num_entries = examples.agg(F.sum(size("description.features"))).first()[0] or 1
    candidates = examples.select(uniform("key").alias("draw"), "label", "description.*")
    sample = (
        candidates.filter(col("draw") < max_entries / num_entries)
        .toArrow()
        .sort_by("draw")
    )
    release(valid_labels, examples)

    columns = (
        [row.values.to_numpy() for row in sample[name]]
        for name in sample.column_names[2:]
    )
    doc_features = list(zip(*columns))
    num_numeric_features = len(STATISTICS) + len(metadata.numbers)
    scaling = Scaling.of(
        np.reshape(
            [numeric for _, _, numeric in doc_features], (-1, num_numeric_features)
        )
    )
    classifier = fit_factorisation_machine(
        scaling.rows(doc_features),
        sample["label"].to_numpy(),
        HASHED_FEATURES + num_numeric_features,
    )
    return QualityModel(metadata, scaling, classifier)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Return the probability that a row's label is 1, given its full text and metadata.

    Null text is treated as empty, a null category is its own category, and null numeric values are
    imputed with the mean. Rows are scored independently, so identical rows get identical scores.
    """
    scaling, classifier = model.scaling, model.machine

    def score_batch(*inputs):
        batch_slices = slice_by_size(
            pc.binary_length(inputs[0]).to_numpy(), MAX_BATCH_BYTES
        )
        feature_batches = (
            _extract_features(*(column[batch_slice] for column in inputs))
            for batch_slice in batch_slices
        )
        return pa.array(
            np.concatenate(
                [
                    classifier.probabilities(scaling.rows(batch))
                    for batch in feature_batches
                ]
            )
        )

    return make_arrow_udf(score_batch, "double")(*model.metadata.inputs(text))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Filter to rows whose :func:`quality_score` is at least ``threshold``, preserving all columns.

    Duplicate rows are either all kept or all dropped, and empty input gives empty output.
    """
    return docs.filter(quality_score(model, text) >= threshold)


def _extract_features(
    texts: pa.Array, categories: pa.Array, numeric_metadata: pa.Array
) -> list[DocumentFeatures]:
    doc_features = []
    for text, category_indices, numeric_values in zip(
        texts.to_pylist(), categories.to_pylist(), numeric_metadata.to_pylist()
    ):
        indices, values, statistics = profile(text)
        if category_indices:
            indices = np.append(indices, np.int32(category_indices))
            values = np.append(values, np.ones(len(category_indices), np.float32))
        doc_features.append(
            (
                indices,
                values,
                np.append(statistics, np.array(numeric_values, np.float32)),
            )
        )
    return doc_features


def _extract_features_as_struct(*inputs):
    element_types = (pa.int32(), pa.float32(), pa.float32())
    field_values = zip(*_extract_features(*inputs))
    columns = [
        pa.array(rows, pa.list_(element_type))
        for rows, element_type in zip(field_values, element_types)
    ]
    return pa.StructArray.from_arrays(columns, ["features", "values", "numbers"])
