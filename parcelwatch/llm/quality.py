"""Document quality classifier using a factorisation machine over hashed words, text statistics and metadata.

The model is trained on a bounded sample of the labelled documents. It has a fixed size of about 5 MB, and scores
all documents in one pass without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.arrays import (
    list_array,
    offsets_to_segment_ids,
    run_offsets,
    struct_array,
    segment_sums,
)
from parcelwatch.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingSettings,
)
from parcelwatch.llm.runtime import (
    sample_by_hash,
    read_arrays,
    sliced_udf,
    store,
    sanitize_text,
    with_struct_fields,
    write_arrays,
)
from parcelwatch.llm.words import Words, split_words, window_hashes
from parcelwatch.sources import storage

QUALITY_THRESHOLD = 0.5

WORD_HASH_BITS = 16
METADATA_SLOTS = 4096

# Character classes. The fraction of a text's bytes in each class is used as a statistic.
_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))),
    "\n",
)
_BYTE_TO_GROUP = bytes(
    next(
        (
            group_id
            for group_id, group in enumerate(_BYTE_GROUPS, 1)
            if chr(byte) in group
        ),
        0,
    )
    for byte in range(256)
)
_N_STATISTICS = len(_BYTE_GROUPS) + 8
# Each statistic in [0, 1] is encoded as this many piecewise-linear features, so that its effect can be nonlinear.
_RAMPS = 6

_STATISTICS_OFFSET = 1 << WORD_HASH_BITS
_METADATA_OFFSET = _STATISTICS_OFFSET + _N_STATISTICS * _RAMPS


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the metadata columns it uses in addition to ``text``."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory, so that later jobs can score documents without labels."""
        write_arrays(
            spark,
            f"{model_dir}/machine.npz",
            metadata=self.metadata,
            **vars(self.machine),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityModel":
        arrays = read_arrays(spark, f"{model_dir}/machine.npz")
        machine = FactorisationMachine(
            arrays["bias"].item(), arrays["weights"], arrays["factors"]
        )
        return cls(machine, tuple(arrays["metadata"].tolist()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_documents: int = 20_000,
    max_entries: int = 8_000_000,
    training: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` of 0 or 1) from the full text of ``docs``.

    Labels with a null id, a null value or no matching document are ignored, and multiple labels for an id are
    averaged. Documents are deduplicated by id. If there are no labels, the model scores every document 0.5.

    Args:
        metadata: Columns of ``docs`` to use as categorical features besides ``text``. Null is its own category.
        max_documents: Maximum number of labelled documents to train on, sampled by a hash of the id.
        max_entries: Maximum number of feature values the training task holds in memory, at 8 bytes each. The
            sample is truncated to stay within this limit.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(training.seed))
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = sample_by_hash(mean_labels, sample_hash, max_documents)
    inputs = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        _metadata_features(metadata).alias("metadata"),
    )
    features_udf = sliced_udf(
        docs.sparkSession,
        _feature_lists,
        "struct<features array<int>, values array<float>>",
    )
    labelled = with_struct_fields(
        inputs.join(F.broadcast(sampled_labels), "doc_id"),
        features_udf("text", "metadata"),
    )
    examples = labelled.groupBy(sample_hash.alias("draw")).agg(
        F.min(F.struct("features", "values", "label")).alias("one")
    )

    fit = partial(
        _fit_sample,
        _METADATA_OFFSET + METADATA_SLOTS * len(metadata),
        max_entries,
        training,
    )
    with storage.scratch_dir(docs.sparkSession, "quality") as scratch:
        sample = (
            store(examples.select("draw", "one.*"), scratch)
            .coalesce(1)
            .sortWithinPartitions("draw")
        )
        ((bias, weights, factors),) = sample.mapInArrow(
            fit, "bias double, weights binary, factors binary"
        ).collect()
    machine = FactorisationMachine(
        bias, np.frombuffer(weights), np.frombuffer(factors).reshape(-1, training.rank)
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the predicted probability that each document is high quality.

    Null text is scored as an empty string, which has statistics but no word features. A score depends only on the
    row's own text and metadata, so duplicate rows are preserved and get the same score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.machine)

    def predict(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.predict(extract_features(texts, metadata))
        )

    score_udf = sliced_udf(docs.sparkSession, predict, "double")
    return docs.withColumn(
        output_col, score_udf(sanitize_text(), _metadata_features(model.metadata))
    )


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse feature vectors. Word features are square roots of relative term frequencies (unit L2 norm)."""
    words, n_texts = split_words(texts), len(texts)
    hashes = words.hashes()
    word_features, counts, offsets = _count_hashes(
        hashes, words.offsets, WORD_HASH_BITS
    )
    term_frequencies = counts / words.counts[offsets_to_segment_ids(offsets)]

    statistics = _compute_text_statistics(
        words, hashes, segment_sums(term_frequencies**2, offsets)
    )
    ramps = np.clip(statistics[:, :, None] * _RAMPS - np.arange(_RAMPS), 0, 1).reshape(
        n_texts, -1
    )
    metadata_ids = metadata.flatten().to_numpy().reshape(n_texts, len(metadata[0]))
    dense_features = np.hstack(
        [
            np.tile(np.arange(_STATISTICS_OFFSET, _METADATA_OFFSET), (n_texts, 1)),
            metadata_ids,
        ]
    )
    dense_values = np.hstack([ramps - 0.5, np.ones(metadata_ids.shape)])

    insert_indices = np.repeat(offsets[1:], dense_features.shape[1])
    return SparseRows(
        np.insert(
            word_features.astype(np.int32), insert_indices, dense_features.ravel()
        ),
        np.insert(
            np.sqrt(term_frequencies, dtype=np.float32),
            insert_indices,
            dense_values.ravel(),
        ),
        offsets + np.arange(n_texts + 1) * dense_features.shape[1],
    )


def _compute_text_statistics(
    words: Words, hashes: np.ndarray, concentration: np.ndarray
) -> np.ndarray:
    """Compute character class, text length, word length and repetition statistics per text, on a 0 to 1 scale."""
    n_bytes = np.maximum(np.diff(words.text_starts) - 1, 1)
    n_words = np.maximum(words.counts, 1)
    group_ids = np.frombuffer(words.data.translate(_BYTE_TO_GROUP), np.uint8)
    positions = np.flatnonzero(group_ids > 0)
    group_ids = group_ids[positions]
    byte_group_stats = [
        np.sqrt(
            np.diff(np.searchsorted(positions[group_ids == i + 1], words.text_starts))
            / n_bytes
        )
        for i in range(len(_BYTE_GROUPS))
    ]
    word_lengths = words.ends - words.starts
    (bigrams, bigram_offsets), (trigrams, trigram_offsets) = words.windows(
        2
    ), words.windows(3)
    n_distinct_trigrams = np.diff(
        _count_hashes(window_hashes(hashes, 3)[trigrams], trigram_offsets, 40)[2]
    )
    return np.column_stack(
        [
            *byte_group_stats,
            words.counts == 0,
            np.log2(n_words) / 12,
            segment_sums(word_lengths, words.offsets) / n_words / 12,
            segment_sums(word_lengths == 1, words.offsets) / n_words,
            segment_sums(word_lengths <= 3, words.offsets) / n_words,
            np.sqrt(concentration),
            segment_sums(hashes[bigrams] == hashes[bigrams + 1], bigram_offsets)
            / n_words,
            (np.diff(trigram_offsets) - n_distinct_trigrams) / n_words,
        ]
    )


def _count_hashes(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes, truncated to ``bits`` bits, with their counts and offsets."""
    keys = np.sort(
        offsets_to_segment_ids(offsets) << bits | (hashes >> 64 - bits).view(np.int64)
    )
    runs = run_offsets(keys)
    return (
        keys[runs[:-1]] & (1 << bits) - 1,
        np.diff(runs),
        np.searchsorted(runs, offsets),
    )


def _fit_sample(
    n_features: int,
    max_entries: int,
    training: TrainingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on the leading examples that fit within a total of ``max_entries`` feature values."""
    features = np.empty(max_entries, np.int32)
    values = np.empty(max_entries, np.float32)
    offsets, labels = [0], []
    for example in (row for batch in batches for row in batch.to_struct_array()):
        row_slice = slice(offsets[-1], offsets[-1] + len(example["features"]))
        if row_slice.stop > max_entries:
            break
        features[row_slice], values[row_slice] = (
            example["features"].values,
            example["values"].values,
        )
        offsets.append(row_slice.stop)
        labels.append(example["label"].as_py())
    rows = SparseRows(features[: offsets[-1]], values[: offsets[-1]], np.array(offsets))
    machine = FactorisationMachine.fit(rows, np.array(labels), n_features, training)
    params = {
        "bias": machine.bias,
        "weights": machine.weights.tobytes(),
        "factors": machine.factors.tobytes(),
    }
    yield pa.RecordBatch.from_pylist([params])


def _feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = extract_features(texts, metadata)
    return struct_array(
        features=list_array(rows.features, rows.offsets),
        values=list_array(rows.values, rows.offsets),
    )


def _metadata_features(columns: Sequence[str]) -> Column:
    """Hash each column's value to a feature index, using a separate index range per column."""
    slots = (
        F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(METADATA_SLOTS))
        for name in columns
    )
    return F.array(
        *(slot + _METADATA_OFFSET + i * METADATA_SLOTS for i, slot in enumerate(slots))
    ).cast("array<int>")
