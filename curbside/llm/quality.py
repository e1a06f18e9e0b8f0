"""Text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on high-quality text and the other on low-quality text. Texts are compressed
in short chunks, because back-references within a long text would mask the effect of the dictionary.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.labelled import (
    NUM_FOLDS,
    Calibration,
    count_by_label,
    sample_by_label,
)
from curbside.llm.tables import text_bytes
from curbside.llm.tasks import make_arrow_udf
from curbside.sources.scratch import scratch_block

# Minimum score for high-quality text. Set low because dropping good text costs more than keeping bad text.
QUALITY_THRESHOLD = 0.3

CHUNK_BYTES = 512
COMPRESSION_LEVEL = 4

# Indexed by label. Low-quality text has few patterns, and a small dictionary fits those but not ordinary words.
DICTIONARY_BYTES = (32 << 10, 512 << 10)

# Smoothing term added to every text length so that very short texts score near the prior.
_PRIOR_BYTES = 32
_SCORE_WITHOUT_LABELS = 0.9


@dataclass(frozen=True)
class QualityModel:
    """The low- and high-quality dictionaries, and the calibration that maps compression features to a score."""

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""
        return make_arrow_udf(self._scores, "double")(text_bytes(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration.probabilities(
                compute_compression_features(self.dictionaries, texts.to_pylist())
            )
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    bytes_per_label: int = 16 << 20,
) -> QualityModel:
    """Fit a model on documents (``doc_id, text``) and labels (``doc_id, label``), where 1 means high quality.

    Training samples at most ``rows_per_label`` texts and ``bytes_per_label`` bytes per label. The
    calibration is fitted on out-of-fold compression features and adjusted to the class distribution
    of all labelled documents. If only one class is present, all texts score near that label; if
    there are no labels, all texts are treated as high quality.
    """
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    with scratch_block():
        sized_df = sample_by_label(documents, labels, rows_per_label).withColumn(
            "size", F.octet_length("text")
        )
        eligible_df = sized_df.filter(F.col("size") <= bytes_per_label).withColumn(
            "so_far", cumulative_bytes
        )
        sample = (
            eligible_df.filter(F.col("so_far") <= bytes_per_label)
            .toArrow()
            .sort_by("lot")
        )
    texts = sample["text"].cast(pa.binary()).to_numpy()
    sample_labels = sample["label"].to_numpy()
    folds = sample["fold"].to_numpy()

    def train_dictionaries(mask):
        return tuple(
            _train_dictionary(texts[mask & (sample_labels == label)], size)
            for label, size in enumerate(DICTIONARY_BYTES)
        )

    fold_features = [
        compute_compression_features(
            train_dictionaries(folds != fold), texts[folds == fold]
        )
        for fold in range(NUM_FOLDS)
    ]
    labels_by_fold = sample_labels[np.argsort(folds, kind="stable")]
    label_counts = count_by_label(documents, labels)
    calibration = Calibration.fit(
        np.vstack(fold_features), labels_by_fold, label_counts, _SCORE_WITHOUT_LABELS
    )
    return QualityModel(train_dictionaries(True), calibration)


def compute_compression_features(
    dictionaries: tuple[bytes, bytes], texts
) -> np.ndarray:
    """Return the bytes the high-quality dictionary saves over the other for each text, per raw and per compressed byte.

    Two more features, inverse length and compression ratio, let the calibration account for very
    short or very repetitive texts, which compress about the same with any dictionary.
    """
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]
    sizes = np.zeros((3, len(texts)))
    for i, text in enumerate(texts):
        chunks = _split_into_chunks(text)
        sizes[:, i] = (
            *(
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ),
            len(text) + _PRIOR_BYTES,
        )
    bad, good, raw = sizes
    return np.column_stack(
        [
            (bad - good) / raw,
            (bad - good) / (bad + good),
            _PRIOR_BYTES / raw,
            good / raw,
        ]
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    num_chunks = len(text) // CHUNK_BYTES + 1
    return [
        text[start:end]
        for start, end in pairwise(
            len(text) * i // num_chunks for i in range(num_chunks + 1)
        )
    ]


def _train_dictionary(texts, size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little training data."""
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:size]
