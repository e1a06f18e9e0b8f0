"""Toxic passage detection using the maximal scoring segments of a text's word scores.

A word's score is its log-odds of appearing in toxic rather than clean text, under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). One linear scan finds all maximal segments (Ruzzo and Tompa,
1999). In ``n`` clean words, ``K n exp(-lambda S)`` segments are expected to reach a score ``S`` (Karlin
and Altschul, 1990), which determines which segments are significant and how their scores combine.
"""

import math
from collections import namedtuple
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.labelled import (
    NUM_FOLDS,
    Calibration,
    count_by_label,
    sample_by_label,
)
from curbside.llm.tables import sanitize_text
from curbside.llm.tasks import (
    make_arrow_udf,
    map_batches,
    materialize_and_clean_shuffle,
)
from curbside.llm.words import extract_words
from curbside.sources.scratch import scratch_block

TOXICITY_THRESHOLD = 0.5

# Rare words fall back to the score of their stem (prefix), provided several toxic words share it.
STEM_LENGTHS = (4, 5, 6, 7)
_MIN_WORDS_PER_STEM = 3
_STEM_MARKER = "*"

# Dirichlet pseudocount per word, split between the labels in proportion to their total counts.
PRIOR_PSEUDOCOUNT = 1.0

# Minimum log-odds and log-likelihood ratio (against chance) for a word to get its own score.
MIN_LOG_ODDS = 3.0
MIN_EVIDENCE = 7.0

_SCORE_WITHOUT_LABELS = 0.1
_PASSAGES_TYPE = (
    "array<struct<start: long, end: long, score: double, expected: double>>"
)

# Scores are quantized to this step, so cumulative sums are exact and earlier texts in a batch cannot affect a result.
_SCORE_STEP = 2.0**-12

# First and last word index, cumulative sums before and after, and the nearest earlier segment with a smaller ``low``.
_Segment = namedtuple("_Segment", "first last low high lower")


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of discriminative words and stems, plus a negative background log-odds for all other words."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    @classmethod
    def from_counts(
        cls, terms: pa.Array, counts: np.ndarray, totals: np.ndarray
    ) -> "Lexicon":
        """Build a lexicon from per-term (clean, toxic) ``counts`` and the ``totals`` over all words."""
        label_priors = (totals + 1) / (totals + 1).sum()
        log_rates = np.log(counts / label_priors + PRIOR_PSEUDOCOUNT)
        expected_counts = counts.sum(axis=1, keepdims=True) * label_priors
        log_likelihood_ratio = (
            counts
            * np.log(np.maximum(counts, 1) / np.maximum(expected_counts, label_priors))
        ).sum(axis=1)
        log_odds = log_rates[:, 1] - log_rates[:, 0]
        is_selected = (log_odds >= MIN_LOG_ODDS) & (
            log_likelihood_ratio >= MIN_EVIDENCE
        )
        is_word = ~pc.ends_with(terms, _STEM_MARKER).to_numpy(zero_copy_only=False)
        background_log_probs = np.log1p(
            -counts[is_selected & is_word].sum(axis=0) / (totals + 1)
        )
        return cls(
            terms.filter(is_selected),
            log_odds[is_selected],
            min(background_log_probs[1] - background_log_probs[0], -1e-3),
        )

    def segments(self, texts: pa.Array) -> "Segments":
        """Return all maximal scoring segments in a batch of texts."""
        words, offsets, byte_spans = extract_words(texts)
        scores = np.full(len(words.dictionary), self.background)
        stems = (
            pc.utf8_slice_codeunits(words.dictionary, 0, length)
            for length in STEM_LENGTHS
        )
        for terms in (
            *(pc.binary_join_element_wise(stem, _STEM_MARKER, "") for stem in stems),
            words.dictionary,
        ):
            term_idx = pc.index_in(terms, value_set=self.terms).fill_null(-1).to_numpy()
            scores[term_idx >= 0] = self.log_odds[term_idx[term_idx >= 0]]
        scores = np.round(scores / _SCORE_STEP) * _SCORE_STEP
        first, last, segment_scores = find_maximal_segments(
            scores[words.indices.to_numpy()], offsets
        )
        row_idx = np.searchsorted(offsets, first, "right") - 1
        return Segments(
            np.diff(offsets),
            row_idx,
            segment_scores,
            byte_spans[0][first],
            byte_spans[1][last],
        )


@dataclass(frozen=True)
class Segments:
    """Word counts per text, plus the row index, score, and start and end byte offsets of each segment."""

    words: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


@dataclass(frozen=True)
class ExtremeValues:
    """Parameters ``log K`` and ``lambda`` of the segment score distribution in clean text."""

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, words: int) -> "ExtremeValues":
        """Fit segment scores from ``words`` clean words, adding one pseudo-segment with decay 1 (true log-odds)."""
        decay = (len(scores) + 1) / ((scores - MIN_LOG_ODDS).sum() + 1)
        return cls(
            math.log((len(scores) + 1) / (words + 1)) + decay * MIN_LOG_ODDS, decay
        )

    def surprise(self, segments: Segments) -> np.ndarray:
        """Return each segment's negative log E-value (its expected count in clean text of the same length)."""
        return (
            self.decay * segments.scores
            - self.log_rate
            - np.log(segments.words[segments.rows])
        )

    def evidence(self, segments: Segments) -> np.ndarray:
        """Aggregate negative log E-values per text into one feature column. Insignificant segments add little."""
        total = np.bincount(
            segments.rows, np.logaddexp(0, self.surprise(segments)), len(segments.words)
        )
        return np.log1p(total)[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model, small enough to ship in task closures."""

    lexicon: Lexicon
    extremes: ExtremeValues
    calibration: Calibration

    def assess(self, text: Column | str = "text", max_expected: float = 0.01) -> Column:
        """Return a struct of the text's toxicity probability (``score``) and its significant ``passages``.

        Each passage has ``start`` and ``end`` byte offsets, a ``score``, and an E-value in clean text
        (``expected``) of at most ``max_expected``. Null or empty text gets no passages and the lowest score.
        """
        assess_udf = make_arrow_udf(
            partial(self._assess, max_expected),
            f"struct<score: double, passages: {_PASSAGES_TYPE}>",
        )
        return assess_udf(sanitize_text(text))

    def _assess(self, max_expected: float, texts: pa.Array) -> pa.Array:
        segments = self.lexicon.segments(texts)
        e_values = np.exp(-self.extremes.surprise(segments))
        fields = {
            "start": segments.starts,
            "end": segments.ends,
            "score": segments.scores,
            "expected": e_values,
        }
        is_significant = e_values <= max_expected
        passages = arrays.build_struct_lists(
            len(texts),
            segments.rows[is_significant],
            {name: values[is_significant] for name, values in fields.items()},
        )
        scores = self.calibration.probabilities(self.extremes.evidence(segments))
        return pa.StructArray.from_arrays([scores, passages], ["score", "passages"])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 20_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a model on ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, label``), where 1 is toxic.

    Document frequencies come from a sample of at most ``rows_per_label`` texts per label. The
    ``max_terms`` terms found in the most toxic texts are the lexicon candidates. The extreme value
    distribution and the probability calibration are fitted on out-of-fold segments, and scores are
    adjusted to the class priors of all labelled documents. If only one label is present, all texts
    score close to it; with no labels, all texts are treated as clean.
    """
    with scratch_block():
        sample = sample_by_label(documents, labels, rows_per_label)
        terms, counts, totals = _count_terms(sample, max_terms)
        all_counts = counts.sum(axis=1)
        all_totals = totals.sum(axis=0)
        fold_lexicons = [
            Lexicon.from_counts(
                terms, all_counts - counts[:, fold], all_totals - totals[fold]
            )
            for fold in range(NUM_FOLDS)
        ]
        output_schema = "lot long, label int, words long, scores binary"
        out_of_fold = (
            map_batches(sample, partial(_scan_folds, fold_lexicons), output_schema)
            .toArrow()
            .sort_by("lot")
        )

    sample_labels = out_of_fold["label"].to_numpy()
    scores, offsets = arrays.unpack_binary(out_of_fold["scores"], np.float64)
    segments = Segments(
        out_of_fold["words"].to_numpy(),
        arrays.offsets_to_parent_indices(offsets),
        scores,
    )
    extremes = ExtremeValues.fit(
        scores[sample_labels[segments.rows] == 0],
        segments.words[sample_labels == 0].sum(),
    )
    label_counts = count_by_label(documents, labels)
    calibration = Calibration.fit(
        extremes.evidence(segments), sample_labels, label_counts, _SCORE_WITHOUT_LABELS
    )
    return ToxicityModel(
        Lexicon.from_counts(terms, all_counts, all_totals), extremes, calibration
    )


def find_maximal_segments(
    scores: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first index, last index and sum of every maximal scoring segment in each text (Ruzzo-Tompa).

    Only positive scores are visited. Each new segment is repeatedly merged back through the nearest
    earlier one that starts at a lower cumulative sum, as long as that one also ends at a lower sum.
    """
    positive_idx = np.flatnonzero(scores > 0)
    prefix_sums = np.append(0, np.cumsum(scores))
    new_text_mask = arrays.run_start_mask(
        np.searchsorted(offsets, positive_idx, "right")
    )
    stack, text_base = [], 0
    scan_columns = (
        positive_idx,
        prefix_sums[positive_idx],
        prefix_sums[positive_idx + 1],
        new_text_mask,
    )
    for last, low, high, is_new_text in zip(
        *(column.tolist() for column in scan_columns), strict=True
    ):
        first = last
        lower = len(stack) - 1
        text_base = len(stack) if is_new_text else text_base
        while True:
            while lower >= text_base and stack[lower].low >= low:
                lower = stack[lower].lower
            if lower < text_base or stack[lower].high >= high:
                break
            predecessor = stack[lower]
            del stack[lower:]
            first = predecessor.first
            low = predecessor.low
            lower = predecessor.lower
        stack.append(_Segment(first, last, low, high, lower))
    first, last = (
        np.array([segment[:2] for segment in stack], np.int64).reshape(-1, 2).T
    )
    return first, last, prefix_sums[last + 1] - prefix_sums[first]


def _count_terms(
    sample: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return words and stems, their document frequencies by fold and label, and the totals over all words."""
    count_columns = [f"cell_{index}" for index in range(2 * NUM_FOLDS)]
    sum_exprs = [F.zeroifnull(F.sum(column)).alias(column) for column in count_columns]
    output_schema = ", ".join(
        ["term string", *(f"{column} long" for column in count_columns)]
    )
    word_counts = materialize_and_clean_shuffle(
        map_batches(
            sample, partial(_count_document_frequencies, count_columns), output_schema
        )
        .groupBy("term")
        .agg(*sum_exprs)
    )

    toxic_count = sum(map(F.col, count_columns[1::2]))
    prefixes = (
        F.when(F.length("term") >= length, F.left("term", F.lit(length)))
        for length in STEM_LENGTHS
    )
    word_stems = word_counts.withColumn(
        "stem", F.explode(F.array_compact(F.array(*prefixes)))
    )
    stem_term = F.concat("stem", F.lit(_STEM_MARKER)).alias("term")
    stem_counts = word_stems.groupBy(stem_term).agg(
        *sum_exprs, F.count_if(toxic_count > 0).alias("words")
    )
    term_counts = word_counts.union(
        stem_counts.filter(F.col("words") >= _MIN_WORDS_PER_STEM).drop("words")
    )
    top_terms = (
        term_counts.filter(toxic_count > 1)
        .orderBy(toxic_count.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    counts = np.column_stack(
        [top_terms[column].to_numpy() for column in count_columns]
    ).reshape(-1, NUM_FOLDS, 2)
    return (
        top_terms["term"].combine_chunks(),
        counts,
        np.reshape(word_counts.agg(*sum_exprs).first(), (NUM_FOLDS, 2)),
    )


def _count_document_frequencies(cells: list[str], batch: pa.RecordBatch):
    words, offsets, _ = extract_words(batch["text"])
    pair_keys = np.sort(
        words.indices.to_numpy().astype(np.int64) * len(batch)
        + arrays.offsets_to_parent_indices(offsets)
    )
    word_idx, row_idx = np.divmod(
        pair_keys[arrays.run_start_mask(pair_keys)], len(batch)
    )
    cell_idx = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
    counts = np.bincount(
        word_idx * len(cells) + cell_idx[row_idx],
        minlength=len(words.dictionary) * len(cells),
    )
    yield {
        "term": words.dictionary,
        **dict(zip(cells, counts.reshape(-1, len(cells)).T, strict=True)),
    }


def _scan_folds(lexicons: list[Lexicon], batch: pa.RecordBatch):
    for fold, lexicon in enumerate(lexicons):
        fold_batch = batch.filter(pc.equal(batch["fold"], fold))
        segments = lexicon.segments(fold_batch["text"])
        scores = arrays.pack_binary(
            segments.scores,
            np.searchsorted(segments.rows, np.arange(len(fold_batch) + 1)),
        )
        yield {
            "lot": fold_batch["lot"],
            "label": fold_batch["label"],
            "words": segments.words,
            "scores": scores,
        }
