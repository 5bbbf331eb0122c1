"""Toxicity classification by multiple-instance learning: train a sentence-level model from document labels.

Each sentence's probability of being offensive is a logistic function of its words and their prefixes
and suffixes. A noisy-OR (Viola, Platt and Zhang, 2005) combines them: a document is toxic if any
sentence is offensive, or with a small background probability, `leak`. Maximising the likelihood of the
document labels attributes toxicity to specific sentences, so one clear insult flags a text of any length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    octet_length,
    xxhash64,
)

from farelane.llm import batches
from farelane.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    sanitize_text,
    with_arrow_columns,
)
from farelane.llm.winnowing import winnow
from farelane.workspace import materialize, get_task_count

TOXICITY_THRESHOLD = 0.7
OFFENDING_THRESHOLD = 0.5

_AFFIX_BYTES = (3, 4, 5, 6)

# Log-odds of a sentence with no matching features. Low enough that even very long clean texts are not flagged.
_BASE_LOG_ODDS = -16.0

# A candidate feature must multiply the odds that a text is toxic by more than this factor.
_MIN_TOXIC_ASSOCIATION = 3

# Log-likelihood ratio that at most about one feature in a million reaches by chance.
_STRONG_EVIDENCE_THRESHOLD = 12.0

_L1_PENALTY = 0.5
_GRADIENT_TOLERANCE = 0.01
_MAX_ITERATIONS = 300

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


class _Sentences:
    """Lowercased texts split into words and sentences. A sentence ends at a newline, or `.`, `!` or `?` before whitespace."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = data, text_offsets = batches.get_utf8_buffer(
            pc.utf8_lower(texts)
        )
        self.words = words = batches.find_words(_IS_WORD_BYTE[data], text_offsets)
        is_terminator = (
            (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
        )
        break_offsets = np.flatnonzero(
            is_terminator & (data[1:] <= 0x20) | (data[:-1] == ord("\n"))
        )
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[np.searchsorted(words.starts, break_offsets)] = (
            is_sentence_start[words.bounds]
        ) = True
        self.word_bounds = np.flatnonzero(is_sentence_start)
        self.per_text = np.diff(np.searchsorted(self.word_bounds, words.bounds))
        self.text_of = np.repeat(np.arange(len(texts)), self.per_text)
        self.spelling, hashes = pd.factorize(batches.hash_words(data, words))
        self.features = self._features(hashes)

    def _features(self, hashes: np.ndarray) -> np.ndarray:
        """Build one row per distinct word: its hash, then tagged prefixes and suffixes (0 if the word is too short)."""
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[self.spelling] = np.arange(len(self.spelling))
        starts = self.words.starts[word_indices]
        lengths = self.words.lengths[word_indices]
        byte_windows = batches.uint64_windows(self.data)
        columns = [hashes]
        for size in _AFFIX_BYTES:
            for affix_starts in (starts, np.maximum(starts + lengths - size, 0)):
                tagged_affixes = byte_windows[affix_starts] & batches.LOW_BYTE_MASKS[
                    size
                ] | np.uint64(len(columns) << 56)
                columns.append(tagged_affixes * (lengths >= size))
        return np.column_stack(columns).view(np.int64)

    def among(self, features: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of `features`, in text order."""
        feature_indices = features.get_indexer(self.features.ravel()).reshape(
            self.features.shape
        )
        matched_words = np.flatnonzero(
            (feature_indices >= 0).any(axis=1)[self.spelling]
        )
        feature_indices = feature_indices[self.spelling[matched_words]]
        rows, columns = np.nonzero(feature_indices >= 0)
        return (
            np.searchsorted(self.word_bounds, matched_words[rows], "right") - 1,
            feature_indices[rows, columns],
        )

    def characters(self, sentence_indices: np.ndarray) -> list[np.ndarray]:
        """Return the character offsets, within its text, where each sentence's first word starts and last word ends."""
        last_word = self.word_bounds[sentence_indices + 1] - 1
        byte_spans = (
            self.words.starts[self.word_bounds[sentence_indices]],
            self.words.starts[last_word] + self.words.lengths[last_word],
        )
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[self.text_of[sentence_indices]]
        return [
            pos
            - text_starts
            - np.searchsorted(continuation_bytes, pos)
            + np.searchsorted(continuation_bytes, text_starts)
            for pos in byte_spans
        ]

    def by_text(
        self, values: np.ndarray | pa.Array, sentence_indices: np.ndarray
    ) -> pa.ListArray:
        """Group `values` into one list per text, given the sentence index of each value."""
        return to_list_array(
            values,
            lengths_to_offsets(
                np.bincount(
                    self.text_of[sentence_indices], minlength=len(self.per_text)
                )
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-feature log-odds `weights` and `leak`, the toxicity probability with no offensive sentence.

    Sentence odds are divided by the text's word count raised to the power `dilution`, since longer
    texts are more likely to contain harmless uses of an ambiguous word.
    """

    weights: dict[int, float]
    leak: float
    dilution: float = 0.0

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxicity score and the spans of its offensive sentences."""
        sentences = _Sentences(texts)
        sentence_indices, feature_indices = sentences.among(self._table.index)
        log_odds = _BASE_LOG_ODDS + np.bincount(
            sentence_indices,
            self._table.to_numpy()[feature_indices],
            len(sentences.text_of),
        )
        hazard = np.logaddexp(
            0,
            log_odds
            - self.dilution
            * np.log(np.diff(sentences.words.bounds)[sentences.text_of]),
        )
        text_scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(sentences.text_of, hazard, len(texts))
        )
        sentence_scores = -np.expm1(-hazard)
        flagged = np.flatnonzero(sentence_scores >= OFFENDING_THRESHOLD)
        spans = pa.StructArray.from_arrays(
            [*sentences.characters(flagged), sentence_scores[flagged]],
            ["start", "stop", "score"],
        )
        return text_scores, sentences.by_text(spans, flagged)

    @cached_property
    def _table(self) -> pd.Series:
        return pd.Series(
            list(self.weights.values()), pd.Index(list(self.weights), np.int64), float
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add `score`, `offending` and `predicted` columns, computed only from each row's full `text`.

    `score` is the probability that the text is toxic. `predicted` is 1 if `score >= threshold`, else 0.
    `offending` lists the sentences scoring at least `OFFENDING_THRESHOLD`, each as a zero-based, half-open
    character range with its own score. A text that is null or has no words scores `model.leak`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "score double, offending array<struct<start: bigint, stop: bigint, score: double>>"
    scored_df = with_arrow_columns(
        docs, lambda texts: broadcast_model.value.judge(texts), schema, sanitize_text()
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3_000,
    bytes_per_class: int = 16 << 20,
    max_features: int = 2_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the `text` column of `docs` and the `toxic` column of `labels`, joined on `doc_id`.

    Training uses a seeded sample of full texts, limited to `rows_per_class` rows and `bytes_per_class`
    bytes for each class (toxic and clean). Spark selects the `max_features` features most associated
    with the toxic class, and only their occurrences are collected to the driver for fitting.

    Null labels and ids are ignored. Conflicting labels resolve to toxic, and duplicates count once.
    If the sample lacks either class, the model is constant: 1 if all texts are toxic, otherwise 0.
    """
    sample_df, class_weights = _sample_training_texts(
        docs, labels, rows_per_class, bytes_per_class, seed
    )
    if len(class_weights) < 2:
        return ToxicityModel({}, float(True in class_weights))
    feature_scores = _select_features(sample_df, max_features)

    def extract_occurrences(texts: pa.Array) -> list:
        sentences = _Sentences(texts)
        matches = sentences.among(feature_scores.index)
        return [
            np.diff(sentences.words.bounds),
            *(sentences.by_text(values, matches[0]) for values in matches),
        ]

    bags = with_arrow_columns(
        sample_df,
        extract_occurrences,
        "n_words bigint, sentence array<int>, feature array<int>",
        col("text"),
    )
    bags = bags.drop("text").toArrow().sort_by("draw")
    return _maximise_likelihood(
        bags, class_weights[False] / class_weights[True], feature_scores
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return sampled texts with their label and `draw` sort key, and each class's inverse sampling rate.

    Duplicates would make every word of a toxic text look predictive, so each class is deduplicated
    on the minimum n-gram hash, which near-duplicates usually share.
    """
    labels_df = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().groupBy("doc_id")
    )
    labels_df = materialize(
        labels_df.agg(F.max("toxic").alias("toxic")).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    random_order = xxhash64(lit(seed), "doc_id"), "doc_id"
    toxic_df, clean_df = (
        labels_df.where(col("toxic") == label).orderBy(*random_order).limit(max_rows)
        for label in (True, False)
    )
    texts_df = docs.select("doc_id", "text").join(
        broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    sample_df = materialize(
        texts_df.groupBy("toxic", array_min(winnow("text")["hash"]).alias("least_gram"))
        .agg(F.min(sanitize_text()).alias("text"))
        .withColumn("draw", xxhash64(lit(seed), "text", "toxic"))
        .withColumn("so_far", cumulative_bytes)
        .where(col("so_far") <= max_bytes)
        .repartition(get_task_count(docs.sparkSession), "draw")
    )
    label_counts, sample_counts = (
        dict(df.groupBy("toxic").count().collect()) for df in (labels_df, sample_df)
    )
    return sample_df, {
        label: label_counts[label] / count for label, count in sample_counts.items()
    }


def _select_features(sample_df: DataFrame, max_features: int) -> pd.Series:
    """Return the log-likelihood ratios of the features most associated with toxic texts, indexed by feature."""

    def extract_distinct_features(texts: pa.Array) -> list[list[np.ndarray]]:
        sentences = _Sentences(texts)
        word_ids_by_text = np.split(sentences.spelling, sentences.words.bounds[1:-1])
        return [
            [
                pd.unique(sentences.features[word_ids].ravel())
                for word_ids in word_ids_by_text
            ]
        ]

    features_df = with_arrow_columns(
        sample_df, extract_distinct_features, "features array<bigint>", col("text")
    )
    counts_df = materialize(
        features_df.select("toxic", explode("features").alias("feature"))
        .where("feature != 0")
        .groupBy("feature")
        .agg(count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
    )
    base_rate = counts_df.agg(F.sum("toxic") / F.sum("texts")).first()[0] or 0.0
    n_toxic = col("toxic")
    n_clean = col("texts") - col("toxic")
    n_texts = col("texts")
    llr = n_toxic * log(n_toxic / n_texts / base_rate) + coalesce(
        n_clean * log(n_clean / n_texts / (1 - base_rate)), lit(0)
    )
    candidates_df = counts_df.where(
        (n_toxic > 1)
        & (n_toxic * (1 - base_rate) > _MIN_TOXIC_ASSOCIATION * n_clean * base_rate)
    )
    top_features_df = (
        candidates_df.select("feature", llr.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return top_features_df.toArrow().to_pandas().set_index("feature")["evidence"]


def _maximise_likelihood(
    bags: pa.Table, clean_weight: float, feature_scores: pd.Series
) -> ToxicityModel:
    """Fit a model over the features in `feature_scores` by maximising the likelihood of the labels in `bags`.

    Strong features are initialised to split their sentences' log-odds evenly and are not penalised, so
    they change only if the labels require it. The rest are selected by an L1 penalty, then refitted without it.
    """
    is_toxic = bags["toxic"].to_numpy()
    feature_indices = pc.list_flatten(bags["feature"]).to_numpy()
    text_indices = np.repeat(
        np.arange(len(is_toxic)), pc.list_value_length(bags["feature"])
    )
    sentence_indices, sentence_keys = pd.factorize(
        text_indices << 32 | pc.list_flatten(bags["sentence"]).to_numpy()
    )
    sentence_to_text = sentence_keys >> 32
    n_features = len(feature_scores)
    log_n_words = np.log(bags["n_words"].to_numpy()[sentence_to_text])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood with respect to the weights, dilution and leak log-hazard."""
        log_odds = (
            _BASE_LOG_ODDS
            + np.bincount(sentence_indices, params[feature_indices], len(sentence_keys))
            - params[-2] * log_n_words
        )
        sentence_hazard = np.logaddexp(0, log_odds)
        leak_hazard = np.exp(params[-1])
        text_hazard = np.minimum(
            leak_hazard + np.bincount(sentence_to_text, sentence_hazard, len(is_toxic)),
            50,
        )
        text_grad = np.where(is_toxic, -1 / np.expm1(text_hazard), clean_weight)
        sentence_grad = text_grad[sentence_to_text] * np.exp(log_odds - sentence_hazard)
        return np.append(
            np.bincount(feature_indices, sentence_grad[sentence_indices], n_features),
            [-sentence_grad @ log_n_words, text_grad.sum() * leak_hazard - 0.5],
        )

    def run_rprop(params: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        """Minimise the penalised loss with Rprop (Riedmiller and Braun, 1993), clipping parameters to their bounds."""
        step = np.full(len(params), 0.05)
        prev_direction = np.zeros(len(params))
        lower_bounds = np.append(np.zeros(n_features + 1), -20)
        upper_bounds = np.append(np.full(n_features, np.inf), [1, 0])
        for _ in range(_MAX_ITERATIONS):
            gradient = compute_gradient(params) + np.append(penalty, [0, 0])
            direction = np.sign(gradient) * (np.abs(gradient) > _GRADIENT_TOLERANCE)
            step = np.clip(
                step * np.where(direction * prev_direction > 0, 1.2, 0.6), 1e-3, 0.25
            )
            params = np.clip(params - direction * step, lower_bounds, upper_bounds)
            prev_direction = direction
        return params

    is_strong = feature_scores.to_numpy() >= _STRONG_EVIDENCE_THRESHOLD
    n_strong_in_sentence = np.bincount(sentence_indices, is_strong[feature_indices])[
        sentence_indices
    ]
    mean_share = np.bincount(
        feature_indices, 1 / np.maximum(n_strong_in_sentence, 1), n_features
    ) / np.bincount(feature_indices, minlength=n_features)
    params = np.append(
        np.where(is_strong, -2 * _BASE_LOG_ODDS * mean_share, feature_scores), [0.5, -4]
    )
    params = run_rprop(params, np.where(is_strong, 0, _L1_PENALTY))
    *weights, dilution, leak_log_hazard = run_rprop(
        params, np.where(params[:n_features] > 1, 0, np.where(is_strong, 0, np.inf))
    ).tolist()
    nonzero_weights = {
        feature: weight
        for feature, weight in zip(feature_scores.index.tolist(), weights, strict=True)
        if weight > 0
    }
    return ToxicityModel(
        nonzero_weights, -math.expm1(-math.exp(leak_log_hazard)), dilution
    )
