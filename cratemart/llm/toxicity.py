"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as clean or toxic. Training labels for words are derived from document
labels: words that distinguish a toxic document from clean ones are labelled toxic.
Forward-backward gives each word's marginal probability, and runs of high-probability words form
the toxic spans. A document's score is its highest marginal, calibrated on its expected toxic word
count and length. This discounts a single ambiguous word to the extent that the labels support it.
"""

import functools
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.llm.frames import (
    fetch_sample,
    select_id_and_text,
    sample_rows,
    sanitize_text,
)
from cratemart.llm.tokens import (
    Tokens,
    byte_classes,
    hash_slices,
    apply_text_udf,
    concat_ranges,
    find_runs,
    iter_text_slices,
)

THRESHOLD = 0.3

_WORD_BYTE_CLASSES = byte_classes(string.whitespace + string.punctuation)
_PREFIX_BYTES = (4, 5, 6, 7, 8)
_SUFFIX_BYTES = 5
_MAX_LOG_ODDS = 30.0
_MIN_OCCURRENCES = 3

# Minimum lift (frequency in toxic vs. clean documents) and minimum log-likelihood ratio against
# chance for a feature to count as a toxicity cue.
_CUE_LIFT = 10
_CUE_EVIDENCE = 9
# Ignore a cue if another in the same toxic document has this many times its log-likelihood ratio.
_CUE_MARGIN = 4

# Adagrad settings: steps, sequences per mini-batch and consecutive words per sequence.
_STEPS, _STRETCHES, _STRETCH_WORDS = 300, 256, 32
_LEARNING_RATE = 1.0
# Initial Adagrad accumulator. Slows updates to rare features so their shared stems get the weight.
_DAMPING = 10.0
_NEWTON_STEPS = 50
# Feature dropout: some words keep only their shortest prefixes, to simulate unseen inflections.
_STEM_ONLY_SHARE, _STEM_FEATURES = 0.1, 2


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds weights for hashed word features, and a toxic-to-toxic transition weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float
    corrections: tuple[float, ...] = (0.0, 0.0, 0.0)

    @functools.cached_property
    def _positions(self) -> pd.Index:
        return pd.Index(self.features)

    def marginals(self, words: Tokens) -> np.ndarray:
        """Return each word's probability of being toxic, given its whole text."""
        word_ids, vocab_tokens = _index_distinct_words(words)
        weights = np.append(self.weights, 0)
        scores = sum(
            weights[self._positions.get_indexer(f)]
            for f in _hash_features(words, vocab_tokens)
        )
        return forward_backward(
            scores[word_ids] + self.bias, words.follows, self.transition
        )[0]

    def text_scores(self, marginals: np.ndarray, words: Tokens) -> np.ndarray:
        """Return each text's probability of being toxic."""
        return _apply_corrections(
            _aggregate_marginals(marginals, words), np.array(self.corrections)
        )


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(word is toxic) and P(word and its predecessor are toxic) for concatenated sequences.

    A labelling's unnormalised probability is exp(its toxic words' `scores` + `transition` per
    adjacent toxic pair).
    """
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_potential = np.exp(transition)
    forward = _forward_odds(odds, has_prev, transition_potential)
    backward = _forward_odds(
        odds[::-1], np.roll(has_prev, -1)[::-1], transition_potential
    )[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    pair_weight = prev_forward * backward * transition_potential
    return marginal_odds / (1 + marginal_odds), has_prev * pair_weight / (
        1 + prev_forward + backward + pair_weight
    )


def _forward_odds(
    odds: np.ndarray, has_prev: np.ndarray, transition_potential: float
) -> np.ndarray:
    """Compute the forward odds at all positions by vectorised fixed-point iteration.

    Each iteration recomputes the positions whose predecessor changed. The recursion is a
    contraction, so it converges in a few iterations for sequences of any length.
    """
    forward = odds.copy()
    has_prev = np.append(has_prev, False)
    stale = np.flatnonzero(has_prev)
    while len(stale):
        prev_forward = forward[stale - 1]
        updated = (
            odds[stale] * (1 + prev_forward * transition_potential) / (1 + prev_forward)
        )
        changed = np.abs(updated - forward[stale]) > 1e-12 * updated
        forward[stale] = updated
        stale = stale[changed] + 1
        stale = stale[has_prev[stale]]
    return forward


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 2000,
    max_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a sample of labelled documents, capped by document count and text bytes.

    `labels` has `id_col` and `label_col`, 1 for toxic and 0 for clean. Other label values and
    labels with no matching document are ignored; duplicate texts count once. If either class has
    no words, the model classifies everything as clean.
    """
    doc_labels = labels.select(id_col, F.col(label_col).cast("int")).toDF(
        "doc_id", "toxic"
    )
    clean_df, toxic_df = (
        sample_rows(
            doc_labels.where(F.col("toxic") == label), "doc_id", max_docs_per_class
        )
        for label in (0, 1)
    )
    train_df = select_id_and_text(docs, id_col, text_col).join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    sample = fetch_sample(train_df.select("text", "toxic"), max_bytes)
    return _fit(sample["text"], sample["toxic"].to_numpy() == 1)


def _fit(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    words = _tokenize(texts)
    in_toxic_text = np.repeat(is_toxic, words.counts)
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -_MAX_LOG_ODDS, 0.0)
    word_ids, vocab_tokens = _index_distinct_words(words)
    features, feature_ids = _build_feature_table(
        words, vocab_tokens, np.bincount(word_ids)
    )
    word_labels = _infer_word_labels(words, word_ids, feature_ids, in_toxic_text)
    model = _fit_crf(features, feature_ids, word_ids, word_labels, words.follows)
    return replace(model, corrections=_fit_corrections(model, texts, is_toxic))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `score`, `toxic` (score >= `threshold`) and `spans` for each input row.

    A span is a run of words at or above the threshold, with zero-based code point offsets `start`
    and `end` (exclusive) and its highest word `probability`. The score depends only on the text,
    and a text without words scores 0. IDs may be null or duplicated.
    """
    tagged_df = docs.select(
        F.col(id_col).alias("doc_id"),
        _tag_toxicity(sanitize_text(text_col), model, threshold).alias("tagged"),
    )
    is_toxic = (F.col("tagged.score") >= threshold).alias("toxic")
    return tagged_df.select("doc_id", "tagged.score", is_toxic, "tagged.spans")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag as toxic, without a shuffle."""
    return docs.where(
        _tag_toxicity(sanitize_text(text_col), model, threshold)["score"] < threshold
    )


def _tag_toxicity(text: Column, model: ToxicityModel, threshold: float) -> Column:
    def tag_texts(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        marginals = model.marginals(words)
        token_starts, token_stops = find_runs(marginals >= threshold, words.follows)
        starts, ends = words.char_spans(token_starts, token_stops)
        max_marginals = np.maximum.reduceat(marginals, token_starts)
        spans = words.per_text(
            token_starts, start=starts, end=ends, probability=max_marginals
        )
        scores = model.text_scores(marginals, words)
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])

    return_type = (
        "score double, spans array<struct<start: long, end: long, probability: double>>"
    )
    return apply_text_udf(tag_texts, return_type, text)


def _max_per_text(values: np.ndarray, words: Tokens) -> np.ndarray:
    """Return the maximum of each text's non-negative values, or 0 for a text without words."""
    return np.maximum.reduceat(np.append(values, 0), words.firsts[:-1]) * (
        words.counts > 0
    )


def _aggregate_marginals(marginals: np.ndarray, words: Tokens) -> np.ndarray:
    """Return per text: max marginal, log1p(expected toxic words), max marginal * log1p(length)."""
    max_marginals = _max_per_text(marginals, words)
    expected_counts = np.add.reduceat(np.append(marginals, 0), words.firsts[:-1])
    return np.stack(
        [
            max_marginals,
            np.log1p(expected_counts),
            max_marginals * np.log1p(words.counts),
        ],
        axis=1,
    )


def _apply_corrections(aggregates: np.ndarray, corrections: np.ndarray) -> np.ndarray:
    """Calibrate each text's highest marginal by scaling its odds by a log-linear factor."""
    max_marginals = aggregates[:, 0]
    scaled = max_marginals * np.exp(aggregates @ corrections)
    return scaled / (scaled + (1 - max_marginals))


def _tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words, mapping code points one-to-one to preserve offsets."""
    normalised = pc.replace_substring_regex(
        texts, r"[^\pL\pM\pN\x09-\x0D\x20-\x7E]", " "
    )
    return Tokens.split(pc.utf8_lower(normalised), _WORD_BYTE_CLASSES)


def _index_distinct_words(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's word ID, and a representative token index for each word ID."""
    word_ids, vocab = pd.factorize(words.hashes())
    vocab_tokens = np.empty(len(vocab), np.int64)
    vocab_tokens[word_ids] = np.arange(len(word_ids))
    return word_ids, vocab_tokens


def _hash_features(words: Tokens, token_indices: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hashes of each word's prefixes (shared by its inflections), suffix and full form."""
    starts = words.starts[token_indices]
    ends = words.ends[token_indices]
    for size in _PREFIX_BYTES:
        yield hash_slices(
            words.data, starts, np.minimum(starts + size, ends)
        ) + np.uint64(size)
    yield hash_slices(
        words.data, np.maximum(starts, ends - _SUFFIX_BYTES), ends
    ) + np.uint64(1)
    yield hash_slices(words.data, starts, ends)


def _build_feature_table(
    words: Tokens, vocab_tokens: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent features and each word's one-based feature IDs (0 for rare features)."""
    features, feature_ids = [], []
    for hashes in _hash_features(words, vocab_tokens):
        codes, distinct = pd.factorize(hashes)
        is_frequent = np.bincount(codes, word_counts) >= _MIN_OCCURRENCES
        offset = sum(map(len, features))
        feature_ids.append(
            ((offset + np.cumsum(is_frequent)) * is_frequent).astype(np.int32)[codes]
        )
        features.append(distinct[is_frequent])
    return np.concatenate(features), np.stack(feature_ids, axis=1)


def _infer_word_labels(
    words: Tokens,
    word_ids: np.ndarray,
    feature_ids: np.ndarray,
    in_toxic_text: np.ndarray,
) -> np.ndarray:
    """Label as toxic the words with the strongest cues in each toxic document."""
    doc_freqs = np.zeros((2, len(feature_ids)))
    for start, stop in zip(words.firsts, words.firsts[1:]):
        doc_freqs[int(in_toxic_text[start:stop].any()), word_ids[start:stop]] += 1
    n_features = feature_ids.max() + 1
    clean_counts, toxic_counts = (
        sum(np.bincount(ids, freqs, n_features) for ids in feature_ids.T)
        for freqs in doc_freqs
    )
    clean_share, toxic_share = doc_freqs.sum(axis=1) / doc_freqs.sum()
    llr = sum(
        observed
        * np.log(
            np.maximum(observed, 1)
            / (share * np.maximum(clean_counts + toxic_counts, 1))
        )
        for observed, share in (
            (clean_counts, clean_share),
            (toxic_counts, toxic_share),
        )
    )
    has_lift = toxic_counts / toxic_share >= _CUE_LIFT * clean_counts / clean_share
    cue_scores = llr * (has_lift & (llr >= _CUE_EVIDENCE))
    cue_scores[0] = 0
    word_scores = functools.reduce(
        np.maximum, (cue_scores[ids] for ids in feature_ids.T)
    )[word_ids]
    max_scores = np.repeat(_max_per_text(word_scores, words), words.counts)
    return in_toxic_text & (word_scores > 0) & (word_scores * _CUE_MARGIN > max_scores)


def _fit_crf(
    features: np.ndarray,
    feature_ids: np.ndarray,
    word_ids: np.ndarray,
    word_labels: np.ndarray,
    has_prev: np.ndarray,
) -> ToxicityModel:
    """Fit the CRF with Adagrad, maximising the conditional likelihood of the word labels."""
    bias_index = len(features) + 1
    transition_index = len(features) + 2
    weights = np.zeros(len(features) + 3)
    grad_sq_sum = np.full(len(features) + 3, _DAMPING)
    weights[bias_index] = np.log((word_labels.sum() + 1e-3) / len(word_labels))
    rng = np.random.default_rng(0)
    seq_length = min(_STRETCH_WORDS, len(word_labels))
    for _ in range(_STEPS):
        seq_starts = rng.integers(0, len(word_labels) - seq_length + 1, _STRETCHES)
        batch = concat_ranges(seq_starts, np.full(_STRETCHES, seq_length))
        batch_has_prev = has_prev[batch] & (np.arange(len(batch)) % seq_length > 0)
        batch_features = feature_ids[word_ids[batch]]
        targets = word_labels[batch]
        batch_features[rng.random(len(batch)) < _STEM_ONLY_SHARE, _STEM_FEATURES:] = 0
        scores = weights[batch_features].sum(axis=1) + weights[bias_index]
        marginals, pair_marginals = forward_backward(
            scores, batch_has_prev, weights[transition_index]
        )

        errors = np.repeat(targets - marginals, batch_features.shape[1])
        gradient = np.bincount(batch_features.ravel(), errors, len(weights))
        gradient[0] = 0
        gradient[bias_index] = (targets - marginals).sum()
        gradient[transition_index] = (
            targets & np.roll(targets, 1) & batch_has_prev
        ).sum() - pair_marginals.sum()
        nonzero = np.flatnonzero(gradient)
        grad_sq_sum[nonzero] += gradient[nonzero] ** 2
        weights[nonzero] += (
            _LEARNING_RATE * gradient[nonzero] / np.sqrt(grad_sq_sum[nonzero])
        )
    keep_mask = np.abs(weights[1:bias_index]) > 0.01
    return ToxicityModel(
        features[keep_mask],
        weights[1:bias_index][keep_mask],
        weights[bias_index],
        weights[transition_index],
    )


def _fit_corrections(
    model: ToxicityModel, texts: pa.Array, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit the calibration coefficients by ridge logistic regression with damped Newton steps.

    The coefficients stay near zero if the word marginals alone separate the classes.
    """
    token_slices = map(_tokenize, iter_text_slices(texts))
    aggregates = np.concatenate(
        [_aggregate_marginals(model.marginals(words), words) for words in token_slices]
    )
    corrections = np.zeros(aggregates.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _apply_corrections(aggregates, corrections)
        hessian = (aggregates.T * scores * (1 - scores)) @ aggregates + np.eye(
            len(corrections)
        )
        step = np.linalg.solve(
            hessian, aggregates.T @ (is_toxic - scores) - corrections
        )
        corrections += step / max(1, np.abs(aggregates @ step).max())
    return tuple(corrections)
