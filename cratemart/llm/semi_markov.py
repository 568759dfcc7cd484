"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling is a set of non-overlapping typed segments; all other tokens are background and score 0.
Its unnormalised probability is exp(segment scores + a transition weight per adjacent segment pair).
"""

import bisect
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cratemart.llm.segments import FEATURE_SLOTS, MAX_ENTITY_TOKENS, CandidateSegments

# Adagrad settings: steps, sequences per mini-batch and approximate tokens per sequence.
_STEPS, _STRETCHES, _STRETCH_TOKENS = 250, 32, 20
_LEARNING_RATE = 0.7
_BACKGROUND_PRIOR = -0.4
_MAX_EXPONENT = 700.0

# (start token, exclusive stop token, entity kind index)
Segment = tuple[int, int, int]


@dataclass(frozen=True)
class SegmentModel:
    """Feature weights per entity kind, and transition weights between adjacent segments' kinds."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each entity kind."""
        return sum(self.weights.take(slots, axis=0) for slots in features)

    def spans(self, texts: pa.Array) -> pa.Array:
        """Predict each text's spans as a list of `kind`, `start` and `end` (in code points)."""
        segments = CandidateSegments(texts)
        candidate_scores = {}
        # Prune segments that can't outscore background, even with the best transitions.
        prune_threshold = -2 * self.transitions.max(initial=0)
        for token_starts, token_stops in segments.in_blocks():
            scores = self.scores(segments.features(token_starts, token_stops))
            for row, kind in np.argwhere(scores > prune_threshold):
                candidate_scores[
                    int(token_starts[row]), int(token_stops[row]), int(kind)
                ] = float(scores[row, kind])
        best_path = np.array(
            viterbi_decode(candidate_scores, self.transitions), np.int64
        ).reshape(-1, 3)
        token_starts = segments.numbers[best_path[:, 0]]
        token_stops = segments.numbers[best_path[:, 1] - 1] + 1
        starts, ends = segments.tokens.char_spans(token_starts, token_stops)
        kinds = pa.array(self.kinds, pa.string()).take(best_path[:, 2])
        return segments.tokens.per_text(
            token_starts, kind=kinds, start=starts, end=ends
        )


def viterbi_decode(
    scores: dict[Segment, float], transitions: np.ndarray
) -> list[Segment]:
    """Return the highest-scoring labelling, decoding boundaries and kinds jointly."""
    paths_by_stop: dict[int, list[tuple[float, Segment]]] = {}
    backpointers: dict[Segment, Segment | None] = {}
    # One (stop, score, last segment) entry for each improvement of the best path.
    best_paths: list[tuple[int, float, Segment | None]] = [(-1, 0.0, None)]
    for segment in sorted(scores, key=lambda segment: segment[1]):
        start, stop, kind = segment
        non_adjacent = best_paths[
            bisect.bisect_left(best_paths, start, key=lambda entry: entry[0]) - 1
        ][1:]
        adjacent = (
            (score + transitions[prev[2], kind], prev)
            for score, prev in paths_by_stop.get(start, ())
        )
        path_score, backpointers[segment] = max(
            [non_adjacent, *adjacent], key=lambda option: option[0]
        )
        path_score += scores[segment]
        paths_by_stop.setdefault(stop, []).append((path_score, segment))
        if path_score > best_paths[-1][1]:
            best_paths.append((stop, path_score, segment))
    path = [best_paths[-1][2]]
    while path[-1] is not None:
        path.append(backpointers[path[-1]])
    return path[-2::-1]


def compute_expectations(
    potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with forward-backward.

    `potentials[start, length - 1, sequence, kind]` is exp(score), or 0 for non-candidates.
    """
    n_tokens, max_length, n_sequences, n_kinds = potentials.shape
    alpha_end, alpha_start = np.zeros((2, n_tokens + max_length, n_sequences, n_kinds))
    alpha_background = np.ones((n_sequences, 1))
    for pos in range(n_tokens):
        alpha_start[pos] = alpha_background + alpha_end[pos] @ transition_potentials
        alpha_end[pos + 1 : pos + 1 + max_length] += alpha_start[pos] * potentials[pos]
        alpha_background = alpha_background + alpha_end[pos].sum(axis=1, keepdims=True)
    normaliser = alpha_background + alpha_end[n_tokens].sum(axis=1, keepdims=True)

    beta_end = np.ones_like(alpha_end)
    beta_background = np.ones((n_sequences, 1))
    marginals = np.empty_like(potentials)
    transition_counts = np.zeros_like(transition_potentials)
    for pos in reversed(range(n_tokens)):
        beta_by_length = potentials[pos] * beta_end[pos + 1 : pos + 1 + max_length]
        beta_start = beta_by_length.sum(axis=0)
        marginals[pos] = alpha_start[pos] / normaliser * beta_by_length
        transition_counts += (
            (alpha_end[pos] / normaliser).T @ beta_start * transition_potentials
        )
        beta_end[pos] = beta_background + beta_start @ transition_potentials.T
        beta_background = beta_background + beta_start.sum(axis=1, keepdims=True)
    return marginals, transition_counts


def fit_segments(texts: pa.Array, spans: list[list[dict]]) -> SegmentModel:
    """Fit a model by maximising the conditional likelihood of `spans` (`kind`, `start`, `end`)."""
    kinds = tuple(sorted({span["kind"] for text_spans in spans for span in text_spans}))
    model = SegmentModel(
        kinds,
        np.full((FEATURE_SLOTS, len(kinds)), _BACKGROUND_PRIOR, np.float32),
        np.zeros((len(kinds), len(kinds))),
    )
    segments = CandidateSegments(texts)
    gold_lengths, gold_kinds, is_continuation = _token_labels(segments, spans, kinds)
    if not gold_lengths.any():
        return model

    # Choose training sequence boundaries that never split an entity.
    split_points = np.flatnonzero(~is_continuation)
    bounds = split_points[
        np.searchsorted(
            split_points, np.arange(0, len(segments), _STRETCH_TOKENS), "right"
        )
        - 1
    ]
    bounds = np.append(bounds, len(segments))
    grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    rng = np.random.default_rng(0)
    for _ in range(_STEPS):
        batch = rng.integers(0, len(bounds) - 1, _STRETCHES)
        seq_starts = bounds[batch]
        seq_lengths = np.diff(bounds)[batch]
        seq, pos = np.nonzero(np.arange(seq_lengths.max()) < seq_lengths[:, None])
        rows, length = segments.starting_at(seq_starts[seq] + pos)
        in_bounds = pos[rows] + length <= seq_lengths[seq[rows]]
        seq = seq[rows[in_bounds]]
        pos = pos[rows[in_bounds]]
        length = length[in_bounds]
        start = seq_starts[seq] + pos

        features = segments.features(start, start + length)
        scores = np.minimum(
            model.scores(features), _MAX_EXPONENT / (seq_lengths.max() + 1)
        )
        potentials = np.zeros(
            (seq_lengths.max(), MAX_ENTITY_TOKENS, _STRETCHES, len(kinds))
        )
        potentials[pos, length - 1, seq] = np.exp(scores)
        marginals, transition_grad = compute_expectations(
            potentials, np.exp(model.transitions)
        )

        errors = -marginals[pos, length - 1, seq]
        is_gold = gold_lengths[start] == length
        errors[is_gold, gold_kinds[start[is_gold]]] += 1
        has_transition = (
            is_gold
            & (gold_lengths[start + length] > 0)
            & (pos + length < seq_lengths[seq])
        )
        np.add.at(
            transition_grad,
            (
                gold_kinds[start[has_transition]],
                gold_kinds[(start + length)[has_transition]],
            ),
            -1,
        )

        has_error = np.abs(errors).max(axis=1) > 1e-4
        slots, inverse = np.unique(features[:, has_error], return_inverse=True)
        gradient = np.zeros((len(slots), len(kinds)))
        np.add.at(
            gradient, inverse.ravel(), np.tile(errors[has_error], (len(features), 1))
        )
        grad_sq_sum[slots] += gradient**2
        model.weights[slots] += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[slots])
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] -= (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model


def _token_labels(
    segments: CandidateSegments, spans: list[list[dict]], kinds: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return entity lengths and kinds by start token, and a mask of tokens that continue an entity.

    Spans that aren't candidates, or overlap an earlier span, can't be learned and are skipped.
    """
    lengths, kind_ids = np.zeros((2, len(segments) + 1), np.int64)
    is_continuation = np.zeros(len(segments), bool)
    text_indices = segments.tokens.text_numbers(segments.numbers).tolist()
    token_by_start, token_by_end = (
        {key: token for token, key in enumerate(zip(text_indices, offsets.tolist()))}
        for offsets in segments.tokens.char_spans(
            segments.numbers, segments.numbers + 1
        )
    )
    prev_stop = 0
    for text_index, text_spans in enumerate(spans):
        for span in sorted(text_spans, key=lambda span: (span["start"], -span["end"])):
            start = token_by_start.get((text_index, span["start"]), -1)
            stop = token_by_end.get((text_index, span["end"]), -1) + 1
            if prev_stop <= start < stop <= start + MAX_ENTITY_TOKENS:
                lengths[start], kind_ids[start] = stop - start, kinds.index(
                    span["kind"]
                )
                is_continuation[start + 1 : stop] = True
                prev_stop = stop
    return lengths, kind_ids, is_continuation
