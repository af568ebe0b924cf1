"""Inference and gradient computation for the list tagger, run within a single task.

A candidate's probability is the product of three components. Two logistic regressions over a
sentence's words predict whether it lists names (*listing*) and whether it is relevant to the
subject (*about*). A linear-chain CRF locates the names. The listing classifier is much cheaper
than the CRF and filters out nearly all statements before the CRF runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from factmill.learning import list_features as features
from factmill.learning.chain_crf import ChainCrf
from factmill.learning.list_features import N_FEATURES, NO_FEATURE, TokenizedStatements
from factmill.learning.list_variants import Example, ListAugmenter

_ALLOWED_TRANSITIONS = features.allowed_transitions()
_N_TAGS = _ALLOWED_TRANSITIONS.shape[-1]
# Weight layout: the two regressions, which share one hashed feature space, followed by the CRF.
_N_WEIGHTS = N_FEATURES * (1 + _N_TAGS) + _ALLOWED_TRANSITIONS.size
# Fixed intercept (prior log-odds) of both regressions.
_PRIOR = -3.0
# Skip name tagging for statements whose listing log-odds cannot exceed this threshold.
_MIN_LOG_ODDS = -2.0

_REGRESSION_PASSES, _REGRESSION_BATCH = 4, 64
_CRF_PASSES, _CRF_BATCH = 12, 24
# Dropout rates for words, names and variables during training, so that the model generalises to
# unseen ones.
_MASKED_WORDS = 0.15
_MASKED_NAMES = 0.8
_MASKED_VARIABLES = 0.3

# Maps each variable to its cue levels from ``build_cue_words``.
SubjectCues = Mapping[str, Mapping[str, int]]


def init_weights() -> np.ndarray:
    """Return initial weights that score a list with the subject's head noun as likely relevant."""
    weights = np.zeros(_N_WEIGHTS, np.float32)
    weights[features.noun_feature()] = 2 - _PRIOR
    return weights


def predict_candidates(
    weights: np.ndarray, texts: Sequence[str], subjects: SubjectCues
) -> Iterator[tuple]:
    """Yield the text index, variable, names, source text and probability of each candidate list."""
    batch = TokenizedStatements(texts)
    sentence_starts = np.flatnonzero(batch.chains.kinds)
    is_candidate = np.zeros(len(texts), bool)
    for cue_levels in subjects.values():
        token_scores = weights[batch.listing_features(cue_levels)].sum(axis=1)
        # A list spans whole sentences, so the sum of positive sentence scores is an upper bound.
        positive_scores = np.maximum(np.add.reduceat(token_scores, sentence_starts), 0)
        is_candidate |= (
            _PRIOR + np.bincount(batch.owners[sentence_starts], positive_scores)
            > _MIN_LOG_ODDS
        )
    if not is_candidate.any():
        return

    text_indices = np.flatnonzero(is_candidate)
    crf = _build_crf(weights)
    batch = TokenizedStatements([texts[i] for i in text_indices])
    emissions = crf.emissions(batch.name_features())
    tags = crf.best_tags(batch.chains, emissions)
    sequence_probs = crf.chances(batch.chains, emissions, tags)
    lists = list(batch.lists(tags))
    for variable, cue_levels in subjects.items():
        feature_sets = batch.listing_features(cue_levels), batch.about_features(
            variable, cue_levels
        )
        token_scores = np.stack(
            [weights[feature_ids].sum(axis=1) for feature_ids in feature_sets]
        )
        for i, token_slice, names, source_text in lists:
            log_odds = _PRIOR + token_scores[:, token_slice].sum(axis=1)
            if log_odds.min() > _MIN_LOG_ODDS:
                probability = _logistic(log_odds).prod() * sequence_probs[i]
                yield text_indices[i], variable, names, source_text, probability


def gradients(
    subjects: SubjectCues,
    weights: np.ndarray,
    rows: pa.Table,
    draw: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sparse gradients for ``build_training_examples`` rows (see ``mixing.GradientFn``)."""
    examples = []
    for row in rows.to_pylist():
        spans = features.find_name_spans(row["statement"], row["labels"])
        if len(spans) == len(row["labels"]):
            examples.append(
                Example(row["variable"], row["statement"], spans, row["is_own"])
            )
    positives = [example for example in examples if example.is_own]
    augmenter = ListAugmenter(examples, draw)

    for _ in range(_REGRESSION_PASSES):
        augmented = [
            *map(augmenter.shortened, positives),
            *map(augmenter.look_alike, positives),
        ]
        for batch in _shuffled_batches(examples + augmented, _REGRESSION_BATCH, draw):
            yield from _regression_gradients(weights, batch, subjects, draw)
    complete_lists = list(filter(Example.seems_complete, positives))
    for _ in range(_CRF_PASSES):
        for batch in _shuffled_batches(
            list(map(augmenter.renamed, complete_lists)), _CRF_BATCH, draw
        ):
            _, texts, spans, _ = zip(*batch)
            tokens = TokenizedStatements(texts)
            feature_ids = tokens.name_features(
                draw.random(len(tokens.owners)) < _MASKED_WORDS
            )
            indices, grads = _build_crf(weights).gradient(
                tokens.chains, feature_ids, tokens.tags(spans)
            )
            grads[indices == NO_FEATURE] = 0
            yield (
                N_FEATURES + _N_TAGS * indices[:, None] + np.arange(_N_TAGS)
            ).ravel(), grads.ravel()


def _regression_gradients(
    weights: np.ndarray,
    rows: list[Example],
    subjects: SubjectCues,
    draw: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sparse gradients for the listing and relevance classifiers.

    Both use a variable's own lists as positives. The negatives are non-lists for the listing
    classifier and other variables' lists for the relevance classifier.
    """
    variables, texts, spans, is_positive = zip(*rows)
    variables, is_positive, is_list = map(
        np.array, (variables, is_positive, list(map(bool, spans)))
    )
    batch = TokenizedStatements(texts)
    tags = batch.tags(spans)
    listing_features = about_features = NO_FEATURE
    for variable in set(variables):
        variable_mask = (variables == variable)[batch.owners, None]
        listing_features = np.where(
            variable_mask, batch.listing_features(subjects[variable]), listing_features
        )
        about_features = np.where(
            variable_mask,
            batch.about_features(variable, subjects[variable]),
            about_features,
        )
    about_features[(draw.random(len(rows)) < _MASKED_VARIABLES)[batch.owners], 0] = (
        NO_FEATURE
    )
    is_name = np.isin(tags, [features.BEGIN, features.INSIDE])
    about_features[is_name & (draw.random(len(tags)) < _MASKED_NAMES)] = NO_FEATURE

    # If a statement contains a list, use only the tokens within that list.
    token_mask = (tags != features.OUTSIDE) | ~is_list[batch.owners]
    token_mask &= draw.random(len(tags)) > _MASKED_WORDS / 2
    for feature_ids, example_mask in (
        (listing_features, is_positive | ~is_list),
        (about_features, is_list),
    ):
        statement_ids = batch.owners[token_mask]
        feature_ids = feature_ids[token_mask]
        log_odds = _PRIOR + np.bincount(
            statement_ids, weights[feature_ids].sum(axis=1), len(rows)
        )
        errors = (is_positive - _logistic(log_odds)) * example_mask
        indices, inverse = np.unique(feature_ids.ravel(), return_inverse=True)
        yield indices, np.bincount(
            inverse, errors[statement_ids].repeat(feature_ids.shape[1])
        ) * (indices != NO_FEATURE)


def _shuffled_batches(
    items: list, batch_size: int, draw: np.random.Generator
) -> Iterator[list]:
    order = draw.permutation(len(items))
    for start in range(0, len(items), batch_size):
        yield [items[i] for i in order[start : start + batch_size]]


def _build_crf(weights: np.ndarray) -> ChainCrf:
    return ChainCrf(weights[N_FEATURES:].reshape(-1, _N_TAGS), _ALLOWED_TRANSITIONS)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
