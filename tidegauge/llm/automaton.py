"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each observed n-gram is an arc from its context state. If a state has no arc for the next token,
traversal follows its failure arc to a shorter context and applies the backoff weight
(Allauzen et al., "Generalized Algorithms for Constructing Statistical Language Models", 2003).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tidegauge.llm.batches import lengths_to_offsets
from tidegauge.llm.ngrams import KEY_BITS, TokenBlock, NgramLevel, extend_ngram_keys

_LANE_TOKENS = 64
_ARC_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing for n-grams of up to ``order`` tokens, normalised per context.

    Given counts ``c``, ``N`` training tokens and vocabulary size ``V``::

        P(w)     = (c(w) + 0.5) / (N + 0.5 * (V + 1))
        P(w | h) = (c(h w) + m * P(w | h without its first token)) / (c(h) + m)
        m        = strength * c(h) ** growth

    This is a Dirichlet prior (MacKay and Peto, "A Hierarchical Dirichlet Language Model", 1995)
    whose mass ``m`` grows with the context count, as does the number of distinct continuations.
    """

    order: int = 3
    strength: float = 4.0
    growth: float = 0.75

    def __post_init__(self) -> None:
        if self.order < 1 or self.strength <= 0:
            raise ValueError(
                "A model needs an order of at least 1 and a positive strength."
            )

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return the probability mass assigned to the lower-order model for each context count."""
        prior_mass = self.strength * np.maximum(counts, 1) ** self.growth
        return prior_mass / (counts + prior_mass)


class Automaton:
    """The states and arcs of the corpus automaton that are reachable from one block's texts.

    A state is a context, identified by its ``depth`` in tokens and its index in the block's n-gram
    level of that length. The root has depth 0 and an arc for every token, so backoff terminates.

    ``counts`` holds the corpus-wide counts for each level; ``normaliser`` is ``N + 0.5 (V + 1)``.
    """

    def __init__(
        self,
        block: TokenBlock,
        counts: Sequence[np.ndarray],
        normaliser: float,
        smoothing: Smoothing,
    ) -> None:
        self._end = block.end
        self._token_keys = block.levels[0].keys
        self.root_weights = np.log10((counts[0] + 0.5) / normaliser)
        self._layers: list[_Layer] = []
        lower_order_weights = self.root_weights
        for levels, level_counts in zip(pairwise(block.levels), pairwise(counts)):
            self._layers.append(
                _Layer(*levels, *level_counts, lower_order_weights, smoothing)
            )
            lower_order_weights = self._layers[-1].weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in the block's stream, scored left to right.

        The stream is split into lanes that are scored in parallel. Each lane starts at the root and
        first consumes the preceding ``order - 1`` tokens, so its state matches a sequential scan.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        depths, states = np.zeros((2, len(lane_starts)), np.int64)
        scores = np.empty((len(lane_starts), _LANE_TOKENS))
        for step in range(-len(self._layers), _LANE_TOKENS):
            log_probs = self._advance(
                depths, states, tokens.take(lane_starts + step, mode="wrap")
            )
            if step >= 0:
                scores[:, step] = log_probs
        return scores.ravel()[: len(tokens)]

    def _advance(
        self, depths: np.ndarray, states: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Advance each state in place by one token and return its summed arc weights."""
        log_probs = np.zeros(len(tokens))
        max_depth = len(self._layers)
        for depth, layer in zip(range(max_depth, 0, -1), reversed(self._layers)):
            active_lanes = np.flatnonzero(depths == depth)
            arcs, found = layer.find(
                states[active_lanes], self._token_keys[tokens[active_lanes]]
            )
            matched = active_lanes[found]
            arcs = arcs[found]
            unmatched = active_lanes[~found]
            log_probs[matched] += layer.weights[arcs]
            # Contexts at the maximum depth cannot be extended, so drop their first token.
            states[matched] = layer.arcs.suffix[arcs] if depth == max_depth else arcs
            depths[matched] = min(depth + 1, max_depth)
            log_probs[unmatched] += layer.failure_weights[states[unmatched]]
            states[unmatched] = (
                layer.states.suffix[states[unmatched]] if depth > 1 else 0
            )
            depths[unmatched] = depth - 1
        at_root = depths == 0
        log_probs[at_root] += self.root_weights[tokens[at_root]]
        reset_mask = at_root | (tokens == self._end)
        depths[reset_mask], states[reset_mask] = min(1, max_depth), tokens[reset_mask]
        return log_probs


class _Layer:
    """The ``states`` at one depth and their candidate outgoing ``arcs``, with log10 weights."""

    def __init__(
        self,
        states: NgramLevel,
        arcs: NgramLevel,
        state_counts: np.ndarray,
        arc_counts: np.ndarray,
        lower_order_weights: np.ndarray,
        smoothing: Smoothing,
    ) -> None:
        self.states = states
        self.arcs = arcs
        self._exists = arc_counts > 0
        self.failure_weights = np.log10(smoothing.backoff(state_counts))
        self.weights = np.empty(len(arc_counts))
        for start in range(0, len(arc_counts), _ARC_BATCH_SIZE):
            batch = slice(start, start + _ARC_BATCH_SIZE)
            context_counts = state_counts[arcs.context[batch]]
            mle_probs = arc_counts[batch] / np.maximum(context_counts, 1)
            backoff = smoothing.backoff(context_counts)
            lower_order_probs = 10 ** lower_order_weights[arcs.suffix[batch]]
            self.weights[batch] = np.log10(
                (1 - backoff) * mle_probs + backoff * lower_order_probs
            )
        # Keys are sorted hashes, so bucketing by leading bits locates a key within a few probes.
        self._shift = np.uint64(KEY_BITS + 1 - len(arc_counts).bit_length())
        self._starts = lengths_to_offsets(
            np.bincount((arcs.keys >> self._shift).view(np.int64))
        )

    def find(
        self, states: np.ndarray, token_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of the block's n-grams extending ``states`` and whether each is an arc."""
        lookup_keys = extend_ngram_keys(self.states.keys[states], token_keys)
        arcs = self._starts[lookup_keys >> self._shift]
        pending = np.arange(len(arcs))
        while len(
            pending := pending[self.arcs.keys[arcs[pending]] < lookup_keys[pending]]
        ):
            arcs[pending] += 1
        return arcs, self._exists[arcs]
