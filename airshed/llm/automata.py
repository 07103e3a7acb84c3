"""Probabilistic automata for credential formats, inferred from examples by merging prefix-tree states.

Examples are encoded as character classes in a prefix tree. States whose suffix distributions pass a Hoeffding test
for equality are merged (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging
method", 1994). Only states at the same depth are merged, as in Ron, Singer and Tishby (1995), because length
is a key part of a credential's format. A character that most examples share at a position, such as in a vendor
prefix, becomes a literal. Rarer characters are discarded, so a model does not retain the secrets it was fitted on.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.-",
)
ALPHABET = "".join(CHAR_CLASSES)

_CHAR_TO_CLASS = {
    char: symbol for symbol, chars in enumerate(CHAR_CLASSES) for char in chars
}
_END_SYMBOL = len(CHAR_CLASSES)
_MIN_LITERAL_EXAMPLES = 5
_LITERAL_SHARE = 0.8
# Additive smoothing pseudocount, so symbols unseen in a state have nonzero probability.
_UNSEEN_SMOOTHING = 0.01


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    chars: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Lookup tables indexed by state and ASCII code. State 0 is the start state; the last is the dead state."""

    next_state: np.ndarray
    log_emit: np.ndarray
    log_stop: np.ndarray

    def log_likelihood(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the base-2 log probability of each string ``codes[start:end]``, vectorised across strings."""
        states = np.zeros(len(starts), np.int64)
        scores = np.zeros(len(starts))
        active, step = np.flatnonzero(starts < ends), 0
        while len(active):
            transitions = states[active], codes[starts[active] + step]
            scores[active] += self.log_emit[transitions]
            states[active], step = self.next_state[transitions], step + 1
            active = active[
                (starts[active] + step < ends[active])
                & (states[active] < len(self.log_stop) - 1)
            ]
        return scores + self.log_stop[states]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            state.counts[_CHAR_TO_CLASS[char]] += 1
            state.chars[char] += 1
            state = state.children.get(
                _CHAR_TO_CLASS[char]
            ) or state.children.setdefault(_CHAR_TO_CLASS[char], _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _are_states_compatible(first: _State, second: _State, significance: float) -> bool:
    """Return whether the two states and all their corresponding descendants pass the Hoeffding test."""
    bound_scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(first, second)]
    for left, right in pairs:
        n_left, n_right = left.counts.total(), right.counts.total()
        bound = bound_scale * (n_left**-0.5 + n_right**-0.5)
        if bound >= 1:
            continue
        if any(
            abs(left.counts[symbol] / n_left - right.counts[symbol] / n_right) > bound
            for symbol in left.counts | right.counts
        ):
            return False
        pairs.extend(
            (child, right.children[symbol])
            for symbol, child in left.children.items()
            if symbol in right.children
        )
    return True


def _merge_states(target_root: _State, source_root: _State) -> None:
    pairs = [(target_root, source_root)]
    for target, source in pairs:
        target.counts.update(source.counts)
        target.chars.update(source.chars)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))


def _distribution_overlap(left: _State, right: _State) -> float:
    n_left = left.counts.total()
    n_right = right.counts.total()
    return sum(
        min(count / n_left, right.counts[symbol] / n_right)
        for symbol, count in left.counts.items()
    )


def _merge_states_by_depth(root: _State, significance: float) -> list[list[_State]]:
    """Merge states, most frequent first, into their closest compatible state, and return those left at each depth."""
    levels = [[root]]
    while edges := [
        (parent, symbol) for parent in levels[-1] for symbol in sorted(parent.children)
    ]:
        retained = []
        for parent, symbol in sorted(edges, key=lambda edge: -edge[0].counts[edge[1]]):
            state = parent.children[symbol]
            if compatible := [
                other
                for other in retained
                if _are_states_compatible(other, state, significance)
            ]:
                siblings = [
                    other for other in compatible if other in parent.children.values()
                ]
                parent.children[symbol] = max(
                    siblings or compatible,
                    key=lambda other: _distribution_overlap(other, state),
                )
                _merge_states(parent.children[symbol], state)
            else:
                retained.append(state)
        levels.append(retained)
    return levels


def _char_probabilities(state: _State, symbol: int) -> np.ndarray:
    counts = np.array([state.chars[char] for char in CHAR_CLASSES[symbol]])
    is_literal = (counts >= _MIN_LITERAL_EXAMPLES) & (
        counts >= _LITERAL_SHARE * counts.sum()
    )
    weights = counts * is_literal + (counts[~is_literal].sum() + 1) / len(counts)
    return weights / weights.sum()


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from the distinct ``examples``, which must contain only characters in ``ALPHABET``.

    A lower ``significance`` merges more states and generalises the format further.
    """
    states = [
        state
        for level in _merge_states_by_depth(
            _build_prefix_tree(sorted(set(examples))), significance
        )
        for state in level
    ]
    state_ids = defaultdict(
        lambda: len(states), {state: state_id for state_id, state in enumerate(states)}
    )
    next_state = np.full((len(states) + 1, 128), len(states), np.int32)
    log_emit = np.full(next_state.shape, -np.inf, np.float32)
    log_stop = np.full(len(next_state), -np.inf)
    pooled_counts = sum((state.counts for state in states), Counter())
    for state_id, state in enumerate(states):
        # Add one pseudo-observation with the pooled class distribution to smooth states with few examples.
        counts = np.array(
            [
                state.counts[symbol]
                + pooled_counts[symbol] / max(pooled_counts.total(), 1)
                for symbol in range(_END_SYMBOL)
            ]
            + [0.0]
        )
        counts[_END_SYMBOL] = state.counts[_END_SYMBOL]
        probs = (counts + _UNSEEN_SMOOTHING) / (counts + _UNSEEN_SMOOTHING).sum()
        fallback_symbol = max(state.children, key=state.counts.get, default=None)
        for symbol, chars in enumerate(CHAR_CLASSES):
            codes = list(chars.encode())
            next_state[state_id, codes] = state_ids[
                state.children.get(symbol) or state.children.get(fallback_symbol)
            ]
            log_emit[state_id, codes] = np.log2(
                probs[symbol] * _char_probabilities(state, symbol)
            )
        log_stop[state_id] = np.log2(probs[_END_SYMBOL])
    return Automaton(next_state, log_emit, log_stop)
