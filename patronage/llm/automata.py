"""Probabilistic automata for credential formats, inferred by state merging (ALERGIA; Carrasco and Oncina, 1994).

The examples are stored in a prefix tree with transition counts. Starting at the root, each state is merged into an
earlier one if a Hoeffding test cannot distinguish their suffix distributions. A literal prefix remains a chain of
states, while a random body collapses into a loop over its alphabet. Loops do not capture the body's length, so lengths
are modelled separately.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# With few examples, individual characters in a random body are too sparse to test, so character classes are tested too.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CHAR_CLASS_BY_BYTE = {
    byte: members for members in map(str.encode, _CHAR_CLASSES) for byte in members
}
_CHAR_CLASS_IDS = {
    ord(char): class_id
    for class_id, members in enumerate(_CHAR_CLASSES, start=1)
    for char in members
}
# Probability floor for a character whose class the state has never emitted.
_UNSEEN_PROBABILITY = 1e-6
# With this many ranges or fewer, a Python loop is faster than a vectorized NumPy step.
_SMALL_RANGE_COUNT = 16


class _PrefixTreeState:
    """A prefix tree state. Children are created lazily to keep memory usage low for long examples."""

    def __init__(self, suffixes: Iterable[memoryview]):
        self._rests = [suffix for suffix in suffixes if suffix]
        self.counts = Counter(suffix[0] for suffix in self._rests)

    @cached_property
    def targets(self) -> dict[int, _PrefixTreeState]:
        suffixes_by_byte = defaultdict(list)
        for suffix in self._rests:
            suffixes_by_byte[suffix[0]].append(suffix[1:])
        return {
            byte: _PrefixTreeState(suffixes)
            for byte, suffixes in suffixes_by_byte.items()
        }

    @cached_property
    def shares(self) -> np.ndarray:
        """Relative frequencies of each next byte, followed by those of each character class."""
        frequencies = np.zeros(257 + len(_CHAR_CLASSES))
        total = self.counts.total()
        for byte, count in self.counts.items():
            frequencies[[byte, 256 + _CHAR_CLASS_IDS.get(byte, 0)]] += count / total
        return frequencies

    def absorb(self, other: _PrefixTreeState) -> None:
        self.counts.update(other.counts)
        vars(self).pop("shares", None)


@dataclass(frozen=True)
class Automaton:
    """Next-state and log2-probability tables, indexed by state and byte. State 0 is the initial state."""

    targets: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihood(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the log2 likelihood of each byte range, vectorized across ranges."""
        scores = np.zeros(len(starts))
        states = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        step = 0
        while len(active := active[lengths[active] > step]) > _SMALL_RANGE_COUNT:
            transitions = states[active], data[starts[active] + step]
            scores[active] += self.log_probabilities[transitions]
            states[active] = self.targets[transitions]
            step += 1
        for i in active:
            score, state = scores.item(i), states.item(i)
            for byte in data[starts[i] + step : starts[i] + lengths[i]].tobytes():
                score = score + self.log_probabilities.item(state, byte)
                state = self.targets.item(state, byte)
            scores[i] = score
        return scores


def infer_automaton(examples: Iterable[bytes], significance: float = 0.01) -> Automaton:
    """Infer an automaton from the prefix tree of the full examples. A lower ``significance`` merges more states."""
    state_ids = {_PrefixTreeState(map(memoryview, examples)): 0}
    while frontier := [
        (state, byte)
        for state in state_ids
        for byte, child in state.targets.items()
        if child not in state_ids
    ]:
        parent, byte = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.targets[byte]
        # A low-count state is compatible with many states, so try the closest distribution first.
        candidates = sorted(
            reversed(state_ids),
            key=lambda state: (
                _max_frequency_difference(state, child),
                state is not parent,
            ),
        )
        merge_target = next(
            (
                state
                for state in candidates
                if _are_states_compatible(state, child, significance)
            ),
            None,
        )
        if merge_target is None:
            state_ids[child] = len(state_ids)
        else:
            parent.targets[byte] = merge_target
            _merge_subtree(merge_target, child)
    transitions = [
        [state_ids[state.targets.get(byte, state)] for byte in range(256)]
        for state in state_ids
    ]
    return Automaton(
        np.array(transitions),
        np.log2([_smooth_counts(state.counts) for state in state_ids]),
    )


def _max_frequency_difference(left: _PrefixTreeState, right: _PrefixTreeState) -> float:
    """Return the largest difference in next-byte or class frequency, or 0 if either state has no transitions."""
    if not (left.counts and right.counts):
        return 0.0
    return np.abs(left.shares - right.shares).max()


def _are_states_compatible(
    merge_target: _PrefixTreeState, subtree: _PrefixTreeState, significance: float
) -> bool:
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(merge_target, subtree)]
    while stack:
        left, right = stack.pop()
        hoeffding_bound = scale * sum(
            max(state.counts.total(), 1) ** -0.5 for state in (left, right)
        )
        if hoeffding_bound < 1:
            if _max_frequency_difference(left, right) > hoeffding_bound:
                return False
            stack += [
                (left.targets[byte], child)
                for byte, child in right.targets.items()
                if byte in left.targets
            ]
    return True


def _merge_subtree(merge_target: _PrefixTreeState, subtree: _PrefixTreeState) -> None:
    stack = [(merge_target, subtree)]
    while stack:
        target, source = stack.pop()
        target.absorb(source)
        for byte, child in source.targets.items():
            if target.targets.setdefault(byte, child) is not child:
                stack.append((target.targets[byte], child))


def _smooth_counts(counts: Counter[int]) -> np.ndarray:
    """Convert byte counts to smoothed probabilities.

    Each observed byte spreads one pseudocount over its class, so a small sample does not rule out the other members.
    """
    weights = np.zeros(256)
    for byte, count in counts.items():
        members = list(_CHAR_CLASS_BY_BYTE.get(byte, [byte]))
        weights[byte] += count
        weights[members] += 1 / len(members)
    return np.maximum(weights / max(weights.sum(), 1), _UNSEEN_PROBABILITY)
