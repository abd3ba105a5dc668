"""Tests for sequence comparison against naive dynamic programming, with helpers for injected and brute-force passage matches."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import queries, sequences
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, generate_prose

SHORT_SEQUENCES = st.lists(st.integers(0, 4), max_size=20)


@settings(deadline=None, database=None)
@given(SHORT_SEQUENCES, SHORT_SEQUENCES)
def test_bit_parallel_edit_distance_and_lcs_match_dynamic_programming(first, second):
    assert sequences.edit_distance(first, second) == brute_force.edit_distance(
        first, second
    )
    assert sequences.common_subsequence_length(first, second) == brute_force.lcs_length(
        first, second
    )


def make_near_duplicate_pairs(rng: random.Random) -> list[tuple[list[str], list[str]]]:
    """Generate synthetic passages of 50 to 100 words, each paired with a copy edited to a sequence identity of 0.8 to 0.9."""
    pairs = []
    for length in (50, 60, 75, 100):
        periodic_positions = [range(2, length - 1, step) for step in (5, 7, 10)]
        random_positions = [
            rng.sample(range(1, length - 1), length * edit_pct // 100)
            for edit_pct in (10, 15, 20) * 8
        ]
        for case_idx, edit_positions in enumerate(
            periodic_positions + random_positions
        ):
            passage = generate_prose(rng, length).split()
            edited = []
            for pos, word in enumerate(passage):
                edits = [[f"new{pos}"], [word, f"new{pos}"], []][
                    : 1 if case_idx % 2 else 2 + (length > 60)
                ]
                edited += rng.choice(edits) if pos in edit_positions else [word]
            pairs.append((passage, edited))
    return pairs


def find_uncovered_repeats(
    texts: dict[int, str], passages: list
) -> list[tuple[int, int]]:
    """Return (doc_id, word index) for words in a 50-gram repeated from an earlier document that no detected passage covers."""
    first_doc_by_ngram = {}
    spans = defaultdict(list)
    uncovered = []
    for row in passages:
        spans[row.doc_id].append((row.start, row.end))
    for doc_id, text in sorted(texts.items()):
        word_matches = list(re.finditer(r"\S+", text, re.ASCII))
        words = [match[0].encode().lower() for match in word_matches]
        repeated_positions = set()
        for pos in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[pos : pos + 50])), doc_id
                )
                != doc_id
            ):
                repeated_positions.update(range(pos, pos + 50))
        for pos in repeated_positions:
            if not any(
                start <= word_matches[pos].start() < end for start, end in spans[doc_id]
            ):
                uncovered.append((doc_id, pos))
    return uncovered


def has_approximate_repeat(words: list[str], source: list[str]) -> bool:
    """Check whether a span of 50 or more words, anchored by a shared trigram at each end, aligns to `source` with at most 20% edits."""
    match_matrix = np.equal.outer(np.array(words), np.array(source))
    anchors = np.zeros_like(match_matrix)
    anchors[:-2, :-2] = (
        match_matrix[:-2, :-2] & match_matrix[1:-1, 1:-1] & match_matrix[2:, 2:]
    )
    for start, source_start in zip(*anchors.nonzero()):
        costs = offsets = np.arange(len(source) - source_start + 1)
        for pos in range(start, len(words)):
            n_words = pos - start + 3
            if (
                n_words >= 50
                and (anchors[pos, source_start:] & (costs[:-1] <= n_words // 5)).any()
            ):
                return True
            candidate_costs = np.append(
                costs[0] + 1,
                np.minimum(
                    costs[1:] + 1, costs[:-1] + ~match_matrix[pos, source_start:]
                ),
            )
            costs = np.minimum.accumulate(candidate_costs - offsets) + offsets
    return False
