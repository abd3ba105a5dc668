"""Detect credentials in text using fixed regex patterns and probabilistic formats inferred from examples.

The patterns match values assigned to sensitive key names, access keys and long hexadecimal strings. In addition, every
long run of credential characters is a candidate. Each known format's automaton scores it against a background bigram
model of the corpus's own candidates, which detects secrets that have no key name without flagging ordinary long words.
If the examples contain extra characters, such as the dots in a signed token, runs that include them are candidates too.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.vectors import uniform
from patronage.llm.arrays import lengths_to_offsets, ranges
from patronage.llm.automata import Automaton, infer_automaton
from patronage.llm.frames import replace_spans, unique_column_name
from patronage.llm.texts import TextBatch, map_texts, compute_text_histogram
from patronage.runtime import materialize

# Maps each kind to (regex, minimum secret length). The secret is the last capture group of a match.
SECRET_PATTERNS = {
    "assign": (
        rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (rb"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (rb"([0-9a-f]{16,})", 16),
}
INFERRED_KIND = "format"
SECRET_KINDS = (*SECRET_PATTERNS, INFERRED_KIND)
MIN_CANDIDATE_LENGTH = 12
# Standard deviation of a credential's log length around the log length of an example.
_LOG_LENGTH_SPREAD = np.log(1.25)
_BASE_CANDIDATE_BYTES = frozenset(f"{string.ascii_letters}{string.digits}+/_-".encode())
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "format": pa.string(),
    "match_start": pa.int32(),
}
_SPANS_ARROW_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_SPANS_DDL = "array<struct<kind: string, start: int, end: int, format: string, match_start: int>>"


@dataclass(frozen=True)
class CredentialFormat:
    """A learned credential format: its automaton, observed lengths and minimum log-likelihood in bits per character."""

    name: str
    automaton: Automaton
    lengths: np.ndarray
    floor: float

    @classmethod
    def infer(cls, name: str, examples: list[str]) -> CredentialFormat:
        automaton = infer_automaton(example.encode() for example in examples)
        texts = TextBatch.of(pa.array(examples))
        lengths = np.diff(texts.offsets)
        min_bits_per_char = (
            automaton.log_likelihood(texts.data, texts.offsets[:-1], lengths) / lengths
        ).min()
        return cls(name, automaton, np.unique(lengths), min_bits_per_char - 1)

    def length_bits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds of each length relative to the nearest example length.

        The score is zero within one standard deviation and follows a log-normal falloff beyond it.
        """
        z_scores = (
            np.abs(np.log(lengths[:, None] / self.lengths)).min(axis=1)
            / _LOG_LENGTH_SPREAD
        )
        return np.minimum(1 - z_scores**2, 0) / (2 * np.log(2))


@dataclass(frozen=True)
class SecretModel:
    """Learned credential formats, background byte bigram log probabilities and the log-odds detection threshold.

    ``joiners`` holds the characters seen in the examples that would otherwise terminate a candidate.
    """

    formats: tuple[CredentialFormat, ...]
    background: np.ndarray
    joiners: bytes = b""
    min_bits: float = 16.0

    def likely_secrets(
        self, texts: TextBatch, assigned_mask: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, best format)`` for the outermost candidates that beat the background by ``min_bits``.

        ``assigned_mask`` marks the bytes of assigned values, so that joiners do not merge them with their key names.
        """
        joiner_sets = {self.joiners, *(bytes([joiner]) for joiner in self.joiners)} - {
            b""
        }
        masks = chain(
            [_candidate_byte_mask(texts, b"")],
            (
                _candidate_byte_mask(texts, joiners) & ~assigned_mask
                for joiners in joiner_sets
            ),
        )
        spans = np.hstack([_find_candidates(texts, mask) for mask in masks])
        (starts, lengths), last_end = spans[:, np.lexsort([-spans[1], spans[0]])], 0
        background_scores = np.add.reduceat(
            self.background[_byte_bigrams(texts, starts, lengths)],
            lengths_to_offsets(lengths)[:-1],
        )
        best_scores = background_scores + self.min_bits
        best_formats = np.full(len(starts), -1)
        unique_lengths, length_indices = np.unique(lengths, return_inverse=True)
        for format_index, format_ in enumerate(self.formats):
            char_scores = format_.automaton.log_likelihood(texts.data, starts, lengths)
            scores = char_scores + format_.length_bits(unique_lengths)[length_indices]
            is_better = (scores > best_scores) & (
                char_scores >= format_.floor * lengths
            )
            best_scores[is_better], best_formats[is_better] = (
                scores[is_better],
                format_index,
            )
        for i in np.flatnonzero(best_formats >= 0):
            if starts[i] + lengths[i] > last_end:
                last_end = starts[i] + lengths[i]
                yield starts[i], last_end, self.formats[best_formats[i]].name


def _candidate_byte_mask(texts: TextBatch, joiners: bytes) -> np.ndarray:
    return texts.translate(
        bytes(byte in _BASE_CANDIDATE_BYTES or byte in joiners for byte in range(256))
    ).view(bool)


def _find_candidates(texts: TextBatch, mask: np.ndarray) -> np.ndarray:
    """Return the starts and lengths of sufficiently long runs in ``mask``, excluding a sentence-ending period."""
    starts, ends = texts.runs(mask)
    long_runs = np.flatnonzero(ends - starts >= MIN_CANDIDATE_LENGTH)
    return np.stack(
        [
            starts[long_runs],
            ends[long_runs]
            - starts[long_runs]
            - (texts.data[ends[long_runs] - 1] == ord(".")),
        ]
    )


def _byte_bigrams(
    texts: TextBatch, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Encode each byte in the ranges as a 16-bit bigram with its predecessor, using 0 at the start of a range."""
    current = texts.data[ranges(starts, lengths)].astype(np.int64)
    previous = np.roll(current, 1)
    previous[lengths_to_offsets(lengths)[:-1]] = 0
    return previous << 8 | current


def _iter_pattern_matches(texts: TextBatch) -> Iterator[tuple[int, int, str, int]]:
    """Yield each secret's byte span, kind and match start. Most texts have no match, so Arrow prefilters them."""
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts.to_arrow(), pattern)
        ).to_pylist():
            for match in re.compile(pattern).finditer(
                texts.data.data, *texts.offsets[row : row + 2]
            ):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    yield start, end, kind, match.start()


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Extract regex matches as labeled ``(kind, value)`` examples, so formats can be learned from the corpus itself.

    Uppercase hexadecimal is just as common but matches no pattern, so hex values are also emitted in uppercase.
    """
    arrow_type = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))

    def extract_batch(texts: TextBatch) -> pa.Array:
        credentials_by_row = [[] for _ in range(len(texts))]
        for start, end, kind, _ in _iter_pattern_matches(texts):
            value = texts.data[start:end].tobytes().decode()
            credentials_by_row[texts.rows_at(start)].append((kind, value))
            if kind == "hex" and not value.isdigit():
                credentials_by_row[texts.rows_at(start)].append(
                    ("capital_hex", value.upper())
                )
        return pa.array(credentials_by_row, arrow_type)

    return docs.select(
        F.inline(map_texts(extract_batch, "array<struct<kind: string, value: string>>"))
    )


def learn_formats(
    credentials: DataFrame, docs: DataFrame, max_examples: int = 300
) -> SecretModel:
    """Infer one format per ``kind`` from a hash-based sample of at most ``max_examples`` distinct values each.

    Trailing periods are stripped. Null labels, null values and values under 12 characters are ignored. The background
    model is fitted on all of ``docs``, excluding regex matches. With no examples, only regex matches are detected.
    """

    def extract_background_bigrams(texts: TextBatch) -> np.ndarray:
        mask = _candidate_byte_mask(texts, joiners).copy()
        for start, end, *_ in _iter_pattern_matches(texts):
            mask[start:end] = False
        return _byte_bigrams(texts, *_find_candidates(texts, mask))

    examples = list(_sample_examples(credentials, max_examples))
    joiners = bytes(
        sorted(
            {byte for _, values in examples for byte in "".join(values).encode()}
            - _BASE_CANDIDATE_BYTES
        )
    )
    counts = (
        compute_text_histogram(docs, extract_background_bigrams, 1 << 16).reshape(
            256, 256
        )
        + 0.5
    )
    background = np.log2(counts / counts.sum(axis=1, keepdims=True)).ravel()
    return SecretModel(
        tuple(starmap(CredentialFormat.infer, examples)), background, joiners
    )


def _sample_examples(
    credentials: DataFrame, max_examples: int
) -> Iterator[tuple[str, list[str]]]:
    """Yield each kind with a sample of its values. Sampling runs per partition, so no task collects a whole kind."""
    trimmed_df = credentials.select("kind", F.rtrim("value", F.lit(".")).alias("value"))
    valid_df = trimmed_df.dropna().filter(F.length("value") >= MIN_CANDIDATE_LENGTH)
    hashed_df = materialize(valid_df.distinct()).withColumn("draw", uniform(0, "value"))
    for kind, count in sorted(hashed_df.groupBy("kind").count().collect()):
        sampled_df = hashed_df.filter(
            (F.col("kind") == kind) & (F.col("draw") < 2 * max_examples / count)
        )
        yield kind, [
            value
            for _, value in sorted(sampled_df.select("draw", "value").collect())[
                :max_examples
            ]
        ]


def _find_secret_spans(model: SecretModel, texts: TextBatch) -> pa.Array:
    all_spans = [
        (start, SECRET_KINDS.index(kind), end, None, match_start)
        for start, end, kind, match_start in _iter_pattern_matches(texts)
    ]
    matched_mask, assigned_mask = np.zeros((2, len(texts.data)), bool)
    for start, kind, end, *_ in all_spans:
        matched_mask[start:end] = True
        assigned_mask[start:end] |= SECRET_KINDS[kind] == "assign"
    inferred_spans = model.likely_secrets(texts, assigned_mask)
    all_spans += [
        (start, len(SECRET_PATTERNS), end, name, start)
        for start, end, name in inferred_spans
        if not matched_mask[start:end].all()
    ]
    spans_by_row = [[] for _ in range(len(texts))]
    for span in sorted(all_spans):
        spans_by_row[texts.rows_at(span[0])].append(span)
    for row, spans in enumerate(spans_by_row):
        if spans:
            starts, kinds, ends, format_names, match_starts = zip(*spans)
            starts, ends, match_starts = texts.code_points_before(
                row, np.array([starts, ends, match_starts])
            ).tolist()
            spans_by_row[row] = list(
                zip(
                    (SECRET_KINDS[kind] for kind in kinds),
                    starts,
                    ends,
                    format_names,
                    match_starts,
                )
            )
    return pa.array(spans_by_row, _SPANS_ARROW_TYPE)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``format`` of each detected secret.

    Secrets are sorted by ``start``, then in ``SECRET_KINDS`` order. ``match_start`` is the start of the whole match:
    the key name for an assignment, and ``start`` otherwise.

    Matches of the same pattern are leftmost and non-overlapping; matches of different kinds may overlap. An inferred
    secret has kind ``format``, includes its format name, and is reported unless regex matches already cover it. Null or
    empty text has no secrets. Rows are scanned independently, regardless of ids or duplicates, and empty input produces
    an empty result.
    """
    return docs.withColumn(
        "secrets", map_texts(partial(_find_secret_spans, model), _SPANS_DDL)
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets detected by :func:`find_secrets` with ``placeholder``, preserving rows, columns and nulls."""
    spans_col = unique_column_name(docs)
    scanned_df = docs.withColumns(
        {
            spans_col: map_texts(partial(_find_secret_spans, model), _SPANS_DDL),
            "text": F.make_valid_utf8("text"),
        }
    )
    return scanned_df.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_col), placeholder)
    ).drop(spans_col)
