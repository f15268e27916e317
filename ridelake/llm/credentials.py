"""Detect secrets, including credentials that can only be identified when their components appear together.

A credential has up to three components: an identifier, a secret and an endpoint. *Strong* candidates are always
reported. *Weak* candidates, such as a username, a short password or an address, are mostly harmless on their own.
They are reported only if a complementary component appears in the same scope: a secret needs an identifier or an
endpoint, and vice versa. A scope ends at a blank line, a ``[section]`` header or a ``---`` separator.

Components never link across documents, so the interval join runs inside the scan without a shuffle. It finds each
component's nearest neighbours by binary search and never enumerates pairs, however many components a scope has.

Findings are computed as a column from the full text alone, regardless of length, so ids, duplicate rows, other
columns and empty tables need no special handling.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.arrays import lengths_to_offsets, to_list_array
from ridelake.llm.documents import map_texts, sanitize_text


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of candidate. The pattern must be valid in both ``re`` and RE2.

    Matches are leftmost and non-overlapping. A match is accepted if its ``value`` group has at least ``min_length``
    characters and contains every pattern in ``requires``. The reported span is the ``part`` group. Both groups
    default to the full match.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    pattern: str
    is_strong: bool = False
    min_length: int = 1
    requires: tuple[str, ...] = ()


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?(?P<value>{value_pattern})"""


def _whole_word_assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    """Build a pattern for an assignment whose key is not the suffix of a longer word."""
    return rf"(?:\b|_)(?P<part>{_assignment_pattern(key_pattern, value_pattern)})"


_ANY_VALUE = r"""[^\s"',;&]+"""
_SCHEME = r"\b[a-z][a-z0-9+]{1,15}://"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*(?::[0-9]{2,5})?"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        True,
        6,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{16,}", True),
    Detector("hex", "secret", "[0-9a-f]{24,}", True),
    Detector(
        "user",
        "identifier",
        _whole_word_assignment_pattern(
            "user(?:_?name)?|login|uid|(?:client|app|account|key)_?id", _ANY_VALUE
        ),
    ),
    Detector("user", "identifier", rf"{_SCHEME}(?P<part>[^\s:/@]+):[^\s/@]+@"),
    Detector("key_id", "identifier", r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16}\b"),
    Detector(
        "phrase",
        "secret",
        _whole_word_assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|pin|secret|(?:access|secret)_?key", _ANY_VALUE
        ),
    ),
    Detector("phrase", "secret", rf"{_SCHEME}[^\s:/@]+:(?P<part>[^\s/@]+)@"),
    Detector(
        "random",
        "secret",
        "[A-Za-z0-9+/_-]{32,}={0,2}",
        requires=("[a-z]", "[A-Z]", "[0-9]"),
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"""{_SCHEME}(?:[^\s/@]+@)?(?P<part>{_HOST}(?:/[^\s"'<>?]*)?)""",
    ),
    Detector(
        "endpoint",
        "endpoint",
        _whole_word_assignment_pattern("host(?:_?name)?|server", _HOST),
    ),
    Detector("endpoint", "endpoint", r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}\b"),
)

_SCOPE_END = re.compile(r"\n[ \t\r]*(?:\[[^\]\n]*\][ \t\r]*|---+[ \t\r]*)?(?=\n)")
_SPANS = "array<struct<kind: string, role: string, start: long, end: long, is_linked: boolean>>"


def secret_spans(
    text: Column | str, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return a text's findings as an array of ``kind``, ``role``, ``start``, ``end`` and ``is_linked`` structs.

    Offsets are in code points, with an exclusive end. Findings are sorted by start, then by detector. Components
    are linked if they share a scope and do not overlap, regardless of distance. A weak candidate contained in a
    strong one of the same role is dropped. An empty or null text has no findings.
    """
    return map_texts(text, partial(_scan, detectors=tuple(detectors)), _SPANS)


def redact(text: Column | str, spans: Column | str, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping :func:`secret_spans` in the text with ``mask``.

    Null texts and null span arrays are treated as empty. Each text is processed in a single pass.
    """

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(span_lists), 0).fill_null(False)
        pairs = zip(texts.filter(has_spans), span_lists.filter(has_spans), strict=True)
        masked = [
            _mask_spans(doc_text.as_py(), doc_spans.values, mask)
            for doc_text, doc_spans in pairs
        ]
        return pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))

    return F.arrow_udf(redact_batch, "string")(sanitize_text(text), spans)


def _mask_spans(text: str, spans: pa.StructArray, mask: str) -> str:
    segments, cursor = [], 0
    for start, end in zip(
        spans.field("start").to_pylist(), spans.field("end").to_pylist(), strict=True
    ):
        if start >= cursor:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def _scan(texts: pa.Array, detectors: tuple[Detector, ...]) -> pa.Array:
    # Use chunk-wide offsets so that a single interval join covers all texts in the chunk.
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    candidates = [
        (text_offsets[row] + start, detector_id, text_offsets[row] + end)
        for detector_id, detector in enumerate(detectors)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, detector.pattern).to_numpy(
                zero_copy_only=False
            )
        )
        for start, end in _find_matches(detector, texts[row].as_py())
    ]
    starts, detector_ids, ends = np.array(sorted(candidates), np.int64).reshape(-1, 3).T
    row_indices = np.searchsorted(text_offsets, starts, "right") - 1
    scope_ends = [
        text_offsets[row] + match.end()
        for row in np.unique(row_indices)
        for match in _SCOPE_END.finditer(texts[row].as_py())
    ]
    scope_bounds = np.sort(
        np.concatenate([text_offsets, np.array(scope_ends, np.int64)])
    )

    kinds, roles, strong_flags = zip(
        *((detector.kind, detector.role, detector.is_strong) for detector in detectors),
        strict=True,
    )
    is_strong = np.array(strong_flags)[detector_ids]
    is_secret = (np.array(roles) == "secret")[detector_ids]
    is_linked = np.zeros_like(is_strong)
    is_redundant = np.zeros_like(is_strong)
    for role_mask in (is_secret, ~is_secret):
        is_linked[role_mask] = _has_neighbour_in_scope(
            starts[role_mask],
            ends[role_mask],
            starts[~role_mask],
            ends[~role_mask],
            scope_bounds,
        )
        is_redundant[role_mask] = _is_inside(
            starts[role_mask],
            ends[role_mask],
            starts[role_mask & is_strong],
            ends[role_mask & is_strong],
        )

    is_reported = is_strong | (is_linked & ~is_redundant)
    fields = {
        "kind": pa.array(kinds).take(detector_ids),
        "role": pa.array(roles).take(detector_ids),
        "start": starts - text_offsets[row_indices],
        "end": ends - text_offsets[row_indices],
        "is_linked": is_linked,
    }
    spans = pa.record_batch(fields).to_struct_array().filter(is_reported)
    return to_list_array(
        lengths_to_offsets(np.bincount(row_indices[is_reported], minlength=len(texts))),
        spans,
    )


def _find_matches(detector: Detector, text: str) -> list[tuple[int, int]]:
    pattern = re.compile(detector.pattern, re.ASCII)
    value_group, part_group = (
        pattern.groupindex.get(name, 0) for name in ("value", "part")
    )
    return [
        match.span(part_group)
        for match in pattern.finditer(text)
        if len(match[value_group]) >= detector.min_length
        and all(
            re.search(required, match[value_group]) for required in detector.requires
        )
    ]


def _has_neighbour_in_scope(
    starts: np.ndarray,
    ends: np.ndarray,
    other_starts: np.ndarray,
    other_ends: np.ndarray,
    scope_bounds: np.ndarray,
) -> np.ndarray:
    """For each interval, check whether another interval in the same scope ends before it or starts after it."""
    scope_indices = np.searchsorted(scope_bounds, starts, "right")
    lower = scope_bounds[scope_indices - 1] + 1
    upper = scope_bounds[scope_indices] - 1
    return _any_between(np.sort(other_ends), lower, starts) | _any_between(
        other_starts, ends, upper
    )


def _any_between(
    sorted_values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    return np.searchsorted(sorted_values, upper, "right") > np.searchsorted(
        sorted_values, lower
    )


def _is_inside(
    starts: np.ndarray,
    ends: np.ndarray,
    other_starts: np.ndarray,
    other_ends: np.ndarray,
) -> np.ndarray:
    running_max_end = np.maximum.accumulate(np.concatenate([[0], other_ends]))
    return running_max_end[np.searchsorted(other_starts, starts, "right")] >= ends
