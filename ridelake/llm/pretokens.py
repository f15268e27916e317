"""Text normalisation and pre-tokenization, as configured by a ``tokenizer.json`` file.

Common pipelines use a fast path built on Python's Unicode functions, which is several times faster than the
tokenizers library. The two use different Unicode versions, so any text containing a character they could handle
differently falls back to the library. Unrecognised pipelines always use the library.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass, field

import regex
from tokenizers import Tokenizer

# Default split pattern of byte-level pre-tokenizers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Split pattern and normaliser for lowercase vocabularies with end-of-word suffixes. Whitespace is dropped.
WORD_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into added tokens and the pre-tokens between them."""

    added: regex.Pattern
    added_ids: dict[str, int]
    library: Tokenizer
    pattern: regex.Pattern | None
    folds_case: bool
    _settled: set[str] = field(default_factory=set)

    @classmethod
    def from_config(cls, config: dict) -> PreTokenizer:
        """Load the added tokens, normaliser and pre-tokenizer. The pre-tokenizer must end in a byte-level step."""
        *split_steps, byte_level = _get_stage_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        if byte_level.get("type") != "ByteLevel" or byte_level["add_prefix_space"]:
            raise ValueError(
                "only byte-level tokenizers that add no leading space are supported"
            )
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError(
                "added tokens must match the raw text just as they are written"
            )
        if byte_level.get("use_regex", True):
            split_steps.append(_regex_split_config(BYTE_LEVEL_PATTERN))

        pipeline = _get_stage_steps(config["normalizer"], "normalizers"), split_steps
        fast_paths = [(BYTE_LEVEL_PATTERN, []), (WORD_LEVEL_PATTERN, _NORMALIZER_STEPS)]
        pattern = next(
            (
                pat
                for pat, steps in fast_paths
                if pipeline == (steps, [_regex_split_config(pat)])
            ),
            None,
        )
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        added_pattern = (
            "|".join(map(regex.escape, sorted(added_ids, key=len, reverse=True)))
            or "(?!)"
        )
        fallback_config = config | {
            "added_tokens": [],
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": split_steps},
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        fallback = Tokenizer.from_str(json.dumps(fallback_config))
        compiled = pattern and regex.compile(pattern)
        return cls(
            regex.compile(f"({added_pattern})"),
            added_ids,
            fallback,
            compiled,
            folds_case=pattern == WORD_LEVEL_PATTERN,
        )

    def split(self, text: str) -> tuple[list[str], list[tuple[int, int]]]:
        """Return the pre-tokens, and a (preceding pre-token count, token id) pair for each added token."""
        first, *rest = (
            self.added.split(text)
            if any(token in text for token in self.added_ids)
            else [text]
        )
        pretokens = self._pretokens(first)
        added_tokens = []
        for token, segment in zip(rest[::2], rest[1::2], strict=True):
            added_tokens.append((len(pretokens), self.added_ids[token]))
            pretokens += self._pretokens(segment)
        return pretokens, added_tokens

    def _pretokens(self, text: str) -> list[str]:
        if self.pattern and (text.isascii() or self._is_settled(text)):
            return self.pattern.findall(
                unicodedata.normalize("NFC", text).lower() if self.folds_case else text
            )
        normalizer = self.library.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            pretoken
            for pretoken, _ in self.library.pre_tokenizer.pre_tokenize_str(normalized)
            if pretoken
        ]

    def _is_settled(self, text: str) -> bool:
        uncached_chars = set(text) - self._settled
        self._settled.update(filter(_is_stable_across_unicode_versions, uncached_chars))
        return uncached_chars <= self._settled


def _is_stable_across_unicode_versions(character: str) -> bool:
    """Return True for symbols, punctuation and characters assigned in Unicode 3.2 whose category is unchanged.

    Capital sigma is excluded because Python, unlike the tokenizers library, lowercases it based on context.
    """
    category = unicodedata.category(character)
    has_stable_category = category == unicodedata.ucd_3_2_0.category(character) != "Cn"
    return (
        has_stable_category or category[0] in "SP"
    ) and character != "\N{GREEK CAPITAL LETTER SIGMA}"


def _regex_split_config(pattern: str) -> dict:
    return {
        "type": "Split",
        "pattern": {"Regex": pattern},
        "behavior": "Removed",
        "invert": True,
    }


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else list(stage.get(key, [stage]))
