"""Dense features for toxicity classification, computed only from the text and the lexicons."""

from __future__ import annotations

import string
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelake.llm.arrays import utf8_bytes
from ridelake.llm.words import Words

# Seed lexicon of common English insults. Training extends it with terms from labelled texts in any language.
INSULTS = frozenset(
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiotic idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless".split()
)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton vous votre tú usted vosotros".split()

LEXICON_FEATURES = (
    "hits",
    "distinct_hits",
    "density",
    "peak_hits",
    "aimed_hits",
    "disguised_hits",
)
FEATURES = (
    *(
        f"{lexicon}_{feature}"
        for lexicon in ("core", "broad")
        for feature in LEXICON_FEATURES
    ),
    "words",
    "second_person_rate",
    "capitals_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

STEM_LETTERS = 5
_SECOND_PERSON_WINDOW = 4
_PASSAGE_WORDS = 100

# Character substitutions used in obfuscated words.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_EDGE_PUNCTUATION = string.punctuation + "«»‘’“”„…¡¿–—"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL|^[0-9@$]\pL{3}|\pL-\pL-\pL"


@dataclass(frozen=True)
class Lexicons:
    """Toxic words and stems. ``core`` has the strongest predictors; ``broad`` adds terms common in toxic texts."""

    core: pa.Array
    broad: pa.Array

    @classmethod
    def of(cls, core: Collection[str], broad: Collection[str]) -> Lexicons:
        """Build lexicons from lowercase words and stems. Stems end in an asterisk."""
        return cls(
            pa.array(sorted(core), pa.string()),
            pa.array(sorted({*core, *broad}), pa.string()),
        )


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded words of a chunk. ``codes`` indexes the distinct spellings and their normalized forms."""

    words: Words
    codes: np.ndarray
    spellings: pa.Array
    plain: pa.Array
    stems: pa.Array
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        """Tokenize, lowercase, strip punctuation and normalize obfuscations such as ``1d10t`` or ``s.c.u.m``."""
        words = Words.split(texts)
        encoded = words.values.dictionary_encode()
        lower = pc.utf8_rtrim(pc.utf8_lower(encoded.dictionary), _EDGE_PUNCTUATION)
        is_obfuscated = pc.match_substring_regex(lower, _OBFUSCATION_PATTERN)
        deobfuscated = lower.filter(is_obfuscated)
        for symbol, letter in _LEETSPEAK_MAP.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
        deobfuscated = pc.replace_substring_regex(deobfuscated, r"\PL+", "")
        plain = pc.replace_with_mask(
            pc.utf8_ltrim(lower, _EDGE_PUNCTUATION), is_obfuscated, deobfuscated
        )
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(plain, 0, STEM_LETTERS), "*", ""
        )
        return cls(
            words,
            encoded.indices.to_numpy(),
            encoded.dictionary,
            plain,
            stems,
            _to_numpy_mask(is_obfuscated),
        )

    def positions(self, spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the indices of the words whose spelling is selected by ``spelling_mask``."""
        return np.flatnonzero(np.asarray(spelling_mask)[self.codes])


def feature_matrix(texts: pa.Array, lexicons: Lexicons) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. An empty text yields all zeros."""
    terms = Terms.of(texts)
    text_ids = terms.words.owners()
    lengths = np.maximum(terms.words.counts(), 1)
    # Pad each text's positions by one passage length so that windows never cross text boundaries.
    padded_pos = np.arange(len(text_ids)) + text_ids * _PASSAGE_WORDS
    pronouns = terms.positions(pc.is_in(terms.plain, pa.array(SECOND_PERSON)))

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[positions], minlength=len(texts))

    columns = []
    for lexicon in (lexicons.core, lexicons.broad):
        hits = terms.positions(
            pc.or_(pc.is_in(terms.plain, lexicon), pc.is_in(terms.stems, lexicon))
        )
        _, first_indices = np.unique(
            text_ids[hits] * len(terms.plain) + terms.codes[hits], return_index=True
        )
        peak_hits = np.zeros(len(texts), np.int64)
        np.maximum.at(
            peak_hits,
            text_ids[hits],
            _count_near(padded_pos[hits], padded_pos[hits], _PASSAGE_WORDS // 2),
        )
        targeted_hits = hits[
            _count_near(padded_pos[pronouns], padded_pos[hits], _SECOND_PERSON_WINDOW)
            > 0
        ]
        obfuscated_hits = hits[terms.is_disguised[terms.codes[hits]]]
        columns += [
            count_per_text(hits),
            count_per_text(hits[first_indices]),
            count_per_text(hits) / lengths,
            peak_hits,
        ]
        columns += [count_per_text(targeted_hits), count_per_text(obfuscated_hits)]

    return np.column_stack(
        [
            *columns,
            terms.words.counts(),
            count_per_text(pronouns) / lengths,
            _character_rate(texts, string.ascii_uppercase),
            count_per_text(terms.positions(pc.utf8_is_upper(terms.spellings)))
            / lengths,
            _character_rate(texts, string.punctuation),
            _character_rate(texts, "!?"),
            count_per_text(terms.positions(terms.is_disguised)) / lengths,
        ]
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _count_near(sorted_pos: np.ndarray, centres: np.ndarray, radius: int) -> np.ndarray:
    return np.searchsorted(sorted_pos, centres + radius, "right") - np.searchsorted(
        sorted_pos, centres - radius
    )


def _character_rate(texts: pa.Array, characters: str) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    byte_mask = np.isin(np.arange(256), list(characters.encode()))
    return np.diff(
        np.searchsorted(np.flatnonzero(byte_mask[data]), offsets)
    ) / np.maximum(np.diff(offsets), 1)
