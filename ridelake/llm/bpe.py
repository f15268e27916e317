"""Byte-pair encoding and decoding using forced-boundary splitting, matching the output of the tokenizers library.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Every such pair is a guaranteed
token boundary, just like a pre-token boundary. The fragments between boundaries are independent, so merges are
vectorized across all distinct pre-tokens in a chunk, and the resulting ids are concatenated in text order.
No shuffle is required. The vocabulary is loaded once and serialized with the tasks.

Texts are never truncated, and ties between equal pairs are broken leftmost first. Rows with null ids and duplicate
rows are preserved, extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import lengths_to_offsets, to_list_array, utf8_bytes
from ridelake.llm.documents import Columns, doc_id, map_chunks, sanitize_text
from ridelake.llm.pretokens import PreTokenizer

# Byte-level vocabularies map these bytes to the same code point, and all others to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup tables. ``pairs`` packs each merge's two ids into an int64, sorted and aligned with ``ranks``."""

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    is_cut: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def from_model(cls, model: dict) -> MergeTable:
        """Build the merge table from the ``model`` section of a tokenizer file."""
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(option) for option in options):
            raise ValueError(
                f"only BPE models without {', '.join(options)} are supported"
            )
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left, right, merged = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64)
            .reshape(-1, 3)
            .T
        )
        rank_by_id = np.full(max(ids.values()) + 1, -1)
        np.maximum.at(rank_by_id, merged, np.arange(len(merged)))
        if (
            np.maximum(rank_by_id[left], rank_by_id[right]) >= np.arange(len(merged))
        ).any():
            raise ValueError(
                "every merge must be listed after those that make its parts"
            )

        # Two bytes can only be adjacent within a token if some merge joins them.
        is_boundary = np.ones((256, 256), bool)
        is_boundary[
            [_CHAR_TO_BYTE[a[-1]] for a, _ in merges],
            [_CHAR_TO_BYTE[b[0]] for _, b in merges],
        ] = False
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        byte_ids, last_byte_ids = (
            np.array([ids[char + end] for char in alphabet]) for end in ("", suffix)
        )
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        ranks = np.argsort(pairs)
        return cls(byte_ids, last_byte_ids, is_boundary, pairs[ranks], ranks, merged)

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token as a list of token ids."""
        data, offsets = utf8_bytes(pretokens)
        symbols = self.byte_ids[data]
        symbols[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        is_fragment_end = self.is_cut[data, np.roll(data, -1)]
        is_fragment_end[offsets[1:] - 1] = True
        keep_mask = self._merge(symbols, is_fragment_end)
        return to_list_array(
            lengths_to_offsets(keep_mask)[offsets], symbols[keep_mask].astype(np.int32)
        )

    def _merge(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Apply each fragment's lowest-rank merge in place until none applies. Return a mask of remaining symbols."""
        sentinel_rank = len(self.merged_ids)
        keep_mask = np.ones(len(symbols), bool)
        indices = np.arange(len(symbols))
        ranks = np.full(len(symbols), sentinel_rank)
        is_stale = ~is_last
        while len(indices):
            stale = np.flatnonzero(is_stale & ~is_last)
            ranks[is_last] = sentinel_rank
            ranks[stale] = self._rank_of(
                symbols[indices[stale]], symbols[indices[stale + 1]]
            )
            starts = np.flatnonzero(np.roll(is_last, 1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            to_merge = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & (min_ranks < sentinel_rank))
            )

            symbols[indices[to_merge]] = self.merged_ids[ranks[to_merge]]
            keep_mask[indices[to_merge + 1]] = False
            is_last[to_merge] = is_last[to_merge + 1]
            is_stale = np.zeros(len(indices), bool)
            is_stale[to_merge] = is_stale[to_merge - 1] = True
            is_active = min_ranks < sentinel_rank
            is_active[to_merge + 1] = False
            active = np.flatnonzero(is_active)
            indices, ranks, is_last, is_stale = (
                values[active] for values in (indices, ranks, is_last, is_stale)
            )
        return keep_mask

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.ranks[indices], len(self.merged_ids)
        )


@dataclass(frozen=True)
class BytePairTokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. ``spellings`` maps ids to decoded bytes."""

    splitter: PreTokenizer
    merges: MergeTable
    spellings: pa.Array
    glue: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Load a ``tokenizer.json`` file, ignoring its truncation, padding and template settings."""
        config = json.loads(Path(path).read_text("utf-8"))
        decoder = config["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder, or none, is supported")
        pretokenizer = PreTokenizer.from_config(config)
        tokens = {
            token_id: token
            for token, token_id in (
                config["model"]["vocab"] | pretokenizer.added_ids
            ).items()
        }
        to_bytes = _token_to_bytes if decoder else str.encode
        token_bytes = pa.array(
            [
                to_bytes(tokens[i]) if i in tokens else None
                for i in range(max(tokens) + 2)
            ]
        )
        return cls(
            pretokenizer,
            MergeTable.from_model(config["model"]),
            token_bytes,
            b"" if decoder else b" ",
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens, text_offsets, added_tokens = [], [0], []
        for row, text in enumerate(texts.to_pylist()):
            text_pretokens, special_tokens = self.splitter.split(text)
            added_tokens += [
                (row, len(pretokens) + position, token_id)
                for position, token_id in special_tokens
            ]
            pretokens += text_pretokens
            text_offsets.append(len(pretokens))
        dict_array = pa.array(pretokens, pa.string()).dictionary_encode()
        ids_per_pretoken = self.merges.encode(dict_array.dictionary).take(
            dict_array.indices
        )
        offsets = ids_per_pretoken.offsets.to_numpy()
        rows, positions, added_ids = np.array(added_tokens, np.int64).reshape(-1, 3).T
        ids = np.insert(
            ids_per_pretoken.values.to_numpy(), offsets[positions], added_ids
        )
        return to_list_array(
            offsets[text_offsets]
            + lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
            ids,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If no decoder is configured, tokens are joined with spaces."""
        ids = token_ids.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        token_bytes = self.spellings.take(np.minimum(ids, len(self.spellings) - 1))
        is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(offsets, token_bytes.drop_null()), self.glue
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each input row. Empty or null text produces an empty list.

    Special tokens are not added automatically, but any that appear literally in the text are mapped to their ids.
    """
    return _map_texts(
        docs, partial(_encode, tokenizer=tokenizer), "token_ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text`` for each input row.

    Unknown and null ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    df = encoded.select(
        doc_id(), F.col("token_ids").try_cast("array<int>").alias("token_ids")
    )
    return map_chunks(
        df,
        partial(_decode, tokenizer=tokenizer),
        "doc_id long, text string",
        "token_ids",
    )


def round_trip(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and the ``decoded`` text.

    The ids are packed as little-endian uint32, the format that training data loaders memory-map.
    """
    schema = "n_tokens long, packed_ids binary, decoded string"
    return _map_texts(docs, partial(_round_trip, tokenizer=tokenizer), schema)


def _map_texts(docs: DataFrame, func: partial[Columns], schema: str) -> DataFrame:
    return map_chunks(
        docs.select(doc_id(), sanitize_text()), func, f"doc_id long, {schema}"
    )


def _encode(docs: pa.RecordBatch, tokenizer: BytePairTokenizer) -> Columns:
    return {"doc_id": docs["doc_id"], "token_ids": tokenizer.encode(docs["text"])}


def _decode(docs: pa.RecordBatch, tokenizer: BytePairTokenizer) -> Columns:
    return {"doc_id": docs["doc_id"], "text": tokenizer.decode(docs["token_ids"])}


def _round_trip(docs: pa.RecordBatch, tokenizer: BytePairTokenizer) -> Columns:
    ids = tokenizer.encode(docs["text"])
    packed = [
        row.tobytes()
        for row in np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
    ]
    return {
        "doc_id": docs["doc_id"],
        "n_tokens": ids.value_lengths(),
        "packed_ids": pa.array(packed),
        "decoded": tokenizer.decode(ids),
    }


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Resolve runs of overlapping pairs, as in ``aaaa``, by keeping every other pair starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
    )
    return starts[(starts - run_starts) % 2 == 0]


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
