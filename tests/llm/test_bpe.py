"""Test BPE encoding and decoding against the tokenizers library and for lossless round trips."""

import json
import os
import random
import sys
import unicodedata
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridelake.llm import bpe, queries, recipe
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows
from tests.support import get_physical_plan

# Synthetic edge cases: special tokens, contractions, casing rules, combining marks and unusual whitespace.
TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "the",
        "aaaa",
        "!!!!!",
        "1234",
    ),
    *(
        "ΟΔΟΣ",
        "İ",
        "ß",
        "é",
        "̣̇",
        "한",
        "漢字",
        "🙂",
        "½",
        " ",
        "  ",
        "\n",
        " ",
        "\x1c",
        "\x85",
        "\0",
    ),
]


def load(filename):
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    return bpe.BytePairTokenizer.from_file(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module", params=[recipe.TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    return load(request.param)


def test_edge_case_encoding_and_decoding_match_reference(tokenizers):
    tokenizer, reference = tokenizers
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    texts += [text or "" for _, text in EDGE_CASE_ROWS] + [
        "".join(rng.choices("etaoin", k=20_000))
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_unicode_character_tokenization_matches_reference(tokenizers):
    tokenizer, reference = tokenizers
    characters = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    texts = [
        f"a{c}́{c} {c}1"
        for c in characters
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]
    actual = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids, expected_ids in zip(texts, actual, expected, strict=True)
        if ids != expected_ids
    ] == []


def test_split_points_are_byte_pairs_absent_from_all_tokens():
    tokenizer, _ = load("byte_bpe_50k.json")
    tokens = tokenizer.spellings.to_pylist()[:50_256]
    token_byte_pairs = {
        pair for token in tokens for pair in zip(token, token[1:], strict=False)
    }
    assert (
        set(map(tuple, np.argwhere(~tokenizer.merges.is_cut).tolist()))
        == token_byte_pairs
    )


def test_round_trip_preserves_edge_case_rows(spark):
    tokenizer, _ = load("byte_bpe_50k.json")
    decoded = bpe.decode(
        bpe.encode(corpus(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    assert sort_rows(decoded.collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert bpe.round_trip(corpus(spark, []), tokenizer).count() == 0


def test_decode_skips_invalid_token_ids(spark, tokenizers):
    tokenizer, reference = tokenizers
    rows = [(1, None), (2, []), (3, [500, None, -1, 70_000, 2**40, 160, 501])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<long>"), tokenizer
    )
    assert dict(decoded.collect()) == {
        1: "",
        2: "",
        3: reference.decode([500, 160, 501]),
    }


def test_rejects_tokenizer_file_with_out_of_order_merges(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE).read_text()
    )
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="listed after"):
        bpe.BytePairTokenizer.from_file(tmp_path / "reversed.json")


def test_token_digests_query_matches_reference(spark, sample_dir):
    _, reference = load(recipe.TOKENIZER_FILE)
    expected = []
    for doc in recipe.documents(spark, sample_dir).collect():
        ids = reference.encode(doc.text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result = queries.token_digests(spark, sample_dir)
    assert sort_rows(result.collect()) == sort_rows(
        expected
    ) and "Exchange" not in get_physical_plan(result)
