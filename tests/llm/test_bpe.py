"""Test BPE encoding and decoding against the `tokenizers` package."""

import hashlib
import json
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tillwise.llm import bpe, queries

WORD_BPE_PATH = queries.tokenizer_path()
BYTE_BPE_PATH = WORD_BPE_PATH.replace(queries.TOKENIZER_FILE, "byte_bpe_50k.json")


def edge_case_texts():
    rng = random.Random(8)
    fragments = [
        *"aaabeeilnstT'.!0 \n\t\r\v\0\1\x1c\x85\xa0 　́éßİΣς中😀",
        "'re",
        "</w>",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(30)) for _ in range(300)
    ]
    texts += [
        unit * repeats
        for unit in ("a", ".", "ha", "-", " ", "😂")
        for repeats in range(1, 70)
    ]
    return [
        *texts,
        None,
        "",
        "x" * 100_000,
        corpora.random_text(rng, 30_000).replace(" ", ""),
    ]


@pytest.mark.parametrize("path", [WORD_BPE_PATH, BYTE_BPE_PATH])
def test_encode_and_decode_match_reference_tokenizer(spark, path):
    texts = edge_case_texts()
    tokenizer = Tokenizer.from_file(path)
    documents_df = corpora.documents(spark, texts)
    actual = sorted(collect_rows(bpe.decode(bpe.encode(documents_df, path), path)))
    assert len(actual) == len(texts)
    assert actual == sorted(
        collect_rows(bpe.encode_and_decode(documents_df, path).drop("packed_ids"))
    )
    for _, text, ids, decoded in actual:
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert path == WORD_BPE_PATH or decoded == (text or "")


def test_decode_skips_invalid_ids_and_replaces_malformed_utf8(spark):
    rows = [(None,), ([],), ([None, 64, -5, 99_999, 65],), ([172, 64],)]
    decoded_df = bpe.decode(
        corpora.create_stored_df(spark, rows, "token_ids array<int>"), BYTE_BPE_PATH
    )
    assert_same_rows(decoded_df.select("decoded"), [("",), ("",), ("ab",), ("�a",)])


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = corpora.create_stored_df(
        spark, [(None, "A", "x")] * 2, "doc_id long, text string, token_ids string"
    )
    assert collect_rows(bpe.encode(df, WORD_BPE_PATH)) == [(None, "A", [320])] * 2
    assert (
        collect_rows(
            bpe.decode(
                bpe.encode(df.where(F.col("doc_id") > 0), WORD_BPE_PATH), WORD_BPE_PATH
            )
        )
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Tokenizer.from_file(WORD_BPE_PATH).to_str())
    config["model"]["dropout"] = 0.1
    (path := tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.encode(corpora.documents(spark, ["a"]), str(path))


def test_token_digests_match_reference_tokenizer(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    expected = []
    for doc_id, text in collect_rows(
        queries.read(spark, sf_dir, "documents").select("doc_id", "text")
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_same_rows(queries.token_digests(spark, sf_dir), expected)
