"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A sequence of tokens is the encoding of its text just if every two neighbours are compatible, that
is, are the encoding of their own two texts. So each prefix of a word has exactly one last token:
among the tokens that end there, the one compatible with the last token of what precedes it. An
automaton lists the tokens that are suffixes of each prefix, and back-pointers then give the ids.
No merge is ever carried out, and the time is linear in the length of the word.

The `tokenizers` package only normalises and splits texts, so that its Unicode tables apply.
"""

import json
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm.arrays import Ragged, chunk_by_weight
from tillwise.llm.tables import temp_column_name
from tillwise.llm.text import iter_text_chunks

# Stands for the end-of-word suffix. It is not in the byte-level alphabet.
_WORD_END = "\x01"
_REMEMBERED_PAIRS = 1 << 17
_REMEMBERED_WORDS = 1 << 16
_MAX_CACHE_BYTES = 12 << 20
_CHUNK_BYTES = 1 << 21


def encode(
    documents: DataFrame, tokenizer_path: str, column: str = "text"
) -> DataFrame:
    """Add `token_ids`, as the `tokenizers` package gives them with no tokens added.

    Special tokens that a text spells out become their ids. Nothing is truncated or padded, however
    long. A null text, like one of no characters, has no tokens. Of equal merges the leftmost wins.
    All rows, repeated or not, and all other columns stay as they are; no rows give no rows.

    Args:
        documents: Any rows with a column of texts.
        tokenizer_path: A local `tokenizers` JSON file of a byte-level BPE model, with or without
            an end-of-word suffix. Executors need no copy of it.
        column: The name of the texts.
    """
    tables = documents.sparkSession.sparkContext.broadcast(
        _build_encoder_tables(_load_tokenizer_config(tokenizer_path))
    )

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(**tables.value)
        for texts in batches:
            for _, portion in iter_text_chunks(texts, _CHUNK_BYTES):
                yield encoder.encode(portion).to_arrow()

    return documents.withColumn("token_ids", token_ids(column))


def decode(
    encoded: DataFrame, tokenizer_path: str, column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, as the `tokenizers` package gives it with special tokens kept.

    A file that names no decoder has its tokens joined by spaces. Null and unknown ids are skipped,
    and a null array gives a text of no characters. All rows and other columns stay as they are.
    """
    spellings = encoded.sparkSession.sparkContext.broadcast(
        _build_decoder_table(_load_tokenizer_config(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            lengths = lists.value_lengths().fill_null(0).to_numpy()
            for rows in chunk_by_weight(lengths + 1, _CHUNK_BYTES // 4):
                ids = lists[rows].flatten().fill_null(-1).to_numpy()
                yield _decode_ids(
                    Ragged.from_lengths(ids, lengths[rows]), *spellings.value
                )

    return encoded.withColumn("decoded", decoded(column))


def encode_and_decode(
    documents: DataFrame, tokenizer_path: str, column: str = "text"
) -> DataFrame:
    """`encode` and `decode` in one Python process per task, where the two steps would take two.

    Also adds `packed_ids`: the ids as little-endian 32-bit integers, as training shards hold them.
    """
    config = _load_tokenizer_config(tokenizer_path)
    shared = documents.sparkSession.sparkContext.broadcast(
        (_build_encoder_tables(config), _build_decoder_table(config))
    )
    names = ("token_ids", "packed_ids", "decoded")

    @F.arrow_udf("token_ids array<int>, packed_ids binary, decoded string")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, spellings = shared.value
        encoder = _Encoder(**tables)
        for texts in batches:
            for _, portion in iter_text_chunks(texts, _CHUNK_BYTES):
                ids = encoder.encode(portion)
                rows = np.split(ids.values.astype("<u4"), ids.offsets[1:-1])
                packed = pa.array([row.tobytes() for row in rows], pa.binary())
                fields = [ids.to_arrow(), packed, _decode_ids(ids, *spellings)]
                yield pa.StructArray.from_arrays(fields, names)

    record = temp_column_name()
    encoded = documents.withColumn(record, both_ways(column))
    return encoded.withColumns({name: F.col(record)[name] for name in names}).drop(
        record
    )


def _decode_ids(ids: Ragged, tokens: pa.Array, separator: bytes) -> pa.Array:
    known = ids.where((ids.values >= 0) & (ids.values < len(tokens)))
    texts = pc.binary_join(
        Ragged(tokens.take(known.values), known.offsets).to_arrow(), separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


class _Encoder:
    """Encodes texts in one task, remembering a bounded number of words and token pairs."""

    def __init__(self, splitter: str, special: dict, model: tuple):
        steps = Tokenizer.from_str(splitter)
        self._normalize = steps.normalizer.normalize_str if steps.normalizer else str
        self._split = steps.pre_tokenizer.pre_tokenize_str
        self._special = {
            text: array("i", [token]).tobytes() for text, token in special.items()
        }
        spelt_out = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        self._special_pattern = re.compile(f"({spelt_out or '(?!)'})")
        self._word_ids = _make_word_encoder(*model)
        self._drops_space = self._text_ids("a \t\r\n\v\f a") == 2 * self._text_ids("a")
        self._runs = pa.array([], pa.string())
        self._run_ids = self._encode_each(self._runs)

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text. If white space is dropped, what lies between it is encoded once."""
        if not self._drops_space:
            return self._encode_each(texts)
        if self._runs.nbytes > _MAX_CACHE_BYTES:
            self._runs, self._run_ids = self._runs[:0], self._encode_each(
                self._runs[:0]
            )
        runs = pc.ascii_split_whitespace(texts)
        known = len(self._runs)
        coded = pa.concat_arrays(
            [self._runs, runs.flatten().cast(pa.string())]
        ).dictionary_encode()
        old = self._run_ids
        new = self._encode_each(coded.dictionary[known:])
        self._runs = coded.dictionary
        self._run_ids = Ragged.from_lengths(
            np.append(old.values, new.values), np.append(old.lengths, new.lengths)
        )
        ids = self._run_ids.take(coded.indices[known:].to_numpy())
        return Ragged(ids.values, ids.offsets[runs.offsets.to_numpy()])

    def _encode_each(self, texts: pa.Array) -> Ragged:
        """Encode texts in sorted order, in which neighbours walk the same part of the automaton."""
        order = pc.sort_indices(pc.utf8_lower(texts)).to_numpy()
        packed = list(
            map(self._text_ids, texts.take(order).to_numpy(zero_copy_only=False))
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = Ragged.from_lengths(np.frombuffer(b"".join(packed), np.int32), lengths)
        return ids.take(order.argsort())

    def _text_ids(self, text: str) -> bytes:
        packed = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                packed.append(self._special[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    packed.append(self._word_ids(word))
        return b"".join(packed)


def _make_word_encoder(
    word_end: str,
    automaton: ahocorasick.Automaton,
    lengths: list[int],
    ranks: dict,
    parts: dict,
) -> Callable[[str], bytes]:
    fits = lru_cache(_REMEMBERED_PAIRS)(partial(_is_compatible_pair, ranks, parts))

    @lru_cache(_REMEMBERED_WORDS)
    def word_ids(word: str) -> bytes:
        """Find the last token of each prefix, then follow them back from the end."""
        last, solved = [], -1
        for end, token in automaton.iter(word + word_end):
            if end > solved and (
                lengths[token] > end or fits(last[end - lengths[token]], token)
            ):
                last.append(token)
                solved = end
        ids = array("i")
        while solved >= 0:
            ids.append(last[solved])
            solved -= lengths[last[solved]]
        return ids[::-1].tobytes()

    return word_ids


def _is_compatible_pair(
    ranks: dict, parts: dict, left: int, right: int, until: float = math.inf
) -> bool:
    """Whether no merge of a rank below `until` would reach across the border of two tokens.

    The merges that built them are undone from last to first, which shows every pair of tokens that
    ever faced each other at the border. Of two merges of one rank, the left one goes first.
    """
    unmerged = (-1, None, None)
    while ranks.get((left, right), math.inf) >= until:
        left_rank, _, left_inner = parts.get(left, unmerged)
        right_rank, right_inner, _ = parts.get(right, unmerged)
        if left_rank > right_rank:
            left, until = left_inner, left_rank
        elif right_rank >= 0:
            right, until = right_inner, right_rank + 1
        else:
            return True
    return False


def _load_tokenizer_config(path: str) -> dict:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return config


def _build_encoder_tables(config: dict) -> dict:
    """The arguments of `_Encoder`. Their size is bound by the vocabulary's."""
    vocabulary = config["model"]["vocab"]
    suffix = config["model"].get("end_of_word_suffix") or ""
    word_end = _WORD_END if suffix else ""
    spellings = {vocabulary[symbol]: symbol for symbol in ByteLevel.alphabet()}
    spellings |= {
        vocabulary[symbol + suffix]: symbol + word_end
        for symbol in ByteLevel.alphabet()
    }
    ranks, parts = {}, {}
    for rank, merge in enumerate(config["model"]["merges"]):
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        left, right, token = (
            vocabulary[first],
            vocabulary[second],
            vocabulary[first + second],
        )
        # A merge is of no use if earlier ones never leave its two parts side by side.
        if (
            left in spellings
            and right in spellings
            and _is_compatible_pair(ranks, parts, left, right)
        ):
            ranks[left, right], parts[token] = rank, (rank, left, right)
            spellings[token] = spellings[left] + spellings[right]

    automaton = ahocorasick.Automaton()
    lengths = [0] * (max(spellings) + 1)
    for token, spelling in spellings.items():
        automaton.add_word(spelling, token)
        lengths[token] = len(spelling)
    automaton.make_automaton()
    without_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return {
        "splitter": json.dumps(config | without_model),
        "special": {token["content"]: token["id"] for token in config["added_tokens"]},
        "model": (word_end, automaton, lengths, ranks, parts),
    }


def _build_decoder_table(config: dict) -> tuple[pa.Array, bytes]:
    """What each id stands for (its name, or the bytes behind that), and what goes between two."""
    as_bytes = config["decoder"] is not None
    if as_bytes and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the {config['decoder']['type']} decoder is not supported")
    # Printable bytes are their own symbols; the others follow from U+0100 on, in their order.
    symbols = sorted(map(ord, ByteLevel.alphabet()))
    unprintable = sorted(set(range(256)) - set(symbols))
    to_byte = dict(zip(symbols[-len(unprintable) :], unprintable))
    spellings = {
        token: name.translate(to_byte).encode("latin-1") if as_bytes else name.encode()
        for name, token in config["model"]["vocab"].items()
    }
    spellings |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    tokens = [spellings.get(token, b"") for token in range(max(spellings) + 1)]
    return pa.array(tokens, pa.binary()), b"" if as_bytes else b" "
