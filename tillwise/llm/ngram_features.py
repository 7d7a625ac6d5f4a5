"""Hashed binary n-gram features for the text quality classifier."""

import string

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import Ragged, run_start_mask
from tillwise.llm.text import Words, shingles

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

# Character classes that define a word's shape. Unlisted bytes default to the first class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_CHAR_CLASS_BITS = bytes(
    next((1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 1)
    * (byte > 0x20)
    for byte in range(256)
)


def ngram_features(texts: pa.Array) -> Ragged:
    """Return each text's distinct features: word 1- and 2-grams, and word-shape 1- to 3-grams.

    A shape encodes a word's character classes and whether it repeats the previous word.
    Shapes generalize to words and languages that are absent from the training data.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    class_bits = np.frombuffer(words.content.translate(_CHAR_CLASS_BITS), np.uint8)
    is_repeat = ~(run_start_mask(hashes.values) | run_start_mask(hashes.rows))
    shape_codes = (
        np.bitwise_or.reduceat(class_bits, words.starts).astype(np.int64) * 2
        + is_repeat
        + 1
    )
    shapes = Ragged(shape_codes, hashes.offsets)

    ngrams = [shingles(hashes, n) for n in (1, 2)] + [
        shingles(shapes, n) for n in (1, 2, 3)
    ]
    keys = np.concatenate(
        [
            grams.rows << FEATURE_BITS | grams.values & NUM_FEATURES - 1
            for grams in ngrams
        ]
    )
    keys.sort()
    keys = keys[run_start_mask(keys)]
    offsets = keys.searchsorted(np.arange(len(texts) + 1) << FEATURE_BITS)
    return Ragged((keys & NUM_FEATURES - 1).astype(np.int32), offsets)
