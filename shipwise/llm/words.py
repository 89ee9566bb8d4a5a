"""Whole-text word splitting, in SQL expressions and on Arrow arrays.

A word is a maximal run of characters other than the space and the control characters
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Array of the words of ``text``; empty for NULL or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda word: word != "")


def word_lists(texts: pa.Array, lower: bool = False,
               all_spaces: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words: (offsets, codes, dictionary).

    Words ``codes[offsets[i]:offsets[i + 1]]`` belong to text ``i`` and index
    ``dictionary``. NULL texts have no words. ``lower`` lower-cases A-Z only; words that
    differed in case then have several places in the dictionary. ``all_spaces`` splits at
    every Unicode space, such as the no-break space, too.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.utf8_split_whitespace(texts) if all_spaces else pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:
        real = codes != blank
        offsets = np.concatenate(([0], np.cumsum(real)))[offsets]
        codes = codes[real]
    return offsets, codes, pc.ascii_lower(encoded.dictionary) if lower else encoded.dictionary


def hashed(strings: pa.Array) -> np.ndarray:
    """Stable 64-bit hashes of distinct strings."""
    values = strings.to_numpy(zero_copy_only=False).astype(object)
    return pd.util.hash_array(values, categorize=False) if len(values) else np.empty(0, np.uint64)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes into one, depending on their order."""
    out = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))
