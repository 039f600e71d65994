"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# A filter is capped at 2 ** 22 words of 8 bytes. Beyond that, more values only raise the false positive rate.
_MIN_ADDRESS_BITS, _MAX_ADDRESS_BITS = 10, 22

# Each hash sets four bits of one word. The bit indices are the six-bit fields of the hash at these offsets.
_BIT_FIELD_OFFSETS = (22, 28, 34, 40)


def build_filter(hashes: DataFrame, num_items: int) -> np.ndarray:
    """Build a Bloom filter from about ``num_items`` uniformly distributed, non-negative longs in column ``hash``."""
    words = np.zeros(
        1 << min(max(num_items.bit_length(), _MIN_ADDRESS_BITS), _MAX_ADDRESS_BITS),
        np.int64,
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
            for offset in _BIT_FIELD_OFFSETS
        )
    )
    word_masks = (
        hashes.groupBy((col("hash") % len(words)).alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words


def probe_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter. There are no false negatives."""
    indices = np.arange(len(hashes))
    probed_words = words[hashes & (len(words) - 1)]
    for offset in _BIT_FIELD_OFFSETS:
        is_set = (probed_words >> (hashes >> offset & 63) & 1).astype(bool)
        indices = indices[is_set]
        hashes = hashes[is_set]
        probed_words = probed_words[is_set]
    return indices
