"""Document fingerprints by one-permutation MinHash.

A text is the set of its shingles of ``SHINGLE_WORDS`` consecutive words. Each
shingle is hashed once; the top bits of the hash choose one of ``BINS`` bins and
the least hash of each bin stays. A bin without shingles takes over the value of
the first filled bin in a fixed pseudorandom order of its own (optimal
densification), so two texts fill it alike if they agree in that bin. Of each value
the ``BITS`` lowest bits are stored, packed into a hexadecimal text.

Two values of different shingles agree in their low bits by chance in one of
2**BITS cases. ``likeness`` takes this share out again, which makes it an unbiased
estimate of the Jaccard similarity of the two shingle sets (before it is held
within 0 and 1). Its standard error is below 0.025.

Words are told apart by case and marks. A text of fewer words than a shingle is
one shingle. Null texts and texts without words have the empty fingerprint, which
is like itself (1) and unlike any other (0). Repeated rows get equal fingerprints;
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Each 64-bit number scattered over all 64-bit numbers, one to one."""
    for multiplier, shift in ((0xBF58476D1CE4E5B9, 30), (0x94D049BB133111EB, 27), (1, 31)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(multiplier)
    return numbers


# Row i holds all bins in the order in which bin i prefers them.
PREFERRED = mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS).argsort(axis=1)


def shingle_hashes(text: str | None) -> np.ndarray:
    """One hash for each shingle of a text, repeats included."""
    words = (text or "").encode().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    joined = np.zeros(n if words else 0, dtype=np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        joined = mixed(joined + hashes[k:k + n])
    return joined


def densified(filled: np.ndarray) -> np.ndarray:
    """For each bin the one it takes its value from: itself if it is ``filled``."""
    source, lacking = np.arange(BINS), np.flatnonzero(~filled)
    start, width = 0, 8
    while len(lacking):
        offered = PREFERRED[lacking, start:start + width]
        fits = filled[offered]
        found = fits.any(axis=1)
        source[lacking[found]] = offered[found, fits[found].argmax(axis=1)]
        lacking, start, width = lacking[~found], start + width, 2 * width
    return source


def fingerprint(text: str | None) -> str:
    hashes = np.sort(shingle_hashes(text))
    if not len(hashes):
        return ""
    first = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << BIN_SHIFT)
    least = hashes[np.minimum(first, len(hashes) - 1)]
    filled = least >> BIN_SHIFT == np.arange(BINS, dtype=np.uint64)
    low = least[densified(filled)] & np.uint64((1 << BITS) - 1)
    bits = np.unpackbits(low.astype(np.uint8)[:, None], axis=1)[:, 8 - BITS:]
    return np.packbits(bits).tobytes().hex()


def low_values(fingerprints: pd.Series) -> np.ndarray:
    """A row with the BINS stored values of each fingerprint; none may be empty."""
    packed = np.frombuffer(bytes.fromhex("".join(fingerprints)), dtype=np.uint8)
    bits = np.unpackbits(packed).reshape(len(fingerprints), BINS, BITS)
    return np.packbits(bits, axis=2)[:, :, 0]


def likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    result = (a == b).astype(float)
    both = (a.fillna("") != "") & (b.fillna("") != "")
    if both.any():
        agree = (low_values(a[both]) == low_values(b[both])).mean(axis=1)
        chance = 1 / (1 << BITS)
        result[both] = np.clip((agree - chance) / (1 - chance), 0, 1)
    return result


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text column."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint, na_action=None).astype(str), "string")(
        text.cast("string"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    return F.pandas_udf(likenesses, "double")(a, b)


def fingerprinted(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every document row."""
    return documents.select("doc_id", fingerprint_of(F.col("text")).alias("fingerprint"))
