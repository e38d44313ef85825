"""Fingerprints of documents that estimate how much of one is contained in another.

A fingerprint keeps every hash of a text's shingles that falls below a fixed
fraction of the hash range.  Its size follows the text's, so a short text can
be looked up in a long one, and the fingerprint of texts put together is the
union of theirs.  Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT = 3 / 4  # share of the hash range; of 250 texts with four shingles one has none below it


def sketch(text: Column, kept: float = KEPT) -> Column:
    """Sorted, distinct hashes of the shingles of each text: those below ``kept`` of the hash range.

    Shingles are runs of five words, as spaces, tabs and line ends part them; a
    text of fewer words is one shingle, and null and empty texts are the empty
    shingle.  If no
    hash is low enough the lowest is kept, so every text has a fingerprint.
    """
    lines = F.coalesce(text, F.lit(""))
    for blank in "\n\r\t":
        lines = F.replace(lines, F.lit(blank), F.lit(" "))
    words = F.split(lines, " ")  # by a plain character, which needs no regular expression
    limit = -(1 << 63) + int(kept * (1 << 64))

    def after(a: Column, steps: int) -> Column:
        return F.slice(a, F.lit(steps + 1), F.size(a))

    def paired(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))

    def hashes(w: Column) -> Column:
        # Hashes of words make hashes of two, then four, then five words; the last four have no full shingle.
        single = F.array(F.transform(w, lambda x: F.xxhash64(x)))
        return F.when(F.size(w) < SHINGLE_WORDS, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.transform(
            single, lambda h: F.transform(
                F.array(paired(h, after(h, 1))), lambda two: F.slice(
                    paired(paired(two, after(two, 2)), after(h, 4)), F.lit(1), F.size(h) - (SHINGLE_WORDS - 1)))[0])[0])

    def lowest(h: Column) -> Column:
        low = F.sort_array(F.array_distinct(F.filter(h, lambda x: x < limit)))
        return F.concat(low, F.when(F.array_min(h) >= limit, F.array(F.array_min(h))).otherwise(F.array().cast("array<long>")))

    # An array of one element binds an intermediate result to a name, so it is worked out once per text.
    return F.transform(F.transform(F.array(words), hashes), lowest)[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other one has too: 1 for equal texts, 0 for unlike ones."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b)).cast("double")


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: the first 8 hex digits of each hash, which tell the shingles of two texts apart."""
    return F.array_join(F.transform(fingerprint, lambda h: F.substring(F.lpad(F.lower(F.hex(h)), 16, "0"), 1, 8)), "")
