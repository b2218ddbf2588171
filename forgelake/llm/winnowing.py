"""Document fingerprints by winnowing, in DataFrame functions alone.

Every run of ``gram`` words gets a hash; from every window of ``window``
neighbouring hashes the smallest is kept, the rightmost of equal ones, with its
position.  Two texts that share a passage of ``gram + window - 1`` words or more
therefore share at least one kept hash, and no kept gram is shorter than ``gram``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW_GRAMS = 8

# In scripts written without spaces, each character counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
UNSPACED_WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"
# All of them lie above U+0E00, which is quicker to tell than the script.
_HOLDS_UNSPACED = rf"(?=[\x{{E00}}-\x{{10FFFF}}])[{_UNSPACED}]"

# Kept values hold 40 bits of hash above 24 bits that fall with the position,
# so the smallest value is the smallest hash, rightmost first.
_POSITIONS = 1 << 24


def add_fingerprint(rows: DataFrame, text: str, name: str, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> DataFrame:
    """Add the array column ``name``: the kept values of column ``text``, in order.

    Each value packs a hash and a position; ``hashes`` and ``positions`` unpack
    them.  Case doesn't matter.  A text of fewer than ``gram`` words has one
    hash over all of them; a NULL text or one without words has none.
    """
    lower = F.lower(F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\v\f\r")))
    found = (
        F.when(lower == "", F.array().cast("array<string>"))
        # Texts of one byte a character needn't be searched.
        .when((F.octet_length(lower) > F.length(lower)) & lower.rlike(_HOLDS_UNSPACED), F.regexp_extract_all(lower, F.lit(UNSPACED_WORD), F.lit(0)))
        .otherwise(F.split(lower, r"\s+"))
    )
    # Each step is a column of its own, as the next one reads it at several places.
    words, values = f"{name}_words", f"{name}_values"
    rows = rows.withColumn(words, F.transform(found, lambda word: F.xxhash64(word))).withColumn(values, F.col(words))
    for step in _doubling(gram):
        rows = rows.withColumn(values, F.zip_with(values, _after(values, step), lambda x, y: F.xxhash64(x, y)))
    grams = _full(F.size(words), gram)
    rows = rows.withColumn(values, F.transform(F.slice(values, 1, grams), _packed))
    for step in _doubling(window):
        rows = rows.withColumn(values, F.zip_with(values, _after(values, step), lambda x, y: F.least(x, y)))
    return rows.withColumn(name, F.array_distinct(F.slice(values, 1, _full(grams, window)))).drop(words, values)


def _doubling(width: int) -> list[int]:
    """Distances at which to join values with later ones, so that each covers ``width``."""
    steps, span = [], 1
    while span < width:
        steps.append(min(span, width - span))
        span += steps[-1]
    return steps


def _after(values: str, step: int) -> Column:
    return F.slice(values, step + 1, F.greatest(F.size(values) - step, F.lit(0)))


def _packed(value: Column, at: Column) -> Column:
    return F.shiftleft(F.shiftright(value, 24), 24) + (_POSITIONS - 1 - at % _POSITIONS)


def _full(size: Column, width: int) -> Column:
    """How many runs of ``width`` there are; one if there are fewer items than that."""
    return F.greatest(size - (width - 1), F.least(size, F.lit(1)))


def hashes(fingerprint: Column) -> Column:
    """The kept hashes, in the order of their positions."""
    return F.transform(fingerprint, lambda x: F.shiftright(x, 24))


def positions(fingerprint: Column) -> Column:
    """For each kept hash, the word at which its run starts, counted from 0."""
    return F.transform(fingerprint, lambda x: (_POSITIONS - 1 - F.pmod(x, F.lit(_POSITIONS))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two hash arrays, 0 to 1; 1 if neither has any."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)
