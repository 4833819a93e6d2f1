"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest string not
yet in the dictionary, and joins it.  Texts that compress well together share
many phrases.  A fingerprint keeps the least hash of the phrase set in each of a
fixed number of classes, so equal fingerprint parts estimate the shared phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from storeline.llm.words import in_slices

PARTS = 128
PART_DIGITS = 4
NO_PHRASE = "-" * PART_DIGITS


def phrases(text: str) -> set[str]:
    """The phrases of a Lempel-Ziv parse; a last phrase seen before adds nothing."""
    known: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def signature(text: str) -> str:
    """128 parts of four hex digits: of the phrase hashes in each class, the low bits of the least.

    A class without a phrase has ``----``; an empty text has only such parts.
    """
    found = phrases(text)
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) for p in found), np.uint64, len(found))
    least = np.full(PARTS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (hashed & np.uint64(PARTS - 1)).astype(np.intp), hashed)
    digits = ((least >> np.uint64(7)) & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()
    filled = np.bincount((hashed & np.uint64(PARTS - 1)).astype(np.intp), minlength=PARTS) > 0
    return "".join(digits[i * PART_DIGITS: (i + 1) * PART_DIGITS] if has else NO_PHRASE for i, has in enumerate(filled))


@F.arrow_udf(StringType())
def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of a whole text; null counts as empty.  Equal texts have equal fingerprints."""
    for batch in texts:
        yield in_slices(lambda part: pa.array(map(signature, part.to_pylist()), pa.string()), batch)


def shared_parts(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of parts that agree, of those where either text has a phrase.

    Two empty texts are alike (1).  Null if either fingerprint is null.
    """
    both = pc.and_(pc.is_valid(left), pc.is_valid(right))
    table = [np.frombuffer("".join(x.filter(both).to_pylist()).encode(), "S4").reshape(-1, PARTS) for x in (left, right)]
    none = [x == NO_PHRASE.encode() for x in table]
    either = (~(none[0] & none[1])).sum(1)
    same = ((table[0] == table[1]) & ~none[0]).sum(1)
    out = np.full(len(left), np.nan)
    out[both.to_numpy(zero_copy_only=False)] = np.where(either > 0, same / np.maximum(either, 1), 1.0)
    return pa.array(out, mask=~both.to_numpy(zero_copy_only=False))


likeness = F.arrow_udf(shared_parts, DoubleType())
