"""Cleaning of the free-form brand argument and brand presence checks."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.config import BRANDS
from storeline.functions.json_text import file_brand

log = logging.getLogger(__name__)


class BrandArgumentError(ValueError):
    """The brand argument is empty, not text, or names an unknown brand."""


def clean_brands(brands: str | Iterable[str] | None = None, allowed: Iterable[str] = BRANDS) -> list[str]:
    """Normalise a brand argument to a list of known brand codes.

    A string is split on commas; items of a list are not split.  Each item is
    trimmed of white space, then of surrounding quotes; empty items are dropped,
    the rest lower-cased and de-duplicated in first-seen order.  ``None`` means
    every brand.  Raises :class:`BrandArgumentError` when nothing remains or an
    item is unknown.
    """
    allowed = tuple(allowed)
    if brands is None:
        return list(allowed)
    if isinstance(brands, (bytes, bytearray)):
        raise BrandArgumentError("brands must be text, not bytes")
    if isinstance(brands, str):
        items = brands.split(",")
    else:
        try:
            items = list(brands)
        except TypeError as exc:
            raise BrandArgumentError(f"brands must be a string or a list of strings, got {type(brands).__name__}") from exc
        if any(not isinstance(i, str) for i in items):
            raise BrandArgumentError("every brand must be a string")
    cleaned: list[str] = []
    for item in items:
        name = item.strip().strip("'\"").lower()
        if name and name not in cleaned:
            cleaned.append(name)
    if not cleaned:
        raise BrandArgumentError("no brand given")
    unknown = [b for b in cleaned if b not in allowed]
    if unknown:
        raise BrandArgumentError(f"unknown brand(s) {unknown}; expected some of {list(allowed)}")
    return cleaned


def brands_with_files(files: DataFrame) -> set[str]:
    """Brands that have at least one file; reads only the file-name column."""
    rows = (files.select(file_brand(F.col("feed_file")).alias("brand"))
            .where(F.col("brand").isNotNull()).distinct().collect())
    return {r["brand"] for r in rows}


def warn_missing_brands(files: DataFrame, requested: Iterable[str]) -> list[str]:
    """Log a warning for each requested brand without files; return those brands."""
    present = brands_with_files(files)
    missing = [b for b in requested if b not in present]
    for b in missing:
        log.warning("brand %s has no feed files; skipped", b)
    return missing
