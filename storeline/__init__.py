"""Spark jobs that ingest, clean, enrich and publish retail-location feeds.

Brands deliver location records as JSON Lines files and pretty-printed JSON
documents.  The library parses those feeds once per line, derives postal codes,
provinces, coordinates and service indicators, masks street and house fields,
publishes brand-partitioned public and sensitive Parquet tiers, keeps a
current-state table of every location and reports on feed quality.

Everything is expressed with DataFrame operations so Catalyst can prune,
push down and fuse the work; the entry points for each job live in
:mod:`storeline.jobs`.
"""

__all__ = ["config", "jobs"]
