"""Reusable table operators: keyed upserts, ordered dedupes, row quarantine,
freshness checks and per-entity panel windows."""
