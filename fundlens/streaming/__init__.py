"""Incremental loading of quarter folders as they land."""
