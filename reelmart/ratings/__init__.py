"""Incremental rating and vote count readings that arrive after the dumps."""
