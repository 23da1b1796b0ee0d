"""Readers of stored tables and landed feeds, and the writers of results."""

from wxverify.sources.tables import read_table

__all__ = ["read_table"]
