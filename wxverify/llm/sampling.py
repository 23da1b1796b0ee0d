"""Folds and bounded samples that depend on the document alone, so every run and every executor agrees on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def chosen(doc_id: Column, wanted: int, total: Column | int) -> Column:
    """True for about ``wanted`` of ``total`` documents, and for all if there are fewer."""
    share = F.lit(float(wanted)) / (F.lit(total) if isinstance(total, int) else total)
    return F.pmod(F.xxhash64(doc_id.cast("string"), F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)
