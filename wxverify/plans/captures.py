"""Vendor export capture: file-share de-duplication and mailbox selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxverify.session import use_utc
from wxverify.sources import captures
from wxverify.sources.tables import read_table


def capture_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Per sighting of a vendor export on the share: copy it as the day's capture, or skip an unchanged one."""
    use_utc(spark)
    return captures.capture_dedupe(read_table(spark, root, "landed_files"))


def capture_select(spark: SparkSession, root: str) -> DataFrame:
    """Per received day and am/pm slot, the vendor export attachment of the last qualifying message."""
    use_utc(spark)
    return captures.capture_select(read_table(spark, root, "deliveries"))
