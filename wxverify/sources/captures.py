"""Landed vendor exports: which file sightings to copy, and which mailed attachment to take.

Both are keyed "latest per slot" decisions expressed as aggregates and
windows over small per-day groups, never as a loop over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPTURE_TZ = "America/New_York"
SUBJECT_PREFIX = "Forecast Export"
SENDER_HINT = "fx-robot@vendor-desk.example"


def capture_dedupe(files: DataFrame, tz: str = CAPTURE_TZ) -> DataFrame:
    """Per sighting of an export on the share: 'copy' it as that day's capture, or 'skip' it.

    Sightings of a capture date (the local date of the modification time) are
    taken in order of time, path and content.  A sighting is skipped when the
    capture stored for its date has the same SHA-256, which is the case
    exactly when the previous sighting of that date has the same hash.
    Identical sightings get identical rows.
    """
    s = files.select(
        "path",
        "modification_time",
        "content",
        F.to_date(F.from_utc_timestamp("modification_time", tz)).alias("capture_date"),
        F.sha2("content", 256).alias("sha256"),
    )
    seen = s.select("path", "modification_time", "capture_date", "sha256").distinct()
    # File bytes only decide between sightings of one path at one time, so only theirs are moved.
    tied = seen.groupBy("path", "modification_time").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    place = F.lit(0)
    if not tied.isEmpty():
        order = Window.partitionBy("path", "modification_time").orderBy("content")
        ranked = s.join(tied, ["path", "modification_time"], "left_semi").select("path", "modification_time", "sha256", F.dense_rank().over(order).alias("place"))
        seen, place = seen.join(ranked.distinct(), ["path", "modification_time", "sha256"], "left"), F.col("place")
    # One window partition per capture date: bounded by the sightings of one day.
    w = Window.partitionBy("capture_date").orderBy("modification_time", "path", place)
    decided = seen.withColumn(
        "action",
        F.when(F.lag("sha256").over(w) == F.col("sha256"), F.lit("skip")).otherwise(F.lit("copy")),
    ).select("path", "modification_time", "sha256", "action")
    out = s.drop("content").join(decided, ["path", "modification_time", "sha256"], "inner")
    return out.select("path", "modification_time", "capture_date", "sha256", "action")


def recovered_files(files: DataFrame, deliveries: DataFrame, tz: str = CAPTURE_TZ) -> DataFrame:
    """One export file for each date: ``capture_file``, ``content`` and ``origin``.

    It's what the share held last on that date ('share') or, for dates on which nothing was seen there, the morning
    attachment from the mailbox ('mail').
    """
    seen = files.withColumn("capture_date", F.to_date(F.from_utc_timestamp("modification_time", tz)))
    # Partial aggregation leaves one file for each date and task before anything is moved.
    shared = seen.groupBy("capture_date").agg(F.max(F.struct("modification_time", "path", "content"))["content"].alias("content"))
    mailed = capture_select(deliveries).where("slot = 'am'").select("capture_date", "content").join(shared, "capture_date", "left_anti")
    both = shared.withColumn("origin", F.lit("share")).unionByName(mailed.withColumn("origin", F.lit("mail")))
    return both.select(F.concat(F.date_format("capture_date", "yyyy-MM-dd"), F.lit(".csv")).alias("capture_file"), "content", "origin")


def capture_select(deliveries: DataFrame, prefix: str = SUBJECT_PREFIX, sender_hint: str = SENDER_HINT) -> DataFrame:
    """Per received day and am/pm slot, the export attachment of the last qualifying message.

    A message qualifies when its subject starts with ``prefix`` (case
    sensitive), its lower-cased sender contains ``sender_hint`` and it carries
    an attachment named ``*.csv`` in any case; its first such attachment is
    taken.  Ties on receipt time go to the larger id.
    """
    first_csv = F.get(
        F.filter(F.coalesce(F.col("attachments"), F.array()), lambda a: F.lower(a.getField("name")).endswith(".csv")),
        0,
    )
    q = deliveries.select(
        "id",
        "received_ts",
        first_csv.alias("att"),
        F.col("subject").startswith(prefix).alias("_subject_ok"),
        F.lower("sender").contains(sender_hint.lower()).alias("_sender_ok"),
    )
    q = q.filter(F.col("_subject_ok") & F.col("_sender_ok") & F.col("att").isNotNull())
    q = q.withColumn("capture_date", F.to_date("received_ts")).withColumn(
        "slot", F.when(F.hour("received_ts") < 12, F.lit("am")).otherwise(F.lit("pm"))
    )
    best = q.groupBy("capture_date", "slot").agg(
        F.max_by(F.struct("id", "att"), F.struct("received_ts", "id")).alias("w")
    )
    return best.select(
        "capture_date",
        "slot",
        F.col("w.id").alias("id"),
        F.col("w.att.name").alias("attachment_name"),
        F.col("w.att.content").alias("content"),
    )
