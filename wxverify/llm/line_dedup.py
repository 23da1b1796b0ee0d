"""Removal of lines that many documents repeat, such as navigation, notices and templates.

Each long line of a document becomes a hash with its document and position.  The hashes are dealt out by range,
and one range may take several tasks, which share it by document, so that a line found everywhere doesn't end up
in one task.  Sorted by hash, document and position, the first row of each run is the line's first occurrence in
its document; these are counted and the latest document that holds the line is kept as its home.

The decisions come back as bitmaps, not as text: one 64-bit word for every 64 lines in which a line goes, so a
document that loses nothing has an empty map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxverify.llm.tables import free_name, written

#: ASCII white space, which a line's key doesn't begin or end with.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tasks that share one range of hashes.
SHARES = 16


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: the line without blanks around it, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """``line_hash`` and ``check``, ``share``, ``doc_id`` and ``position`` of every line whose key has at least ``min_chars`` characters."""
    lines = docs.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    long_enough = lines.where(F.char_length("line") >= min_chars).where(
        F.char_length(F.btrim("line", F.lit(BLANKS))) >= min_chars
    )
    key = line_key(F.col("line"))
    # Two hashes, as at 64 bits some of many billion lines would clash.
    return long_enough.select(F.xxhash64(key).alias("line_hash"), F.hash(key).alias("check"), F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).alias("share"), "doc_id", "position")


def repeated_lines(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Lines held by at least ``min_docs`` documents: ``line_hash``, ``check`` and ``home``, the largest doc_id that holds it."""
    ranged = occurrences.repartitionByRange("line_hash", "share")
    in_order = Window.partitionBy("line_hash", "share", "check").orderBy(F.desc("doc_id"), "position")
    first = ranged.withColumn("before", F.lag("doc_id").over(in_order)).where(~F.col("before").eqNullSafe(F.col("doc_id")))
    return (
        first.groupBy("line_hash", "check").agg(F.count("*").alias("docs"), F.max("doc_id").alias("home"))
        .where(F.col("docs") >= min_docs).select("line_hash", "check", "home")
    )


def dropped_line_maps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines each document loses: ``doc_id`` and ``dropped``, a map from word number to 64-bit word.

    Bit ``p % 64`` of word ``p / 64`` is set if line ``p`` goes.  Words without a set bit are left out, and so are
    documents that lose nothing.  A line goes if at least ``min_docs`` documents hold it and this one isn't the
    largest doc_id among them.  Rows without a doc_id lose nothing and don't count; rows that share a doc_id
    count as one document and share its map.
    """
    occurrences = written(line_occurrences(docs.where(F.col("doc_id").isNotNull()), min_chars), "line-hashes")
    # Each share of a line meets a copy of its row, so a line found everywhere is spread here too.
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share")
    repeated = written(repeated_lines(occurrences, min_docs), "repeated-lines").select("*", shares)
    gone = occurrences.join(repeated, ["line_hash", "check", "share"]).where(F.col("doc_id") < F.col("home"))
    word = F.floor(F.col("position") / 64).cast("int").alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    words = gone.groupBy("doc_id", word).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def kept_lines(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` that the map leaves."""

    def stays(line: Column, position: Column) -> Column:
        word = F.coalesce(F.element_at(dropped, F.floor(position / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, position % 64) == 0

    return F.when(dropped.isNull(), lines_of(text)).otherwise(F.filter(lines_of(text), stays))


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with their whole texts less the lines that go, and all other columns as they were.

    A null text stays null, and a text of which every line goes becomes empty.
    """
    name = free_name(docs, "dropped")
    joined = docs.join(dropped_line_maps(docs, min_chars, min_docs).withColumnRenamed("dropped", name), "doc_id", "left")
    shorter = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(kept_lines(F.col("text"), F.col(name)), "\n"))
    return joined.withColumn("text", shorter).select(docs.columns)


def line_digests(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document the number of lines, how many of them go, and a digest of the text that is left."""
    maps = dropped_line_maps(docs, min_chars, min_docs)
    joined = docs.select("doc_id", "text").join(maps, "doc_id", "left")
    counts = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w))
    text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(kept_lines(F.col("text"), F.col("dropped")), "\n")
    )
    breaks = F.octet_length(F.coalesce("text", F.lit(""))) - F.octet_length(F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit("")))
    return joined.select(
        "doc_id",
        (breaks + 1).cast("long").alias("n_lines"),
        F.coalesce(counts, F.lit(0).cast("long")).alias("n_dropped"),
        F.sha2(text.cast("binary"), 256).alias("kept_sha256"),
    )
