"""Benchmark text inside training documents, found through a positional index of the documents' words.

Only the rarest words of the benchmark need postings.  Each window of consecutive benchmark words is looked up by
its rarest words: their postings are shifted by the word's place in the window, and where the shifted lists agree,
the window may begin.  Those places are then compared word by word, which separates exact phrases from places
where the same rare words only stand near each other.

The work is spread by document and word.  A passage that a third of all documents repeat costs a posting per
occurrence, never a pair of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxverify.llm.tables import written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The benchmark's words are sent to every executor if they take no more than this; beyond it they are shuffled.
SMALL_BYTES = 32 << 20


def words_of(text: Column) -> Column:
    """ASCII letters and digits and all other characters beyond ASCII form words; A-Z count as lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows: ``words`` and the ``item_ids`` that have them.

    An item with fewer words than ``size``, but not none, is one window.
    """
    each = items.select("item_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
    begin = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))))
    windows = each.select("item_id", "w", begin.alias("i"))
    cut = windows.select("item_id", F.slice("w", F.col("i"), size).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).withColumn("window", F.xxhash64("words"))


def token_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index: ``term``, ``doc_id`` and ``position`` of every occurrence of the given terms."""
    tokens = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "term"))
    return tokens.join(terms, "term")


def _sent(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def candidate_places(docs: DataFrame, items: DataFrame, size: int = 13, rarest: int = 2, slop: int = 0) -> DataFrame:
    """Where benchmark windows may begin: ``doc_id``, ``begin`` (from 0), ``words`` and ``item_ids``.

    The ``rarest`` words of a window must all occur, each at most ``slop`` words from where the rarest one puts it.
    With ``slop`` 0 every exact phrase is among the places; a larger one adds proximity matches.
    """
    windows = benchmark_windows(items, size)
    small = windows.agg(F.sum(F.size("words") * 50)).first()[0] or 0
    small = small <= SMALL_BYTES
    places = windows.select("window", F.least(F.size("words"), F.lit(rarest)).alias("needed"), F.posexplode("words").alias("place", "term"))
    stored = written(token_postings(docs, _sent(places.select("term").distinct(), small)), "postings")
    counts = stored.groupBy("term").agg(F.count("*").alias("count"))
    rank = F.row_number().over(Window.partitionBy("window").orderBy("count", "term", "place"))
    unseen = F.max(F.isnull("count")).over(Window.partitionBy("window"))
    ranked = places.join(counts, "term", "left").select("*", rank.alias("rank"), unseen.alias("unseen"))
    rare = written(ranked.where(~F.col("unseen") & (F.col("rank") <= rarest)).drop("count", "unseen"), "rare-terms")

    shifted = stored.join(_sent(rare, small), "term").withColumn("begin", F.col("position") - F.col("place"))
    if slop:
        off = F.explode(F.when(F.col("rank") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(-slop), F.lit(slop))))
        shifted = shifted.withColumn("off", off).withColumn("begin", F.col("begin") + F.col("off"))
    seen = F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("rank") - 1)).alias("seen")
    agreed = shifted.groupBy("doc_id", "window", "begin", "needed").agg(seen)
    agreed = agreed.where(F.col("seen") == F.call_function("shiftleft", F.lit(1), F.col("needed")) - 1)
    return agreed.join(_sent(windows, small), "window").select("doc_id", "begin", "words", "item_ids")


def benchmark_matches(docs: DataFrame, items: DataFrame, size: int = 13, slop: int = 0) -> DataFrame:
    """``doc_id``, ``text`` and ``matches`` of every document.

    A match has ``begin`` and ``end`` in words, the ``item_ids`` that have the window, and ``exact``: whether the
    document has the very phrase there, or only its rarest words within ``slop`` words.  ``matches`` is null for
    documents without any.
    """
    places = candidate_places(docs.where(F.col("doc_id").isNotNull()), items, size, slop=slop)
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "words", "item_ids")).alias("places"))

    def match(place: Column, words: Column) -> Column:
        begin, length = place["begin"], F.size(place["words"])
        phrase = F.slice(words, F.greatest(begin, F.lit(0)) + 1, length)
        return F.struct(
            begin.alias("begin"), (begin + length).alias("end"), place["item_ids"].alias("item_ids"),
            ((begin >= 0) & (phrase == place["words"])).alias("exact"),
        )

    words = F.transform(F.array(words_of(F.col("text"))), lambda w: F.transform(F.col("places"), lambda p: match(p, w)))
    matches = F.array_sort(F.get(F.when(F.col("places").isNotNull(), words), 0))
    return docs.select("doc_id", "text").join(by_doc, "doc_id", "left").select("doc_id", "text", matches.alias("matches"))


def covered(stretches: Column) -> Column:
    """How many words a sorted array of (begin, end) covers."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, s: Column) -> Column:
        more = F.greatest(s["end"] - F.greatest(s["begin"], seen["until"]), F.lit(0))
        return F.struct(F.greatest(seen["until"], s["end"]).alias("until"), (seen["n"] + more).alias("n"))

    return F.aggregate(stretches, start, add, lambda seen: seen["n"])


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, share: float = 0.05, slop: int = 0) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact occurrence of any
    window), ``item_ids`` (sorted as strings), ``n_near`` (places that have only the rarest words of a window, within
    ``slop`` words of where they belong) and ``contaminated``, true if words are hit and make up at least ``share`` of
    the document.  Rows that share a doc_id share the places found in any of them, each compared with its own text.  A null text has no words, an item without words is in no document, and rows without
    a doc_id are never hit.
    """
    exact = F.filter("matches", lambda m: m["exact"])
    near = F.size(F.filter("matches", lambda m: ~m["exact"]))
    found = benchmark_matches(docs, items, size, slop).select("doc_id", "text", exact.alias("matches"), F.when(near > 0, near).otherwise(0).alias("n_near"))
    items_hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: m["item_ids"])))
    none = F.array().cast("array<string>")
    counted = found.select(
        "doc_id",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"),
        F.coalesce(covered(F.col("matches")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.array_sort(items_hit.cast("array<string>")), none).alias("item_ids"),
        F.col("n_near").cast("long").alias("n_near"),
    )
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * share))


def contamination_digests(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``contamination`` with the items of each document as a count and a digest, and matches within two words."""
    return contamination(docs, items, slop=2).select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )
