"""Groups of near-duplicate documents by MinHash candidates and exact Jaccard similarity.

* Documents with equal shingle sets form a class at once, so thousands of copies cost no more than one text.
* One document stands for each class.  Its sketch gives a key for each band; documents that share a key meet.
* All documents that meet are first compared with one of them, the leader, not with each other.
* Two documents that this leaves in different components can only be similar if they share shingles that their leader
  lacks, or if both lie inside a longer leader.  Only such pairs are compared further.  A large group of edited copies
  therefore costs comparisons in proportion to its size, and no link between different texts is lost.
* Every comparison counts common shingles of the two whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxverify.llm.components import connected_components, joined_components
from wxverify.llm.shingles import CirculantMinHash, Shingler
from wxverify.llm.tables import written

#: At a similarity of 0.8 a pair shares no key in 7 cases of a million.
BANDS, ROWS = 30, 5
#: The copies of one text, and documents without words, are dealt into this many shares where they look up their group.
SHARES = 16


def _sketch(text: Column, width: int) -> Column:
    """``n`` (distinct shingles), ``same`` (a digest of the set) and ``keys`` (one for each band)."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler, minhash = Shingler(width), CirculantMinHash(BANDS, ROWS)
        for batch in batches:
            sets = map(shingler, (t.as_py() for t in batch))
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), minhash.keys(s)) if len(s) else (0, None, None) for s in sets]
            n, same, keys = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["n", "same", "keys"]
            )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "n long, same binary, keys array<long>")(text)


def _shingle_set(text: Column, width: int) -> Column:
    """The sorted shingle hashes of a text, packed."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(width)
        for batch in batches:
            yield pa.array([shingler(t.as_py()).tobytes() for t in batch], pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(text)


def _common(left: Column, right: Column) -> Column:
    """How many shingles two packed sets share."""

    def count(a: bytes, b: bytes) -> int:
        both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
        both.sort(kind="stable")
        return int((both[1:] == both[:-1]).sum())

    def run(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        return pa.array([count(a.as_py(), b.as_py()) for a, b in zip(lefts, rights)], pa.int64())

    run.__annotations__ = {"lefts": pa.Array, "rights": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "long")(left, right)


def _beyond(leader: Column, other: Column) -> Column:
    """The shingles of ``other`` that ``leader`` lacks."""

    def run(leaders: pa.Array, others: pa.Array) -> pa.Array:
        sets = ([np.frombuffer(s.as_py(), np.uint64) for s in column] for column in (leaders, others))
        return pa.array([np.setdiff1d(b, a, assume_unique=True).view(np.int64) for a, b in zip(*sets)], pa.list_(pa.int64()))

    run.__annotations__ = {"leaders": pa.Array, "others": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<long>")(leader, other)


def _alike(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with ``common`` ones share ``percent`` of their union."""
    return 100 * common >= percent * (n + m - common)


def _leaders(members: DataFrame) -> DataFrame:
    """Pairs of a leader ``a`` and a document ``b`` that shares a key with it.

    The leader of a key is the document that meets the most others under all its keys.  Among edited copies that is
    the one with the fewest edits, usually the original.
    """
    crowds = members.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    shared = written(members.join(crowds, "key"), "shared-keys")
    central = shared.groupBy("doc_id").agg(F.sum(-F.col("crowd")).alias("rank"))
    leaders = shared.join(central, "doc_id").groupBy("key").agg(F.min(F.struct("rank", "doc_id"))["doc_id"].alias("a"))
    return written(shared.join(leaders, "key").where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct(), "led-pairs")


def _texts(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and whole shingle set of every document in ``pairs``.

    The ids are a table, so Spark knows its size and sends it to where the texts are if it's small.
    """
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    return written(docs.join(wanted, "doc_id", "left_semi").select("doc_id", _shingle_set(F.col("text"), width).alias("shingles")), "shingle-sets")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the shingle sets of ``a`` and ``b``."""
    one, other = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("a", "b"))
    return pairs.join(other, "b").join(one, "a")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the sizes of their shingle sets, ``n`` and ``m``, and the ``common`` shingles."""
    size = lambda c: (F.octet_length(c) / 8).cast("long")
    common = _common(F.col("a_set"), F.col("b_set")).alias("common")
    return written(_with_sets(pairs, sets).select("a", "b", size("a_set").alias("n"), size("b_set").alias("m"), common), "compared")


def _further_pairs(led: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with the same leader that may be similar although ``groups`` holds them apart.

    Let x be outside its leader's component.  Then x and the leader share too little for their sizes.  So if x and y
    are similar, either they share a shingle beyond the leader, or y is smaller than the leader and what both share
    with it would be enough.

    For the first case, the shingles beyond a leader are put in order, the rarest first.  Behind the first one that x
    and y share, each must have enough others left.  Shingles that most documents of the leader have, such as those
    where the leader itself was edited, come last and therefore hardly ever bring two documents together.
    """
    group = lambda of: groups.select(F.col("node").alias(of), F.col("component").alias(f"{of}_group"))
    placed = (
        led.join(group("b"), "b", "left").join(group("a"), "a", "left")
        .select("a", "b", "n", "m", "common", F.coalesce("b_group", "b").alias("group"), F.coalesce("a_group", "a").alias("main"))
        .withColumn("apart", F.col("group") != F.col("main")).drop("main")
    )
    unsettled = placed.groupBy("a").agg(F.min("m").alias("least"), F.count("*").alias("led"), F.max("apart").alias("open"))
    placed = written(placed.join(unsettled.where("open AND led > 1").select("a", "least"), "a"), "unsettled")

    facts = ["b", "m", "common", "group", "apart"]
    beyond = _with_sets(placed, sets).select("a", "least", *facts, F.explode(_beyond(F.col("a_set"), F.col("b_set"))).alias("shingle"))
    beyond = written(beyond.withColumn("place", F.xxhash64("a", "shingle")).drop("shingle"), "beyond-leaders")
    crowds = beyond.groupBy("place").agg(F.count("*").alias("crowd")).where("crowd > 1")
    # How many shingles that others have too are left in the document, from this one on.
    left = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.desc("crowd"), "place"))
    fewest = F.greatest("least", F.ceil(F.col("m") * percent / 100))
    enough_for = lambda partner: _alike(F.col("common") + F.col("left"), F.col("m"), partner, percent)
    ordered = beyond.join(crowds, "place").withColumn("left", left).where(enough_for(fewest))
    ordered = written(ordered.select("place", "left", *facts, enough_for(F.col("m")).alias("for_larger")), "rare-beyond-leaders")

    def met(rows: DataFrame, others: DataFrame, on: str, shared: Column, also: Column = F.lit(True)) -> DataFrame:
        x = rows.where("apart").select([F.col(c).alias(f"x_{c}") for c in rows.columns])
        possible = (F.col("x_group") != F.col("group")) & _alike(shared, F.col("x_m"), F.col("m"), percent)
        return x.join(others, (F.col(f"x_{on}") == F.col(on)) & also & possible).select(F.least("x_b", "b").alias("a"), F.greatest("x_b", "b").alias("b"))

    inside = F.least("x_common", "common")
    both = inside + F.least("x_left", "left")
    larger = F.struct("x_m", "x_b") > F.struct("m", "b")
    beside = met(ordered, ordered.where("for_larger"), "place", both, larger).union(
        met(ordered.where("for_larger"), ordered.where("NOT apart"), "place", both, ~larger)
    )
    within = met(placed.where(_alike(F.col("common"), F.col("m"), F.col("least"), percent)), placed.where("m < n"), "a", inside)
    return written(beside.union(within).distinct(), "further-pairs")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct shingles of ``width`` words),
    ``component_id`` (the smallest doc_id that links lead to, or its own) and ``kept``, true for one document of
    each group.  Two documents are linked if their sets share ``percent`` of their union.  Documents without words
    and rows without a doc_id are linked with nothing and kept.  Rows that share a doc_id count as one document,
    linked by any of them.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(docs.select("doc_id", _sketch(F.col("text"), width).alias("s")).select("doc_id", "s.*"), "sketches")
    usable = sketches.where(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    classes = written(usable.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "classes")

    members = usable.join(classes, ["same", "doc_id"], "left_semi").select("doc_id", F.explode("keys").alias("key"))
    pairs = _leaders(members)
    sets = _texts(docs, pairs, width)
    led = _compared(pairs, sets)
    linked = lambda df: df.where(_alike(F.col("common"), F.col("n"), F.col("m"), percent)).select("a", "b")
    groups = connected_components(linked(led))
    further = _compared(_further_pairs(led, groups, sets, percent), sets)
    components = joined_components(groups, linked(further))
    named = classes.join(components, classes["doc_id"] == components["node"], "left").where("copies > 1 OR component IS NOT NULL")
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share")
    named = named.select("same", F.coalesce("component", "doc_id").alias("component_id"), shares)
    found = sketches.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))).join(named, ["same", "share"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id."""
    return docs.join(near_duplicates(docs, width, percent).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
