"""Conversations repaired so that user and assistant take turns, by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.

* Turns lie in order over ranges of all conversations, and blocks of them are the unit of work.  However long a
  conversation is, no task holds more than a block of it; what lies beyond counts as the costs of the four states
  in which a block can be left.  These are combined over twice as many blocks in each round.
* In a block, dynamic programming gives every place and state its cost to the end.  Edits on a cheapest path are arcs.
* Arcs are ranked by the first edit that follows, then by the first 2, 4, 8 and so on, from the ranks and pointers of
  the round before.  The ranks choose between equally cheap paths, and doubled pointers read off the chosen one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxverify.llm.tables import written

#: Consecutive turns that are repaired together.
BLOCK = 4096
FAR = 1 << 40
#: States are named by the turn before: none, system, user, assistant.  This is who may speak next, if it isn't a system.
NEXT = np.array([2, 2, 3, 2])
#: Edits, by their place in alphabetical order; the end of the conversation comes before them all.
END, DELETE, INSERT, KEEP, REROLE = range(5)
LETTERS = " DIKR"
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: A turn's code: who speaks (0: another), and whether it must go or is truncated.  The last code is the end.
MUST_GO, TRUNCATED, END_CODE = 4, 8, 16


def _edits() -> tuple[np.ndarray, np.ndarray]:
    """What each edit of a turn costs and the state it leads to, by code, state and edit."""
    cost, to = np.full((END_CODE + 1, 4, 5), FAR), np.zeros((END_CODE + 1, 4, 5), np.int64)
    cost[END_CODE, :, END], to[END_CODE, :, END] = 0, range(4)
    for code in range(END_CODE):
        cost[code, :, DELETE], to[code, :, DELETE] = DELETE_COST, range(4)
        if code & MUST_GO:
            continue
        more = TRUNCATED_COST if code & TRUNCATED else 0
        cost[code, :, REROLE], to[code, :, REROLE] = REROLE_COST + more, NEXT
        for state in range(4):
            if code % 4 and (code % 4 == NEXT[state] or (state, code % 4) == (0, 1)):
                cost[code, state, KEEP], to[code, state, KEEP] = more, code % 4
    return cost, to


COST, TO = _edits()


def _costs(codes: np.ndarray, sizes: np.ndarray, exits: np.ndarray) -> np.ndarray:
    """The least cost from every place and state of each block, given the costs of leaving it (block, state, kind)."""
    last = np.cumsum(sizes + 1) - 1
    end = np.cumsum(sizes)
    costs = np.empty((int(last[-1]) + 1, 4, exits.shape[2]), np.int64)
    costs[last] = exits
    for back in range(1, int(sizes.max()) + 1):
        live = sizes >= back
        place, code = last[live] - back, codes[end[live] - back]
        after = costs[place + 1][np.arange(len(place))[:, None, None], TO[code]]
        best = (after + COST[code][..., None]).min(axis=2)
        once, twice = best[:, NEXT] + INSERT_COST, best[:, NEXT[NEXT]] + 2 * INSERT_COST
        costs[place] = np.minimum(np.minimum(best, np.minimum(once, twice)), FAR)
    return costs


def _arcs(codes: np.ndarray, sizes: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tail, edit and head of the arcs on cheapest paths.  A node is four times its place plus its state."""
    inner = np.ones(len(costs), bool)
    inner[np.cumsum(sizes + 1) - 1] = False
    place = np.flatnonzero(inner)
    here = costs[place]
    after = costs[place + 1][np.arange(len(place))[:, None, None], TO[codes]] + COST[codes]
    head = (place[:, None, None] + 1) * 4 + TO[codes]
    after[:, :, INSERT] = here[:, NEXT] + INSERT_COST
    head[:, :, INSERT] = place[:, None] * 4 + NEXT
    row, state, edit = np.nonzero((after == here[..., None]) & (here < FAR)[..., None])
    return place[row] * 4 + state, edit, head[row, state, edit]


def _least(tail: np.ndarray, edit: np.ndarray, head: np.ndarray, nodes: int, longest: int) -> np.ndarray:
    """The arc of each node that begins the alphabetically least path; -1 where a block ends."""
    rank, jump, reach = edit, head, 1
    while True:
        order = np.lexsort((rank, tail))
        found, first = np.unique(tail[order], return_index=True)
        least = np.full(nodes, -1)
        least[found] = order[first]
        if reach >= longest:
            return least
        then = least[jump]
        ended = then < 0
        _, rank = np.unique(rank * (len(rank) + 1) + np.where(ended, 0, rank[then] + 1), return_inverse=True)
        jump = np.where(ended, jump, jump[then])
        reach *= 2


def _paths(codes: np.ndarray, sizes: np.ndarray, exits: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest, alphabetically least edits of each block from its entry state.

    Cost to the end of the conversation, state at the exit, number of edits, and all edits in order: each the place of
    its turn in the block, the new state and the edit, as one number.
    """
    costs = _costs(codes, sizes, exits[:, :, None])[..., 0]
    start = np.cumsum(sizes + 1) - sizes - 1
    tail, edit, head = _arcs(codes, sizes, costs)
    longest = 3 * int(sizes.max())
    least = _least(tail, edit, head, costs.size, longest)
    follow = np.where(least < 0, np.arange(costs.size), head[least])
    path = (start * 4 + entries)[:, None]
    while path.shape[1] <= longest:
        path = np.hstack([path, follow[path]])
        follow = follow[follow]
    arc = least[path]
    place = path // 4 - start[:, None]
    taken = (arc >= 0) & (edit[arc] != END)
    coded = (place * 4 + head[arc] % 4) * 8 + edit[arc]
    return costs[start, entries], path[:, -1] % 4, taken.sum(axis=1), coded[taken]


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.diff(column.offsets.to_numpy())


def _crossing(codes: Column) -> Column:
    """What it costs to cross a block, from each state to each state, row by row."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if len(batch):
                values, sizes = _lists(batch)
                exits = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, FAR), (len(sizes), 4, 4))
                first = np.cumsum(sizes + 1) - sizes - 1
                crossed = _costs(values, sizes, exits)[first].reshape(-1)
                yield pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * 16, crossed)
            else:
                yield pa.array([], pa.list_(pa.int64()))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<long>")(codes)


_PATH = "struct<cost: long, exit: int, edits: array<long>>"


def _repair(codes: Column, exits: Column, entry: Column) -> Column:
    """``cost``, ``exit`` and ``edits`` of each block (see ``_paths``)."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for all_codes, all_exits, all_entries in batches:
            sizes = np.diff(all_codes.offsets.to_numpy())
            classes = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
            out = [None] * len(sizes)
            # Blocks of like size go together, so that short ones don't pay for long ones.
            for size in np.unique(classes):
                chosen = np.flatnonzero(classes == size)
                codes, counts = _lists(all_codes.take(pa.array(chosen)))
                exits = _lists(all_exits.take(pa.array(chosen)))[0].reshape(-1, 4)
                cost, left, n, edits = _paths(codes, counts, exits, all_entries.to_numpy()[chosen].astype(np.int64))
                for i, c, e, part in zip(chosen, cost, left, np.split(edits, np.cumsum(n)[:-1])):
                    out[i] = {"cost": int(c), "exit": int(e), "edits": part}
            yield pa.array(out, pa.struct([("cost", pa.int64()), ("exit", pa.int32()), ("edits", pa.list_(pa.int64()))]))

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, _PATH)(codes, exits, entry)


def _with_later(blocks: DataFrame, combined: Column) -> DataFrame:
    """``value`` of each block of ``blocks`` (``conv_id``, ``i``, ``value``) combined with ``later``, that of all blocks after it."""
    longest, reach = blocks.agg(F.coalesce(F.max("i"), F.lit(0))).first()[0], 1
    while reach <= longest:
        later = blocks.select("conv_id", (F.col("i") - reach).alias("i"), F.col("value").alias("later"))
        value = F.when(F.col("later").isNull(), F.col("value")).otherwise(combined)
        blocks = written(blocks.join(later, ["conv_id", "i"], "left").select("conv_id", "i", value.alias("value")), "block-values")
        reach *= 2
    return blocks


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their faults, in order of ``at``: by conversation and ``turn`` (nulls first), then role and text.

    A null role or text counts as one space.  Turns without a ``conv_id`` are left out.  ``fault`` is the first that holds:
    blank, duplicate (role and text were seen earlier in the conversation), truncated (no full stop, question or
    exclamation mark at the end), or null.
    """
    plain = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # Texts decide between equal turns; their beginnings are enough to deal them out.
    dealt = plain.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = written(dealt.withColumn("at", F.monotonically_increasing_id()), "turns")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    seen = F.sha2(F.concat("role", F.lit("\0"), "text"), 256)
    first = rows.groupBy("conv_id", seen.alias("seen")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return rows.join(first, "at", "left").select("conv_id", "turn", "role", "text", "at", fault.alias("fault"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of turns: ``i`` (from 0) of ``n`` in the conversation, the ``codes`` of the turns and their places ``ats``."""
    speaker = F.coalesce(F.get(F.array(*map(F.lit, (1, 2, 3))), F.instr(F.lit("sua"), F.left("role", F.lit(1))) - 1), F.lit(0))
    code = speaker + F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    held = turns.select("conv_id", "at", F.shiftright("at", BLOCK.bit_length() - 1).alias("block"), code.alias("code"))
    blocks = held.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct("at", "code"))).alias("turns"))
    of = Window.partitionBy("conv_id")
    numbered = blocks.select("conv_id", "turns", (F.row_number().over(of.orderBy("block")) - 1).alias("i"), F.count("*").over(of).alias("n"))
    codes = F.col("turns.code")
    ended = F.when(F.col("i") == F.col("n") - 1, F.concat(codes, F.array(F.lit(END_CODE)))).otherwise(codes)
    return numbered.select("conv_id", "i", "n", ended.alias("codes"), F.col("turns.at").alias("ats"))


def repaired_blocks(turns: DataFrame) -> DataFrame:
    """The blocks of ``turns``, a result of ``ordered_turns``, with the least of the cheapest ``edits`` and their ``cost``."""
    blocks = written(_blocks(turns), "turn-blocks")
    several = blocks.where("n > 1")
    product = F.expr("transform(sequence(0, 15), k -> array_min(transform(sequence(0, 3), j -> value[k - k % 4 + j] + later[4 * j + k % 4])))")
    beyond = _with_later(written(several.select("conv_id", "i", _crossing(F.col("codes")).alias("value")), "block-values"), product)
    # A conversation may end before it begins, or after an assistant.
    ends = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda s: F.least(F.get("value", s * 4), F.get("value", s * 4 + 3)))
    exits = beyond.select("conv_id", (F.col("i") - 1).alias("i"), ends.alias("exits"))
    none_left = F.array(*(F.lit(c).cast("long") for c in (0, FAR, FAR, 0)))
    entries = F.when(F.col("i") == 0, F.array(F.lit(0))).otherwise(F.array(*map(F.lit, range(4))))
    tried = blocks.join(exits, ["conv_id", "i"], "left").withColumn("exits", F.coalesce("exits", none_left)).withColumn("entry", F.explode(entries))
    paths = written(tried.select("conv_id", "i", "n", "codes", "ats", "entry", _repair(F.col("codes"), F.col("exits"), F.col("entry")).alias("path")), "block-paths")
    # Each block turns entry states into exit states; the earlier ones decide where a block is entered.
    left = F.transform(F.array_sort(F.collect_list(F.struct("entry", "path.exit"))), lambda p: p.getField("exit"))
    maps = paths.where("n > 1").groupBy("conv_id", "n", "i").agg(left.alias("value"))
    turned = written(maps.select("conv_id", (F.col("n") - 1 - F.col("i")).alias("i"), "value", "n"), "block-values")
    reached = _with_later(turned.select("conv_id", "i", "value"), F.transform("later", lambda s: F.get("value", s)))
    sizes = turned.where("i = 0").select("conv_id", "n")
    entered = reached.join(sizes, "conv_id").select("conv_id", (F.col("n") - F.col("i")).alias("i"), F.get("value", F.lit(0)).alias("entered"))
    chosen = paths.join(entered, ["conv_id", "i"], "left").where(F.col("entry") == F.coalesce("entered", F.lit(0)))
    return chosen.select("conv_id", "i", "codes", "ats", "path.cost", "path.edits")


def repaired_turns(turns: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per edit of every conversation, in order of ``i`` and ``step``: Delete, Insert, Keep or Rerole.

    ``role`` and ``text`` are those after the edit; a deleted turn has none.
    """
    edit = F.posexplode("edits").alias("step", "code")
    coded = blocks.select("conv_id", "i", "ats", edit)
    kind = F.col("code") % 8
    at = F.when(kind != INSERT, F.get("ats", F.shiftright("code", 5).cast("int")))
    steps = coded.select("conv_id", "i", "step", F.substring(F.lit(LETTERS), kind.cast("int") + 1, F.lit(1)).alias("edit"), F.shiftright("code", 3).alias("state") % 4, at.alias("at"))
    steps = steps.toDF("conv_id", "i", "step", "edit", "state", "at")
    given = turns.select("at", F.col("role").alias("old_role"), "text")
    speaker = F.when(F.col("state") == 2, "user").otherwise("assistant")
    role = F.when(F.col("edit") == "K", F.col("old_role")).when(F.col("edit") != "D", speaker)
    text = F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text"))
    return steps.join(given, "at", "left").select("conv_id", "i", "step", "edit", role.alias("role"), text.alias("text"))


def _digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines.  It runs over the turns in order and holds none of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, before = None, None, b""
        for batch in batches:
            done = []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest, before = conv_id, hashlib.sha256(), b""
                digest.update(before + line.encode())
                before = b"\n"
            yield _pairs(done)
        if digest is not None:
            yield _pairs([(current, digest.hexdigest())])

    def _pairs(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])

    lines = repaired.where("edit != 'D'").select(F.col("conv_id").cast("long"), "i", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    dealt = lines.repartition("conv_id").sortWithinPartitions("conv_id", "i", "step")
    return dealt.select("conv_id", "line").mapInArrow(run, "conv_id long, repaired_sha256 string")


def conversation_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ones (``conv_id``); without turns they get zeros and an empty repair.  ``gaps``
    counts the turn numbers missing between the first and the last, ``illegal`` the neighbours who don't take turns.
    """
    rows = written(ordered_turns(turns), "turn-faults")
    blocks = written(repaired_blocks(rows), "repaired-blocks")
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    numbers = rows.groupBy("conv_id", "turn").agg(*map(count, ("blank", "duplicate", "truncated"))).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).cast("long").alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated"))
    )
    who = F.transform(F.filter("codes", lambda c: c < END_CODE), lambda c: c % 4)
    spoken = blocks.select("conv_id", "i", "cost", "edits", who.alias("who"))
    before = F.lag(F.element_at("who", -1)).over(Window.partitionBy("conv_id").orderBy("i"))
    joined = spoken.withColumn("who", F.concat(F.when(before.isNull(), F.array().cast("array<int>")).otherwise(F.array(before)), "who"))
    pairs = F.zip_with(F.slice("who", 1, F.size("who") - 1), F.slice("who", 2, F.size("who")), lambda a, b: a * 4 + b)
    letters = F.array_join(F.transform("edits", lambda e: F.substring(F.lit(LETTERS), (e % 8).cast("int") + 1, F.lit(1))), "")
    parts = joined.select("conv_id", "i", "cost", F.size(F.filter(pairs, lambda p: ~p.isin(1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2))).alias("illegal"), letters.alias("audit"))
    repairs = parts.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.min_by("cost", "i").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "audit"))), lambda p: p.getField("audit")), "").alias("audit"),
    )
    ids = rows.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).where("conv_id IS NOT NULL").distinct()
    out = ids.join(numbers, "conv_id", "left").join(repairs, "conv_id", "left").join(_digests(repaired_turns(rows, blocks)), "conv_id", "left")
    zero = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    empty = F.lit(hashlib.sha256().hexdigest())
    return out.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in zero), F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
