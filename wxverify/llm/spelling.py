"""Words grouped with their spelling variants: near words differ by one inserted, deleted or replaced letter.

* The words of all texts are counted; those that count become the vocabulary.
* A blocked Bloom filter holds the vocabulary, in one shard for each word length.  It is sent to the executors in
  slices of a fixed size, so however large the vocabulary is, no task ever holds more than one slice.
* Every word generates its edits as hashes and probes the shards of their lengths.  Only edits that the filter knows
  become text and meet the vocabulary in a join, which takes out the false ones.

Each pair is looked for from one side only: deletions from the longer word, replacements from the word with the smaller
letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.llm.tables import written

LETTERS = r"A-Za-zÀ-ÿ"
#: Words that are longer share one shard.
LONGEST_SHARD = 40
#: Words for each 64-bit block of the filter; about one edit in 300 passes by chance.
BLOCK_WORDS = 4
#: A slice has at most so many blocks (32 MB).
SLICE_BLOCKS = 1 << 22
#: Words whose edits one task probes.
PROBED = 30_000
#: Edits that are hashed at once in a task.
CHUNK = 1 << 20


def word_counts(texts: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n``: maximal runs of letters in ``text``, A-Z as lower case, with at least ``shortest`` letters and ``least`` uses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = re.compile(f"[{LETTERS}]{{{shortest},}}")
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                if text.is_valid:
                    found.update(run.findall(text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _at(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to the hash of its word."""
    return _mixed((place.astype(np.uint64) + np.uint64(1)) << np.uint64(21) | letter.astype(np.uint64))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Five bits of a word's block."""
    bits = np.zeros_like(hashes)
    for i in range(5):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return bits


class Shards:
    """Where the blocks of each word length begin, and how many there are."""

    def __init__(self, words: dict[int, int]) -> None:
        self.size = np.zeros(LONGEST_SHARD + 2, np.int64)
        for length, n in words.items():
            self.size[length] = -(-n // BLOCK_WORDS)
        self.start = np.cumsum(self.size) - self.size
        self.total = int(self.size.sum())

    def block(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The block of each hash of a word with ``length`` letters; -1 if there are no such words."""
        shard = min(length, LONGEST_SHARD)
        if not self.size[shard]:
            return np.full(hashes.shape, -1)
        high = (_mixed(hashes) >> np.uint64(32)) * np.uint64(self.size[shard]) >> np.uint64(32)
        return high.astype(np.int64) + self.start[shard]


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """The words of each length, with their letters as a matrix."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        for i in range(0, len(group), step := max(1, CHUNK // (64 * length))):
            part = group[i : i + step]
            yield length, part, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(-1, length)


def _filter_blocks(vocabulary: DataFrame, shards: Shards) -> DataFrame:
    """``block`` and its ``bits``, for every block that holds a word."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in _by_length(batch.column(0).to_pylist()):
                hashes = _at(np.arange(length), letters).sum(axis=1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(shards.block(hashes, length)), pa.array(_bits(hashes).view(np.int64))], ["block", "bits"])

    placed = vocabulary.select("word").mapInArrow(place, "block long, bits long")
    return placed.groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _known_edits(words: list[str], alphabet: np.ndarray, known) -> Iterator[tuple[str, str]]:
    """Pairs of a word and one of its edits that ``known(hashes, length)`` lets pass."""
    for length, group, letters in _by_length(words):
        places = np.arange(length)
        here = _at(places, letters)
        whole = here.sum(axis=1, dtype=np.uint64)
        if length > 1:
            # Without letter i, those before stay and those after move up.  Of equal neighbours only the last one goes.
            before = np.cumsum(here, axis=1, dtype=np.uint64) - here
            moved = _at(places[:-1], letters[:, 1:])
            after = np.zeros_like(here)
            after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
            last = np.ones(letters.shape, bool)
            last[:, :-1] = letters[:, 1:] != letters[:, :-1]
            for row, i in np.argwhere(known(before + after, length - 1) & last):
                yield group[row], group[row][:i] + group[row][i + 1 :]
        for first in range(0, length, step := max(1, CHUNK // (len(alphabet) * len(group)))):
            part = slice(first, first + step)
            other = whole[:, None, None] - here[:, part, None] + _at(places[part, None], alphabet[None])
            greater = alphabet[None, None] > letters[:, part, None]
            for row, i, a in np.argwhere(known(other, length) & greater):
                word = group[row]
                yield word, word[: first + i] + chr(alphabet[a]) + word[first + i + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word`` and ``near`` for each pair of words in ``vocabulary`` (distinct ``word``) that are one edit apart, once."""
    context = vocabulary.sparkSession.sparkContext
    sizes = vocabulary.groupBy(F.least(F.char_length("word"), F.lit(LONGEST_SHARD)).alias("length")).count().collect()
    shards = Shards({r.length: r["count"] for r in sizes})
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect()), np.uint32)
    blocks = written(_filter_blocks(vocabulary, shards), "word-filter")
    # A word has a few hundred edits, so small partitions keep all cores busy.
    dealt = vocabulary.select("word").repartition(1 + sum(r["count"] for r in sizes) // PROBED, "word")
    found = None
    for start in range(0, max(1, shards.total), SLICE_BLOCKS):
        held = blocks.where(F.col("block").between(start, start + SLICE_BLOCKS - 1)).toArrow()
        table = np.zeros(min(SLICE_BLOCKS, shards.total - start) + 1, np.uint64)
        table[held.column("block").to_numpy() - start] = held.column("bits").to_numpy().view(np.uint64)
        sent = context.broadcast(table)

        def probe(batches: Iterator[pa.RecordBatch], start: int = start, sent=sent) -> Iterator[pa.RecordBatch]:
            table = sent.value

            def known(hashes: np.ndarray, length: int) -> np.ndarray:
                block = shards.block(hashes, length) - start
                # The last block is empty; it stands for all that lie outside the slice.
                block = np.where((block >= 0) & (block < len(table) - 1), block, len(table) - 1)
                bits = _bits(hashes)
                return table[block] & bits == bits

            for batch in batches:
                pairs = list(_known_edits(batch.column(0).to_pylist(), alphabet, known))
                yield pa.RecordBatch.from_arrays([pa.array(p, pa.string()) for p in (zip(*pairs) if pairs else ((), ()))], ["word", "near"])

        passed = dealt.mapInArrow(probe, "word string, near string")
        found = passed if found is None else found.unionAll(passed)
    return found.join(vocabulary.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near")


def spelling_groups(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """Every word of ``vocabulary`` (``word`` once, ``n`` uses) with the form that it is probably a misspelling of.

    ``form`` is the near word with most uses (of equals the first in code-point order) if it has at least ``times`` as
    many; ``root`` is the end of the chain of forms, the word itself if it has none.  ``n_near`` counts the near words.
    """
    pairs = near_words(vocabulary)
    both = pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))
    uses = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(uses, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    formed = vocabulary.join(best, "word", "left").select(
        "word",
        F.when(enough, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    formed = written(formed, "word-forms")
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step multiplies the uses, so chains are short; each round follows them twice as far.
    longest, reach = formed.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0], 1
    while times**reach <= longest:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        reach *= 2
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
