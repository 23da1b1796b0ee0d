"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from wxverify.llm import spelling

WORDS = ["weather", "wether", "wheather", "weathers", "leather", "abcdefg", "abcdefgh", "bcdefgh", "éclairé", "eclairé", "aaaaaaa", "aaaaaaaa", "y" * 90, "y" * 91]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(uses: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in uses if one_edit(a, b)] for a in uses}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-uses[w], w), default=None)
        if best and uses[best] >= 10 * uses[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), uses.get(form.get(w))) for w, n in uses.items()}


@pytest.mark.parametrize("slice_blocks", [1 << 22, 8])
def test_equals_all_pairs(spark, monkeypatch, slice_blocks):
    monkeypatch.setattr(spelling, "SLICE_BLOCKS", slice_blocks)
    rng = random.Random(1)
    made_up = {"".join(rng.choice("abü") for _ in range(rng.randint(7, 9))) for _ in range(150)}
    uses = {w: rng.choice([2, 3, 20, 200, 2000, 30000]) for w in [*WORDS, *made_up]}
    got = spelling.spelling_groups(spark.createDataFrame(list(uses.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == expected(uses)


def test_words_of_odd_texts(spark):
    texts = ["Weather, WEATHER! we4ther weathér", None, "", "ÀÉÎÕÜßÿ àéîõüßÿ ÀÉÎÕÜßÿ", "short word", "long" * 50_000, "long" * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {"weather": 2, "ÀÉÎÕÜßÿ": 2, "long" * 50_000: 2}


def test_no_words(spark):
    none = spelling.word_counts(spark.createDataFrame([], "text string"))
    assert spelling.spelling_groups(none).count() == 0
    lone = spark.range(1).select(F.lit("weather").alias("word"), F.lit(5).cast("long").alias("n"))
    assert [tuple(r) for r in spelling.spelling_groups(lone).collect()] == [("weather", None, "weather", 5, 0, None)]
