"""Operators across documents, vectors and captures, against brute force on small made-up rows."""

import datetime as dt
import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxverify.llm import neighbours
from wxverify.llm.components import connected_components
from wxverify.llm.contamination import benchmark_matches, contamination_digests
from wxverify.llm.line_dedup import line_digests, without_repeated_lines
from wxverify.llm.near_duplicates import near_duplicates, without_near_duplicates
from wxverify.llm.neighbours import nearest_neighbours
from wxverify.llm.url_filter import filtered_captures

DOCS = "doc_id long, text string, component_id string, _of int, key long"


def _docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "mine", 1, 2) for i, t in enumerate(texts)], DOCS)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def _words(random, n, vocabulary=400):
    return [f"w{i}" for i in random.integers(0, vocabulary, n)]


def test_repeated_lines(spark):
    random = np.random.default_rng(9)
    common = [" ".join(_words(random, 12)) + e for e in ("", "É", "é")] + ["short line", " " * 50]
    texts = [None, "", "\n", *["\n".join(random.choice([*common, common[0].upper() + "\t", " " + common[1]], 5)) for _ in range(40)],
             "\n".join(f"{i} {common[0]}" for i in range(3000)) + "\n" + common[0]]
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        want[i] = (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))
    assert {r[0]: tuple(r)[1:] for r in line_digests(_docs(spark, texts)).collect()} == want
    shorter = without_repeated_lines(_docs(spark, texts))
    assert shorter.columns == _docs(spark, []).columns
    assert {r.doc_id: _sha(r.text or "") for r in shorter.collect()} == {i: w[2] for i, w in want.items()}
    assert line_digests(_docs(spark, [])).count() == 0


def _edited(random, words, share):
    return [f"e{random.integers(1 << 30)}" if random.random() < share else w for w in words]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, width):
    random = np.random.default_rng(4)
    base = _words(random, 120)
    near = [" ".join(_edited(random, base, s)) for s in np.repeat([0.01, 0.03, 0.06], 25)]
    texts = [None, "", " \n", "one", "One", "one two", *[" ".join(base)] * 8, *near, *[" ".join(_words(random, 60)) for _ in range(20)], "A  b\tC", "a b c"]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    found = near_duplicates(_docs(spark, texts), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert {r.doc_id for r in without_near_duplicates(_docs(spark, texts), width).collect()} == {i for i, r in enumerate(root) if i == r}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5), (300, 299), (299, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 240)}, 5: 5, 299: 299, 300: 299}


def test_contamination_equals_brute_force(spark):
    random = np.random.default_rng(5)
    items = [" ".join(_words(random, n, 60)) for n in (40, 13, 12, 3, 1)] + [None, "", "Été chaud, 2 É"]
    pieces = [" ".join(i.split()[:20]) for i in items[:5]] + ["ÉTÉ chaud 2 é", "Été CHAUD!2?É", "w1", ";"]
    texts = [None, "", "...", *[" ".join([*_words(random, 30), random.choice(pieces), *_words(random, 5)]) for _ in range(60)], items[0] * 3]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t or ""))
    windows = defaultdict(set)
    for i, item in enumerate(items):
        words = split(item)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(str(i))
    want = {}
    for i, text in enumerate(texts):
        words, hit, of = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    of |= ids
        want[i] = (len(words), len(hit), len(of), _sha(",".join(sorted(of))), bool(hit) and 20 * len(hit) >= len(words))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {r[0]: tuple(r)[1:6] for r in contamination_digests(_docs(spark, texts), bench).collect()} == want
    assert contamination_digests(_docs(spark, texts), bench.limit(0)).where("contaminated").count() == 0


def test_proximity_matches(spark):
    bench = spark.createDataFrame([(1, "the rare zebra met the other quagga")], "item_id long, text string")
    docs = _docs(spark, ["a rare zebra once met another quagga", "the rare zebra met the other quagga", "a zebra"])
    found = {r.doc_id: {m.exact for m in r.matches or []} for r in benchmark_matches(docs, bench, size=7, slop=1).collect()}
    assert True not in found[0] and True in found[1] and not found[2]


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(10)
    vectors = random.normal(size=(700, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16), (780, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=7)
    scores = (vectors[:, None].astype(float) * vectors[None].astype(float)).sum(axis=2)
    np.fill_diagonal(scores, -np.inf)
    want = {(i, r + 1, int(j)) for i in range(0, 700, 20) for r, j in enumerate(np.lexsort((np.arange(700), -scores[i]))[:7])}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found.collect()} == want
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id < 4"), k=7).count() == 12


def test_neighbours_over_several_parts_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_NUMBERS", 300_000)
    monkeypatch.setattr(neighbours, "QUERY_NUMBERS", 80_000)
    random = np.random.default_rng(11)
    vectors = random.normal(size=(9000, 8))
    vectors[3000:6000] = vectors[0] + random.normal(size=(3000, 8)) * 1e-6
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.where("vec_id % 4 = 0"), table, k=5).collect()
    asked = np.arange(0, 9000, 4)
    scores = np.stack([(vectors * vectors[i]).sum(axis=1) for i in asked])
    scores[np.arange(len(asked)), asked] = -np.inf
    want = {(int(i), r + 1, int(j)) for i, row in zip(asked, scores) for r, j in enumerate(np.lexsort((np.arange(9000), -row))[:5])}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == want


def test_lists_are_judged_at_fetch_time(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = [("Bad.example", "spam", True, day(5)), ("bad.example", "spam", False, day(10)), ("bad.example", "spam", True, day(20)),
               ("bad.example", "spam", True, day(21)), ("other.example", None, True, day(1)), (None, "spam", True, day(1))]
    captures = [(1, "https://bad.example/a", day(4)), (2, "https://bad.example/a", day(5)), (3, "http://www.BAD.example:80/x?q", day(9)),
                (4, "https://bad.example/a", day(10)), (5, "https://bad.example#top", day(25)), (6, "https://notbad.example", day(25)),
                (7, None, day(25)), (8, "https://bad.example", None), (9, "no url", day(6))]
    found = filtered_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "host string, category string, listed boolean, at timestamp"),
    ).collect()
    assert len(found) == 9 and {r.page_id for r in found if r.listed} == {2, 3, 5}
