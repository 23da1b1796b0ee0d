"""URL lists, licences and languages against plain Python versions, on random made-up rows."""

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
import pytest

from wxverify.llm.language import FEATURES, fit_languages, identified
from wxverify.llm.licenses import TEMPLATES, licences, notice_licences
from wxverify.llm.url_filter import filtered_captures

START = dt.datetime(2026, 1, 1)


def test_lists_equal_a_replay_of_their_entries(spark):
    random = np.random.default_rng(8)
    hosts = ["com", "a.com", "b.a.com", "c.b.a.com", "xa.com", "org", "a.org", "10.0.0.1"]
    pick = lambda options: options[random.integers(len(options))]
    at = lambda: START + dt.timedelta(hours=int(random.integers(12)))
    entries = [(pick(hosts[1:]), pick(["spam", "adult", None]), pick([True, True, False, None]), at()) for _ in range(60)]
    entries += entries[:10]
    captures = [(i, f"http://{pick(['', 'www.', 'b.'])}{pick(hosts)}{pick(['', '/', ':80/x', '?a.com', '#b'])}", at()) for i in range(400)]
    captures += captures[:5]

    def active(url, time):
        host = re.match(r"http://([^/?#:]+)", url)[1]
        state = {}
        # In order of time; a removal counts after an addition at the same time.
        for name, category, listed, when in sorted(entries, key=lambda e: (e[3], e[2] is False)):
            if when <= time and (host == name or host.endswith(f".{name}")):
                state[name, category or ""] = listed is not False
        return tuple(sorted({category for (_, category), on in state.items() if on}))

    found = filtered_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "host string, category string, listed boolean, at timestamp"),
    ).collect()
    want = Counter((i, active(url, time)) for i, url, time in captures)
    assert Counter((r.page_id, tuple(r.categories)) for r in found) == want
    assert all(r.listed == bool(r.categories) for r in found)
    assert 50 < sum(r.listed for r in found) < 350


def _terms(text):
    return Counter(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower()))


def _best_templates(notices):
    """Licence and similarity of each notice, comparing every notice with every template."""
    texts = {*notices} | {text for _, text in TEMPLATES}
    # The same text counts once as a notice and once as a template.
    having = Counter(term for group in ({*notices}, [t for _, t in TEMPLATES]) for text in group for term in _terms(text))
    weighed = {text: {term: n / math.log1p(having[term]) for term, n in _terms(text).items()} for text in texts}
    length = {text: math.sqrt(sum(w * w for w in weights.values())) for text, weights in weighed.items()}
    cosine = lambda a, b: sum(w * weighed[b].get(term, 0) for term, w in weighed[a].items()) / (length[a] * length[b])
    return {n: max((round(cosine(n, text), 9), licence) for licence, text in TEMPLATES) for n in {*notices} if length[n]}


def test_notices_equal_comparison_with_every_template(spark):
    random = np.random.default_rng(7)
    words = [text.split() for _, text in TEMPLATES]
    notices = ["license", "?!", TEMPLATES[0][1], TEMPLATES[0][1]]
    for _ in range(80):
        line = [w for w in words[random.integers(len(words))] if random.random() < 0.8]
        notices.append(" ".join([*line, *random.choice(["code", "license", "2.0", "see"], random.integers(4))]))
    rows = spark.createDataFrame(list(enumerate(notices)), "path int, notice string")
    found = {r.path: (r.similarity, r.licence) for r in notice_licences(rows, TEMPLATES, 0.6).collect()}
    best = _best_templates(notices)
    want = {i: best[n] for i, n in enumerate(notices) if n in best and best[n][0] >= 0.6}
    assert found.keys() == want.keys() and 20 < len(found) < len(notices)
    for path, (similarity, licence) in want.items():
        assert found[path][0] == pytest.approx(similarity, abs=1e-6) and found[path][1] == licence


def test_licences_are_inherited_as_by_walking_up(spark):
    random = np.random.default_rng(6)
    stated = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0"}
    folders = ["", *{"/".join(random.choice(["a", "b"], n)) for n in random.integers(1, 6, 40)}]
    files = {}
    for i, folder in enumerate(folders):
        prefix = f"{folder}/" if folder else ""
        files[f"{prefix}f{i}.c"] = None
        if folder and random.random() < 0.3:
            files[f"{prefix}LICENSE"] = ["MIT", "Apache-2.0"][random.integers(2)]
        if random.random() < 0.2:
            files[f"{prefix}own{i}.c"] = "MIT"

    def licence(path):
        if files[path]:
            return files[path], path
        while "/" in path:
            path = path.rpartition("/")[0]
            if f"{path}/LICENSE" in files:
                return files[f"{path}/LICENSE"], f"{path}/LICENSE"
        return None, None

    rows = spark.createDataFrame([(p, stated.get(own, "int x;")) for p, own in files.items()], "path string, text string")
    assert {r.path: (r.licence, r.stated_in) for r in licences(rows).collect()} == {p: licence(p) for p in files}


def test_languages_equal_comparison_with_every_centroid(spark):
    random = np.random.default_rng(3)
    letters = {"aa": "abcdefgh ", "bb": "efghijkl ", "cc": "éèàüöß "}
    write = lambda lang, n: "".join(random.choice(list(letters[lang]), n))
    rows = [(i, write(lang, 80), lang) for i, lang in enumerate(list(letters) * 30)] + [(90, None, "aa"), (91, "abc", None)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))

    def features(text):
        data = f" {text.lower()} ".encode()
        data = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in data)
        return Counter((int.from_bytes(data[i : i + 3], "big") * 2654435761 % 2**32) * FEATURES >> 32 for i in range(len(data) - 2))

    learned = [features(text) for _, text, lang in rows if text and lang]
    idf = [math.log((1 + len(learned)) / (1 + sum(f in seen for seen in learned))) + 0.05 for f in range(FEATURES)]
    assert model.idf == pytest.approx(idf)

    texts = [write(lang, n) + "a" for lang in letters for n in (1, 9, 300)] + ["1 + x = 2", "A" * 5000]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.s for r in table.select("text", identified(table["text"], model).alias("s")).collect()}
    for text in texts:
        vector = {f: math.log1p(n) * idf[f] for f, n in features(text).items()}
        length = math.sqrt(sum(w * w for w in vector.values()))
        nearest = {}
        for centre, language in zip(model.centroids, model.languages):
            cosine = sum(w * centre[f] for f, w in vector.items()) / length
            nearest[language] = max(cosine, nearest.get(language, 0.0))
        assert found[text].score == pytest.approx(max(nearest.values()), abs=1e-9)
        assert nearest[found[text].language] == pytest.approx(max(nearest.values()), abs=1e-9)
