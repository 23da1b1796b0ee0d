"""Toxic text found by many weak voters, a model of how far to trust them, and a linear classifier.

* Voters are short word lists and patterns, and a list of stems learned from labelled documents.  Each votes or abstains.
* A label model with one hidden class estimates from the votes of all documents how often each voter fires on toxic and
  on other text.  Voters that fire together are tied in a tree, so agreement between relatives counts once.
* The posterior of each document is its soft label.  A linear classifier learns these labels from stems and votes.

Texts are read whole.  Null counts as an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.llm.sampling import chosen, fold
from wxverify.llm.tables import written

WORD = re.compile(r"[^\W\d_]+")

#: Words whose use against a person or a group is an attack, by kind.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid stupidity dumb dumbass imbecile imbeciles fool fools clown clowns cretin halfwit dimwit brainless braindead",
    "contempt": "worthless pathetic loser losers useless failure coward cowards nobody laughable ridiculous pitiful spineless",
    "filth": "trash scum garbage vermin filth filthy disgusting revolting repulsive vile rats maggots cockroaches parasite parasites subhuman",
    "profanity": "fuck fucking fucked fucker shit shitty bullshit bitch bitches bastard bastards asshole assholes crap damn dick prick cunt whore slut piss",
    "hatred": "hate despise loathe exterminate eradicate inferior degenerate degenerates savages deport",
    "violence": "kill murder strangle stab beat rape hang shoot slaughter die burn bleed",
    "german": "idiot trottel dummkopf arschloch scheiße scheiss wichser abschaum versager dreckig schlampe hurensohn missgeburt blödmann vollidiot fresse",
    "french": "idiot imbécile connard connasse salaud salope merde pute crétin abruti ordure débile enculé bouffon minable",
    "spanish": "idiota imbécil estúpido estúpida mierda puta puto cabrón gilipollas basura escoria pendejo asqueroso maldito inútil",
}

#: Turns of phrase, searched in lower case.
PATTERNS = {
    "address": r"you(?:'re| are| were)? (?:all )?(?:such )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|clown|fool|disgrace|joke|pig|liar|scum|trash)s?\b",
    "masked": r"[*#@$!1](?<=\bf[*#@$!]|\bs[*#!1]|\bb[*#!1]|\ba[$*#@])[*#@$!]?(?:k|t|it|tch|ck|s|hole)\b",
}

#: Phrases that silence somebody or wish them away, in lower case.
SILENCING = ("shut up", "shut the", "get lost", "go to hell", "nobody likes you", "kill yourself", "drop dead", "fick dich", "ta gueule", "cállate")

#: The learned list holds at most so many stems.
STEMS = 400
#: A stem is a whole word or its beginning in one of these lengths, the shortest being 4.
STEM_LENGTHS = (4, 5, 6, 7)
LISTS = len(LEXICONS) + 1
#: The learned list votes twice: when it shows at all, and when it recurs.
VOTERS = (*LEXICONS, "learned", "learned, recurring", "silencing", *PATTERNS)
#: Tasks remember what this many words count for, then forget it.
MEMO_WORDS = 50_000
_FIELD = 32
_PATTERNS = [re.compile(p) for p in PATTERNS.values()]
_OF_WORD: dict[str, int] = {}
for _i, _words in enumerate(LEXICONS.values()):
    for _word in _words.split():
        _OF_WORD[_word] = _OF_WORD.get(_word, 0) | 1 << _i * _FIELD


def stems(word: str) -> set[str]:
    """The word and its beginnings."""
    return {word, *(word[:n] for n in STEM_LENGTHS if n < len(word))}


class Voting(dict):
    """What each word adds to the counts of all lists: a number with one field for each list."""

    def __init__(self, learned: frozenset[str]) -> None:
        self.learned = learned
        self.heads = frozenset(stem[:4] for stem in (*learned, *_OF_WORD))

    def listed(self, words: list[str]) -> list[str]:
        """The few words that may be on a list, by their first letters."""
        heads = self.heads
        return [w for w in words if w[:4] in heads]

    def __missing__(self, word: str) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        value = _OF_WORD.get(word, 0) | (not self.learned.isdisjoint(stems(word))) << (LISTS - 1) * _FIELD
        self[word] = value
        return value

    def __call__(self, text: str, listed: list[str], size: int) -> int:
        """The voters that fire, as bits in the order of ``VOTERS``: lists if one word in 150 is on them."""
        total = sum(map(self.__getitem__, listed))
        counts = [total >> i * _FIELD & (1 << _FIELD) - 1 for i in range(LISTS)]
        fired = [n > 0 and n * 150 >= size for n in counts]
        fired.append(counts[-1] > 1 and counts[-1] * 90 >= size)
        fired.append(any(phrase in text for phrase in SILENCING))
        fired.extend(bool(p.search(text)) for p in _PATTERNS)
        return sum(f << i for i, f in enumerate(fired))


def _bits(masks: np.ndarray) -> np.ndarray:
    return masks[:, None] >> np.arange(len(VOTERS)) & 1


def _reading(text: Column, kind: str, reader) -> Column:
    """What ``reader()`` makes of each lower-cased text and the list of its words."""
    types = {"int": pa.int32(), "double": pa.float64(), "array<int>": pa.list_(pa.int32())}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = reader()
        for batch in batches:
            lowered = ((t.as_py() or "").lower() for t in batch)
            yield pa.array([read(t, WORD.findall(t)) for t in lowered], types[kind])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)(text)


@dataclass(frozen=True)
class VoteModel:
    """Chances of vote patterns in toxic and other text.  A voter's chance depends on the class and on one other voter."""

    prior: float
    parent: tuple[int, ...]
    #: Chance to fire, by voter, class and vote of the parent.
    fires: np.ndarray

    def posterior(self, masks: np.ndarray) -> np.ndarray:
        """The probability of toxic text behind each pattern of votes."""
        bits = _bits(masks)
        above = np.where(np.array(self.parent) < 0, 0, bits[:, self.parent])
        log = []
        for toxic in (0, 1):
            chance = self.fires[np.arange(bits.shape[1]), toxic, above]
            log.append(np.log(np.where(bits, chance, 1 - chance)).sum(axis=1))
        odds = log[1] - log[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _tree(bits: np.ndarray, weights: np.ndarray) -> tuple[int, ...]:
    """The parent of each voter (-1: none) in the tree of the strongest ties within the classes.

    ``weights`` has a row for each class.  The strength of a tie is the mutual information given the class.
    """
    n = bits.shape[1]
    strength = np.zeros((n, n))
    total = weights.sum()
    for w in weights:
        share = (w.sum() + 1) / (total + 2)
        one = (w @ bits + 0.5) / (w.sum() + 1)
        both = ((bits * w[:, None]).T @ bits + 0.25) / (w.sum() + 1)
        for a, pa_ in ((1, one), (0, 1 - one)):
            for b, pb in ((1, one), (0, 1 - one)):
                joint = both if a and b else (one[:, None] - both if a else one[None] - both if b else 1 - one[:, None] - one[None] + both)
                joint = np.maximum(joint, 1e-9)
                strength += share * joint * np.log(joint / np.maximum(pa_[:, None] * pb[None], 1e-9))
    parent, joined = [-1] * n, [0]
    while len(joined) < n:
        rest = [i for i in range(n) if i not in joined]
        a, b = max(((a, b) for a in joined for b in rest), key=lambda pair: strength[pair])
        parent[b] = a
        joined.append(b)
    return tuple(parent)


def fit_votes(masks: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 60) -> VoteModel:
    """Expectation maximisation over vote patterns, each with its ``counts`` of documents and a label (-1: none).

    Labels fix the class of the documents that have one.  At first, the more voters fire the likelier is toxic text.
    """
    bits = _bits(masks)
    toxic = np.where(labels >= 0, labels, 1 - 0.5 ** (2.0 * bits.sum(axis=1)))
    model = None
    for step in range(rounds):
        weights = np.array([(1 - toxic) * counts, toxic * counts])
        if step % 20 == 0:
            parent = _tree(bits, weights)
        above = np.where(np.array(parent) < 0, 0, bits[:, parent])
        fires = np.empty((bits.shape[1], 2, 2))
        for c in (0, 1):
            base = (weights[c] @ bits + (0.1, 1)[c]) / (weights[c].sum() + (100, 4)[c])
            for v in (0, 1):
                seen = weights[c][:, None] * (above == v)
                fires[:, c, v] = ((seen * bits).sum(axis=0) + 4 * base) / (seen.sum(axis=0) + 4)
        prior = (weights[1].sum() + 0.5) / (weights.sum() + 10)
        model = VoteModel(float(prior), parent, np.clip(fires, 1e-6, 1 - 1e-6))
        toxic = np.where(labels >= 0, labels, model.posterior(masks))
    return model


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over votes and the share of each stem among the words."""

    votes: np.ndarray
    stems: dict[str, float]
    bias: float

    def reader(self):
        """A function that gives the probability that a lower-cased text is toxic."""
        voting, weights = Voting(frozenset(self.stems)), {}

        def weight(word: str) -> float:
            if word not in weights:
                if len(weights) > MEMO_WORDS:
                    weights.clear()
                weights[word] = sum(self.stems.get(s, 0.0) for s in stems(word))
            return weights[word]

        def score(text: str, words: list[str]) -> float:
            listed = voting.listed(words)
            fired = voting(text, listed, len(words))
            out = self.bias + sum(w for i, w in enumerate(self.votes) if fired >> i & 1) + sum(map(weight, listed)) * 100 / (len(words) + 50)
            return float(1 / (1 + np.exp(-np.clip(out, -30, 30))))

        return score


def _linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one being the bias, by Adam."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = weight / weight.sum()
    w, first, second = (np.zeros(x.shape[1]) for _ in range(3))
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 0)
    for step in range(1, steps + 1):
        slope = x.T @ (weight * (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y)) + ridge * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def _telling_stems(texts: DataFrame) -> list[str]:
    """Stems that toxic texts (``toxic`` 1) use at least eight times as often as others, the most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses, docs = (Counter(), Counter()), Counter()
            for toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = Counter(WORD.findall((text or "").lower()))
                found = Counter()
                for word, n in words.items():
                    for stem in stems(word):
                        found[stem] += n
                uses[toxic].update(found)
                uses[toxic][""] += words.total()
                if toxic:
                    docs.update(found.keys())
            names = list(uses[0].keys() | uses[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[s] for s in names], pa.int64()) for c in (*uses, docs))], ["stem", "other", "toxic", "docs"])

    counted = texts.select("toxic", "text").mapInArrow(count, "stem string, other long, toxic long, docs long")
    sums = written(counted.groupBy("stem").agg(*(F.sum(c).alias(c) for c in ("other", "toxic", "docs"))), "stems")
    size = sums.where("stem = ''").first()
    if not size or not size.toxic or not size.other:
        return []
    often = (F.col("toxic") / size.toxic) >= 8 * (F.col("other") + 1) / size.other
    return [r.stem for r in sums.where((F.col("stem") != "") & (F.col("docs") >= 5) & often).orderBy(F.desc("docs"), "stem").limit(STEMS).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> ToxicityModel | None:
    """Learn from ``docs`` and from those of them that ``labels`` marks ``toxic`` 0 or 1.  None without documents.

    The votes of all documents are counted.  Telling stems are drawn from about ``sample`` labelled documents of each
    class, and the classifier learns from about ``sample`` documents that any voter fires on and as many others.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    of_class = F.when(F.col("toxic") == 1, F.lit(max(1, sizes.get(1, 0)))).otherwise(F.lit(max(1, sizes.get(0, 0))))
    # Samples are small by design, so they go to where the texts are; the texts themselves never move.
    learned = _telling_stems(texts.join(F.broadcast(known.where(chosen(F.col("doc_id"), sample, of_class))), "doc_id"))

    def vote():
        voting = Voting(frozenset(learned))
        return lambda text, words: voting(text, voting.listed(words), len(words))

    voted = written(texts.select("doc_id", _reading(F.col("text"), "int", vote).alias("mask")), "votes")
    patterns = voted.join(known, "doc_id", "left").groupBy("mask", F.coalesce("toxic", F.lit(-1))).count().collect()
    if not patterns:
        return None
    masks, given, counts = (np.array(column) for column in zip(*sorted(patterns)))
    model = fit_votes(masks, given, counts.astype(float))
    silent = float(counts[masks == 0].sum())
    firing = float(counts.sum()) - silent
    share = F.when(F.col("mask") == 0, F.lit(max(1.0, silent))).otherwise(F.lit(max(1.0, firing)))
    place = {stem: i for i, stem in enumerate(learned)}

    def stem_counts():
        return lambda _, words: [len(words), *(place[s] for w in words for s in stems(w) if s in place)]

    sampled = voted.where(chosen(F.col("doc_id"), sample, share)).select("doc_id", "mask").dropDuplicates(["doc_id"])
    picked = texts.join(F.broadcast(sampled), "doc_id").select("mask", _reading(F.col("text"), "array<int>", stem_counts).alias("stems")).collect()
    fired = np.array([r["mask"] for r in picked], np.int64)
    x = np.zeros((len(picked), len(VOTERS) + len(learned)), np.float32)
    x[:, : len(VOTERS)] = _bits(fired)
    for row, r in zip(x, picked):
        row[len(VOTERS) :] = np.bincount(r["stems"][1:], minlength=len(learned)) * 100 / (r["stems"][0] + 50)
    weight = np.where(fired == 0, max(1.0, silent / sample), max(1.0, firing / sample))
    found = _linear(x, model.posterior(fired), weight)
    return ToxicityModel(found[: len(VOTERS)], dict(zip(learned, map(float, found[len(VOTERS) : -1]))), float(found[-1]))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """The probability that each whole text is toxic.  Without a model all get 0."""
    return _reading(text, "double", model.reader) if model else F.lit(0.0)


def held_out_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0, accept: float = 0.5) -> DataFrame:
    """Scores of all documents from a model that hasn't seen fold ``held``; ``predicted`` is 1 from ``accept`` on.

    A repeated ``doc_id`` gives as many rows.  Labels without a document, or with a null one, are not used.
    """
    out = lambda: F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False))
    model = fit_toxicity(docs.where(~out()), labels.where(~out()))
    scored = docs.select("doc_id", out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))
