"""Language identification by the nearest centroid.

A text is a vector of its byte trigrams, weighted by TF-IDF and scaled to length one.  Each language has several
centroids, clustered from a sample of its texts, because one language may be written in quite different ways.  A text
gets the language of the centroid with the highest cosine.  It's rejected if even that one is farther away than texts
of that language are that have about as many different trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.llm.sampling import chosen, fold

#: Trigrams are hashed to so many features.
FEATURES_BITS = 12
FEATURES = 1 << FEATURES_BITS
#: Bands of texts by their number of different trigrams: each reaches to twice that of the one before.
BANDS = FEATURES_BITS + 2
#: Held-out cosines that a band needs for a floor of its own.
TELLING = 20
#: So many trigrams are drawn from sampled texts to see how far away shorter ones are.
SHORTER = (12, 40, 120, 400)
#: ASCII characters that aren't letters all count as a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each feature occurs in the whole text."""
    data = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace").translate(_PLAIN) + b" ", np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(32 - FEATURES_BITS), minlength=FEATURES)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, centroids of length one with their languages, and the lowest cosines accepted by band."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine, and whether the text is rejected: its cosine is below the floor of that language and band."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        if not self.languages:
            return UNKNOWN, 0.0, False
        counts = trigram_counts(text)
        cosines = self.centroids @ self.vectors(counts[None])[0]
        best = int(cosines.argmax())
        score = min(1.0, max(0.0, float(cosines[best])))
        return self.languages[best], score, bool(score < self.floors[best, int(np.count_nonzero(counts)).bit_length()])


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts; summed by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[:-1] += trigram_counts(text.as_py()) > 0
                seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int32()), pa.array(seen)], ["feature", "docs"])

    counted = docs.select("text").mapInArrow(run, "feature int, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))
    sums = np.zeros(FEATURES + 1, np.int64)
    for row in counted.collect():
        sums[row["feature"]] = row["docs"]
    return sums[:-1], int(sums[-1])


def _clusters(vectors: np.ndarray, wanted: int, rounds: int = 12) -> np.ndarray:
    """Centroids of length one, by k-means with cosines; each starts far from those before it."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(wanted, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _floors(model: LanguageModel, counted: np.ndarray, clusters: int, folds: int = 4) -> np.ndarray:
    """The lowest cosine accepted in each band, from texts that the centroids they are compared with haven't seen.

    The limit of a band lies as many times below the lowest hundredth of its cosines as that lies below their median,
    so junk among the texts hardly lowers it.  A band with few texts has the limit of the band before it, as shorter
    texts are farther away.  Most of a text may be quotes or notices unlike the rest of its language, so its floor is
    the limit of texts a quarter as long.
    """
    random = np.random.default_rng(0)
    part = random.permutation(len(counted)) % folds
    cosines = [[] for _ in range(BANDS)]
    for k in range(folds if len(counted) >= TELLING else 0):
        centres = _clusters(model.vectors(counted[part != k]), clusters)
        held = counted[part == k].astype(np.int64)
        total = held.sum(axis=1)
        for size in (None, *SHORTER):
            some = held if size is None else random.binomial(held[total > 2 * size], size / total[total > 2 * size, None])
            for band, cosine in zip(np.count_nonzero(some, axis=1), (model.vectors(some) @ centres.T).max(axis=1)):
                cosines[int(band).bit_length()].append(cosine)
    limits = np.zeros(BANDS)
    for band, found in enumerate(cosines):
        if len(found) >= TELLING:
            low, middle = np.quantile(found, [0.01, 0.5])
            limits[band] = low * low / max(middle, 1e-12)
        elif band:
            limits[band] = limits[band - 1]
    return np.append([0.0, 0.0], limits[:-2])


def fit_languages(docs: DataFrame, clusters: int = 4, sample: int = 400) -> LanguageModel:
    """Learn from ``text`` and ``lang``.

    Document frequencies cover all rows with both.  The centroids of each language come from about ``sample`` of
    its texts, the only rows that reach the driver.  Without usable rows, the model knows no language and rejects only
    texts that are null or have no letter.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel(np.zeros(FEATURES), np.zeros((0, FEATURES)), [], np.zeros((0, BANDS)))
    seen, n = _document_frequencies(known)
    idf = np.log((1 + n) / (1 + seen)) + 0.05

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([np.minimum(trigram_counts(t.as_py()), 65535).astype(np.uint16).tobytes() for t in batch], pa.binary())

    counts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    total = F.element_at(F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]), F.col("lang"))
    rows = known.where(chosen(F.col("doc_id"), sample, total)).select("lang", F.arrow_udf(counts, "binary")("text").alias("c")).collect()
    model = LanguageModel(idf, np.zeros((0, FEATURES)), [], np.zeros((0, BANDS)))
    centroids, languages, floors = [], [], []
    for lang in sorted({r["lang"] for r in rows}):
        counted = np.array([np.frombuffer(c, np.uint16) for c in sorted(r["c"] for r in rows if r["lang"] == lang)], np.float64)
        centres = _clusters(model.vectors(counted), clusters)
        centroids.append(centres)
        languages += [lang] * len(centres)
        floors += [_floors(model, counted, clusters)] * len(centres)
    return LanguageModel(idf, np.vstack(centroids), languages, np.array(floors))


def identified(text: Column, model: LanguageModel) -> Column:
    """``language``, ``score`` (a cosine, 0 to 1) and ``rejected`` of each whole text.

    Texts that are null or have no letter are ``und``, with score 0, and rejected.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.nearest(t.as_py()) for t in batch]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))], ["language", "score", "rejected"]
            )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "language string, score double, rejected boolean")(text)


def held_out_languages(docs: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """Languages of all documents from a model that hasn't seen fold ``held``, so accuracy can be read off that fold."""
    out = F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False))
    model = fit_languages(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")
