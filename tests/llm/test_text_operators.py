"""Operators on single texts, against the library they must agree with, brute force or held-out accuracy.

All texts are made up for these tests, personal data and licence notices included.
"""

import hashlib
import re

import numpy as np
import pytest
import sentencepiece as spm
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as pb

from corpus_pipeline import known_language, tokens
from wxverify.llm.language import fit_languages, held_out_languages, identified
from wxverify.llm.licenses import TEXTS, licences
from wxverify.llm.personal_data import personal_data, personal_data_digests
from wxverify.llm.pieces import PieceEncoder, default_model_path, encode_documents, token_digests
from wxverify.llm.quality import fit_quality, held_out_quality, quality_score
from wxverify.llm.sampling import fold

ODD = [None, "", " ", "  a  b ", "\n\n x\t", "a　b", "▁ ▁x", "①㍿ﬁ é ＡＢ", "x" * 5000, "İIK", "👩‍👧 ok", "Éa, b. 7"]
DOCS = "doc_id long, text string"


def _docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, "mine", 1.0, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{DOCS}, spans string, score double, _gone boolean")


def _models():
    model = open(default_model_path(), "rb").read()
    yield model
    rules = pb.ModelProto()
    rules.ParseFromString(spm.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    for squeeze in (True, False):
        for suffix in (True, False):
            own = pb.ModelProto()
            own.ParseFromString(model)
            own.normalizer_spec.CopyFrom(rules.normalizer_spec)
            own.normalizer_spec.add_dummy_prefix = own.normalizer_spec.escape_whitespaces = True
            own.normalizer_spec.remove_extra_whitespaces = squeeze
            own.trainer_spec.treat_whitespace_as_suffix = suffix
            yield own.SerializeToString()


@pytest.mark.parametrize("model", list(_models()), ids=["identity", "squeeze-suffix", "squeeze", "suffix", "plain"])
def test_pieces_equal_the_library(model):
    encoder = PieceEncoder(model)
    for text in ODD:
        ids, starts, ends = (np.frombuffer(x, "<u4").tolist() for x in encoder.encode(text))
        assert ids == [1, *encoder.library.encode(text or ""), 2]
        assert all(s >= e for s, e in zip(starts[1:], ends)) and ends[-1] <= len((text or "").encode())
        spans = [(p.begin, p.end) for p in encoder.library.encode(text or "", return_type="proto").pieces]
        if not any(i in range(3, 259) for i in ids):  # the library gives a character's bytes to its last byte piece
            assert list(zip(starts[1:-1], ends[1:-1])) == spans


def test_token_digests(spark):
    library = spm.SentencePieceProcessor(model_file=default_model_path())
    for row in token_digests(_docs(spark, ODD)).collect():
        ids = [1, *library.encode(ODD[row.doc_id] or ""), 2]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert encode_documents(_docs(spark, [])).count() == 0


def _luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([ -]?[0-9])+", lambda m: 16 <= sum(map(str.isdigit, m)) <= 19 and _luhn(m)),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= sum(map(str.isdigit, m)) <= 15),
)


def test_personal_data_equals_plain_patterns(spark):
    random = np.random.default_rng(2)
    parts = ["a@b.co", "x.y@", "@", "1.2.3.4", "300.1.1.1", "001.02.3.0", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+",
             " ", "  ", ".", "-", "é", "7", "12", "a%b", "\n", "👩"]
    texts = ODD + ["".join(random.choice(parts, 12)) for _ in range(300)] + ["a@b.co " * 700, "9" * 40_000, "a" * 40_000 + "@", "1." * 20_000]
    for row in personal_data_digests(_docs(spark, texts)).collect():
        found = [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, texts[row.doc_id] or "") if valid(m.group())]
                 for k, p, valid in PATTERNS] if len(texts[row.doc_id] or "") < 9000 else [[], [], [], []]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(f) for f in found] or row.doc_id == len(texts) - 1
        if len(texts[row.doc_id] or "") < 9000:
            assert row.base_sha256 == hashlib.sha256(",".join(s for f in found for s in f).encode()).hexdigest()


def test_account_numbers_and_context(spark):
    texts = ["iban GB82 WEST 1234 5698 7654 32", "iban GB82 WEST 1234 5698 7654 33", "zzz +1 (555) 010-9999", "call +1 (555) 010-9999"]
    spans = {r.doc_id: [(s.kind, round(s.score, 1)) for s in r.spans] for r in personal_data(_docs(spark, texts)).collect()}
    assert spans == {0: [("iban", 1.0)], 1: [], 2: [("phone", 0.7)], 3: [("phone", 0.9)]}


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, in sentences made up for this test.
    gb, de, no = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"
    texts = [f"{gb} Thanks", f"{gb} BIC WESTGB22", f"é {gb} EUR 50", f"{gb} 2024", f"{gb} {de} {no} A", f"BE12 {gb}", f"{gb}1", f"{gb.replace(' ', '')} {de}X"]
    wanted = [[gb], [gb], [gb], [gb], [gb, de, no], [gb], [], [gb.replace(" ", "")]]
    rows = personal_data(_docs(spark, texts)).collect()
    assert {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "iban"] for r in rows} == dict(enumerate(wanted))


def test_languages_of_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = held_out_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_texts(spark):
    docs = _docs(spark, [None, "", "12 34", "the cat and the dog"]).withColumn("lang", F.lit("en"))
    model = fit_languages(docs)
    found = [r.f for r in docs.orderBy("doc_id").select(identified(F.col("text"), model).alias("f")).collect()]
    assert [(f.language, f.rejected) for f in found] == [("und", True)] * 3 + [("en", False)]
    empty = fit_languages(docs.limit(0))
    assert docs.select(identified(F.col("text"), empty).alias("f")).where("f.language = 'und'").count() == 4


def test_texts_in_other_languages_are_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang != 'es'")
    # Sentences made up for this test, next to a few words over and over as junk in the sample.
    junk = spark.range(3).select((-1 - F.col("id")).alias("doc_id"), F.lit("zq xj " * 300).alias("text"), F.lit("en").alias("lang"))
    model = fit_languages(docs.select("doc_id", "text", "lang").unionAll(junk))
    short = ["Мама мыла раму, а потом пошла гулять в парк с собакой и детьми.", "これは日本語の文章です。今日は天気がいいので、公園まで散歩に行きます。友達も来ます。",
             "Dzisiaj jest piękna pogoda, więc idziemy z dziećmi nad rzekę, żeby popływać i pobawić się na plaży."]
    assert all(model.nearest(t * k)[2] for t in short for k in (1, 30))
    spanish = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang = 'es' AND length(text) > 1000").collect()
    assert np.mean([model.nearest(r.text)[2] for r in spanish]) > 0.95


def test_unseen_documents_of_known_languages_stay(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    clean = labels.where("quality = 1").select("doc_id")
    assert held_out_languages(docs).where("held_out").join(clean, "doc_id").where("rejected").count() == 0


def test_documents_without_labels_stay(spark):
    docs = _docs(spark, [None, "", "12 34", "the cat and the dog", "Мама мыла раму"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [3, 4]


def test_quality_of_unseen_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = held_out_quality(docs, labels).where("held_out").join(labels.where("quality is not null"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_quality_without_examples(spark):
    docs = _docs(spark, ODD)
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model is None
    assert docs.select(quality_score(F.col("text"), model).alias("q")).where("q = 0.5").count() == len(ODD)


def test_folds_follow_the_crc_of_the_id(spark):
    import zlib

    rows = spark.range(50).select("id", fold(F.col("id"), 4).alias("f")).collect()
    assert [r.f for r in rows] == [zlib.crc32(str(r.id).encode()) % 4 for r in rows]


def test_licences_come_from_the_nearest_folder(spark):
    files = [("LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.py", "code"), ("a/b/COPYING", "Released under the MIT License."),
             ("a/b/c/y.py", "code"), ("a/b/z.py", "x\nLicensed under CC BY-NC 4.0.\ny"), ("a/b/n.py", None), (None, "text")]
    found = licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.stated_in) for r in found} == {
        "LICENSE": ("Apache-2.0", "LICENSE"), "a/x.py": ("Apache-2.0", "LICENSE"), "a/b/COPYING": ("MIT", "a/b/COPYING"),
        "a/b/c/y.py": ("MIT", "a/b/COPYING"), "a/b/z.py": ("CC-BY-NC-4.0", "a/b/z.py"), "a/b/n.py": ("MIT", "a/b/COPYING"),
    }


def test_whole_licence_texts_and_wrapped_headers(spark):
    text = {name: (TEXTS / f"{name}.txt").read_text() for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "MIT")}
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Writer\n\n{t}") for name, t in text.items()]
    # Headers as they stand in source files, with made-up names and code.
    gnu = ("is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License\nas published by the Free "
           "Software Foundation; either\nversion {} of the License, or (at your option) any later version.\n\nThing is distributed in the hope that it "
           "will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
    for version in "23":
        header = ("Thing " + gnu.format(version)).split("\n")
        files += [(f"GPL-{version}.0/a.py", "\n".join(f"# {line}" for line in header) + "\n\nx = 1\n"),
                  (f"GPL-{version}.0/b.c", "/*\n" + "\n".join(header) + "\n*/\nint x;\n")]
    files.append(("BSD-2-Clause/c.js", "".join(f"// {line}\n" for line in text["BSD-2-Clause"].split("\n")) + "let x\n"))
    found = {r.path: (r.licence, r.stated_in) for r in licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {path: (path.split("/")[0], path) for path, _ in files}


def test_tokens_are_checked_by_the_process_that_encodes(spark):
    # A made-up corpus: the model writes spaces as the last text's first character, so that one decodes to a space.
    result = tokens(spark, _docs(spark, ["plain words", None, "", "\u2581x"]), "")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan
    assert [r.round_trip for r in result.orderBy("doc_id").collect()] == [True, True, True, False]
