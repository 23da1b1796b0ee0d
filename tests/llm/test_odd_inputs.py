"""Odd rows: letters that change with their neighbours, hosts with a final dot, clashing columns, repeated ids, no rows.

All texts here are made up for the test.
"""

import datetime as dt

import corpus_pipeline
from wxverify.llm.contamination import benchmark_matches, contamination
from wxverify.llm.language import fit_languages, identified
from wxverify.llm.licenses import licences
from wxverify.llm.line_dedup import without_repeated_lines
from wxverify.llm.personal_data import personal_data_digests
from wxverify.llm.quality import held_out_quality
from wxverify.llm.url_filter import filtered_captures

DAY = dt.datetime(2026, 1, 1)


def test_capital_letters_whose_small_form_depends_on_neighbours(spark):
    docs = spark.createDataFrame([(1, "a ΟΔΟΣ.b c"), (1, "no"), (2, "a b x ΟΔΟΣ c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a ΟΔΟΣ b c")], "item_id string, text string")
    assert sorted((r.doc_id, r.n_hit) for r in contamination(docs, items).collect()) == [(1, 0), (1, 4), (2, 0)]
    near = benchmark_matches(docs.where("doc_id = 2"), items, slop=2).first().matches
    assert near and not any(m.exact for m in near)
    assert contamination(docs.limit(0), items).count() == 0


def test_signs_that_are_not_letters_have_no_language(spark):
    docs = spark.createDataFrame([(i, "the weather was fine", "en") for i in range(30)], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    odd = spark.createDataFrame([(t,) for t in ("½", "①", "²", "Ⅷ", "", None)], "text string")
    assert {r.s.language for r in odd.select(identified(odd["text"], model).alias("s")).collect()} == {"und"}


def test_host_with_a_final_dot_is_the_same_host(spark):
    pages = spark.createDataFrame([(1, "https://bad.example./a", DAY), (2, "https://x.BAD.example/", DAY), (3, "https://good.example", DAY), (4, None, DAY), (4, "https://bad.example", None)], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([("bad.example.", "spam", True, DAY), ("bad.example", "spam", True, DAY)], "host string, category string, listed boolean, at timestamp")
    assert sorted((r.page_id, r.listed) for r in filtered_captures(pages, entries).collect()) == [(1, True), (2, True), (3, False), (4, False), (4, False)]
    assert filtered_captures(pages.limit(0), entries).count() == 0
    assert filtered_captures(pages, entries.limit(0)).where("listed").count() == 0


def test_comments_that_never_end(spark):
    files = spark.createDataFrame([("a/b.c", "/* open\n" * 200_000 + "license"), ("a/LICENSE", "Licensed under the Apache License, Version 2.0")], "path string, text string")
    assert {r.path: r.licence for r in licences(files).collect()} == {"a/b.c": "Apache-2.0", "a/LICENSE": "Apache-2.0"}
    assert licences(files.limit(0)).count() == 0


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data_digests(none).count() == 0
    assert held_out_quality(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_pipeline_keeps_clean_documents_and_all_columns(spark, scratch):
    line = "This same long line stands in a good many documents of the corpus."
    said = [" ".join(f"{w}{'abcdefgh'[(i * k + i // 8) % 8]}" for k, w in enumerate("the weather of this day was fine and warm in most parts".split())) for i in range(40)]
    question = "which of these thirteen or more words would nobody ever write in this order by chance"
    rows = [(i, f"{said[i]}\n{line}") for i in range(30)] + [(50, said[0]), (51, None), (52, "①②"), (53, question), (30, said[30]), (30, said[30])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, found int, dropped int, _found string, _dropped string"
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 2, 3, "x", "y") for i, t in rows], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    result = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in result}
    assert not ids & {50, 51, 52, 53} and {0, 29, 30} <= ids
    assert all(r.round_trip for r in result)
    assert without_repeated_lines(docs).where(f"contains(text, '{line}')").count() == 1


def test_pipeline_without_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
