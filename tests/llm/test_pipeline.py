"""The corpus pipeline on a small table of documents made up here."""

from __future__ import annotations

import corpus_pipeline
from landlens.session import fresh_dir

WORDS = {"en": "the house on the hill has a red door and a small garden", "de": "das haus auf dem berg hat eine rote tür und einen kleinen garten"}


def test_every_stage_takes_effect(spark):
    rows = [(i, f"{WORDS[lang]} number {i} " * 3 + f"end{i} " * 9, lang, "ab"[i % 2], 1) for i in range(40) for lang in [["en", "de"][i % 2]]]
    copy, personal = rows[0][1], WORDS["en"] + " write to someone@mail.example today, or better tomorrow"
    rows += [(100, copy, "en", "a", 1), (101, personal, "en", "b", 1), (102, "123 456", "en", "a", 1), (103, None, None, None, None), (104, "", "de", "b", 0)]
    tables = fresh_dir(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tables}/documents.parquet")

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["language"]) == {*range(40), 100, 101}
    assert set(left["near_duplicates"]) == {*range(40), 101}
    assert "someone@mail.example" not in left["personal_data"][101] and left["personal_data"][5] == rows[5][1]
    assert set(left["mixing"]) <= set(left["personal_data"])

    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {p.doc_id for p in pieces} == set(left["mixing"])
    assert all(len(p.token_ids) == 4 * p.length for p in pieces)
