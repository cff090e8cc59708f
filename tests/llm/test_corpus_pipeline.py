"""The pipeline's stages on small documents made up for the tests: what each keeps, drops and changes."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starloom.llm import pseudonyms

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, copy string, _found string, row string"
PASSAGE = "Which of the seven rivers named in the old treaty runs north through the marshes before it meets the sea at Varn?"
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "re"], "bb": ["sch", "ung", "ein", "gro", "wald"]}


def prose(rng, lang, words=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Ids 0-39 are clean; 40 and 41 copy 0, 42 leaks the benchmark, 43 has an e-mail address, the rest are no language."""
    rng = random.Random(11)
    texts = [(i, prose(rng, lang), lang if i % 5 else None, ["web", "books", None][i % 3])
             for i, lang in enumerate(["aa", "bb"] * 20)]
    texts += [(40, texts[0][1], "aa", "web"), (41, texts[0][1].upper(), None, "web"),
              (42, f"{prose(rng, 'aa')} {PASSAGE} {prose(rng, 'aa')}", "aa", "books"),
              (43, f"{prose(rng, 'bb')} mira.holt@example.com {prose(rng, 'bb')}", "bb", "web"),
              (44, None, None, None), (45, "", "aa", "web"), (46, "12 34 !!", None, "web"), (47, "一二三 " * 50, None, "web")]
    texts += [texts[7], (None, prose(rng, "aa"), "aa", "web")]
    rows = [(i, t, lang, s, None if t is None else len(t), "own", "own", "own") for i, t, lang, s in texts]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return sorted(r.doc_id if r.doc_id is not None else -1 for r in df.collect())


def test_each_stage_keeps_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = [-1, *range(40)]
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language_id"](spark, docs, corpus)
    assert ids(known) == sorted([*clean, 7, 40, 41, 42, 43]) and known.where("lang is null").count() == 0
    single = stages["near_duplicates"](spark, known, corpus)
    assert ids(single) == sorted([*clean, 42, 43])
    uncontaminated = stages["decontamination"](spark, single, corpus)
    assert ids(uncontaminated) == sorted([*clean, 43])
    private = stages["pseudonyms"](spark, uncontaminated, corpus)
    before = {r.doc_id: r.text for r in uncontaminated.collect()}
    assert [r.doc_id for r in private.collect() if r.text != before[r.doc_id]] == [43]
    for kept in (known, single, uncontaminated, private):
        assert kept.columns == docs.columns and kept.where("_found = 'own' and row = 'own'").count() == kept.count()


def test_foreign_texts_in_latin_letters_are_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    others = [(-1, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", None),
              (-2, "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.", None),
              (-3, "All human beings are born free and equal in dignity and rights.", None)]
    kept = corpus_pipeline.keep_languages(spark, docs.unionByName(spark.createDataFrame(others, docs.schema)), sf001)
    assert [(r.doc_id, r.lang) for r in kept.where("doc_id < 0").collect()] == [(-3, "en")]
    assert kept.count() == docs.where("text rlike '[A-Za-z]'").count() + 1


def test_the_run_mixes_what_the_stages_keep(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in mixed} <= {None, *range(40), 43} and not any("mira.holt" in r.text for r in mixed)
    assert len({(r.doc_id, r["copy"]) for r in mixed}) == len(mixed) > 20 and all(r.n_chars == len(r.text) for r in mixed)


def test_an_empty_corpus_gives_an_empty_mix(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_another_key_gives_other_pseudonyms(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id = 43")
    texts = set()
    for key in ("one", "two"):
        spark.conf.set(pseudonyms.KEY_SETTING, key)
        texts.add(corpus_pipeline.replace_personal_data(spark, docs, corpus).first().text)
    spark.conf.unset(pseudonyms.KEY_SETTING)
    assert len(texts) == 2
