"""The five stages one after the other, over made-up documents."""

import random

import corpus_pipeline

WORDS = {"en": "the river ran down past mill and old stone bridge where children played after school every day",
         "de": "der fluss floss unter der alten brücke hindurch wo kinder nach der schule jeden tag gespielt haben"}


def documents(spark):
    rows, rnd = [], random.Random(6)
    for i in range(60):
        lang = ("en", "de")[i % 2]
        text = " ".join(rnd.choices(WORDS[lang].split(), k=40))
        rows.append((i, text, lang if i % 7 else None, f"s{i % 3}" if i % 5 else None))
    rows += [(100, rows[0][1].upper(), "en", "s0"), (101, rows[1][1] + " noch", "de", "s1")]  # a copy and a near copy
    rows += [(102, None, "en", "s0"), (103, "", None, None), (104, "12345 67890", "en", "s1"), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def run(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, "")
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        if name != "tokens":
            assert docs.columns == columns
        yield name, docs


def test_each_stage_drops_only_what_it_looks_for(spark):
    left = {name: [r.doc_id for r in docs.collect()] for name, docs in run(spark, documents(spark))}
    assert {*range(60)} <= {*left["known_language"]} and not {102, 103, 104} & {*left["known_language"]}
    assert len(left["one_copy"]) == len(set(left["one_copy"])) and len({0, 100} & {*left["one_copy"]}) == 1
    assert {*range(1, 60)} <= {*left["one_version"]} and 101 not in left["one_version"]
    assert {*left["tokens"]} == {*left["weighted_mix"]} <= {*left["one_version"]}


def test_an_empty_table_stays_empty(spark):
    assert [docs.count() for _, docs in run(spark, documents(spark).limit(0))] == [0] * 5


def test_a_corpus_without_labels_is_kept(spark):
    docs = documents(spark).selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang", "source")
    assert corpus_pipeline.known_language(spark, docs, "").count() == docs.count()
