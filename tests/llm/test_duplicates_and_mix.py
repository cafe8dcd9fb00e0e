"""Exact and near duplicates, and the source mix, against direct readings of their rules."""

import hashlib
import itertools
import re
from collections import defaultdict

import pytest

from tillroll.llm import exact_dedup, mixing, similar
from tillroll.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, row string"
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()


def made_up(spark):
    # Made-up documents: nulls, empty and very long texts, copies, repeated rows and ids, and columns with clashing names.
    base = " ".join(WORDS)
    near = [" ".join(WORDS[:i] + ["new"] + WORDS[i + 1:]) for i in (0, 14)]
    texts = [base, base.upper(), near[0], near[1], None, "", " \t\n", "É a", "é a", "One two", "one  two", "w " * 50_000,
             base + " and more", "x y z " * 9]
    rows = [(i, t, "en", ["b", "a", None][i % 3], "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] + [(None, "no id", None, "a", None, None)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(spark):
    docs = made_up(spark)
    rows = docs.select("doc_id", "text").collect()
    ids, sizes = defaultdict(list), defaultdict(int)
    for i, text in rows:
        sizes[lower(text)] += 1
        ids[lower(text)] += [i] if i is not None else []
    got = exact_dedup.mark_copies(docs).collect()
    want = sorted(((i, max(ids[lower(t)], default=None), sizes[lower(t)], hashlib.sha256(lower(t).encode()).hexdigest())
                   for i, t in rows), key=str)
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) == want
    assert sum(r["kept"] for r in got) == len(sizes)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(map(lower, (r["text"] for r in left.collect()))) == sorted(sizes)
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 60), (2, 50)])
def test_near_duplicates(spark, n, percent):
    docs = made_up(spark).dropDuplicates(["doc_id"])
    sets = {i: shingles(t, n) for i, t in docs.select("doc_id", "text").collect()}
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sorted(i for i in sets if i is not None), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r[0]: tuple(r[1:]) for r in similar.near_duplicates(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), root[i], links[i]) for i in sets}


def test_a_cluster_of_many_blocks_is_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 4)
    rows = [(i, " ".join(WORDS + [f"w{i}"]), None, None, None, None) for i in range(30)]
    got = similar.near_duplicates(spark.createDataFrame(rows, SCHEMA), 1, 80).collect()
    assert {(r["component_id"], r["n_links"]) for r in got} == {(0, 29)}


def test_near_duplicates_of_nothing(spark):
    docs = made_up(spark)
    assert similar.near_duplicates(docs.limit(0)).count() == 0
    assert similar.drop_near_duplicates(docs).columns == docs.columns


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {tuple(r) for r in components(links).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, (i * 37) % 90) for i in range(400)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.cyclic_weights(sizes, (5, 2, 1))
    assert {r[0]: r[1] for r in weights.collect()} == {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2}
    got = mixing.mix(sizes, weights).collect()
    total, taken, plan = sum(r[2] for r in rows), defaultdict(int), {}
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2
        taken[r["source"]] += r["taken"]
        plan[r["source"]] = r["target"], r["source_size"]
    assert len(got) == len(rows) and abs(sum(t for t, _ in plan.values()) - 1.5 * total) < 1e-6
    assert all(t <= 2 * s + 1e-6 and abs(taken[k] - t) <= 5 for k, (t, s) in plan.items())
    # sources below twice their size share by weight
    level = {round(t / {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2}[k], 6) for k, (t, s) in plan.items() if t < 2 * s - 1e-6}
    assert len(level) == 1
    assert sorted(map(str, mixing.mix(sizes, weights).collect())) == sorted(map(str, got))


def test_a_dominant_document_does_not_end_the_sample(spark):
    # 12 sources of 50 documents, one of which has about a fifth of the words
    rows = [(100 * s + i, f"s{s:02}", 1200 if i == 0 else 60 + (i * 37 + s) % 50) for s in range(12) for i in range(50)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.cyclic_weights(sizes, (1,))
    got = mixing.mix(sizes, weights, share=0.5).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(got) == 12 and max(abs(r["sum(taken)"] - r["max(target)"]) for r in got) <= 60


def test_mix_of_odd_documents(spark):
    docs = made_up(spark)
    sizes = mixing.document_sizes(docs)
    mixed = mixing.mix(sizes, mixing.cyclic_weights(sizes, (5, 2, 1)))
    assert mixed.count() == docs.count()
    assert mixing.repeat_documents(docs, mixed).columns == docs.columns
    for few in (sizes.limit(0), sizes.where("size = 0")):
        assert [r["taken"] for r in mixing.mix(few, mixing.cyclic_weights(few, (1,))).collect()] == [0] * few.count()
