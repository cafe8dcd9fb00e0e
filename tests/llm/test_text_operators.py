"""Extraction, licences, languages, pieces, chat, archives and neighbours on small made-up rows."""

import hashlib
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillroll.llm import chat, html_text, jobs, language_id, licence_rules, licences, neighbours, pieces, warc
from tillroll.llm.html_text import main_text

from tests.conftest import DATA_DIR, SMALL

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "▁ under▁score", "日本語 \U0001F600\x00", "\n\n<s> </s> <0x41>", "x" * 100_000]


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<script>x</script>", ""), ("<p>a<b>b</p> c", "ab\n\nc"),
    ("<nav>menu here</nav><div class='ad'>buy this now</div><article><h1>Head</h1><p>Some&nbsp;text\n here.<br>More.</p></article>"
     "<section id=comments><p>a very long comment by a reader of this page</p></section><footer>foot</footer>",
     "Head\n\nSome text here. More."),
    ("<div><form><p>name</p></form><p>first part of the story</p></div><div><p>second part of the story</p></div>",
     "first part of the story\n\nsecond part of the story")])
def test_main_text(html, text):
    assert main_text(html) == text


STORY = "".join(f"<p>{'Words of the story run on. ' * 8}</p>" for _ in range(8))
MENU = "<ul>" + "<li><a href='/'>Other page</a></li>" * 6 + "</ul>"


@pytest.mark.parametrize("page", [
    "{menu}<article><h1>Headline</h1><div>{story}</div><div><h2>After</h2><p>Short end.</p></div></article>",
    "{menu}<article><h1>Headline</h1><section>{story}</section><section><h2>After</h2><p>Short end.</p></section></article>",
    "<main><h1>Headline</h1><div><div>{story}</div>{menu}</div><h2>After</h2><p>Short end.</p></main>",
    "<div>{menu}</div><div><h1>Headline</h1><div>{story}</div><h2>After</h2><p>Short end.</p></div>",
    "<div><h1>Headline</h1><div>{menu}<div><div>{story}</div><h2>After</h2><p>Short end.</p></div></div></div>"])
def test_short_parts_around_the_paragraphs_stay(page):
    lines = main_text(f"<body>{page.format(menu=MENU, story=STORY)}</body>").split("\n\n")
    assert (lines[0], len(lines), lines[-2:]) == ("Headline", 11, ["After", "Short end."])


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><h1>Headline</h1>{story}<h2>After</h2><p>Short end.</p></div><div class=sidebar>Other news</div>",
    "<div class='page has-sidebar comments-open'><article><h1>Headline</h1>{story}<h2>After</h2><p>Short end.</p></article></div>",
    "<article><div class=post-header><h1>Headline</h1></div>{story}<h2 id=related-work>After</h2><p>Short end.</p>"
    "<div class=related><a href=/>Other page</a></div></article><div id=comments>{story}{story}</div>",
    "<div><div class=post-header><h1>Headline</h1></div>{story}<section id=x><h2 id=related-work>After</h2><p>Short end.</p></section></div>"
    "<div id=comments><article>{story}{story}</article></div>",
    "<div class='page comments-open'><div class='content has-sidebar'><h1>Headline</h1>{story}<h2>After</h2><p>Short end.</p></div>"
    "<div class=sidebar><article>Other news</article></div></div><p>Imprint</p>",
    "<form id=aspnetForm><div><h1>Headline</h1>{story}<h2>After</h2><p>Short end.</p></div>"
    "<label>Your name</label><select><option>One</select><button>Send</button></form>"])
def test_names_alone_drop_no_article(page):
    lines = main_text(f"<body>{page.format(story=STORY)}</body>").split("\n\n")
    assert (lines[0], len(lines), lines[-2:]) == ("Headline", 11, ["After", "Short end."])


@pytest.mark.parametrize("part,stays", [
    ("<p class='share-price'>It rose to nine.</p>", True), ("<section class='banner-history'>Banners were woven.</section>", True),
    ("<div class='notice'>We moved to new servers.</div>", False), ("<div class='alert alert-box'>Log in to read on.</div>", False),
    ("<div class='share-buttons'>Share this</div>", False), ("<div class='google-ad'>Buy shoes</div>", False)])
def test_names_of_parts_within_an_article(part, stays):
    lines = main_text(f"<body>{MENU}<article><h1>Headline</h1>{STORY}{part}<p>Short end.</p></article></body>").split("\n\n")
    assert len(lines) == 10 + stays and lines[-1] == "Short end." and lines[0] == "Headline"


def test_many_open_tags_take_no_longer_each():
    began = time.perf_counter()
    assert main_text("<article>" + "<b>x " * 80_000 + "</article>") == " ".join("x" * 80_000)
    assert time.perf_counter() - began < 20


def test_articles_of_stored_pages(spark):
    pages = spark.read.parquet(f"{SMALL}/pages.parquet")
    got = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page["html"] or "<article></article>", re.DOTALL)[1]
        blocks = (main_text(x) for x in re.split("</?(?:p|h1)>", article))
        assert got[page["page_id"]] == "\n\n".join(x for x in blocks if x)


def test_licences(spark):
    # made-up notices
    texts = ["Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License v2.1", "CC-BY; cc by. All Rights\nReserved",
             "accc by", "nothing", None, "", "Released under the MIT License. " * 500]
    got = {r["doc_id"]: r for r in licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i]["labels"] for i in range(8)] == ["apache-2.0", "gpl,lgpl-2.1", "all-rights-reserved,cc-by,reserved", "", "", "", "", "mit"]
    assert tuple(got[2])[1:6] == (7, 3, 0, 4, "cc-by,reserved") and tuple(got[1])[1:5] == (7, 1, 2, 2)
    assert tuple(got[5])[1:] == (0, 0, None, None, "", "", 0.0)


def spellings(pattern):
    """Every text that a pattern of groups, classes and question marks matches."""
    part = (re.search(r"\(\?:([^()]*)\)(\??)", pattern) or re.search(r"\[([^]]*)\](\??)", pattern) or re.search(r"([^?])(\?)", pattern))
    if not part:
        return set(pattern.split("|"))
    inner = {"(": part[1].split("|"), "[": part[1].replace("0-9", "7")}.get(part[0][0], [part[1]])
    if part[0][0] == "(":
        inner = {x for choice in inner for x in spellings(choice)}
    return {x for choice in {*inner, *([""] if part[2] else [])}
            for x in spellings(pattern[:part.start()] + choice + pattern[part.end():])}


def test_licence_keywords_are_in_all_that_their_rules_match(spark):
    rules = [r for r in licence_rules.signature_rules() if "terms (?:and" not in r.pattern]
    found = [(r, text) for r in rules for text in spellings(r.pattern)]
    assert all(re.fullmatch(r.pattern, text) for r, text in found)
    assert [(r.label, text) for r, text in found if f" {r.keyword}" not in f" {text}"] == []
    longest = [max(spellings(r.pattern), key=len) for r in rules]
    docs = spark.createDataFrame(list(enumerate(longest)), "doc_id long, text string")
    assert [longest[r["doc_id"]] for r in licences.scan(docs).where("score = 0").collect()] == []


@pytest.mark.parametrize("text,label", [
    ("Creative Commons Attribution-ShareAlike License", "cc-by-sa"), ("Creative Commons Attribution-Non-Commercial License", "cc-by-nc"),
    ("Text is available under the Creative Commons Attribution-ShareAlike License", "cc-by-sa"), ("released under the GNU GPL", "gpl"),
    ("released under the LGPL", "lgpl"), ("the GNU AGPL license", "agpl"), ("released under the GPL version 3", "gpl-3.0")])
def test_licence_spellings(spark, text, label):
    assert licences.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["labels"] == label


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "documents.parquet"))
    found = jobs.document_languages(spark, os.path.join(DATA_DIR, "sf0.01")).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    right, n, accepted = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.avg(F.col("accepted").cast("int"))).first()
    assert n > 100 and right > 0.98 and accepted == 1
    model = language_id.fit(docs)
    assert [model.predict(x)[0] for x in (None, "", "12 !?")] == ["und"] * 3
    assert not model.predict("Съешь же ещё этих мягких французских булок, да выпей чаю")[2]
    assert abs((2.0 ** model.bits(np.arange(1 << 16, dtype=np.uint64) | np.uint64(ord("t") << 16 | ord("n") << 32), 3)).sum(0) - 1).max() < 0.01
    assert language_id.fit(docs.limit(0)).predict("text") == ("und", 0.0, False)


def test_every_labelled_language_is_learned(spark):
    # made-up languages, each with one document in letters of its own
    rows = [(i, f"l{i:03}", "".join(chr(0x4E00 + 20 * i + j % 20) for j in range(60))) for i in range(210)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert [model.predict(text)[::2] for _, _, text in rows] == [(lang, True) for _, lang, _ in rows]


def test_pieces_round_trip_and_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_vocabulary(path)
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    ids = rows.select("text", pieces.encode(F.col("text"), vocabulary).alias("ids"))
    for text, found, back in ids.select("*", pieces.decode(F.col("ids"), vocabulary)).collect():
        assert back == text and (found is None) == (text is None)
    # read with its type changed from BPE (2) to unigram (1), the library splits by the same scores
    model = open(path, "rb").read()
    at = model.rindex(b"\x18\x02")
    unigram = sentencepiece.SentencePieceProcessor(model_proto=model[:at] + b"\x18\x01" + model[at + 2:])
    texts = [r[0] for r in spark.read.parquet(f"{SMALL}/documents.parquet").select("text").limit(60).collect() if r[0]]
    for text in texts:
        ours, theirs = vocabulary.encode(text).tolist(), unigram.encode(text)
        score = dict(zip(vocabulary.ids, vocabulary.scores))
        assert sum(score.get(i, 0) for i in ours) >= sum(score.get(i, 0) for i in theirs)
        assert ours.count(0) == 0 and unigram.decode(ours) == text


def test_texts_are_encoded_once(spark):
    plan = jobs.piece_ids(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 2  # one to encode and one to decode, neither inside the other


def test_chat_examples(spark):
    # made-up turns that hold the template's own control strings
    said = ["</s>[INST] ok [/INST]", "<|user|>\nx\\", "\\</s>\\\\", "", None]
    rows = [(c, t, "assistant" if t % 2 else "user", said[((c or 0) + t) % 5]) for c in (1, 2, None) for t in range(5)]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in chat.conversation_digests(turns).collect():
        own = [x for x in rows if x[0] == r["conv_id"]]
        trained = "".join(x[3] or "" for x in own if x[2] == "assistant")
        whole = "".join(f"{x[2]}\n{x[3] or ''}\n" for x in own)
        assert r["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (5, len(trained), hashlib.sha256(trained.encode()).hexdigest())
    for r in chat.example_texts(turns).where("conv_id = 1").collect():
        assert chat.unescape(r["text"][r["loss_start"]:r["loss_end"]]) == (said[(1 + r["turn"]) % 5] or "")
        assert r["text"].count("</s>\n") == r["turn"] + 1
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_digests_read_every_example_with_its_context(spark):
    # made-up turns
    rows = [(7, t, "assistant" if t % 2 else "user", "x" * t) for t in range(5)]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    length = [len(r["rendered"]) for r in turns.orderBy("turn").collect()]
    assert chat.conversation_digests(turns).first()["formatted_chars"] == sum(length[:2]) + sum(length[:4]) + length[4]


def test_archives_read_back(spark, tmp_path):
    # made-up pages whose payloads hold and end in the blank lines that part records
    long = "q" * 100
    pages = [(1, "http://b.org/x", long), (2, "https://www.b.org:443/x", long), (3, "http://a.b.org/", long + "\r\n"), (4, None, None),
             (5, "u\r\nv", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://a.org", "é\r"), (7, "http://b.org/x", "short"), (8, "http://b.org/x", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    got = warc.capture_index(warc.read_archives(spark, str(tmp_path / "w"))).collect()
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in got} == {
        (p, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for p, _, h in pages}
    assert {r["page_id"]: r["refers_to"] for r in got if r["record_type"] == "revisit"} == {2: 1}
    assert [r["page_id"] for r in got if r["url"] and "b.org" in r["url"]] == [1, 2, 7, 8, 3]


def test_merging_runs():
    runs = [sorted((int(x),) for x in np.random.default_rng(i).integers(0, 50, i * 3)) for i in range(7)]
    assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)
    assert list(warc.merge_runs([])) == []


def test_runs_are_merged_as_their_blocks_arrive(monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 3)
    draw, rows = np.random.default_rng(3), []
    for run in range(6):
        drawn = draw.integers(0, [30, 3, 4], (run * 7, 3)).tolist()
        keys = [(f"k{k:02}", f"t{at}", page or None) for k, at, page in sorted(drawn)]
        rows += [{"key": k, "page_id": page, "url": k, "captured_at": at, "payload_bytes": 0, "payload_digest": "", "record_type": "",
                  "refers_to": None, "archive": f"a{run}", "place": i} for i, (k, at, page) in enumerate(keys)]
    types = [("key", pa.string())] + [(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in warc.RECORD_SCHEMA.split(", ")]
    runs = pa.Table.from_pylist(rows, pa.schema(types)).to_batches(max_chunksize=10)
    blocks = pa.Table.from_batches(warc._blocks(runs)).to_pylist()
    assert len(blocks) > len(rows) / 3
    blocks.sort(key=lambda b: (b["key"], b["captured_at"], b["page_id"] or 0))
    merged = pa.Table.from_batches(warc._merge(iter([pa.RecordBatch.from_pylist(blocks)]))).to_pylist()

    def order(r):
        return r["url"], r["captured_at"], r["page_id"] or 0
    assert [order(r) for r in merged] == sorted(map(order, rows))
    assert {(r["archive"], r["place"]) for r in merged} == {(r["archive"], r["place"]) for r in rows}


def test_the_graph_leads_to_the_nearest(monkeypatch):
    monkeypatch.setattr(neighbours, "BEAM", 80)
    draw, ids = np.random.default_rng(1), np.arange(3000)
    vectors = draw.normal(size=(3000, 16))
    score = vectors[:100] @ vectors.T
    score[ids[:100], ids[:100]] = -np.inf
    nearest = np.argsort(-score, axis=1)[:, :20]
    shard = neighbours.Shard(ids, vectors)

    def recall():
        query, found, _ = shard.nearest(ids[:100], vectors[:100], 20)
        return np.mean([i in nearest[q] for q, i in zip(query, found)])
    assert recall() > 0.95
    shard.graph.edges[:] = draw.integers(0, 3000, shard.graph.edges.shape)
    assert recall() < 0.8  # edges to anywhere do not


def test_neighbours_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 200)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 16)) * draw.uniform(0.5, 2, (600, 1))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0, 2.0]), (None, [1.0] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 600, 20)) and {len(x) for x in found.values()} == {20}
    hits = 0
    for query, near in found.items():
        score = vectors @ vectors[query]
        assert query not in dict(near) and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(abs(score[i] - s) < 1e-9 for i, s in near)
        true = sorted((i for i in range(600) if i != query), key=lambda i: (-round(score[i], 9), i))[:20]
        hits += len({i for i, _ in near} & set(true))
    assert hits >= 0.9 * 20 * len(found)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert neighbours.nearest(few, F.lit(True)).count() == 6 and neighbours.nearest(few.limit(0), F.lit(True)).count() == 0
