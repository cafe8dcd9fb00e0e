"""How text filters interact: what each one removes in every order they can run in.

A filter that runs late looks harmless when the ones before it have removed its
catch already. So all failures of a document are found first, as a set of
filter letters, and the orders are worked out from the counts of those sets.

Whether a text repeats an earlier one is found with tries. Texts are dealt to
ranges of their beginnings, each range is put into one compressed trie with the
smallest id at the end of every text, and a document whose id is not there is a
repeat. Each task folds its own copies before the texts move, so a text that
fills a third of the corpus reaches its range once per task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_trie import NODE_BYTES, TextTrie

FEW_WORDS, REPEATED_WORDS, CAPITALS, SYMBOLS, COPY = FILTERS = "ABCDE"
# memory of a range's trie
TRIE_BYTES = 64 << 20
# texts looked at to place one boundary between two ranges
SAMPLES = 8
BEGINNING = 50


def _boundaries(keys: DataFrame, ranges: int, texts: int) -> list[str]:
    """Where the ranges begin. Only the balance of the tasks depends on the sample, never a result.

    A boundary is as short as parts the two sampled texts beside it: mostly a
    few letters, more where many texts begin alike.
    """
    sampled = keys.sample(min(1.0, ranges * SAMPLES / max(texts, 1)), seed=1).toPandas().iloc[:, 0]
    sampled = sorted(set(sampled))
    out = []
    for i in range(1, ranges):
        at = i * len(sampled) // ranges
        if at:
            low, high = sampled[at - 1], sampled[at]
            out.append(high[:next(n for n in range(1, len(high) + 1) if high[:n] > low)])
    return sorted(set(out))


def _fold(boundaries: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct texts that a task reads, with their smallest id and the range they belong to."""
    def rows(trie: TextTrie) -> pa.RecordBatch:
        texts, least = zip(*trie.items())
        return pa.RecordBatch.from_arrays(
            [pa.array([bisect_right(boundaries, key) for _, _, key in least], pa.int32()), pa.array(texts, pa.binary()),
             pa.array([doc_id for doc_id, _, _ in least], pa.int64()), pa.array([mark for _, mark, _ in least], pa.int64())],
            ["range", "body", "doc_id", "mark"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            for text, *value in zip(*(column.to_pylist() for column in batch.columns)):
                trie.add(text, tuple(value))
                if trie.size > TRIE_BYTES // 4:
                    yield rows(trie)
                    trie = TextTrie()
        if next(trie.values(), None):
            yield rows(trie)
    return fold


def _least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id of every text of a range."""
    trie = TextTrie()
    for batch in batches:
        for text, *value in zip(*(batch.column(name).to_pylist() for name in ("body", "doc_id", "mark"))):
            trie.add(text, tuple(value))
    found = list(trie.values())
    yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "mark": mark} for doc_id, mark in found],
                                     pa.schema([("doc_id", pa.int64()), ("mark", pa.int64())]))


def first_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, mark``: of every distinct ``text`` the smallest id, with the text's hash ``mark``.

    Rows without an id are left out. An empty table gives no rows.
    """
    docs = docs.where("doc_id IS NOT NULL")
    mark = F.xxhash64("text")
    key = F.concat(F.substring("text", 1, BEGINNING), F.hex(mark))
    texts, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text") + NODE_BYTES), F.lit(0))).first()
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TRIE_BYTES))
    folded = docs.select(F.encode("text", "utf-8").alias("body"), "doc_id", mark.alias("mark"), key.alias("key")).mapInArrow(
        _fold(_boundaries(docs.select(key), ranges, texts)), "range int, body binary, doc_id long, mark long")
    return folded.repartitionById(ranges, "range").mapInArrow(_least, "doc_id long, mark long")


def _own_failures(texts: pd.Series) -> pd.Series:
    """The filters that a text fails by itself."""
    capitals, symbols = bytes(range(65, 91)), b"#$%&*|"

    def failed(text: str) -> str:
        raw = text.encode()
        words = raw.split()
        return ((FEW_WORDS if len(words) < 200 else "")
                + (REPEATED_WORDS if 100 * len(set(words)) < 50 * len(words) else "")
                + (CAPITALS if 100 * (len(raw) - len(raw.translate(None, capitals))) > 2 * len(text) else "")
                + (SYMBOLS if len(raw.translate(None, symbols)) < len(raw) else ""))
    return texts.map(failed)


def failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``doc_id, part, fails`` per row of ``docs``; ``fails`` has the letters of all filters that the text fails.

    A: under 200 words. B: fewer than half of its words are distinct. C: over 2
    capitals A to Z in 100 code points. D: one of ``#$%&*|``. E: the text of a
    smaller id. White space parts words. A NULL text is empty and a NULL part
    the empty text; a row without an id never fails E.
    """
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"),
                       F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"))
    first = first_copies(docs.select("doc_id", "text")).withColumn("is_first", F.lit(True))
    own = docs.select("doc_id", "part", F.xxhash64("text").alias("mark"), F.pandas_udf(_own_failures, "string")("text").alias("own"))
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return own.join(first, ["doc_id", "mark"], "left").select(
        "doc_id", "part", F.concat("own", F.when(copy, COPY).otherwise("")).alias("fails"))


def audit(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order: one row per ``part, filter_order, step``.

    ``failed`` has ``part``, ``fails`` (letters of ``filters``) and the booleans
    ``good`` and ``toxic``. Counts are of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (would be removed, but is gone), those that
    fail this filter only (``unique_fails``), good and toxic ones removed, and
    what the filter removes summed over all orders (``shapley``).
    """
    sets = failed.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = ["".join(p) for p in permutations(filters)]
    steps = sets.withColumn("filter_order", F.explode(F.lit(orders))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    letter, earlier = F.substr("filter_order", "step", F.lit(1)), F.substr("filter_order", F.lit(1), F.col("step") - 1)
    caught, there = F.contains("fails", letter), (
        F.call_function("translate", F.col("fails"), earlier, F.lit("")) == F.col("fails"))
    steps = steps.select("*", letter.alias("letter"), caught.alias("caught"), there.alias("there"))

    def total(of: str | Column, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of) if isinstance(of, str) else of).otherwise(0))

    caught, there = F.col("caught"), F.col("there")
    share = F.col("n") * (F.lit(factorial(len(filters))) / F.length("fails")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", there & ~caught).alias("kept"), total("n", there & caught).alias("removed"),
        total("n", ~there & caught).alias("redundant"), total("n", F.col("fails") == F.col("letter")).alias("unique_fails"),
        total("good", there & caught).alias("good_lost"), total("toxic", there & caught).alias("toxic_lost"),
        total(share, caught).alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit`` of the text filters over ``docs``; ``labels`` says which ids are good (quality 1) or toxic (1).

    Documents without a label are neither. An empty table gives no rows.
    """
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit(failures(docs).join(judged, "doc_id", "left"))
