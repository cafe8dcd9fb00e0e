"""Licence scan: which licences and rights notices a text carries.

A text is searched only by the rules whose keyword it holds, so most texts cost
a few substring searches. Detections are spans of words; one that lies within a
span of the same or a higher priority is dropped, so ``general public license``
inside ``lesser general public license version 2.1`` does not count on its own.
Everything is built-in column functions within the row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.licence_rules import Rule, signature_rules

# notices that are always reported, wherever their words stand one after the other: phrase -> label
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MARK = "\x01"
TIERS = 6


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _word_spans(words: Column, rule: Column) -> Column:
    """Where ``rule`` matches in ``words``: spans from the first word to the one after the last."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    marked = F.split(F.trim(F.regexp_replace(words, pattern, F.lit(f"{MARK}$0"))), F.lit(" "))
    starts = F.filter(F.transform(marked, lambda w, i: F.when(F.startswith(w, F.lit(MARK)), i)),
                      lambda i: i.isNotNull())
    lengths = F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), lambda m: _spaces(m) + 1)
    # sorted as (first, -end, -priority): a span comes after every span that holds it
    return F.zip_with(starts, lengths, lambda i, n: F.struct(
        i.alias("first"), (-(i + n)).alias("neg_end"), (-rule["priority"]).alias("neg_priority"),
        rule["label"].alias("label")))


def _outermost(spans: Column) -> Column:
    """Labels of the spans that no span of the same or a higher priority holds, and their best priority.

    ``reach`` keeps, for each priority, how far the spans of at least that
    priority seen so far extend.
    """
    start = F.struct(F.array_repeat(F.lit(-1), TIERS).alias("reach"),
                     F.array().cast("array<string>").alias("labels"), F.lit(0).alias("best"))

    def add(seen: Column, span: Column) -> Column:
        end, priority = -span["neg_end"], -span["neg_priority"]
        held = F.get(seen["reach"], priority) >= end
        return F.struct(
            F.transform(seen["reach"], lambda far, tier: F.when(tier <= priority, F.greatest(far, end)).otherwise(far)
                        ).alias("reach"),
            F.when(held, seen["labels"]).otherwise(F.array_union(seen["labels"], F.array(span["label"]))).alias("labels"),
            F.when(held, seen["best"]).otherwise(F.greatest(seen["best"], priority)).alias("best"))

    return F.aggregate(F.array_sort(spans), start, add)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
         rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    Words are runs of letters and digits in the text with A to Z lower-cased.
    ``n_base`` counts every place of the phrases in ``NOTICES``; ``first_word``
    and ``last_word`` are the word numbers, from 0, at which the first and the
    last of them begin (else NULL). ``labels`` adds what the signature rules
    find; both label lists are sorted, distinct and joined by commas. ``score``
    is the strength of the best evidence, 0 without any. NULL and empty texts
    have no words and no labels.
    """
    rules = signature_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules} | {"cc", "public", "reserved"})
    table = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                               F.lit(r.priority).alias("priority"), F.lit(r.pattern).alias("pattern")) for r in rules))
    # one of these stands in every text that any rule or notice can match
    gates = ("licen", "reserved", "cc", "domain", "copyright", "warranty", "permi", "under", "confidential", "general")

    rows = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("body"))
    low = F.lower("body")
    gated = F.lit(False)
    for gate in gates:
        gated = gated | F.contains(F.col("low"), F.lit(gate))
    rows = rows.select("doc_id", F.regexp_count("body", F.lit(WORD)).cast("long").alias("n_words"), low.alias("low"))
    rows = rows.select("doc_id", "n_words", F.when(gated, F.concat(
        F.lit(" "), F.trim(F.regexp_replace("low", GAP, " ")), F.lit(" "))).alias("words"))

    notice = "|".join(NOTICES)
    rows = rows.withColumn("noted", F.when(
        F.col("words").rlike(f" (?:{notice}) "), F.regexp_replace("words", f" (?=(?:{notice}) )", f" {MARK}")))
    held = F.array_compact(F.array(*(F.when(F.contains("words", F.lit(f" {k}")), F.lit(k)) for k in keywords)))
    rows = rows.withColumn("held", F.when(F.col("words").isNotNull(), held))
    spans = F.flatten(F.transform(
        F.filter(table, lambda r: F.array_contains(F.col("held"), r["keyword"]) & F.regexp_like(
            F.col("words"), F.concat(F.lit(" (?:"), r["pattern"], F.lit(") ")))),
        lambda r: _word_spans(F.col("words"), r)))
    rows = rows.withColumn("found", F.when(F.size("held") > 0, _outermost(spans)))

    base = F.array_compact(F.array(*(F.when(F.contains("noted", F.lit(f" {MARK}{phrase} ")), F.lit(label))
                                     for phrase, label in NOTICES.items())))
    base = F.coalesce(base, F.array().cast("array<string>"))
    every = F.array_union(base, F.coalesce("found.labels", F.array().cast("array<string>")))
    best = F.greatest(F.coalesce("found.best", F.lit(0)), F.when(F.col("noted").isNotNull(), 2).otherwise(0))
    return rows.select(
        "doc_id", "n_words",
        F.coalesce(F.length("noted") - F.length(F.replace("noted", F.lit(MARK), F.lit(""))), F.lit(0)).cast("long").alias("n_base"),
        (_spaces(F.substring_index("noted", MARK, 1)) - 1).cast("long").alias("first_word"),
        (F.col("n_words") - _spaces(F.substring_index("noted", MARK, -1))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"), (best / 5.0).alias("score"))
