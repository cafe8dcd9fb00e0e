"""Spelling variants: words one slip away from a word that is at least twice as frequent.

A slip is one code point inserted, deleted or replaced. It leaves one half of
the word as it is, so a search matches that half exactly and allows the slip in
the other one. The first half is looked up from the left and the second from
the right, each in an FM-index of its own direction. Words are dealt to these
indexes by the half itself, so a word is searched among those that share it and
never among all others, and no index grows with the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import fold_ascii
from tillroll.llm.stored import stored
from tillroll.llm.word_index import WordIndex

LETTERS = r"[A-Za-zÀ-ÿ]+"
# words of an index: about 100 MB of a task's memory
INDEX_WORDS = 50_000


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word``: every run of Latin letters in every text, in order, with A to Z lower-cased."""
    runs = docs.select(docs[doc_id].alias("doc_id"),
                       F.explode(F.regexp_extract_all(docs[text].cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", fold_ascii(F.col("word")).alias("word"))


def _halves(word: Column) -> Column:
    """The indexes that ``word`` belongs to: (from the left?, half, whether the word itself is searched there).

    A near word can be one longer or shorter, and its half then too; the word stands ready for both lengths.
    """
    size = F.length(word)
    left, right = F.floor((size - 1) / 2), F.floor(size / 2)
    half = lambda from_left, n, asked: F.struct(
        F.lit(from_left).alias("from_left"),
        (F.substr(word, F.lit(1), n) if from_left else F.right(word, n)).alias("half"), asked.alias("asked"))
    return F.array(half(True, left, left == right), half(True, left + 1, left != right),
                   half(False, right, size % 2 == 0), half(False, right + 1, size % 2 == 1))


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """The near words of one index's words: how many, and the most frequent."""
    from_left = bool(rows["from_left"].iloc[0])
    rows = rows.groupby("word", as_index=False).agg({"n": "first", "asked": "any"}).sort_values("word")
    rows["place"] = np.arange(len(rows))
    if from_left:
        rows["turned"] = rows["word"].str[::-1]
        rows = rows.sort_values("turned")
    words, n, place = rows["word"].tolist(), rows["n"].to_numpy(), rows["place"].to_numpy()
    asked = np.flatnonzero(rows["asked"])
    index = WordIndex(rows["turned"].tolist() if from_left else words)
    size = index.lengths[asked]
    word, near = index.near(asked, size // 2 if from_left else (size + 1) // 2)
    if not from_left:  # what shares the first half too has been found from the left
        new = np.fromiter((not words[b].startswith(words[a][:len(words[a]) // 2]) for a, b in zip(word, near)), bool, len(word))
        word, near = word[new], near[new]
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    found, first, count = np.unique(word, return_index=True, return_counts=True)
    out = rows.iloc[asked][["word", "n"]].assign(n_near=0, near=None, near_n=0)
    at = np.searchsorted(asked, found)
    out.iloc[at, 2], out.iloc[at, 4] = count, n[near[first]]
    out["near"] = out["near"].astype(object)
    out.iloc[at, 3] = np.array(words, object)[near[first]]
    return out


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain of forms that starts at each word which has one.

    A form is more frequent than its word, so chains end. Every round doubles how far a word has got.
    """
    roots = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_forms(words: DataFrame, word: str = "word", shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word with enough code points and occurrences.

    ``words`` has a row for every occurrence; ``n`` counts them. Words are near
    when one slip apart. ``form`` is the near word with the largest ``n`` (of
    equals the first in code-point order) if that is at least twice the word's
    own, else NULL, like ``form_n``. ``root`` follows forms to the last one and
    is the word itself where there is none. NULL words and other columns don't
    count; without words there are no rows. ``shortest`` must be at least 2.
    """
    counted = words.select(words[word].alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where((F.length("word") >= shortest) & (F.col("n") >= least)), "vocabulary")
    indexes = 1 + 4 * vocabulary.count() // INDEX_WORDS
    dealt = vocabulary.select("word", "n", F.inline(_halves(F.col("word")))).withColumn(
        "index", F.pmod(F.xxhash64("half"), F.lit(indexes)))
    found = dealt.drop("half").groupBy("from_left", "index").applyInPandas(
        _search, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    has_form = F.col("best.near").isNotNull() & (-F.col("best.less") >= 2 * F.col("n"))
    forms = stored(near.select("word", F.when(has_form, F.col("best.near")).alias("form"), "n", "n_near",
                               F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
