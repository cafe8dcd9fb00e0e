"""Language identification by character language models, one per language.

Each model is an interpolated Kneser-Ney model of the last four characters.
N-grams are packed into 64-bit keys, 16 bits a character, and looked up in
sorted arrays, which hold them for the languages that have them. A text gets the language whose model
needs the fewest bits per character; how many a language usually needs is
learned too, and a text that needs far more is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
SYMBOL_BITS = 16
UNKNOWN = "und"
DOCS_PER_LANGUAGE = 400  # documents of a language that are learned from
TOGETHER = 1 << 21  # n-grams times languages that are looked up at a time
SLACK = 8.0  # standard deviations above a language's usual bits per character at which a text is rejected


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and their counts; empty when it has no letter.

    Letters are lower-cased, and everything between words is one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    symbols = np.where(letter, points ^ (points >> SYMBOL_BITS), 32)
    after_letter = np.append(False, letter[:-1])
    symbols = symbols[letter | after_letter].astype(np.uint64) & np.uint64((1 << SYMBOL_BITS) - 1)
    keys = symbols.copy()
    for back in range(1, ORDER):
        keys[back:] |= symbols[:-back] << np.uint64(back * SYMBOL_BITS)
    return np.unique(keys, return_counts=True)


class Values:
    """A number for each n-gram and language that has it, in arrays sorted by n-gram. Nothing is kept for other pairs."""

    def __init__(self, by_language: list[tuple[np.ndarray, np.ndarray]]):
        keys, values = (np.concatenate(x) for x in zip(*by_language))
        language = np.repeat(np.arange(len(by_language), dtype=np.int32), [len(own) for own, _ in by_language])
        order = np.argsort(keys, kind="stable")
        self.keys, starts = np.unique(keys[order], return_index=True)
        self.starts = np.append(starts, len(keys))
        self.language, self.values = language[order], values[order].astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All that is kept for ``keys``: places in ``keys``, languages and values."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = np.flatnonzero(self.keys.take(at) == keys)
        first = self.starts.take(at.take(known))
        n = self.starts.take(at.take(known) + 1) - first
        entries = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return np.repeat(known, n), self.language.take(entries), self.values.take(entries)


@dataclass
class Level:
    """N-grams of one length."""

    bits: Values  # log2 of their probability
    left: Values  # by context: log2 of what it leaves to shorter n-grams


@dataclass
class Model:
    languages: list[str]
    levels: list[Level]  # levels[n - 1] has the n-grams of n characters
    usual: np.ndarray = None    # bits per character by language
    spread: np.ndarray = None   # their standard deviation between texts
    per_char: np.ndarray = None  # and the part of it that shrinks with a text's length

    def bits(self, keys: np.ndarray, n: int = ORDER) -> np.ndarray:
        """log2 probability of the last character of each n-gram of ``n`` characters in each language.

        From short to long: an n-gram that a language never had gets what its context leaves to the next shorter one.
        """
        out = np.full((len(keys), len(self.languages)), -float(SYMBOL_BITS), np.float32)
        for length, level in enumerate(self.levels[:n], 1):
            own = keys & np.uint64((1 << length * SYMBOL_BITS) - 1)
            row, language, left = level.left.find(own >> np.uint64(SYMBOL_BITS))
            out[row, language] += left
            row, language, bits = level.bits.find(own)
            out[row, language] = bits
        return out

    def entropies(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, int]]:
        """For each text: bits per character in each language, and the number of characters; 0 characters without a letter.

        Texts have most of their n-grams in common, so those of many texts are looked up together.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(gram_counts(text))
            size += len(waiting[-1][0]) * max(1, len(self.languages))
            if size > TOGETHER:
                yield from self._measure(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self._measure(waiting)

    def _measure(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, int]]:
        keys, place = np.unique(np.concatenate([own for own, _ in texts]), return_inverse=True)
        bits, start = self.bits(keys), 0
        for own, counts in texts:
            total, end = int(counts.sum()), start + len(own)
            yield -(counts @ bits.take(place[start:end], axis=0).astype(np.float64)) / max(1, total), total
            start = end

    def predictions(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, bool]]:
        """Language, confidence from 0 to 1, and whether the text reads like that language at all."""
        for entropy, n in self.entropies(texts):
            if not n or not self.languages:
                yield UNKNOWN, 0.0, False
                continue
            best = int(entropy.argmin())
            # odds over a phrase: over a whole text they would be 0 or 1 for any but the shortest
            odds = np.exp2((entropy[best] - entropy) * min(n, 20))
            usual = entropy[best] <= self.usual[best] + SLACK * np.hypot(self.spread[best], self.per_char[best] / np.sqrt(n))
            yield self.languages[best], float(1 / odds.sum()), bool(usual)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``predictions`` for one text."""
        return next(self.predictions([text]))


def _smooth(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Discounted share of each n-gram in its context, and the share each context leaves to shorter n-grams."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
    contexts, place, kinds = np.unique(keys >> np.uint64(SYMBOL_BITS), return_inverse=True, return_counts=True)
    totals = np.bincount(place, counts)
    return (counts - discount) / totals[place], place, contexts, discount * kinds / totals


def build_model(grams: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Models from each language's longest n-grams; shorter ones count the different characters before them."""
    languages, per_level = sorted(grams), []
    for language in languages:
        order = np.argsort(grams[language][0])
        keys, counts = (x[order] for x in grams[language])
        own = []
        for n in range(ORDER, 0, -1):
            own.append((keys, *_smooth(keys, counts)))
            keys, counts = np.unique(keys & np.uint64((1 << (n - 1) * SYMBOL_BITS) - 1), return_counts=True)
        own.reverse()
        lower = np.full(1, 2.0 ** -SYMBOL_BITS)
        finished, below = [], np.zeros(1, np.uint64)
        for n, (keys, share, place, contexts, left) in enumerate(own, 1):
            suffix = np.searchsorted(below, keys & np.uint64((1 << (n - 1) * SYMBOL_BITS) - 1))
            lower = share + left[place] * lower[suffix]
            finished.append((keys, np.log2(lower), contexts, np.log2(left)))
            below = keys
        per_level.append(finished)
    return Model(languages, [Level(Values([own[n][:2] for own in per_level]), Values([own[n][2:] for own in per_level]))
                             for n in range(ORDER)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            keys, counts = gram_counts(text)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()),
                                              pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def fit(docs: DataFrame) -> Model:
    """Learn from the ``text`` and ``lang`` of labelled ``docs``.

    The texts are those of up to ``DOCS_PER_LANGUAGE`` documents of every
    language, chosen by a hash of ``doc_id``; every fifth of a language's only
    calibrates the rejection, so one with fewer than five learns from them all.
    Rows without a letter or a language teach nothing; without any others the
    model has no languages.
    """
    rows = docs.select(docs["doc_id"], docs["lang"], docs["text"]).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    pick = F.xxhash64("doc_id")
    chosen = rows.select("lang", "doc_id", pick.alias("pick")).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "doc_id"))).where(
        F.col("place") <= DOCS_PER_LANGUAGE).groupBy("lang", "doc_id").agg(F.min("place").alias("place"))
    # at most DOCS_PER_LANGUAGE ids a language
    sample = rows.join(F.broadcast(chosen), ["lang", "doc_id"])
    calibrates = F.col("place") % 5 == 0
    counted = sample.where(~calibrates).select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    grams = {}
    for language in table["lang"].unique().to_pylist():
        own = table.filter(pa.compute.equal(table["lang"], language))
        grams[language] = own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy().astype(np.float64)
    model = build_model(grams) if grams else Model([], [])
    return _calibrate(model, sample.where(calibrates))


def _calibrate(model: Model, texts: DataFrame) -> Model:
    """Learn how many bits per character each language's own texts need, and how much that varies."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for language, (entropy, n) in zip(batch.column(0).to_pylist(), model.entropies(batch.column(1).to_pylist())):
                if n and language in model.languages:
                    i = model.languages.index(language)
                    out.append({"lang": language, "bits": float(entropy[i]), "chars": n})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("lang", pa.string()), ("bits", pa.float64()), ("chars", pa.int64())]))

    measured = texts.select("lang", "text").mapInArrow(measure, "lang string, bits double, chars long").groupBy("lang").agg(
        F.median("bits"), F.coalesce(F.stddev("bits"), F.lit(0.0)), F.median("chars"))
    found = {r[0]: r[1:] for r in measured.collect()}
    typical = [found.get(language, (6.0, 2.0, 100)) for language in model.languages]
    model.usual = np.array([x[0] for x in typical])
    model.spread = np.maximum(0.1, [x[1] for x in typical])
    model.per_char = np.full(len(typical), 4.0)  # bits of one character vary by about this much within any text
    return model


def identify(text: Column, model: Model) -> Column:
    """A struct ``lang, score, accepted`` for each text; ``und``, 0 and false for NULL or text without a letter."""

    def predict(texts: pa.Array) -> pa.Array:
        found = list(model.predictions(texts.to_pylist()))
        lang, score, accepted = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
            ["lang", "score", "accepted"])

    return F.arrow_udf(predict, "lang string, score double, accepted boolean")(text)


def keep_known(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text reads like one of the model's languages, with their own columns.

    A model without languages, learned from a corpus without labels, can't judge and keeps every row.
    """
    if not model.languages:
        return docs
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), identify(docs["text"], model).alias("found"))
    return rows.where("found.accepted").select("row.*")
