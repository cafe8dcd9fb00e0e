"""Encoding texts into SentencePiece ids and back.

The pieces of a vocabulary form an Aho-Corasick automaton. One pass over a text
reports, at every character, all pieces that end there (the automaton's output
links), and each of them may improve the best score of a split up to that
character. Characters that no piece covers are written as byte pieces, so every
text decodes to exactly itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property
from heapq import merge
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary
KEPT_WORDS = 500_000  # splits that a task remembers
UNKNOWN_COST = 10.0  # below the lowest piece score, as the SentencePiece library has it


@dataclass
class Vocabulary:
    """Pieces with spaces as spaces, their scores and ids, and the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    ids: list[int]
    byte_ids: list[int]
    known: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("pieces", "scores", "ids", "byte_ids")} | {"known": {}}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, score, i in zip(self.pieces, self.scores, self.ids):
            found.add_word(piece, (len(piece), score, i))
        found.make_automaton()
        return found

    @cached_property
    def parts(self) -> re.Pattern:
        """Cuts a text where no piece can reach across: before a space, if no piece has one after another character."""
        crosses = any(re.search("[^ ] ", piece) for piece in self.pieces)
        return re.compile(r"(?s).+" if crosses else r" *[^ ]+| +")

    @cached_property
    def single(self) -> frozenset[str]:
        """Characters that are pieces; any other can always be written as bytes."""
        return frozenset(piece for piece in self.pieces if len(piece) == 1)

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores, default=0.0) - UNKNOWN_COST

    @cached_property
    def piece_bytes(self) -> dict[int, bytes]:
        return ({i: p.encode() for p, i in zip(self.pieces, self.ids)}
                | {i: bytes([b]) for b, i in enumerate(self.byte_ids)})

    def split(self, part: str) -> list[int]:
        """Ids of the split of ``part`` with the highest sum of scores; the longer last piece wins ties."""
        n, ends = len(part), self.automaton.iter(part)
        if not self.single.issuperset(part):
            unknown = (1, self.unknown_score, -1)
            ends = merge(ends, ((at, unknown) for at, c in enumerate(part) if c not in self.single), key=itemgetter(0))
        best, came = [0.0] + [-inf] * n, [(0, 0)] * (n + 1)
        for last, (length, score, i) in ends:
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], came[last + 1] = score, (length, i)
        ids: list[int] = []
        while n:
            length, i = came[n]
            ids.extend([i] if i >= 0 else [self.byte_ids[b] for b in reversed(part[n - length:n].encode())])
            n -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which gets a space in front as the vocabulary expects of a first word; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        known, out = self.known, []
        for part in self.parts.findall(f" {text}"):
            ids = known.get(part)
            if ids is None:
                ids = np.array(self.split(part), np.int32).tobytes()
                if len(part) < 64:
                    if len(known) >= KEPT_WORDS:
                        known.clear()
                    known[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space in front; ids that stand for no text are skipped."""
        table = self.piece_bytes
        return b"".join([table.get(i, b"") for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces. The session's own process reads it; tasks get its contents."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.vocab_size())
    byte_ids = [i for i in every if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    ids = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return Vocabulary([model.id_to_piece(i).replace(SPACE, " ") for i in ids], [model.get_score(i) for i in ids],
                      ids, sorted(byte_ids, key=model.id_to_piece))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Array of piece ids of each text; NULL for NULL, empty for an empty text."""

    def run(texts: pa.Array) -> pa.Array:
        rows = [vocabulary.encode(x.as_py()) if x.is_valid else None for x in texts]
        ends = np.cumsum([0] + [0 if x is None else len(x) for x in rows])
        offsets = pa.array(ends, pa.int32(), mask=np.array([x is None for x in rows] + [False]))
        values = [x for x in rows if x is not None]
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values) if values else [], pa.int32()))

    # Spark repeats a deterministic function inside each function that uses its result
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of each array of piece ids; NULL for NULL."""

    def run(arrays: pa.Array) -> pa.Array:
        # one text at a time: as Python numbers, the ids of a whole batch take far more memory than its texts
        rows = (x.values.fill_null(-1).to_numpy().tolist() if x.is_valid else None for x in arrays)
        return pa.array([None if ids is None else vocabulary.decode(ids) for ids in rows], pa.string())

    return F.arrow_udf(run, "string")(ids)
