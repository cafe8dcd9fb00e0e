"""Chat formatting: every assistant turn becomes a training example of its own.

The example of a turn is everything said before it, as context, then that reply,
which alone is trained on. ``format_turns`` renders each turn once and says where
in the conversation its example ends and the loss lies; ``example_texts`` writes
the examples out, each with its whole context.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# strings that open or close something in this template or in other common ones
CONTROLS = r"<\||\|>|</?s>|\[/?INST\]|<</?SYS>>"
HEAD, TAIL = ("<|", "|>\n"), "</s>\n"
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """Break every control string with a backslash after its first character; backslashes are doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"(?s)(?={CONTROLS})(.)", r"$1\\")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, turn, role, example_end, loss_start, loss_end, start, rendered``.

    Offsets are code points in the conversation's ``rendered`` strings put end
    to end. Assistant rows are the examples; the last three offsets are NULL in
    other rows. A conversation runs by ``turn``, turns with equal numbers by
    role and text; repeated rows stay repeated. A NULL role or text counts as
    empty, rows with a NULL ``conv_id`` form one conversation, and an empty
    table gives no rows. Rows come sorted by conversation within each task.
    """
    c = conversations
    rows = c.select(c["conv_id"], c["turn"], F.coalesce(c["role"], F.lit("")).alias("role"),
                    F.coalesce(c["text"], F.lit("")).alias("text"))
    rows = rows.select(
        "conv_id", "turn", "role", escape(F.col("text")).alias("body"),
        F.concat(F.lit(HEAD[0]), escape(F.col("role")), F.lit(HEAD[1])).alias("head"), "text")
    rows = rows.select("conv_id", "turn", "role", "text", F.length("head").alias("lead"), F.length("body").alias("said"),
                       F.concat("head", "body", F.lit(TAIL)).alias("rendered"))
    order = ["turn", "role", "text"]
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    before = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0)))
    reply = F.col("role") == "assistant"
    begin = F.col("start") + F.col("lead")
    return rows.select(
        "conv_id", "turn", "role", F.when(reply, F.col("start") + F.length("rendered")).alias("example_end"),
        F.when(reply, begin).alias("loss_start"), F.when(reply, begin + F.col("said")).alias("loss_end"),
        "start", "rendered")


def _written(turns: DataFrame) -> DataFrame:
    """The turns with ``text``: a reply's whole example, any other turn as it is rendered."""
    so_far = Window.partitionBy("conv_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    example = F.array_join(F.collect_list("rendered").over(so_far), "")
    return turns.withColumn("text", F.when(F.col("loss_start").isNotNull(), example).otherwise(F.col("rendered")))


def example_texts(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, text, loss_start, loss_end``: the examples of ``format_turns`` as whole strings.

    The output holds each conversation once per reply; select conversations first where they are long.
    """
    return _written(turns).where("loss_start IS NOT NULL").select("conv_id", "turn", "text", "loss_start", "loss_end")


DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in DIGEST_SCHEMA.split(", ")]
    types = [pa.string() if "sha256" in n else pa.int64() for n in names]
    current, turns, loss, counts, read, after = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], 0, []

    def take(text: str) -> None:
        for role, said in TURN.findall(text):
            turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            counts[0] += 1

    def row() -> tuple:
        for text in after:  # what follows the last reply is in no example
            take(text)
            counts[2] += len(text)
        return current[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

    for batch in batches:
        done = []
        for conv, a, b, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "loss_start", "loss_end", "text"))):
            if current != (conv,):
                if current is not None:
                    done.append(row())
                current, turns, loss, counts, read, after = (conv,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0], 0, []
            if a is None:
                after.append(text)
                continue
            take(text[read:])
            read, after = len(text), []
            trained = unescape(text[a:b])
            loss.update(trained.encode())
            counts[1] += len(trained)
            counts[2] += len(text)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done) if done else [()] * 6, types)], names)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row(), types)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read the training examples of formatted turns back: one row per conversation with counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` all text under the loss, both as they were before escaping.
    ``formatted_chars`` counts every example with its whole context, and once
    what follows the last reply. Examples stream through one by one.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return _written(ordered).select("conv_id", "loss_start", "loss_end", "text").mapInArrow(_digests, DIGEST_SCHEMA)
