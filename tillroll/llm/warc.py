"""Web archives: pages written as WARC records, read back, and indexed in capture order.

Records are text, so Spark's own text writer lays them out: the blank lines that
end a WARC record are the line separator. Archives therefore live wherever Spark
can write. Every archive part is sorted by URL key and capture time as it is
written, which makes its index a sorted run; ``capture_index`` deals the runs
out by key range and merges them in each range, block by block, with a loser tree.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

END = "\r\n\r\n"
LEAST_SHARED = 100  # shorter payloads are stored again, as a revisit record would be no smaller
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END

RECORD_SCHEMA = ("page_id long, url string, captured_at string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long, archive string, place long")
ORDER = ("key", "captured_at", "page_id")  # of captures, in archives and in their index
BLOCK = 500  # records of a run that move together when runs are merged


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top domain down, then path and query, without scheme, port or ``www``."""
    low = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    bare = F.regexp_replace(low, r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\.)?|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r":\d*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.regexp_replace(bare, r"^[^/?]*", ""))


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None) -> None:
    """Write every row of ``pages`` (``page_id, url, html``) as one WARC record under ``folder``.

    Of rows with equal payloads of at least ``LEAST_SHARED`` bytes, the one with
    the smallest ``page_id`` is written as a response and the others as revisits
    that point to it; where rows repeat that id too, all of them are responses.
    NULL html is an empty payload, a NULL url an empty one. ``captured_at``
    defaults to the time of writing. An empty table writes no records.
    """
    p = pages
    when = F.current_timestamp() if captured_at is None else captured_at
    rows = p.select(p["page_id"], F.regexp_replace(F.coalesce(p["url"], F.lit("")), r"[\r\n]+", " ").alias("url"),
                    F.coalesce(p["html"], F.lit("")).alias("html"), when.alias("at"))
    stamp = F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = rows.withColumn("at", stamp).withColumn("digest", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))
    first = rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("first") < F.col("page_id"), F.lit(False)))

    def record_id(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    block = F.when(F.col("again"), F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id("page_id")), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Date: "), "at"),
        F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: "), record_id("first"))),
        F.when(F.col("again"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"), F.concat(F.lit("X-Payload-Length: "), "bytes"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    (rows.select(url_key(F.col("url")).alias("key"), "at", "page_id", F.concat(lines, F.lit(END), block).alias("value"))
     .sortWithinPartitions("key", "at", "page_id").select("value")
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def _record(head: dict[str, str], payload: bytes) -> tuple:
    page, first = (re.sub(r"\D*?(-?\d*)>", r"\1", head.get(k, ">")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    if head["WARC-Type"] == "revisit":
        size, digest = int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return (int(page) if page else None, head["WARC-Target-URI"], head["WARC-Date"], size, digest, head["WARC-Type"],
            int(first) if first else None)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from an archive's bytes, which arrive in order, cut at every blank line.

    Lengths in the headers say where a record ends, so payloads may hold blank
    lines themselves. Only the record being read is in memory.
    """
    end = END.encode()
    archive, place, parts, size, needed = None, 0, [], 0, 0
    for batch in batches:
        done: list[tuple] = []
        for value, name in zip(batch.column("value").to_pylist(), batch.column("archive").to_pylist()):
            if name != archive:
                archive, place, parts, size, needed = name, 0, [], 0, 0
            parts += [value.encode(), end]
            size += len(parts[-2]) + len(end)
            if size < needed:
                continue
            data, at, needed = b"".join(parts), 0, 0
            while (body := data.find(end, at) + len(end)) >= len(end) and data.startswith(b"WARC/", at):
                head = dict(line.split(": ", 1) for line in data[at:body - len(end)].decode().split("\r\n")[1:])
                stop = body + int(head["Content-Length"])
                if stop + len(end) > len(data):
                    needed = stop + len(end) - at
                    break
                payload = data[data.index(end, body) + len(end):stop]
                done.append((*_record(head, payload), archive, place))
                place, at = place + 1, stop + len(end)
            parts, size = [data[at:]], len(data) - at
        yield _batch(done, RECORD_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if t == "long" else pa.string()) for c, (_, t) in zip(columns, fields)],
        [n for n, _ in fields])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record under ``folder``, with its archive part and its place in it."""
    pieces = spark.read.option("lineSep", END).text(folder)
    return pieces.select("value", F.col("_metadata.file_name").alias("archive")).mapInArrow(_parse, RECORD_SCHEMA)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there, so a step replays one path."""
    places, losers = [0] * len(runs), [None] * max(1, len(runs))

    def head(run: int) -> tuple:
        ended = places[run] == len(runs[run])
        return (ended, () if ended else runs[run][places[run]], run)

    def replay(run: int) -> None:
        node = (run + len(runs)) // 2
        while node:
            if losers[node] is None:
                losers[node] = run
                return
            if head(losers[node]) < head(run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(len(runs)):
        replay(run)
    for _ in range(sum(map(len, runs))):
        winner = losers[0]
        yield runs[winner][places[winner]]
        places[winner] += 1
        replay(winner)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that arrive one after the other, as one row for every ``BLOCK`` of their records, named by the first."""
    for batch in batches:
        archives, firsts, bodies = batch.column("archive").to_pylist(), [], []
        start = 0
        for at in range(1, len(archives) + 1):
            if at == len(archives) or at - start == BLOCK or archives[at] != archives[start]:
                body = pa.BufferOutputStream()
                with pa.ipc.new_stream(body, batch.schema) as out:
                    out.write_batch(batch.slice(start, at - start))
                firsts.append(start)
                bodies.append(body.getvalue().to_pybytes())
                start = at
        first = batch.take(pa.array(firsts, pa.int64()))
        yield pa.RecordBatch.from_arrays([*(first.column(c) for c in ORDER), pa.array(bodies, pa.binary())], [*ORDER, "records"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs whose blocks arrive in the order of their first records.

    Nothing that is still to come sorts before the block that arrives, so all
    records before it can go out. What stays is about one block of each run.
    """
    runs: dict[str, list[tuple]] = {}
    done: list[tuple] = []
    for body in (body for batch in batches for body in batch.column("records").to_pylist()):
        rows = zip(*(c.to_pylist() for c in pa.ipc.open_stream(body).read_next_batch().columns))
        # archive and place tell all records apart
        block = [(row[0], row[3], row[1] is not None, row[1] or 0, *row[8:], row[1:]) for row in rows]
        ready = []
        for archive, run in list(runs.items()):
            if end := bisect.bisect_left(run, block[0]):
                ready.append(run[:end])
                runs[archive] = run[end:]
            if not runs[archive]:
                del runs[archive]
        done += [row[-1] for row in merge_runs(ready)]
        runs.setdefault(block[0][4], []).extend(block)
        if len(done) >= 10_000:
            yield _batch(done, RECORD_SCHEMA)
            done = []
    yield _batch(done + [row[-1] for row in merge_runs(list(runs.values()))], RECORD_SCHEMA)


def capture_index(records: DataFrame) -> DataFrame:
    """The records in the order of their URL keys, then capture times, then pages: each URL's history in one piece.

    Ranges are cut by all three, so a URL captured very often is spread over
    several tasks. A task merges the runs of one range as they stream in.
    """
    checkpoint_root(records.sparkSession)
    keyed = records.select(url_key(F.col("url")).alias("key"), "*").checkpoint()
    runs = keyed.repartitionByRange(*ORDER).sortWithinPartitions("archive", "place")
    blocks = runs.mapInArrow(_blocks, "key string, captured_at string, page_id long, records binary")
    return blocks.sortWithinPartitions(*ORDER).mapInArrow(_merge, RECORD_SCHEMA)
