"""Web archive files, and capture histories merged from their sorted indexes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.storage import saved

RECORD_END = "\r\n\r\n"
# Revisits are joined by broadcast up to so many rows (24 bytes each), else by a shuffle.
BROADCAST_ROWS = 500_000
_EPOCH = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:capture:"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1: every ten hexadecimal digits make eight base-32 ones."""
    digits, alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    code = F.sha1(payload)
    return F.translate(F.concat(*[F.lpad(F.conv(F.substring(code, 10 * i + 1, 10), 16, 32), 8, "0")
                                  for i in range(4)]), digits, alphabet)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", captured: Column | None = None) -> None:
    """Write one WARC record per page under ``path``, one file per partition.

    Among equal payloads, the page with the largest id is stored as a
    response; the others are revisits that name it and have no body.  A null
    payload counts as empty; a null address is left out of the record.
    ``captured`` is the capture time as an ISO 8601 string, by default the epoch.
    Page contents are not shuffled unless very many pages repeat another one.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), (F.lit(_EPOCH) if captured is None else captured).alias("date"))
    digests = saved(rows.select("id", payload_digest(F.col("payload")).alias("digest")), "digests")
    last = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = saved(digests.join(last, "digest").where("id <> refers_to").select("id", "refers_to"), "revisits")
    small = revisits.count() <= BROADCAST_ROWS
    rows = rows.join(F.broadcast(revisits) if small else revisits, "id", "left")

    revisit = F.col("refers_to").isNotNull()
    safe_url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    size = F.octet_length("payload").cast("string")
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{_ID}"), F.col("id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-Target-URI: "), safe_url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("payload"))),
        F.concat(F.lit("X-Payload-Length: "), size),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <{_ID}"),
                                 F.col("refers_to").cast("string"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, "0").otherwise(size)),
    ]
    body = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END), body)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], int, memoryview]]:
    """Headers, offset and body of each record, found by the records' lengths."""
    at, end = 0, RECORD_END.encode()
    while at < len(data):
        stop = data.index(end, at)
        fields = dict(line.split(": ", 1) for line in data[at:stop].decode().split("\r\n")[1:])
        body = stop + len(end)
        after = body + int(fields["Content-Length"])
        yield fields, at, memoryview(data)[body:after]
        at = after + len(end)


def url_key(url: str) -> str:
    """Host labels in reverse order, then the rest, so that a site's captures sort together."""
    rest = url.partition("://")[2] or url
    host = rest.replace("?", "/").replace("#", "/").partition("/")[0]
    return ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host):]


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: Iterable[Iterable[tuple]]) -> None:
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [0] * max(len(self.runs), 1)
        self.winner = self._play(1) if self.runs else 0

    def _wins(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or x <= y)

    def _play(self, node: int) -> int:
        n = len(self.runs)
        if node >= n:
            return node - n
        a, b = self._play(2 * node), self._play(2 * node + 1)
        win, self.losers[node] = (a, b) if self._wins(a, b) else (b, a)
        return win

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._wins(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


_INDEX = ("url_key string, captured string, page_id bigint, run string, offset bigint, payload_bytes bigint, "
          "payload_digest string, record_type string, refers_to bigint")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index of every archive file under ``path``, each sorted by address key, time and page."""
    names = [c.split()[0] for c in _INDEX.split(", ")]

    def number(name: str | None) -> int | None:
        return int(name[len(_ID) + 1: -1]) if name else None

    def index(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for file, content in zip(part.column(0).to_pylist(), part.column(1)):
                rows = []
                for fields, offset, body in read_records(content.as_py()):
                    full = fields["WARC-Type"] == "response"
                    digest = (base64.b32encode(hashlib.sha1(body).digest()).decode() if full
                              else fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    rows.append((url_key(fields.get("WARC-Target-URI", "")), fields["WARC-Date"],
                                 number(fields["WARC-Record-ID"]), file, offset,
                                 len(body) if full else int(fields["X-Payload-Length"]), digest,
                                 fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
                rows.sort(key=lambda r: r[:3])
                types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(),
                         pa.string(), pa.int64()]
                columns = zip(*rows) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    files = spark.read.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary").load(path)
    return files.select("path", "content").mapInArrow(index, _INDEX)


def capture_history(runs: DataFrame) -> DataFrame:
    """Merge the files' sorted indexes into one order by address key, capture time and page.

    The key range is cut into partitions.  Each one receives its slice of every
    run, still sorted, and merges the slices with a loser tree.
    """
    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts) if (parts := list(parts)) else None
        if table is None or not table.num_rows:
            return
        keys = list(zip(*(table.column(c).to_pylist() for c in ("url_key", "captured", "page_id")),
                        range(table.num_rows)))
        run = table.column("run").to_pylist()
        cuts = [0, *(i for i in range(1, len(run)) if run[i] != run[i - 1]), len(run)]
        order = [k[-1] for k in LoserTree(keys[a:b] for a, b in zip(cuts, cuts[1:]))]
        yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches()

    keys = ["url_key", "captured", "page_id"]
    return runs.repartitionByRange(*keys).sortWithinPartitions("run", *keys).mapInArrow(merge, _INDEX)
