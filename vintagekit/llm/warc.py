"""Web archives: writing pages as WARC records, and making whole-file gzip archives seekable.

Some tools compress a WARC file as one gzip stream, which can only be read from its start. The
normaliser inflates such a stream once, writes every record as a gzip member of its own and notes
where each member starts, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.common import file_system, map_in_arrow, new_folder, one_task_each, unique_file, utf8
from vintagekit.runtime import cut_lineage

PIECE = 1 << 20
GZIP = 31                # zlib's window setting for the gzip format
STREAM_LEVEL, MEMBER_LEVEL = 1, 4
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``original`` is given."""
    page = lambda n: f"<urn:page:{'none' if n is None else n}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": page(page_id), "WARC-Date": date,
              "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
              "WARC-Payload-Digest": "sha1:" + payload_digest(payload)}
    if original is not None:
        fields |= {"WARC-Refers-To": page(original), "WARC-Profile": REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def header_fields(header: bytes) -> dict[str, str]:
    """Fields of a record's header, names in lower case."""
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def write_archives(pages: DataFrame, folder: str | None = None, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record, one whole-file gzip archive per task; returns ``(number, path)``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the smallest id is
    stored in full and the others refer to it; rows that repeat its id are stored in full too, and
    so are all pages of a payload that no row with an id has. NULL html counts as empty. ``folder``
    must be new; the default is one in the shared checkpoint folder. No pages, no files.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), utf8(F.col(html_col)).alias("payload"))
    digest = F.sha1("payload")
    repeated = cut_lineage(rows.where(F.octet_length("payload") >= revisit_bytes).groupBy(digest.alias("same"))
                           .agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").select("same", "original"), "repeated-payloads")
    found = rows.join(repeated, digest == F.col("same"), "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def write(batches):
        out = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    number = TaskContext.get().partitionId()
                    path = unique_file(folder, number, ".warc.gz")
                    store, inner = file_system(path)
                    out, packer = store.open_output_stream(inner, compression=None), zlib.compressobj(STREAM_LEVEL, zlib.DEFLATED, GZIP)
                out.write(packer.compress(record(*row, date)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"number": [number], "path": [path]})

    return cut_lineage(map_in_arrow(found, write, "number long, path string"), "archive-files")


def inflate(file) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    unpacker = zlib.decompressobj(GZIP)
    while data := file.read(PIECE):
        while data:
            yield unpacker.decompress(data, PIECE)
            data = unpacker.unconsumed_tail
            if unpacker.eof:
                data, unpacker = unpacker.unused_data.lstrip(b"\0"), zlib.decompressobj(GZIP)
    yield unpacker.flush()


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, Iterator[bytes]]]:
    """``(header, body pieces)`` of every record of an archive's content; bodies must be read in turn.

    Long bodies are never held whole. A file that breaks off inside a record raises ``ValueError``.
    """
    held = b""

    def take(size: int) -> Iterator[bytes]:
        nonlocal held
        while size:
            while not held:
                held = next(pieces, None)
                if held is None:
                    raise ValueError("the archive ends inside a record")
            part, held = held[:size], held[size:]
            size -= len(part)
            yield part

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            more = next(pieces, None)
            if more is None:
                if held.strip():
                    raise ValueError("the archive ends inside a header")
                return
            held += more
        header, held = held[: end + 4], held[end + 4:]
        yield header, take(int(header_fields(header)["content-length"]) + 4)


def normalise_archive(source: str, target: str) -> int:
    """Rewrite one archive with a gzip member per record; returns the number of records.

    ``target + ".idx"`` gets one JSON line a record: offset and length of its member, type and id.
    """
    (store, inner), (to, inner_to) = file_system(source), file_system(target)
    count = offset = 0
    with store.open_input_stream(inner, compression=None) as file, to.open_output_stream(inner_to, compression=None) as out, \
            to.open_output_stream(inner_to + ".idx", compression=None) as index:
        for header, body in split_records(inflate(file)):
            packer, length = zlib.compressobj(MEMBER_LEVEL, zlib.DEFLATED, GZIP), 0
            for part in (header, *body, None):
                data = packer.flush() if part is None else packer.compress(part)
                out.write(data)
                length += len(data)
            fields = header_fields(header)
            line = {"offset": offset, "length": length, "type": fields.get("warc-type"), "id": fields.get("warc-record-id")}
            index.write(json.dumps(line).encode() + b"\n")
            offset, count = offset + length, count + 1
    return count


def normalise_archives(files: DataFrame, folder: str | None = None) -> DataFrame:
    """``normalise_archive`` for every file of a list ``(number, path)``, one task each; returns the
    new files as ``(number, path, records)``. The given files stay as they are."""
    folder = folder or new_folder(files.sparkSession, "seekable-archives")

    def run(batches):
        for batch in batches:
            for number, path in zip(*(c.to_pylist() for c in batch.columns)):
                target = unique_file(folder, number, ".warc.gz")
                yield pa.RecordBatch.from_pydict({"number": [number], "path": [target], "records": [normalise_archive(path, target)]})

    return cut_lineage(map_in_arrow(one_task_each(files.select("number", "path"), "number"), run, "number long, path string, records long"), "seekable-files")


def read_record(file, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and block of the record whose gzip member lies at ``offset``."""
    header, _, rest = zlib.decompress(file.read_at(length, offset), GZIP).partition(b"\r\n\r\n")
    fields = header_fields(header)
    return fields, rest[: int(fields["content-length"])]


def read_archives(files: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record of
    seekable archives. Size and digest are those of the full payload, for revisits as noted there."""
    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = file_system(path)
                with store.open_input_file(inner) as file, store.open_input_stream(inner + ".idx", compression=None) as index:
                    rows = []
                    for line in index.read().splitlines():
                        at = json.loads(line)
                        fields, block = read_record(file, at["offset"], at["length"])
                        http, _, payload = block.partition(b"\r\n\r\n")
                        full = fields["warc-type"] == "response"
                        rows.append((page(fields["warc-record-id"]), len(payload) if full else int(header_fields(http)["content-length"]),
                                     payload_digest(payload) if full else fields["warc-payload-digest"].removeprefix("sha1:"),
                                     fields["warc-type"], page(fields.get("warc-refers-to"))))
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return map_in_arrow(one_task_each(files, "number").select("path"), run, schema)
