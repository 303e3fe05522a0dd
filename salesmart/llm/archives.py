"""Write web pages to ZIP-packaged WARC archives and read their records in place.

An archive is a ZIP file with stored members: WARC files, each of whose records
is compressed on its own, and indexes of where they lie.  Readers find
the members through the ZIP directory at the end of the file and then fetch
single records by their byte ranges; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpointed

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
ARCHIVE_BYTES = 64_000_000
#: Payloads below this size are always stored, as a reference would save little.
REVISIT_FROM = 100
SALTS = 16
#: Archived bytes that a task reads back in one go, and payload bytes it hands on at once.
READ_BYTES, BATCH_BYTES = 4_000_000, 16_000_000


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit has the payload's digest and length but not the payload."""
    kind = "response" if refers_to is None else "revisit"
    content = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {''.join((url or '').split())}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", f"Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}",
    ]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(headers).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + content + b"\r\n\r\n", 6, mtime=0)


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    headers = dict(line.partition(": ")[::2] for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    content = rest[: int(headers["Content-Length"])]
    return headers, content.partition(b"\r\n\r\n")[2] if headers.get("Content-Type", "").startswith("application/http") else content


def has_digest(payload: bytes, stated: str) -> bool:
    """Whether ``payload`` has the digest ``stated`` as algorithm:value, in hexadecimal or base 32."""
    algorithm, _, value = stated.partition(":")
    digest = hashlib.new(algorithm.lower().replace("-", ""), payload)
    return value.lower() == digest.hexdigest() or value.upper().rstrip("=") == base64.b32encode(digest.digest()).decode().rstrip("=")


def page_number(record_id: str | None) -> int | None:
    """The page_id in a record's id, or None for ids that other writers gave."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def index_entries(index: bytes) -> Iterator[tuple[str | None, int, int]]:
    """File name, offset and length of each record in an index of JSON lines, CDXJ or CDX with its legend."""
    legend: list[str] = []
    for line in index.decode("utf-8", "surrogatepass").split("\n"):
        if line.split()[:1] == ["CDX"]:
            legend = line.split()[1:]
        elif legend and line.strip():
            fields = dict(zip(legend, line.split(), strict=True))
            yield fields["g"], int(fields["V"]), int(fields["S"])
        elif "{" in line and not line.startswith("!"):
            entry = json.loads(line[line.index("{") :])
            yield entry.get("filename"), int(entry["offset"]), int(entry["length"])


def located_records(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each indexed record of an archive starts and how long it is."""
    members = stored_members(file)
    warcs = {name.rpartition("/")[2]: at for name, (at, _) in members.items() if name.startswith("archive/") and name.endswith(".warc.gz")}
    found = {}
    for name, (at, length) in members.items():
        if name.startswith("indexes/") and name.removesuffix(".gz").endswith((".jsonl", ".cdxj", ".cdx")):
            file.seek(at)
            index = file.read(length)
            for warc, offset, n in index_entries(gzip.decompress(index) if name.endswith(".gz") else index):
                if warc is None and len(warcs) != 1:
                    raise ValueError(f"{name} does not say which WARC file a record is in")
                found[(warcs[warc.rpartition("/")[2]] if warc else next(iter(warcs.values()))) + offset] = n
    return list(found.items())


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each uncompressed member starts and how long it is, from the ZIP and ZIP64 directories."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (far_end,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", read(far_end, 56), 40)
    directory, at, members = read(start, length), 0, {}
    while at < len(directory):
        method, packed, full, name_n, extra_n, note_n, header_at = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra, k = directory[at + 46 + name_n : at + 46 + name_n + extra_n], 0
        while k + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, k)
            if tag == 1:  # 64-bit values, only for those fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header_at = next(wide) if header_at == 0xFFFFFFFF else header_at
            k += 4 + n
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read(header_at + 26, 4))
            members[name] = (header_at + 30 + own_name + own_extra, packed)
        at += 46 + name_n + extra_n + note_n
    return members


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder`` and return the archives' paths.

    Of pages with equal payloads of at least REVISIT_FROM bytes, the one with
    the least id is stored and the others refer to it.  NULL pages are empty.
    Each task names its archives anew, and only those of tasks that succeeded
    are returned, so a repeated task leaves no page twice.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = (
        rows.where(F.octet_length("payload") >= REVISIT_FROM).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("digest").alias("_digest"), "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    )
    same = (F.col("digest") == F.col("_digest")) & (F.pmod(F.xxhash64("page_id"), F.lit(SALTS)) == F.col("_salt"))
    marked = rows.join(firsts, same, "left").select("page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    # A path such as file:/folder names no host, which the archive writer wants spelled out.
    folder = re.sub(r"^(\w+):/(?!/)", r"\1:///", folder)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records, index = io.BytesIO(), []

        def save() -> pa.RecordBatch:
            name, packed = f"{uuid.uuid4().hex}.zip", io.BytesIO()
            with zipfile.ZipFile(packed, "w", zipfile.ZIP_STORED) as z:
                z.writestr(RECORDS, records.getbuffer())
                z.writestr(INDEX, "\n".join(index))
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(packed.getbuffer())
            records.seek(0)
            records.truncate()
            index.clear()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["archive"])

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                record = warc_record(page_id, url, payload, refers_to)
                index.append(json.dumps({"page_id": page_id, "filename": RECORDS.rpartition("/")[2], "offset": records.tell(), "length": len(record)}))
                records.write(record)
                if records.tell() >= ARCHIVE_BYTES:
                    yield save()
        if index:
            yield save()

    return checkpointed(marked.mapInArrow(archive, "archive string"))


def read(archives: DataFrame) -> DataFrame:
    """Every record of ``archives`` (column archive): page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload.

    A stored payload's digest and length are taken from the payload itself; a
    record whose payload does not have the digest it states is an error.
    Revisits have a NULL payload.  Records of other writers have no page_id.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as file:
                    entries = located_records(file)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([archive] * len(entries)), *(pa.array([e[k] for e in entries], pa.int64()) for k in range(2))],
                    ["archive", "at", "length"],
                )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        opened, file = None, None

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

        for batch in batches:
            out, held = [], 0
            for archive, at, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != opened:
                    if file is not None:
                        file.close()
                    store, path = fs.FileSystem.from_uri(archive)
                    opened, file = archive, store.open_input_file(path)
                file.seek(at)
                headers, payload = parse_record(file.read(length))
                stated, stored = headers.get("WARC-Payload-Digest"), headers["WARC-Type"] != "revisit"
                if stored and stated and not has_digest(payload, stated):
                    raise ValueError(f"damaged record at byte {at} of {archive}")
                length = headers.get("Payload-Length")
                out.append((
                    page_number(headers.get("WARC-Record-ID")), headers.get("WARC-Target-URI"), headers["WARC-Type"], page_number(headers.get("WARC-Refers-To")),
                    hashlib.sha256(payload).hexdigest() if stored else stated and stated.removeprefix("sha256:"),
                    len(payload) if stored else length and int(length), payload if stored else None,
                ))
                held += len(payload)
                if held >= BATCH_BYTES:
                    yield packed(out)
                    out, held = [], 0
            yield packed(out)
        if file is not None:
            file.close()

    located = checkpointed(archives.select("archive").mapInArrow(locate, "archive string, at long, length long"))
    # The locations are few bytes for many, so the number of tasks is given; Spark would merge them into one.
    tasks = 1 + (located.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    spread = located.repartition(tasks, "archive", F.floor(F.col("at") / READ_BYTES)).sortWithinPartitions("archive", "at")
    return spread.mapInArrow(fetch, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
