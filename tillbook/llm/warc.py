"""Read and write WARC 1.1 web archives with one gzip member per record.

Tasks access files through Arrow file systems, so a folder may be a shared mount or any URL that
Arrow supports, such as ``hdfs://`` or ``s3://``.
"""

import gzip
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.frames import alias_columns, materialise, text_or_empty
from tillbook.operators.joins import lookup, repartition_for_fanout
from tillbook.sources import files

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_READ_BUFFER_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is required.
_MAX_STORED_BLOCK_BYTES = 65535

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when no complete WARC record starts at the expected offset."""


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=4, mtime=0)


def _build_page_member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _make_record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def _chunk_by_size[T](
    sized_items: Iterable[tuple[T, int]], target_size: int
) -> Iterator[Iterator[T]]:
    """Chunk consecutive items, splitting once the total size reaches a multiple of ``target_size``."""
    total_size = 0

    def assign_chunk(entry: tuple[T, int]) -> int:
        nonlocal total_size
        total_size += entry[1]
        return (total_size - entry[1]) // target_size

    return (
        (item for item, _ in chunk) for _, chunk in groupby(sized_items, assign_chunk)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    task = TaskContext.get()
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    members = (_build_page_member(page, date) for page in pages)
    for file_idx, chunk in enumerate(
        _chunk_by_size(((m, len(m)) for m in members), file_bytes)
    ):
        name = f"part-{task.partitionId():06d}-{file_idx:04d}.warc.gz"
        temp_path = f"{root}/_{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BUFFER_BYTES
        ) as file:
            sizes = [file.write(member) for member in chunk]
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            dict(name=[name], records=[len(sizes)], bytes=[sum(sizes)])
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder and return the files written.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a ``response``, and the others as ``revisit`` records that refer to it and have no
    payload. The page id is stored in the ``WARC-Page-ID`` header. Files are renamed into place only
    when complete and task retries are idempotent, so executor loss cannot drop or duplicate records.

    Null html is treated as empty, a null url becomes ``about:blank`` and null ids sort lowest. Pages
    with the same id and payload get the same record type, and duplicate rows produce duplicate
    records. Other columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.make_folder(spark, folder)

    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", *alias_columns(payload=payload, digest=F.sha1(payload))
    )
    large_pages = hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
    agg_exprs = alias_columns(
        original=F.max(F.struct("page_id", "url")), pages=F.count("*")
    )
    originals = materialise(
        large_pages.groupBy("digest").agg(*agg_exprs).where("pages > 1").drop("pages")
    )
    revisit_target = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    records = lookup(hashed_pages, originals, ["digest"]).withColumn(
        "original", revisit_target
    )

    write_partition = partial(
        _write_files,
        folder=quote(files.qualify_path(spark, folder), safe=":/@"),
        date=f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    sorted_records = records.sortWithinPartitions("page_id", "url", "digest")
    return materialise(
        sorted_records.mapInArrow(
            write_partition, "name string, records bigint, bytes bigint"
        )
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers, keyed by lowercase name, and its content block."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"WARC/\d+\.\d+", version) or not length.isdecimal():
        raise CorruptArchiveError("its header is not that of a WARC record")
    if len(body) < int(length) or body[int(length) :].strip(b"\r\n"):
        raise CorruptArchiveError("its gzip member does not hold exactly one record")
    return headers, body[: int(length)]


class _ArchiveReader:
    """Buffered random-access reader for an open WARC file."""

    def __init__(self, file: pa.NativeFile, path: str) -> None:
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - num_bytes:
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BUFFER_BYTES, offset),
                offset,
            )
        start = offset - self._buffer_start
        return self._buffer[start : start + num_bytes]

    def record_at(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return the headers, content block and end offset of the record at ``offset``."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        record = bytearray()
        end = offset
        try:
            while not decompressor.eof:
                compressed = self._read(end, _INFLATE_BYTES)
                record += decompressor.decompress(compressed)
                end += len(compressed) - len(decompressor.unused_data)
                if not compressed or not b"WARC/".startswith(record[:5]):
                    raise CorruptArchiveError(
                        "its gzip member is cut short or holds something else"
                    )
            return *_parse_record(bytes(record)), end
        except (zlib.error, CorruptArchiveError) as error:
            raise CorruptArchiveError(
                f"No record at byte {offset} of {self._path}: {error}"
            ) from None

    def confirm(self, offset: int) -> None:
        """Raise unless ``offset`` is a top-level record boundary, checked by reading ahead.

        A payload may itself be an archive whose members deflate stores verbatim. A sequence of such
        nested records breaks within one stored block and never reaches the end of the file.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self.record_at(offset)[2]

    def first_record(self, start: int, end: int) -> int | None:
        """Return the offset of the first record that starts in the byte range, or None."""
        for chunk_start in range(start, end, _INFLATE_BYTES):
            num_bytes = min(_INFLATE_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            for magic_match in re.finditer(
                _GZIP_MAGIC, self._read(chunk_start, num_bytes)
            ):
                try:
                    self.confirm(chunk_start + magic_match.start())
                except CorruptArchiveError:
                    continue
                return chunk_start + magic_match.start()
        return None


def _read_records_in_range(
    path: str, start: int, end: int
) -> Iterator[tuple[dict, int]]:
    """Yield a row and its approximate size for each record that starts in the byte range."""
    fs, file_path = FileSystem.from_uri(path)
    with fs.open_input_file(file_path) as file:
        reader = _ArchiveReader(file, path)
        offset = reader.first_record(start, end) if start else 0
        if offset is None:
            return
        while offset < end:
            headers, block, next_offset = reader.record_at(offset)
            row = dict(path=path, offset=offset, headers=headers, payload=block)
            if headers.get("content-type", "").startswith("application/http"):
                http_headers, _, payload = block.partition(_BLANK_LINE)
                row |= dict(
                    http_headers=http_headers.decode("latin-1"), payload=payload
                )
            yield row, len(block) + next_offset - offset
            offset = next_offset
        # Validate the boundary here, since the next range would skip a corrupt record as a false match.
        reader.confirm(offset)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
    records = chain.from_iterable(
        _read_records_in_range(**byte_range) for byte_range in ranges
    )
    for chunk in _chunk_by_size(records, 4 * _READ_BUFFER_BYTES):
        yield pa.RecordBatch.from_pylist(list(chunk), _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read the records of the ``.warc.gz`` files at or under ``path``, regardless of file size.

    Files are split into ranges of ``split_bytes``. Each task scans its range for the gzip magic
    bytes, finds an offset with valid WARC headers, and reads every record that starts in the range.

    The columns are ``record_type``, ``record_id``, ``url``, ``refers_to``, the file ``path``, the
    byte ``offset``, all ``headers`` keyed by lowercase name, ``http_headers`` and ``payload``. For
    non-HTTP records the whole block is the payload. Transfer encodings are not decoded. An empty
    file or folder produces no records. A corrupt record fails the job with its path and offset.
    """
    warc_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ranges = warc_files.where("length > 0").select(
        *alias_columns(path=F.col("_metadata.file_path"), start=F.explode(starts)),
        "length",
    )
    end = F.least(F.col("start") + split_bytes, "length").alias("end")
    splits = repartition_for_fanout(ranges.select("path", "start", end))
    headers = F.col("headers")
    header_columns = alias_columns(
        record_type=headers["warc-type"],
        record_id=headers["warc-record-id"],
        url=headers["warc-target-uri"],
        refers_to=headers["warc-refers-to"],
    )
    return splits.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA)).select(
        *header_columns, "*"
    )
