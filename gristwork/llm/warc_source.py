"""The ``warc`` Spark data source. Supports local, HDFS, S3 and GCS paths through PyArrow filesystems.

The reader accepts the ``partition_bytes`` and ``min_partitions`` options, and any subset of ``SCHEMA`` as its schema.
The writer accepts ``file_bytes`` and ``compression_level``, and is append-only. Use ``warc.read_warc`` and
``warc.write_warc`` as the entry points.
"""

import heapq
import io
import math
import operator
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristwork.llm.warc_records import BLANK_LINE, compress_record, read_records

# Header fields exposed as top-level columns. All others go in the ``headers`` map.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in FIELDS),
        "content_length long, headers map<string, string>, file string, http_head string, payload binary",
    ]
)

_BATCH_BYTES = 4 << 20

_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file:").removeprefix("//")
        )
    return fs.FileSystem.from_uri(path)


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (*_FILTER_OPERATORS, ds.IsNull, ds.IsNotNull)
    return is_supported and condition.attribute[0] in (*FIELDS, "content_length")


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    return (
        None
        if value is None or condition.value is None
        else _FILTER_OPERATORS[type(condition)](value, condition.value)
    )


def _is_http(row: dict) -> bool:
    return (row.get("content_type") or "").lower().startswith("application/http")


def _block_columns(row: dict, block: bytes) -> dict:
    if not _is_http(row):
        return {"payload": block}
    http_head, _, payload = block.partition(BLANK_LINE)
    return {"http_head": http_head.decode("latin-1"), "payload": payload}


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.schema = schema
        self.conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Assign whole files, largest first, to the smallest partition. Hidden files and directories are skipped."""
        filesystem, root = _resolve_filesystem(self.path)
        file_infos = [filesystem.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        archives = [
            info
            for info in file_infos
            if info.is_file
            and info.path.endswith((".warc", ".warc.gz"))
            and not any(
                name.startswith(("_", "."))
                for name in info.path.removeprefix(root).split("/")
            )
        ]
        n_partitions = max(
            self.min_partitions,
            math.ceil(sum(info.size for info in archives) / self.partition_bytes),
        )
        partition_heap = [(0, ())] * max(1, min(n_partitions, len(archives)))
        for info in sorted(archives, key=lambda info: (-info.size, info.path)):
            size, paths = partition_heap[0]
            heapq.heapreplace(partition_heap, (size + info.size, (*paths, info.path)))
        return [ds.InputPartition(paths) for _, paths in partition_heap]

    def _row(
        self, path: str, fields: dict[str, str], read_block: Callable[[], bytes]
    ) -> dict | None:
        row = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
        row |= {"content_length": int(fields["content-length"]), "file": path}
        if not all(_evaluate_filter(condition, row) for condition in self.conditions):
            return None
        if "headers" in self.schema.names:
            top_level_fields = {"content-length", *map(str.lower, FIELDS.values())}
            row["headers"] = {
                name: value
                for name, value in fields.items()
                if name not in top_level_fields
            }
        if "payload" in self.schema.names or "http_head" in self.schema.names:
            row |= _block_columns(row, read_block())
        return row

    def _rows(self, paths: Iterable[str]) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.path)
        for path in paths:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
                try:
                    yield from filter(
                        None,
                        (self._row(path, *record) for record in read_records(file)),
                    )
                except (ValueError, EOFError, zlib.error) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        n_bytes = 0
        for row in self._rows(partition.value):
            rows.append(row)
            n_bytes += 1024 + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages task output in hidden files. On commit, only files from accepted task attempts get visible names."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", 128 << 20))
        self.level = int(options.get("compression_level", 1))

    def _member(self, row: dict) -> bytes:
        fields = {
            name: row[column]
            for column, name in FIELDS.items()
            if row.get(column) is not None
        }
        http_head = (
            (row.get("http_head") or "").encode("latin-1", "replace") + BLANK_LINE
            if _is_http(row)
            else b""
        )
        block = http_head + (row.get("payload") or b"")
        return compress_record(
            fields | dict(row.get("headers") or ()), block, self.level
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        chunks = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        for first_member in members:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{root}/.{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to them or name a new folder"
            )
        return WarcWriter(self.options)
