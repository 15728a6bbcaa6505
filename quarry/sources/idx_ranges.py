"""A Spark data source that reads IDX files in byte ranges, so several tasks share a large file.

An IDX file is a header, whose fourth byte gives the number of dimensions, and records of
one size.  A task yields the records that begin in its range.  Storage is opened with Arrow:
local and shared folders, HDFS, S3 and others by their URL.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quarry.session import local_path

#: Bytes of a file that one task reads.
RANGE_BYTES = 64 << 20
#: Bytes held at a time.
BUFFER = 4 << 20
#: Records given to Spark at a time; labels are one byte each, and their rows much longer.
BATCH_ROWS = 5000
HEAD = 16


@dataclass
class Range(InputPartition):
    path: str
    length: int
    start: int
    end: int


class IdxSource(DataSource):
    """(path, length, image_index, record) of the files under the folder in option ``path``.

    The path may hold wildcards; ``*`` also matches in subfolders.  Hidden files don't count.

    Option ``part`` chooses ``images`` or ``labels``, by the files' names, or ``heads``: the first
    16 bytes of every file.  Files whose header doesn't describe byte records have none.
    """

    @classmethod
    def name(cls) -> str:
        return "idx"

    def schema(self) -> str:
        return "path string, length long, image_index int, record binary"

    def reader(self, schema) -> IdxReader:
        return IdxReader(self.options["path"], self.options.get("part", "images"), int(self.options.get("rangeBytes", RANGE_BYTES)))


class IdxReader(DataSourceReader):
    def __init__(self, folder: str, part: str, range_bytes: int):
        self.part, self.range_bytes = part, range_bytes
        fixed = re.match(r"[^*?[]*/(?=[^/]*[*?[])", folder)
        self.folder = local_path(fixed[0] if fixed else folder).rstrip("/")
        self.names = "/" + folder[fixed.end():] if fixed else "/*"

    def partitions(self) -> list[Range]:
        files, root = fs.FileSystem.from_uri(self.folder)
        wanted = root + self.names
        found = []
        for file in files.get_file_info(fs.FileSelector(root, recursive=True)):
            if file.type != fs.FileType.File or re.search(r"(^|/)[._][^/]*$", file.path) or not fnmatchcase(file.path, wanted):
                continue
            if self.part == "heads":
                found.append(Range(file.path, file.size, 0, HEAD))
            elif f"-{self.part}-" in file.base_name:
                found += [Range(file.path, file.size, at, min(at + self.range_bytes, file.size))
                          for at in range(0, file.size, self.range_bytes)]
        return found or [Range("", 0, 0, 0)]

    def read(self, part: Range) -> Iterator[pa.RecordBatch]:
        if not part.path:
            return
        files, _ = fs.FileSystem.from_uri(self.folder)
        with files.open_input_file(part.path) as file:
            head = file.read(HEAD)
            if self.part == "heads":
                yield self.rows(part, 0, pa.array([head], pa.binary()))
                return
            if head[:3] != b"\0\0\x08" or not head[3] or part.length < 4 + 4 * head[3]:
                return
            body, inner = 4 + 4 * head[3], head[3] - 1
            sizes = struct.unpack(f">{inner}I", file.read_at(4 * inner, 8))
            size = int(np.prod(sizes, dtype=object))
            if not size:
                return
            whole = (part.length - body) // size
            first, last = (min(max(0, -((body - at) // size)), whole) for at in (part.start, part.end))
            step = max(1, BUFFER // size)
            for at in range(first, last, step):
                n = min(step, last - at)
                data = pa.py_buffer(file.read_at(n * size, body + at * size))
                records = pa.Array.from_buffers(pa.binary(size), n, [None, data])
                for i in range(0, n, BATCH_ROWS):
                    yield self.rows(part, at + i, records.slice(i, BATCH_ROWS).cast(pa.binary()))

    def rows(self, part: Range, first: int, records: pa.Array) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array([part.path] * n), pa.array([part.length] * n, pa.int64()),
             pa.array(np.arange(first, first + n, dtype=np.int32)), records], ["path", "length", "image_index", "record"])
