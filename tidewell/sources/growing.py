"""Files that keep growing, followed as a stream: every finished line once, with its place."""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

#: Bytes that one task reads; a longer stretch of a file is shared by several tasks.
SPLIT_BYTES = 128 << 20
#: Bytes held at a time while reading.
BLOCK_BYTES = 8 << 20
#: After this many steps the positions of all files are written out once more, so that a restart
#: reads few step files.
STEPS_PER_SUMMARY = 100


def growing_file_lines(
    spark: SparkSession,
    root: str,
    positions: str,
    folders_glob: str = "inbox/*",
    name_contains: str = "",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Stream ``path, byte_start, line`` over the files directly inside ``root/folders_glob``.

    A line is sent once its ``\\n`` is there, blank lines too; one ``\\r`` before it belongs to the
    ending.  ``line`` holds the bytes as they are, ``byte_start`` the place of the first of them in
    the file.  Names match as in :func:`tidewell.sources.files.text_dir_stream`.  A file that has
    become shorter was replaced and is read from its start; a file replaced by a longer one cannot
    be told from one that grew.

    ``positions`` is a folder for how far each file was read.  It belongs to one checkpoint.  Both
    it and ``root`` are addresses in storage that the driver and all executors reach.
    """
    spark.dataSource.register(GrowingFiles)
    reader = spark.readStream.format(GrowingFiles.name())
    options = {"root": root, "positions": positions, "folders": folders_glob, "contains": name_contains}
    return reader.options(**options, splitBytes=split_bytes).load()


@dataclasses.dataclass(frozen=True)
class FileRanges(InputPartition):
    """Stretches ``(path, start, end)`` that one task reads."""

    ranges: list[tuple[str, int, int]]


class GrowingFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "path string, byte_start bigint, line binary"

    def streamReader(self, schema: StructType) -> GrowingFileReader:
        return GrowingFileReader(dict(self.options))


class GrowingFileReader(DataSourceStreamReader):
    """Every look at the folders that finds new bytes is a numbered step, whose stretches are kept
    in ``positions``; the stream's checkpoint only holds step numbers."""

    def __init__(self, options: dict[str, str]):
        self.options = {key.lower(): value for key, value in options.items()}
        self.log: PositionLog | None = None

    def _positions(self) -> PositionLog:
        if self.log is None:
            self.log = PositionLog(self.options["positions"])
        return self.log

    def initialOffset(self) -> dict:
        return {"step": 0}

    def latestOffset(self) -> dict:
        log = self._positions()
        sizes = watched_sizes(self.options["root"], self.options["folders"], self.options["contains"])
        return {"step": log.advance(sizes)}

    def partitions(self, start: dict, end: dict) -> list[FileRanges]:
        log = self._positions()
        stretches = [s for step in range(start["step"] + 1, end["step"] + 1) for s in log.stretches(step)]
        return [FileRanges(ranges) for ranges in share_out(stretches, int(self.options["splitbytes"]))]

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        store, base = open_store(self.options["root"])
        for path, start, end in partition.ranges:
            with store.open_input_file(f"{base}/{path}") as file:
                for byte_start, lines in finished_lines(file, start, end):
                    lengths = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
                    starts = byte_start + np.cumsum(lengths) - lengths
                    lines = [line[:-1] if line.endswith(b"\r") else line for line in lines]
                    columns = [pa.array([path] * len(lines), pa.string()), pa.array(starts), pa.array(lines, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["path", "byte_start", "line"])


class PositionLog:
    """How far each file was read, as one small file a step and now and then one of all files."""

    def __init__(self, address: str):
        self.store, self.folder = open_store(address)
        self.store.create_dir(self.folder)
        names = [f.base_name for f in self.store.get_file_info(fs.FileSelector(self.folder))]
        summaries, steps = ([int(n[len(kind):]) for n in names if n.startswith(kind)] for kind in ("files-", "step-"))
        self.step = max(summaries, default=0)
        self.read_to: dict[str, int] = self._load(f"files-{self.step}") if self.step else {}
        for step in sorted(s for s in steps if s > self.step):
            self.read_to.update((path, end) for path, _, end in self.stretches(step))
            self.step = step

    def advance(self, sizes: dict[str, int]) -> int:
        """Record a step if any file has changed its size; returns the number of the last step."""
        known = {path: self.read_to.get(path, 0) for path in sizes}
        grown = [(path, known[path] if size > known[path] else 0, size) for path, size in sizes.items() if size != known[path]]
        if grown:
            self._save(f"step-{self.step + 1}", grown)
            self.step += 1
            self.read_to.update((path, end) for path, _, end in grown)
            if self.step % STEPS_PER_SUMMARY == 0:
                self._save(f"files-{self.step}", self.read_to)
        return self.step

    def stretches(self, step: int) -> list[tuple[str, int, int]]:
        return [tuple(stretch) for stretch in self._load(f"step-{step}")]

    def _load(self, name: str):
        with self.store.open_input_stream(f"{self.folder}/{name}") as file:
            return json.loads(file.read())

    def _save(self, name: str, content) -> None:
        part = f"{self.folder}/.{uuid.uuid4().hex}"  # takes its name when it is whole
        with self.store.open_output_stream(part) as file:
            file.write(json.dumps(content).encode())
        self.store.move(part, f"{self.folder}/{name}")


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(address)
    return store, path.rstrip("/")


def watched_sizes(root: str, folders_glob: str, name_contains: str) -> dict[str, int]:
    """Size of each matching file, by its path below ``root``."""
    store, base = open_store(root)

    def inside(folders: list[str]) -> list[fs.FileInfo]:
        return [f for folder in folders for f in store.get_file_info(fs.FileSelector(folder, allow_not_found=True))]

    folders = [base]
    for pattern in folders_glob.strip("/").split("/"):
        folders = [f.path for f in inside(folders) if f.type == fs.FileType.Directory and fnmatchcase(f.base_name, pattern)]
    return {
        f.path[len(base) + 1 :]: f.size
        for f in inside(folders)
        if f.type == fs.FileType.File and name_contains in f.base_name and not f.base_name.startswith(("_", "."))
    }


def share_out(stretches: list[tuple[str, int, int]], split_bytes: int) -> list[list[tuple[str, int, int]]]:
    """Deal stretches into lists of ``split_bytes`` each (the last may be shorter), cutting long ones."""
    shares: list[list[tuple[str, int, int]]] = []
    room = 0
    for path, start, end in stretches:
        while start < end:
            if room == 0:
                shares.append([])
                room = split_bytes
            cut = min(end, start + room)
            shares[-1].append((path, start, cut))
            room -= cut - start
            start = cut
    return shares


def finished_lines(file: pa.NativeFile, start: int, end: int, block: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Lines whose ``\\n`` lies in ``[start, end)``, in lists with the place of each list's first byte.

    So each line belongs to one stretch however a file is cut.  The first line may begin before
    ``start``; its beginning is looked up only when its ending has come.
    """
    begin, open_line, found = start, [], False
    for at in range(start, end, block):
        data = file.read_at(min(block, end - at), at)
        last = data.rfind(b"\n")
        if last < 0:
            open_line.append(data)
            continue
        if not found:
            head = unfinished_before(file, start, block)
            begin, open_line, found = start - len(head), [head, *open_line], True
        yield begin, b"".join([*open_line, data[:last]]).split(b"\n")
        begin, open_line = at + last + 1, [data[last + 1 :]]


def unfinished_before(file: pa.NativeFile, position: int, block: int) -> bytes:
    """The bytes between the last ``\\n`` before ``position`` and ``position``."""
    pieces = []
    while position > 0:
        size = min(block, position)
        data = file.read_at(size, position - size)
        last = data.rfind(b"\n")
        pieces.append(data[last + 1 :])
        if last >= 0:
            break
        position -= size
    return b"".join(reversed(pieces))
