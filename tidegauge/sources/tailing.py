"""A streaming source that tails log files across appends and rotation.

For each file, the stream offset records the end of the last complete line, plus a digest of the
bytes at the start of the file and just before that position. Files are identified by digest rather
than by name, so reading resumes after a rename, while a new file with the old name is read from the
beginning. The driver only tracks offsets; executors read the lines, with large byte ranges split
across tasks.

A gzip archive is identified by its compressed bytes and is read once, when it first appears: from
the offset of the file it replaced, or in full if the reader never saw that file.
"""

import gzip
import hashlib
import json
import posixpath
import sys
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from glob import escape
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gzip archives are read; the other archive formats are skipped.
GZIP_SUFFIX = ".gz"
OTHER_ARCHIVE_SUFFIXES = (".bz2", ".xz", ".zip", ".zst")

BYTES_PER_TASK = 32 << 20

_DIGEST_BYTES = 1024
_SEARCH_BYTES = 1 << 14
_LINES_PER_BATCH = 10_000
_MAX_CONCURRENT_FOLDERS = 16
_NANOS_PER_SECOND = 10**9

_GZIP_MAGIC = b"\x1f\x8b"
_CORRUPT_GZIP_ERRORS = (gzip.BadGzipFile, zlib.error)

# Estimated ratio of uncompressed to compressed log size, used to size tasks.
_COMPRESSION_RATIO = 10


class FileOffset(NamedTuple):
    """The end of a file's last complete line, with its digest and mtime in epoch nanoseconds.

    For an archive, the offset covers the entire compressed file.
    """

    end: int
    digest: str
    modified: int


class FileSplit(NamedTuple):
    """The lines that start in the byte range ``[first, end)`` of the file identified by ``mark``."""

    path: str
    mark: FileOffset
    first: int
    end: int

    @property
    def size(self) -> int:
        """The number of bytes to read."""
        return self.end - self.first


class NewArchive(NamedTuple):
    """An archive that appeared in a folder between two stream offsets.

    ``came`` holds all of the folder's new archives, oldest first. ``gone`` holds the offsets of the
    files that were removed in the same interval, largest first.
    """

    path: str
    came: dict[str, FileOffset]
    gone: list[FileOffset]
    is_watched: bool

    @property
    def size(self) -> int:
        """The estimated number of uncompressed bytes to read."""
        return self.came[self.path].end * _COMPRESSION_RATIO


class GrowingFiles(DataSource):
    """The data source used by ``text_files.follow_lines``."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "tidegauge_growing_files"

    def schema(self) -> str:
        """Return the output schema as a DDL string."""
        return "file string, received_at timestamp, byte_offset bigint, raw_line binary"

    def streamReader(self, schema: StructType) -> "Follower":
        """Create a stream reader from the ``path`` and ``settings`` options."""
        settings = json.loads(self.options["settings"])
        return Follower(*FileSystem.from_uri(self.options["path"]), **settings)


@dataclass
class Follower(DataSourceStreamReader):
    """Tails the files under a folder that match a pattern, or a single file and its rotations."""

    storage: FileSystem
    path: str
    pattern: str = "*"
    skip_lost_files: bool = False
    bytes_per_task: int = BYTES_PER_TASK
    _seen: dict[str, dict[tuple, FileOffset]] = field(default_factory=dict, init=False)

    def initialOffset(self) -> dict:
        """Return an empty offset, meaning that nothing has been read yet."""
        return {"folders": {}}

    def latestOffset(self) -> dict:
        """Return the current offset of every file, keyed by folder and file name."""
        folders = self._watched()
        pattern = self._watched_names()
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOLDERS) as pool:
            results = pool.map(lambda folder: self._marks(folder, pattern), folders)
            return {
                "folders": {
                    x: offsets
                    for x, offsets in zip(folders, results, strict=True)
                    if offsets
                }
            }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Bin-pack the data between two offsets into partitions of similar size."""

        def plan_splits(folder: str) -> list[FileSplit | NewArchive]:
            previous, current = (
                _parse_offsets(folder, x["folders"].get(folder, {}))
                for x in (start, end)
            )
            return list(self._unread(previous, current, pattern))

        tasks, remaining_bytes = [[]], self.bytes_per_task
        folders = sorted({*start["folders"], *end["folders"]})
        pattern = self._watched_names()
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOLDERS) as pool:
            for split in (
                x for splits in pool.map(plan_splits, folders) for x in splits
            ):
                if tasks[-1] and split.size > remaining_bytes:
                    tasks.append([])
                    remaining_bytes = self.bytes_per_task
                tasks[-1].append(split)
                remaining_bytes -= max(split.size, self.bytes_per_task // 64)
        return [InputPartition(task) for task in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read the lines from a partition's file splits and archives."""
        for split in partition.value:
            if isinstance(split, FileSplit):
                yield from self._read_stretch(*split)
            else:
                yield from self._read_archive(split)

    def _unread(
        self,
        previous: Mapping[str, FileOffset],
        current: Mapping[str, FileOffset],
        pattern: str,
    ) -> Iterator[FileSplit | NewArchive]:
        positions, unmatched = self._reached(
            _filter_uncompressed(previous), _filter_uncompressed(current)
        )
        new_archives = _find_new_archives(previous, current)
        for path in new_archives:
            is_watched = _is_watched(posixpath.basename(path), pattern)
            if is_watched or unmatched:
                yield NewArchive(path, new_archives, unmatched, is_watched)
        for path, offset in _filter_uncompressed(current).items():
            for start in range(positions.get(path, 0), offset.end, self.bytes_per_task):
                yield FileSplit(
                    path, offset, start, min(start + self.bytes_per_task, offset.end)
                )

    def _read_stretch(
        self, path: str, offset: FileOffset, start: int, end: int
    ) -> list[pa.RecordBatch]:
        if (file := self._find(path, offset)) is None:
            return []
        with file:
            start, end = _find_next_line_start(file, start), _find_next_line_start(
                file, end
            )
            data = file.read_at(end - start, start)
        if len(data) < end - start:
            raise OSError(f"{path} was cut short while it was read")
        return _lines_to_batches(data, path, offset, start) if data else []

    def _read_archive(self, archive: NewArchive) -> Iterator[pa.RecordBatch]:
        """Yield an archive's unread lines. A partially written archive is deferred to a later batch."""
        path = archive.path
        offset = archive.came[archive.path]
        position = self._read_before(archive)
        remainder = b""
        should_read = (position or archive.is_watched) and self._is_finished(
            path, offset
        )
        if should_read and (compressed := self._find(path, offset)) is not None:
            with compressed, _open_gzip(compressed) as file:
                while chunk := file.read_at(
                    self.bytes_per_task, position + len(remainder)
                ):
                    lines, newline, remainder = (remainder + chunk).rpartition(b"\n")
                    yield from (
                        _lines_to_batches(lines + newline, path, offset, position)
                        if newline
                        else ()
                    )
                    position += len(lines) + len(newline)

    def _is_finished(self, path: str, offset: FileOffset) -> bool:
        """Return whether an archive was fully written when its offset was recorded."""
        if (compressed := self._find(path, offset)) is None:
            return False
        try:
            with compressed, _open_gzip(compressed) as file:
                return compressed.size() == offset.end and file.size() > 0
        except EOFError:
            return False
        except _CORRUPT_GZIP_ERRORS as error:
            if self.skip_lost_files:
                return False
            raise OSError(
                f"{path} is damaged; skip_lost_files goes on without"
            ) from error

    def _read_before(self, archive: NewArchive) -> int:
        """Return how many bytes of an archive's content were read before it was compressed.

        Archives can share a prefix, so each removed file's offset is assigned to the oldest
        matching archive that is fully written and still unassigned.
        """
        path = archive.path
        unassigned = dict(archive.came)
        if any(
            self._holds(path, unassigned[path], old_offset)
            for old_offset in archive.gone
        ):
            for old_offset in archive.gone:
                candidates = (
                    x
                    for x, offset in unassigned.items()
                    if self._holds(x, offset, old_offset)
                )
                matched_path = next(
                    (x for x in candidates if self._is_finished(x, unassigned[x])), None
                )
                if matched_path == path:
                    return old_offset.end
                unassigned.pop(matched_path, None)
        return 0

    def _holds(self, path: str, offset: FileOffset, old_offset: FileOffset) -> bool:
        """Return whether an archive's decompressed content matches the digest in ``old_offset``."""
        if (compressed := self._find(path, offset)) is not None:
            with suppress(EOFError, *_CORRUPT_GZIP_ERRORS), compressed, _open_gzip(
                compressed
            ) as file:
                return _digest(file, old_offset.end) == old_offset.digest
        return False

    def _follows_folder(self) -> bool:
        return self.storage.get_file_info(self.path).type == FileType.Directory

    def _watched_names(self) -> str:
        rotation_pattern = f"{escape(posixpath.basename(self.path))}*"
        return self.pattern if self._follows_folder() else rotation_pattern

    def _watched(self) -> list[str]:
        if self._follows_folder():
            entries = self.storage.get_file_info(
                FileSelector(self.path, recursive=True)
            )
            subfolders = [
                entry.path for entry in entries if entry.type == FileType.Directory
            ]
            return sorted([self.path, *subfolders])
        folder = posixpath.dirname(self.path)
        pattern = self._watched_names()
        # Fail if the volume is unavailable: an offset without its files would cause a full re-read.
        if not any(
            _is_watched(name, pattern) for name in self._listing(folder, pattern)
        ):
            raise FileNotFoundError(f"no log file or folder at {self.path}")
        return [folder]

    def _listing(self, folder: str, pattern: str) -> dict[str, FileInfo]:
        """List matching uncompressed files and all gzip files, since any archive may replace one."""
        entries = {
            x.base_name: x for x in self.storage.get_file_info(FileSelector(folder))
        }
        return {
            name: entries[name]
            for name in sorted(entries)
            if entries[name].is_file
            and (fnmatchcase(name, pattern) or name.endswith(GZIP_SUFFIX))
            if not name.startswith((".", "_"))
            and not name.endswith(OTHER_ARCHIVE_SUFFIXES)
        }

    def _marks(self, folder: str, pattern: str) -> dict[str, FileOffset]:
        """Compute the offsets of a folder's files, retrying if a rotation occurs during the scan."""
        cached_offsets = self._seen.get(folder, {})
        while True:
            files, offsets = self._listing(folder, pattern), {}
            try:
                for name, file in files.items():
                    cache_key = name, file.size, file.mtime_ns
                    if not self._repeats_a_file(file, files):
                        offsets[cache_key] = cached_offsets.get(
                            cache_key
                        ) or self._mark(file)
            except FileNotFoundError:
                continue
            relisted = self._listing(folder, pattern)
            if relisted.keys() == files.keys() and all(
                relisted[x].size >= files[x].size for x in files
            ):
                self._seen[folder] = offsets
                return {
                    name: offset for (name, *_), offset in offsets.items() if offset.end
                }

    def _mark(self, file_info: FileInfo) -> FileOffset:
        with self.storage.open_input_file(file_info.path) as file:
            size = min(file_info.size, file.size())
            if file_info.path.endswith(GZIP_SUFFIX):
                end = size if file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else 0
            else:
                end = _find_last_line_end(file, size)
            return FileOffset(end, _digest(file, end), file_info.mtime_ns)

    def _repeats_a_file(self, archive: FileInfo, files: Mapping[str, FileInfo]) -> bool:
        """Return whether an archive duplicates an uncompressed sibling by name, size and prefix."""
        original = files.get(archive.base_name.removesuffix(GZIP_SUFFIX))
        if original is None or original is archive:
            return False
        open_file = self.storage.open_input_file
        with open_file(archive.path) as compressed, open_file(
            original.path
        ) as uncompressed:
            # The gzip trailer ends with the lower 32 bits of the uncompressed size.
            size = int.from_bytes(
                compressed.read_at(4, max(compressed.size() - 4, 0)), "little"
            )
            with suppress(EOFError, *_CORRUPT_GZIP_ERRORS), _open_gzip(
                compressed
            ) as file:
                has_same_prefix = file.read(_DIGEST_BYTES) == uncompressed.read(
                    _DIGEST_BYTES
                )
                return has_same_prefix and size == original.size % 2**32
        return False

    def _reached(
        self, previous: Mapping[str, FileOffset], current: Mapping[str, FileOffset]
    ) -> tuple[dict[str, int], list[FileOffset]]:
        """Match previous offsets to current files, accounting for renames.

        Returns the resume position of each matched file, and the offsets that match no file.
        Larger offsets are matched first, since a smaller one may also match their files.
        """
        paths_by_offset = {}
        positions = {}
        changed = []
        unmatched = []
        for path, offset in current.items():
            paths_by_offset.setdefault(offset, []).append(path)
        for path, offset in previous.items():
            if paths_by_offset.get(offset):
                positions[paths_by_offset[offset].pop()] = offset.end
            else:
                changed.append((-offset.end, offset.modified, path, offset))
        for *_, old_path, old_offset in sorted(changed):
            # If files share a prefix, prefer the rotated file over the one that reused its name.
            candidates = sorted(
                (
                    _stem(path) != _stem(old_path),
                    offset.modified,
                    path == old_path,
                    path,
                )
                for path, offset in current.items()
                if path not in positions and offset.end >= old_offset.end
            )
            if matched_path := next(
                (
                    x
                    for *_, x in candidates
                    if self._continues(x, current[x], old_offset)
                ),
                None,
            ):
                positions[matched_path] = old_offset.end
            else:
                unmatched.append(old_offset)
        return positions, unmatched

    def _continues(self, path: str, offset: FileOffset, old_offset: FileOffset) -> bool:
        if (file := self._find(path, offset)) is None:
            return False
        with file:
            return _digest(file, old_offset.end) == old_offset.digest

    def _find(self, path: str, offset: FileOffset) -> pa.NativeFile | None:
        """Open the file that matches an offset, even if it has since been renamed or compressed."""
        for candidate in self._with_neighbours(path, offset):
            decompress = candidate.endswith(GZIP_SUFFIX) and not path.endswith(
                GZIP_SUFFIX
            )
            if (
                file := self._open_if_it_fits(candidate, offset, decompress)
            ) is not None:
                return file
        if self.skip_lost_files:
            return None
        raise FileNotFoundError(
            f"{path} went before it was read; skip_lost_files goes on without"
        )

    def _open_if_it_fits(
        self, path: str, offset: FileOffset, decompress: bool
    ) -> pa.NativeFile | None:
        """Open a file if it matches an offset, otherwise return None.

        Decompressing a partially written archive hits an early EOF, which counts as a mismatch.
        """
        with suppress(FileNotFoundError, EOFError, *_CORRUPT_GZIP_ERRORS):
            file = self.storage.open_input_file(path)
            file = _open_gzip(file) if decompress else file
            if file.size() >= offset.end and _digest(file, offset.end) == offset.digest:
                return file
            file.close()
        return None

    def _with_neighbours(self, path: str, offset: FileOffset) -> Iterator[str]:
        """Yield candidate paths: ``path``, its uncompressed siblings, then sibling archives.

        Archives modified a second or more before the offset's mtime are skipped.
        """
        yield path
        files = self._listing(posixpath.dirname(path), "*").values()
        yield from (file.path for file in files if not file.path.endswith(GZIP_SUFFIX))
        for file in sorted(
            files, key=lambda file: abs(file.mtime_ns - offset.modified)
        ):
            if (
                file.path.endswith(GZIP_SUFFIX)
                and file.mtime_ns > offset.modified - _NANOS_PER_SECOND
            ):
                yield file.path


def _parse_offsets(
    folder: str, serialized: Mapping[str, list]
) -> dict[str, FileOffset]:
    return {
        f"{folder}/{name}": FileOffset(*offset) for name, offset in serialized.items()
    }


def _filter_uncompressed(offsets: Mapping[str, FileOffset]) -> dict[str, FileOffset]:
    return {
        path: offset
        for path, offset in offsets.items()
        if not path.endswith(GZIP_SUFFIX)
    }


def _find_new_archives(
    previous: Mapping[str, FileOffset], current: Mapping[str, FileOffset]
) -> dict[str, FileOffset]:
    """Return the archives that are not in ``previous`` under any name, oldest first."""
    seen_counts = Counter((offset.end, offset.digest) for offset in previous.values())
    new_archives = {}
    for _, path, offset in sorted(
        (offset.modified, path, offset) for path, offset in current.items()
    ):
        if seen_counts[offset.end, offset.digest]:
            seen_counts[offset.end, offset.digest] -= 1
        elif path.endswith(GZIP_SUFFIX):
            new_archives[path] = offset
    return new_archives


def _is_watched(name: str, pattern: str) -> bool:
    return fnmatchcase(name, pattern) or fnmatchcase(
        name.removesuffix(GZIP_SUFFIX), pattern
    )


def _open_gzip(compressed: pa.NativeFile) -> pa.NativeFile:
    compressed.seek(0)
    return pa.PythonFile(gzip.open(compressed), "r")


def _stem(path: str) -> str:
    return posixpath.basename(path).partition(".")[0]


def _digest(file: pa.NativeFile, end: int) -> str:
    length = min(end, _DIGEST_BYTES)
    sample = file.read_at(length, 0) + file.read_at(length, end - length)
    return hashlib.blake2b(sample, digest_size=12).hexdigest()


def _find_last_line_end(file: pa.NativeFile, size: int) -> int:
    for end in range(size, 0, -_SEARCH_BYTES):
        start = max(end - _SEARCH_BYTES, 0)
        if line_end := file.read_at(end - start, start).rfind(b"\n") + 1:
            return start + line_end
    return 0


def _find_next_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the byte position of the first line that starts at or after ``position``."""
    if position == 0:
        return 0
    for start in range(position - 1, file.size(), _SEARCH_BYTES):
        if line_end := file.read_at(_SEARCH_BYTES, start).find(b"\n") + 1:
            return start + line_end
    raise OSError("a log file was cut short while it was read")


def _lines_to_batches(
    data: bytes, path: str, offset: FileOffset, start: int
) -> list[pa.RecordBatch]:
    lines = pc.split_pattern(pa.array([data[:-1]], pa.binary()), b"\n").values
    sizes = pc.add(pc.binary_length(lines).cast(pa.int64()), 1)
    modified = pa.scalar(offset.modified // 1000, pa.timestamp("us", "UTC"))
    columns = {
        "file": pa.repeat(path, len(lines)),
        "received_at": pa.repeat(modified, len(lines)),
        "byte_offset": pc.subtract(pc.cumulative_sum(sizes, start), sizes),
        "raw_line": lines,
    }
    return pa.table(columns).to_batches(_LINES_PER_BATCH)
