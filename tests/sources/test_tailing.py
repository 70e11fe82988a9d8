"""The follower must emit each complete line exactly once, however writes and reads interleave."""

import gzip
import json
import os
import random

import pytest
from pyarrow.fs import LocalFileSystem

from tidegauge.sources.tailing import Follower


class StreamReaderHarness:
    """Drive a follower as Spark does: only the JSON-serialized offsets survive a restart."""

    def __init__(self, path, **settings):
        self.restart = lambda: Follower(LocalFileSystem(), str(path), **settings)
        self.follower = self.restart()
        self.offset = self.follower.initialOffset()

    def poll(self) -> dict:
        return json.loads(json.dumps(self.follower.latestOffset()))

    def batch(self, end_offset: dict | None = None) -> list[dict]:
        end_offset = end_offset or self.poll()
        partitions = self.follower.partitions(self.offset, end_offset)
        rows = [
            row
            for partition in partitions
            for batch in self.restart().read(partition)
            for row in batch.to_pylist()
        ]
        self.offset = end_offset
        return rows

    def lines(self, end_offset: dict | None = None) -> list[tuple]:
        return sorted(
            (row["byte_offset"], row["raw_line"]) for row in self.batch(end_offset)
        )


def append(path, data: bytes) -> None:
    with path.open("ab") as file:
        file.write(data)


def rotate_log(log) -> None:
    for index in range(len(list(log.parent.iterdir())), 0, -1):
        for suffix in ("", ".gz"):
            if os.path.exists(f"{log}.{index}{suffix}"):
                os.rename(f"{log}.{index}{suffix}", f"{log}.{index + 1}{suffix}")
    log.rename(f"{log}.1")
    log.touch()


def compress(path) -> None:
    path.with_name(f"{path.name}.gz").write_bytes(gzip.compress(path.read_bytes()))
    path.unlink()


@pytest.fixture
def log(tmp_path):
    (tmp_path / "access.log").touch()
    return tmp_path / "access.log"


def test_partial_line_is_not_emitted_until_complete(log):
    stream = StreamReaderHarness(log)
    append(log, "one\n\n é".encode()[:-1])
    assert stream.lines() == [(0, b"one"), (4, b"")]
    assert stream.lines() == []
    append(log, "é\r\n".encode()[1:])
    assert stream.lines() == [(5, " é\r".encode())]


@pytest.mark.parametrize("seed", range(25))
@pytest.mark.parametrize("actions", ["aaaarrspb", "aaaaaarrrzzspb"])
def test_emits_each_line_once_across_appends_rotations_restarts_and_delayed_reads(
    log, actions, seed
):
    rng = random.Random(seed)
    actual = []
    end_offset = None
    stream = StreamReaderHarness(
        rng.choice([log, log.parent]), bytes_per_task=rng.choice([64, 5000, 10**6])
    )
    for _ in range(80):
        action = rng.choice(actions)
        if action == "a":
            long_text = rng.randbytes(20_000).hex().encode()
            append(
                log,
                rng.choice(
                    [
                        b"\n",
                        b"same\n",
                        b"same\n",
                        b"sa",
                        long_text,
                        long_text[:9] + b"\n",
                    ]
                ),
            )
        elif action == "r":
            rotate_log(log)
        elif action == "z":
            rotated = sorted(log.parent.glob("*.log.*[0-9]"))
            for path in rng.sample(rotated, rng.randint(0, len(rotated))):
                compress(path)
        elif action == "s":
            stream.follower = stream.restart()
        elif action == "p":
            end_offset = end_offset or stream.poll()
        else:
            actual = actual + stream.lines(end_offset)
            end_offset = None
    actual += stream.lines(end_offset) + stream.lines()

    expected = []
    for path in log.parent.iterdir():
        content = (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        lines = content.split(b"\n")[:-1]
        expected += [
            (sum(map(len, lines[:i])) + i, line) for i, line in enumerate(lines)
        ]
    assert sorted(actual) == sorted(expected)


def test_new_file_with_same_prefix_as_rotated_file_is_read_from_start(log):
    stream = StreamReaderHarness(log)
    append(log, b"same\n")
    stream.batch()
    append(log, b"old\n")
    rotate_log(log)
    append(log, b"same\nnew\n")
    actual = sorted(
        (os.path.basename(row["file"]), row["raw_line"]) for row in stream.batch()
    )
    assert actual == [
        ("access.log", b"new"),
        ("access.log", b"same"),
        ("access.log.1", b"old"),
    ]


def test_copytruncate_emits_no_duplicates_and_non_gzip_archive_is_ignored(log):
    stream = StreamReaderHarness(log)
    append(log, b"first\n")
    stream.batch()
    append(log, b"second\n")
    log.with_suffix(".log.1").write_bytes(log.read_bytes())
    log.with_suffix(".log.2.gz").write_bytes(b"packed\n")
    log.write_bytes(b"a longer third line\n")
    assert stream.lines() == [(0, b"a longer third line"), (6, b"second")]


def test_partitioning_splits_large_byte_ranges_and_combines_small_ones(log):
    append(log, b"0123456789\n" * 1000)
    for index in range(20):
        append(log.parent / f"{index}.log", b"%d\n" % index)
    stream = StreamReaderHarness(log.parent, bytes_per_task=1000)
    assert len(stream.follower.partitions(stream.offset, stream.poll())) == 12
    assert len(stream.lines()) == 1020


def test_file_deleted_before_read_raises_unless_skip_lost_files_is_set(log):
    append(log, b"gone\n")
    end_offset = StreamReaderHarness(log).poll()
    log.unlink()
    with pytest.raises(FileNotFoundError, match="before it was read"):
        StreamReaderHarness(log.parent).batch(end_offset)
    assert StreamReaderHarness(log.parent, skip_lost_files=True).batch(end_offset) == []
    with pytest.raises(FileNotFoundError, match="no log file"):
        StreamReaderHarness(log).poll()


@pytest.mark.parametrize("bytes_per_task", [3, 1000])
@pytest.mark.parametrize("new_lines", [[], [(0, b"new")]])
def test_resumes_from_archive_when_file_is_compressed_on_rotation(
    log, bytes_per_task, new_lines
):
    stream = StreamReaderHarness(log, bytes_per_task=bytes_per_task)
    append(log, b"one\ntw")
    assert stream.lines() == [(0, b"one")]
    append(log, b"o\n\nthree\nhalf")
    rotate_log(log)
    compress(log.with_name("access.log.1"))
    append(log, b"".join(line + b"\n" for _, line in new_lines))
    stream.follower = stream.restart()
    assert stream.lines() == [*new_lines, (4, b"two"), (8, b""), (9, b"three")]
    assert stream.lines() == []


def test_file_can_be_compressed_between_batch_planning_and_read(log):
    stream = StreamReaderHarness(log)
    append(log, b"one\n")
    assert stream.lines() == [(0, b"one")]
    append(log, b"two\n")
    end_offset = stream.poll()
    append(log, b"three\n")
    rotate_log(log)
    compress(log.with_name("access.log.1"))
    assert stream.lines(end_offset) == [(4, b"two")]
    assert stream.lines() == [(8, b"three")]


def test_already_read_unrelated_and_truncated_archives_emit_no_lines(log):
    stream = StreamReaderHarness(log)
    append(log, b"one\n")
    rotate_log(log)
    assert stream.lines() == [(0, b"one")]
    # Synthetic archives: one from an unrelated log and one that is truncated.
    log.with_name("error.log.1.gz").write_bytes(gzip.compress(b"other\nlines\n"))
    log.with_name("access.log.8.gz").write_bytes(gzip.compress(b"one\nmore\n")[:-9])
    compress(log.with_name("access.log.1"))
    assert stream.lines() == []


def test_logs_created_and_compressed_during_downtime_are_read_once(log):
    stream = StreamReaderHarness(log, bytes_per_task=4)
    append(log, b"same\n")
    assert stream.lines() == [(0, b"same")]
    for content in (b"monday\n", b"same\ntuesday\n", b"same\n", b"same\n"):
        append(log, content)
        rotate_log(log)
        compress(log.with_name("access.log.1"))
    stream.follower = stream.restart()
    assert len(stream.follower.partitions(stream.offset, stream.poll())) == 4
    assert stream.lines() == [*[(0, b"same")] * 3, (5, b"monday"), (5, b"tuesday")]
    rotate_log(log)
    assert stream.lines() == []


def test_first_run_reads_archives_matching_path_or_pattern(log):
    for name in ("access.log.1", "error.log.1", "2025-03-09.log"):
        append(log.with_name(name), f"{name}\nhalf".encode())
        compress(log.with_name(name))
    assert StreamReaderHarness(log).lines() == [(0, b"access.log.1")]
    assert StreamReaderHarness(log.parent, pattern="*.log").lines() == [
        (0, b"2025-03-09.log")
    ]


def test_resumes_from_archive_that_does_not_match_pattern(log):
    stream = StreamReaderHarness(log.parent, pattern="*.log")
    append(log, b"one\n")
    stream.batch()
    append(log, b"two\n")
    rotate_log(log)
    compress(log.with_name("access.log.1"))
    assert stream.lines() == [(4, b"two")]


def test_batches_during_compression_emit_no_duplicates(log):
    stream = StreamReaderHarness(log)
    archive = log.with_name("access.log.1.gz")
    append(log, b"one\ntwo\n")
    rotate_log(log)
    assert len(stream.lines()) == 2
    for byte in gzip.compress(b"one\ntwo\n"):
        end_offset = stream.poll()
        append(archive, bytes([byte]))
        assert stream.lines(end_offset) == []
    assert stream.lines() == []
    log.with_name("access.log.1").unlink()
    assert stream.lines() == []


def test_archive_is_not_reread_after_its_uncompressed_name_is_reused(log):
    stream = StreamReaderHarness(log)
    rotated = log.with_name("access.log.1")
    append(rotated, b"old\n")
    compress(rotated)
    assert stream.lines() == [(0, b"old")]
    append(rotated, b"new\n")
    assert stream.lines() == [(0, b"new")]
    rotate_log(log)
    assert stream.lines() == []


def test_corrupt_archive_raises_unless_skip_lost_files_is_set(log):
    # Deliberately corrupt the gzip checksum.
    compressed = gzip.compress(b"one\n")
    log.with_name("access.log.1.gz").write_bytes(
        compressed[:-8] + bytes(4) + compressed[-4:]
    )
    append(log, b"two\n")
    with pytest.raises(OSError, match="is damaged"):
        StreamReaderHarness(log).batch()
    assert StreamReaderHarness(log, skip_lost_files=True).lines() == [(0, b"two")]
