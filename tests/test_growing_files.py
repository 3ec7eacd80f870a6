"""Lines of files that grow while they are read.  The files' content is made up for the tests."""

import os
import random
import tempfile

import pyarrow as pa
from hypothesis import given, strategies as st

from tidewell.sources.growing import PositionLog, finished_lines, share_out, watched_sizes
from tidewell.streaming.folders import followed_lines, start_following


def plain_lines(content):
    """Each finished line with its first byte, read from the start."""
    found, start = [], 0
    for line in content.split(b"\n")[:-1]:
        found.append((start, line.removesuffix(b"\r")))
        start += len(line) + 1
    return found


@given(st.lists(st.sampled_from([b"\n", b"\r\n", b"a", b"\r", "é".encode(), b"long line"])), st.data())
def test_each_line_belongs_to_one_stretch(pieces, data):
    content = b"".join(pieces)
    cuts = sorted(data.draw(st.lists(st.integers(0, len(content)))))
    file = pa.PythonFile(pa.BufferReader(content), mode="r")
    found = []
    for start, end in zip([0, *cuts], [*cuts, len(content)]):
        for begin, lines in finished_lines(file, start, end, block=data.draw(st.integers(1, 9))):
            for line in lines:
                found.append((begin, line.removesuffix(b"\r")))
                begin += len(line) + 1
    assert found == plain_lines(content)


def test_stretches_are_shared_out_evenly():
    shares = share_out([("a", 0, 25), ("b", 5, 5), ("c", 3, 9), ("d", 0, 1)], 10)
    assert shares == [[("a", 0, 10)], [("a", 10, 20)], [("a", 20, 25), ("c", 3, 8)], [("c", 8, 9), ("d", 0, 1)]]


def test_positions_survive_restarts():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/positions"
    for step in range(1, 204):
        log = PositionLog(folder)
        assert log.advance({"grows": step, "stays": 7, "empty": 0}) == step
        assert log.advance({"grows": step}) == step
    assert PositionLog(folder).stretches(203) == [("grows", 202, 203)]
    # A file that has become shorter was replaced.
    log.advance({"stays": 3})
    assert PositionLog(folder).stretches(204) == [("stays", 0, 3)]


def test_only_matching_names_are_watched():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path in ("inbox/d/a test+%41.txt", "inbox/d/Test", "inbox/d/_test", "inbox/d/.test", "inbox/test", "inbox/d/e/test", "out/d/test"):
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as file:
            file.write(b"x")
    assert watched_sizes(f"file://{root}", "inbox/*", "test") == {"inbox/d/a test+%41.txt": 1}
    assert watched_sizes(f"{root}/nowhere", "inbox/*", "test") == {}


def test_lines_are_published_once_over_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/inbox/2026-03-02")
    rng = random.Random(5)
    contents = {f"inbox/2026-03-02/test{i}": "".join(rng.choices(["é", "word ", "\n", "\r\n", "张三😀"], k=300)).encode() for i in range(3)}
    written = dict.fromkeys(contents, 0)
    for run in range(2):
        query = start_following(spark, root, f"{out}/checkpoint", sink=f"{out}/messages", every="0 seconds", split_bytes=100)
        for last in (False, run == 1):
            for path, content in contents.items():
                end = len(content) if last else rng.randint(written[path], len(content))
                with open(f"{root}/{path}", "ab") as file:
                    file.write(content[written[path] : end])
                written[path] = end
            query.processAllAvailable()
        query.stop()
    got = sorted(tuple(row) for row in followed_lines(spark, f"{out}/messages").collect())
    assert got == sorted((path, start, line.decode()) for path, content in contents.items() for start, line in plain_lines(content))
