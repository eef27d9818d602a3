"""ZIP releases: member listing, line expansion, profiles and staging."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from conftest import tables
from edge_log import A_ROWS, B_ROWS, HEADER, expand

from visitlog.plans import releases, reports
from visitlog.sources.lines import record_lines
from visitlog.sources.archives import archive_lines, archive_members


def build_zip():
    # made-up archive: two CSV members (LF and CRLF), a junk entry and a folder
    a = "\n".join(expand(r) for r in [HEADER, *A_ROWS]) + "\n"
    b = "\r\n".join(expand(r) for r in [HEADER, *B_ROWS])  # last line unterminated
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("2014/a.csv", a)
        zf.writestr("2014/b.csv", b)
        zf.writestr("__MACOSX/2014/._a.csv", b"\x00\x05\x16\x07junk")
        zf.writestr("2014/", b"")
    return buf.getvalue()


@pytest.fixture(scope="module")
def arch(spark):
    return spark.createDataFrame([("rel.zip", bytearray(build_zip()), None)], "archive_name string, content binary, landed_at timestamp")


def test_members(arch):
    got = {r.member: (r.is_dir, r.junk) for r in archive_members(arch).collect()}
    assert got == {
        "2014/a.csv": (False, False),
        "2014/b.csv": (False, False),
        "__MACOSX/2014/._a.csv": (False, True),
        "2014/": (True, False),
    }


def test_lines_and_records(arch):
    lines = archive_lines(arch).collect()
    assert sum(1 for r in lines if r.member == "2014/a.csv") == 12
    assert sum(1 for r in lines if r.member == "2014/b.csv") == 6
    records = releases.archive_records(arch).collect()
    assert len(records) == 16
    assert all(not r.line.endswith("\r") for r in records)
    assert sum(1 for r in records if r.line == "") == 1


def test_member_profile(spark, arch, tmp_path):
    path = tmp_path / "t"
    os.makedirs(path)
    arch.write.parquet(str(path / "archives.parquet"))
    prof = {r.member: r for r in releases.archive_member_profile(spark, str(path)).collect()}
    assert set(prof) == {"2014/a.csv", "2014/b.csv", "__MACOSX/2014/._a.csv"}
    assert (prof["2014/a.csv"].n_lines, prof["2014/a.csv"].n_blank, prof["2014/a.csv"].crlf) == (12, 1, False)
    assert (prof["2014/b.csv"].n_lines, prof["2014/b.csv"].n_blank, prof["2014/b.csv"].crlf) == (6, 0, True)
    junk = prof["__MACOSX/2014/._a.csv"]
    assert junk.junk and junk.n_lines is None and junk.n_bytes == 8


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_python_unzip(spark, scale):
    where = tables(scale)
    got = sorted(
        (r.archive_name, r.member, r.line_no, r.line) for r in releases.ingest_release_archives(spark, where).collect()
    )
    want = []
    for row in spark.read.parquet(os.path.join(where, "archives.parquet")).collect():
        with zipfile.ZipFile(io.BytesIO(row.content)) as zf:
            for info in zf.infolist():
                if info.is_dir() or info.filename.startswith("__MACOSX/"):
                    continue
                text = zf.read(info).decode("utf-8", errors="replace")
                parts = text.split("\n")
                if parts and parts[-1] == "":
                    parts.pop()
                for no, line in enumerate(parts):
                    if no > 0:
                        want.append((row.archive_name, info.filename, no, line[:-1] if line.endswith("\r") else line))
    assert got == sorted(want)


def test_stage_all_releases_counts_add_up(spark):
    where = tables("sf0.01")
    staged = releases.stage_all_releases(spark, where)
    plain = spark.read.parquet(os.path.join(where, "log_lines.parquet"))
    zipped = releases.archive_records(spark.read.parquet(os.path.join(where, "archives.parquet")))
    assert staged.count() == record_lines(plain).count() + zipped.where("line != ''").count()
    both = {r.key: r.n for r in releases.monthly_visits_to_all_releases(spark, where).collect()}
    alone = {r.key: r.n for r in reports.monthly_visits_to(spark, where).collect()}
    assert all(both[k] >= n for k, n in alone.items())


def test_compression_methods_long_lines_and_damage(spark, monkeypatch):
    monkeypatch.setattr("visitlog.sources.archives.BLOCK", 64)
    # made-up members: a line longer than many blocks, letters cut by a block's end, no text, only line ends
    members = {"long.csv": "h\n" + "é" * 5000 + "\r\nx\n", "empty.csv": "", "ends.csv": "\n\n\n", "open.csv": "h\nlast"}
    for method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", method) as zf:
            for name, text in members.items():
                zf.writestr(name, text)
        rows = [("a.zip", bytearray(buf.getvalue())), ("none.zip", None)]
        lines = archive_lines(spark.createDataFrame(rows, "archive_name string, content binary")).collect()
        for name, text in members.items():
            assert [r.line for r in sorted(lines, key=lambda r: r.line_no) if r.member == name] == text.removesuffix("\n").split("\n") * bool(text)
    at = buf.getvalue().index(b"BZh") + 20
    broken = bytearray(buf.getvalue())
    broken[at] ^= 255
    with pytest.raises(Exception):
        archive_lines(spark.createDataFrame([("a.zip", broken)], "archive_name string, content binary")).collect()
