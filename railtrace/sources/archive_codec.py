"""Reading CSV members out of timetable archives inside Spark tasks.

Shipped to executors by value, so it imports only the standard library and
pandas. Each archive is opened from its bytes; every wanted member is read
as text by its header and yielded in bounded chunks, so a large timetable
never sits in memory as one frame. An archive is read through once before
its first row is given, so a damaged one gives no rows at all.
"""

from __future__ import annotations

import csv
import io
import zipfile

CHUNK_ROWS = 50_000
COLUMNS = ["archive_id", "member", "line", "fields", "error"]


def _records(archive: zipfile.ZipFile, name: str):
    """(line number, fields by header name) of one CSV member."""
    with archive.open(name) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
        for line, record in enumerate(csv.DictReader(text), start=2):
            yield line, {k.strip(): v or "" for k, v in record.items() if k is not None}


def _readable(content: bytes | None, members: tuple[str, ...]) -> tuple[zipfile.ZipFile, dict[str, str]]:
    """The opened archive and its wanted members; raises if any part of it can't be read."""
    archive = zipfile.ZipFile(io.BytesIO(bytes(content or b"")))
    broken = archive.testzip()
    if broken:
        raise zipfile.BadZipFile(f"{broken} is damaged")
    names = {n.rsplit("/", 1)[-1]: n for n in archive.namelist()}
    for member in members:
        if member not in names:
            raise zipfile.BadZipFile(f"{member} is missing")
        for _ in _records(archive, names[member]):
            pass
    return archive, names


def member_rows(batches, members: tuple[str, ...], chunk_rows: int = CHUNK_ROWS):
    """``mapInPandas`` body: one row per record of each archive's members, or one with ``error``."""
    import pandas as pd

    for pdf in batches:
        for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
            try:
                archive, names = _readable(content, members)
            except Exception as exc:  # damaged input fails in many ways: structure, checksums, encoding, CSV
                failure = (archive_id, None, None, None, f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame([failure], columns=COLUMNS).astype({"line": "Int64"})
                continue
            chunk = []
            for member in members:
                for line, fields in _records(archive, names[member]):
                    chunk.append((archive_id, member, line, fields, None))
                    if len(chunk) >= chunk_rows:
                        yield pd.DataFrame(chunk, columns=COLUMNS)
                        chunk = []
            yield pd.DataFrame(chunk, columns=COLUMNS).astype({"line": "Int64"})
