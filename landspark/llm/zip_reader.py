"""Read the directory of a ZIP file, ZIP64 included, to range-read its stored members in place."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
STORED = 0


class Member(NamedTuple):
    name: str
    start: int  # of its bytes in the file
    size: int


def read_at(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) < size:
        raise ValueError("the ZIP file ends early")
    return data


def central_directory(file: BinaryIO, size: int) -> tuple[int, int, int]:
    """Start, length and number of entries of the central directory; 32-bit fields that overflow are in a ZIP64 record."""
    tail_start = max(0, size - 22 - 0xFFFF)
    tail = read_at(file, tail_start, size - tail_start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, length, start = struct.unpack_from("<HII", tail, at + 10)
    if entries == 0xFFFF or 0xFFFFFFFF in (length, start):
        locator = read_at(file, tail_start + at - 20, 20)
        if locator[:4] == END64_LOCATOR:
            record = read_at(file, struct.unpack_from("<Q", locator, 8)[0], 56)
            if record[:4] != END64:
                raise ValueError("the ZIP64 end record is damaged")
            entries, length, start = struct.unpack_from("<QQQ", record, 32)
    return start, length, entries


def members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The stored members of a ZIP file of ``size`` bytes by name; a compressed member raises."""
    start, length, entries = central_directory(file, size)
    directory, at, found = read_at(file, start, length), 0, {}
    for _ in range(entries):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("the ZIP directory is damaged")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n :]
        if method != STORED:
            raise ValueError(f"{name} is compressed; only stored members can be read in place")
        local = read_at(file, header, 30)
        if local[:4] != LOCAL:
            raise ValueError(f"{name} has no local header")
        found[name] = Member(name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), full)
        at += 46 + n_name + n_extra + n_comment
    return found
