"""Plain-Python statements of the station-file and landing rules, used as
brute-force oracles over small inputs."""

from __future__ import annotations

import csv
import re
from pathlib import PurePosixPath

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)
DECIMAL_COMMA = re.compile(r"[\d\s,.\-]+")
FILE_NAME_STATION = re.compile(r"_([A-Z \t\n\r\f\v]+)_\d")
MEASURES = 17
NULL_TOKENS = {"", "NULL", "NA", "na"}


def chosen(path: str) -> bool:
    return re.fullmatch(r"upload/[^/]+/(2023|2024)/[^/]+\.(csv|CSV)", path) is not None


def decode(content: bytes) -> tuple[str, list[str]]:
    try:
        text, enc = content.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, enc = content.decode("latin-1"), "ISO-8859-1"
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return enc, parts


def station(lines: list[str], path: str) -> tuple[str, str]:
    name = PurePosixPath(path).name
    if len(lines) >= 3:
        fields = lines[2].split(";")
        if len(fields) >= 2 and fields[1].strip():
            return fields[1].strip(), "line3"
    m = FILE_NAME_STATION.search(name)
    if m:
        return m.group(1), "file_name"
    return PurePosixPath(name).stem, "stem"


def comma_to_point(field: str | None) -> str | None:
    if field is not None and DECIMAL_COMMA.fullmatch(field.strip()):
        return field.replace(",", ".")
    return field


def consolidated(path: str, content: bytes) -> list[tuple]:
    _, lines = decode(content)
    if len(lines) < 10:
        return []
    name, _ = station(lines, path)
    rows = []
    for i, line in enumerate(lines[9:], start=10):
        t = line.strip()
        if not t:
            continue
        fields = t.split(";")
        values = [comma_to_point(fields[k]) if k < len(fields) else None for k in range(19)]
        rows.append((path, i, name, *values))
    return rows


def landed_fields(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=False))


def load_line(line: str) -> tuple[list, bool] | None:
    text = line[:-1] if line.endswith("\r") else line
    if not text.strip():
        return None
    fields = [f.strip() for f in landed_fields(text)]
    fields = [None if f in NULL_TOKENS else f for f in fields]
    fields = (fields + [None] * 20)[:20]
    values, error = list(fields[:3]), False
    for f in fields[3:]:
        if f is None:
            values.append(None)
        elif NUMBER.fullmatch(f):
            values.append(float(f))
        else:
            values.append(None)
            error = True
    return values, error


def by_name(path: str, content: bytes) -> tuple[list[str], list[dict]] | None:
    """Rows of one file under name-based consolidation, before numeric parsing."""
    _, lines = decode(content)
    pos = next((i for i, l in enumerate(lines) if l.startswith("Data;Hora")), None)
    if pos is None:
        return None
    header = lines[pos].split(";")
    data = [l for l in lines[pos + 1 :] if l.strip()]
    if data and max(len(l.split(";")) for l in data) != len(header):
        return None
    names, seen = [], {}
    for n in header:
        k = seen.get(n, 0)
        names.append(n if k == 0 else f"{n}.{k}")
        seen[n] = k + 1
    meta = {}
    for l in lines[:pos]:
        if ":" in l:
            k, v = l.split(":", 1)
            meta[k.strip()] = v.replace(";", "").strip()
    rows = []
    for i, l in enumerate(lines[pos + 1 :], start=pos + 2):
        t = l.replace('"', "").strip()
        if not t:
            continue
        f = t.split(";")
        row = {n: (f[j].strip() if j < len(f) else None) for j, n in enumerate(names) if n}
        row = {k: v for k, v in row.items() if k not in meta}
        row.update(meta)
        rows.append((i, row))
    return names, rows
