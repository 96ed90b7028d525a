"""Small CSV writers for tests: header row, fields quoted, null as an empty field."""

from __future__ import annotations

import os


def csv_line(values) -> str:
    out = []
    for v in values:
        if v is None:
            out.append("")
        else:
            out.append('"' + v.replace('"', '""') + '"')
    return ",".join(out)


def write_csv(path: str, columns, rows, newline: str = "\n") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(csv_line(columns) + newline)
        for r in rows:
            f.write(csv_line(r) + newline)
    return path
