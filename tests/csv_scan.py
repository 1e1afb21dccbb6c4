"""A sequential CSV scanner used only as a brute-force check in tests.

It walks a file's text character by character under the landed-file rules
and reports, per record, its first line, the lines it spans and whether it
is syntactically good, plus the field values of good records.
"""

from __future__ import annotations


def scan(lines: list[str]) -> list[dict]:
    lines = list(lines)
    if lines:
        lines[0] = lines[0].removeprefix("﻿")
    for i in range(len(lines) - 1):
        if lines[i].endswith("\r"):
            lines[i] = lines[i][:-1]
    out = []
    i = 1  # line index (0-based); line 0 is the header
    n = len(lines)
    while i < n:
        start = i
        fields: list[str | None] = []
        line = lines[i]
        pos = 0
        ok = True
        while True:
            if pos < len(line) and line[pos] == '"':
                # quoted field, may span lines
                opened = i
                buf = []
                pos += 1
                closed = False
                while True:
                    if pos >= len(line):
                        if i + 1 >= n:
                            break
                        buf.append("\n")
                        i += 1
                        line = lines[i]
                        pos = 0
                        continue
                    ch = line[pos]
                    if ch == '"':
                        if pos + 1 < len(line) and line[pos + 1] == '"':
                            buf.append('"')
                            pos += 2
                            continue
                        pos += 1
                        closed = True
                        break
                    buf.append(ch)
                    pos += 1
                if not closed:  # the record ends with the line the quote opens on
                    ok = False
                    i = opened
                    break
                fields.append("".join(buf))
                if pos == len(line):
                    break
                if line[pos] == ",":
                    pos += 1
                    if pos == len(line):
                        fields.append(None)
                        break
                    continue
                ok = False
                break
            else:
                end = line.find(",", pos)
                chunk = line[pos:] if end < 0 else line[pos:end]
                if '"' in chunk:
                    ok = False
                    break
                fields.append(chunk if chunk != "" else None)
                if end < 0:
                    break
                pos = end + 1
                if pos == len(line):
                    fields.append(None)
                    break
        out.append({"rec": start + 1, "lines": i - start + 1, "ok": ok, "fields": fields if ok else None})
        i += 1
    return out
