"""Writes zone rows as polygon shapefiles with their dBase attribute tables.

Character fields are padded with NUL bytes and sized one byte longer than
the longest value, so values with trailing blanks are stored exactly.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from tripvane.sources.schemas import SHAPE_SCHEMA

# Shape records in one file set, at most; the format limits a file to 2 GB.
RECORDS_PER_SET = 10_000


def _bbox(points):
    xs = [p[0] for p in points]
    ys = [p[1] for p in points]
    return min(xs), min(ys), max(xs), max(ys)


def encode_polygons(shapes: list[dict | None]) -> tuple[bytes, bytes]:
    """The .shp and .shx bytes of polygon records; ``None`` writes a null shape.

    Each shape is ``{"bbox": (xmin, ymin, xmax, ymax), "parts": [...],
    "points": [(x, y), ...]}``.
    """
    bodies = []
    for shape in shapes:
        if shape is None:
            bodies.append(struct.pack("<i", 0))
            continue
        pts, parts = shape["points"], shape["parts"]
        body = struct.pack("<i4dii", 5, *shape["bbox"], len(parts), len(pts))
        body += struct.pack(f"<{len(parts)}i", *parts)
        body += b"".join(struct.pack("<2d", x, y) for x, y in pts)
        bodies.append(body)
    all_pts = [p for s in shapes if s for p in s["points"]] or [(0.0, 0.0)]
    box = _bbox(all_pts)

    def header(total_bytes):
        return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, total_bytes // 2)
                + struct.pack("<2i", 1000, 5) + struct.pack("<8d", *box, 0.0, 0.0, 0.0, 0.0))

    records, index, offset = [], [], 100
    for i, body in enumerate(bodies, start=1):
        records.append(struct.pack(">2i", i, len(body) // 2) + body)
        index.append(struct.pack(">2i", offset // 2, len(body) // 2))
        offset += 8 + len(body)
    return header(offset) + b"".join(records), header(100 + 8 * len(index)) + b"".join(index)


def encode_dbf(fields: list[tuple[str, str]], rows: list[list], encoding: str = "utf-8") -> bytes:
    """dBase III bytes for ``fields`` of type ``C`` (text) or ``N`` (integer)."""
    specs = []
    for j, (name, ftype) in enumerate(fields):
        values = [r[j] for r in rows]
        if ftype == "C":
            width = max([len(str(v).encode(encoding)) for v in values if v is not None] + [0]) + 1
        else:
            width = max([len(str(v)) for v in values if v is not None] + [1])
        specs.append((name, ftype, min(width, 254)))
    record_len = 1 + sum(w for _n, _t, w in specs)
    header_len = 32 + 32 * len(specs) + 1
    out = struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(rows), header_len, record_len)
    for name, ftype, width in specs:
        out += struct.pack("<11sc4xBB14x", name.encode("ascii"), ftype.encode("ascii"), width, 0)
    out += b"\x0d"
    for r in rows:
        rec = b" "
        for (name, ftype, width), v in zip(specs, r):
            if ftype == "C":
                raw = ("" if v is None else str(v)).encode(encoding)
                rec += raw + b"\x00" * (width - len(raw))
            else:
                raw = ("" if v is None else str(v)).encode("ascii")
                rec += b" " * (width - len(raw)) + raw
        out += rec
    return out + b"\x1a"


def write_zone_fileset(files: fs.FileSystem, stem: str, rows: list[dict]) -> None:
    """Write ``stem``.shp/.shx/.dbf/.cpg holding zone rows (LocationID, zone, borough, geometry)."""
    shapes = [None if r.get("points") is None else
              {"bbox": tuple(r["bbox"][edge] for edge in ("xmin", "ymin", "xmax", "ymax")),
               "parts": list(r["parts"]), "points": [(p["x"], p["y"]) for p in r["points"]]}
              for r in rows]
    shp, shx = encode_polygons(shapes)
    dbf = encode_dbf([("LocationID", "N"), ("zone", "C"), ("borough", "C")],
                     [[r["LocationID"], r["zone"], r["borough"]] for r in rows])
    for ext, data in ((".shp", shp), (".shx", shx), (".dbf", dbf), (".cpg", b"UTF-8")):
        with files.open_output_stream(stem + ext) as out:
            out.write(data)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest or path).lstrip("/") if colon else path
    return fs.FileSystem.from_uri(path)


def write_shapefiles(shape_rows: DataFrame, folder: str, records_per_set: int = RECORDS_PER_SET) -> int:
    """Write zone shape rows as shapefile sets below ``folder``; returns the number of sets.

    Each task writes its own rows, at most ``records_per_set`` to a set. A task that
    runs again writes the same files again.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        files.create_dir(root)
        waiting, number, part = [], 0, TaskContext.get().partitionId()

        def save(rows: list[dict]) -> None:
            write_zone_fileset(files, f"{root}/zones-{part:05d}-{number:03d}", rows)

        for batch in batches:
            waiting += batch.to_dict("records")
            while len(waiting) >= records_per_set:
                save(waiting[:records_per_set])
                waiting, number = waiting[records_per_set:], number + 1
        if waiting:
            save(waiting)
            number += 1
        yield pd.DataFrame({"sets": [number]})

    rows = shape_rows.select(*SHAPE_SCHEMA.names)
    return sum(row.sets for row in rows.mapInPandas(write, "sets long").collect())
