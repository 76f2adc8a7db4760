"""Polygon shapefiles with their dBase attribute tables, read as one table.

Layout per the published ESRI Shapefile Technical Description (1998): a
100-byte header, then records of a big-endian header (number, length in
16-bit words) and a little-endian body; polygons (type 5) hold a bounding
box, ring start offsets and x/y points. Attribute tables are dBase III files:
a header with field descriptors, then fixed-width records.

Files are scanned with Spark's ``binaryFile`` source and decoded on the
executors with ``mapInArrow``, one file per row, so file sets are decoded in
parallel; each file must fit in one task's memory. Shape and attribute
records are paired by file stem and record number with a distributed join.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripvane.sources.schemas import BBOX, POINT

# Shape type codes: null shape, and polygons without and with Z or M values.
NULL_SHAPE = 0
POLYGON = 5
POLYGON_TYPES = (5, 15, 25)

SHAPE_RECORD_SCHEMA = T.StructType([
    T.StructField("stem", T.StringType()),
    T.StructField("rec_no", T.IntegerType()),
    T.StructField("bbox", BBOX),
    T.StructField("parts", T.ArrayType(T.IntegerType())),
    T.StructField("points", T.ArrayType(POINT)),
])

_POINT_ARROW = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_BBOX_ARROW = pa.struct([("xmin", pa.float64()), ("ymin", pa.float64()),
                         ("xmax", pa.float64()), ("ymax", pa.float64())])


def file_stem(path_col: str = "path") -> F.Column:
    """The path without its extension: the key pairing .shp and .dbf files."""
    return F.regexp_replace(F.col(path_col), r"\.[^./]*$", "")


def decode_polygons(content: bytes) -> dict[str, list]:
    """Records of one .shp file: record numbers, boxes, ring offsets and flat points."""
    if len(content) < 100 or struct.unpack_from(">i", content, 0)[0] != 9994:
        raise ValueError("not a shapefile: bad file code")
    file_words = struct.unpack_from(">i", content, 24)[0]
    end = min(len(content), file_words * 2)
    out = {"rec_no": [], "bbox": [], "parts": [], "xs": [], "ys": []}
    pos = 100
    while pos + 8 <= end:
        rec_no, words = struct.unpack_from(">ii", content, pos)
        body = pos + 8
        pos = body + words * 2
        shape_type = struct.unpack_from("<i", content, body)[0]
        out["rec_no"].append(rec_no)
        if shape_type == NULL_SHAPE:
            out["bbox"].append(None)
            out["parts"].append(None)
            out["xs"].append(None)
            out["ys"].append(None)
            continue
        if shape_type not in POLYGON_TYPES:
            raise ValueError(f"record {rec_no}: shape type {shape_type} is not a polygon")
        # Z and M values, when present, follow the x/y points and are not read.
        xmin, ymin, xmax, ymax = struct.unpack_from("<4d", content, body + 4)
        n_parts, n_points = struct.unpack_from("<ii", content, body + 36)
        parts = np.frombuffer(content, dtype="<i4", count=n_parts, offset=body + 44)
        pts = np.frombuffer(content, dtype="<f8", count=2 * n_points, offset=body + 44 + 4 * n_parts)
        out["bbox"].append({"xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax})
        out["parts"].append(parts.astype(np.int32))
        out["xs"].append(pts[0::2])
        out["ys"].append(pts[1::2])
    return out


def _polygon_batch(stem: str, rec: dict[str, list]) -> pa.RecordBatch:
    sizes = [0 if x is None else len(x) for x in rec["xs"]]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    present = [x is not None for x in rec["xs"]]
    xs = np.concatenate([x for x in rec["xs"] if x is not None] or [np.empty(0)])
    ys = np.concatenate([y for y in rec["ys"] if y is not None] or [np.empty(0)])
    flat = pa.StructArray.from_arrays([pa.array(xs, pa.float64()), pa.array(ys, pa.float64())],
                                      fields=list(_POINT_ARROW))
    mask = pa.array([not p for p in present], pa.bool_())
    points = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat, mask=mask)
    parts = pa.array([None if p is None else p.tolist() for p in rec["parts"]], pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays(
        [pa.array([stem] * len(sizes), pa.string()), pa.array(rec["rec_no"], pa.int32()),
         pa.array(rec["bbox"], _BBOX_ARROW), parts, points],
        names=["stem", "rec_no", "bbox", "parts", "points"])


def _decode_shape_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for stem, content in zip(batch.column("stem").to_pylist(), batch.column("content").to_pylist()):
            yield _polygon_batch(stem, decode_polygons(content))


def decode_dbf(content: bytes, encoding: str = "utf-8") -> tuple[list[tuple[str, str]], list[list]]:
    """Field (name, type) pairs and the non-deleted records of one dBase III file.

    Each record is ``[record number, value, ...]``; the number is the
    record's 1-based position in the file, deleted records included, so it
    pairs with the shape record of the same number.

    Character fields end at the first NUL byte when the writer padded with
    NULs, which keeps trailing blanks; otherwise trailing space padding is
    removed, as dBase pads with spaces. Numeric fields become int or float.
    """
    n_records, header_len, record_len = struct.unpack_from("<IHH", content, 4)
    fields = []
    pos = 32
    while pos < header_len - 1 and content[pos] != 0x0D:
        name = content[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii").strip()
        ftype = chr(content[pos + 11])
        width = content[pos + 16]
        decimals = content[pos + 17]
        fields.append((name, ftype, width, decimals))
        pos += 32
    rows = []
    for i in range(n_records):
        start = header_len + i * record_len
        rec = content[start:start + record_len]
        if len(rec) < record_len or rec[:1] == b"*":
            continue
        off = 1
        values = [i + 1]
        for _name, ftype, width, decimals in fields:
            raw = rec[off:off + width]
            off += width
            values.append(_dbf_value(raw, ftype, decimals, encoding))
        rows.append(values)
    return [(f[0], f[1]) for f in fields], rows


def _dbf_value(raw: bytes, ftype: str, decimals: int, encoding: str):
    if ftype in ("C", "M"):
        text = raw.split(b"\x00", 1)[0] if b"\x00" in raw else raw.rstrip(b" ")
        return text.decode(encoding)
    stripped = raw.replace(b"\x00", b"").strip()
    if ftype in ("N", "F"):
        if not stripped or stripped.startswith(b"*"):
            return None
        return int(stripped) if decimals == 0 and b"." not in stripped else float(stripped)
    if ftype == "L":
        return None if stripped in (b"", b"?") else stripped in (b"T", b"t", b"Y", b"y")
    return stripped.decode(encoding)


def _attribute_decoder(columns: list[tuple[str, T.DataType]], encoding: str):
    arrow_types = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(),
                   T.DoubleType(): pa.float64(), T.StringType(): pa.string(), T.BooleanType(): pa.bool_()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stem, content in zip(batch.column("stem").to_pylist(), batch.column("content").to_pylist()):
                fields, rows = decode_dbf(content, encoding)
                index = {name.lower(): i + 1 for i, (name, _t) in enumerate(fields)}
                arrays = [pa.array([stem] * len(rows), pa.string()),
                          pa.array([r[0] for r in rows], pa.int32())]
                for name, dtype in columns:
                    j = index.get(name.lower())
                    vals = [None if j is None else r[j] for r in rows]
                    arrays.append(pa.array(vals, arrow_types[dtype]))
                yield pa.RecordBatch.from_arrays(arrays, names=["stem", "rec_no"] + [n for n, _ in columns])
    return decode


def _files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    any_case = "".join(f"[{c.lower()}{c.upper()}]" for c in extension)
    return (spark.read.format("binaryFile").option("pathGlobFilter", f"*.{any_case}")
            .option("recursiveFileLookup", "true").load(folder)
            .select(file_stem().alias("stem"), "content"))


def read_shapefiles(spark: SparkSession, folder: str,
                    attributes: list[tuple[str, T.DataType]] | None = None,
                    encoding: str = "utf-8") -> DataFrame:
    """All polygon file sets under ``folder`` as one table of attributes and geometry.

    ``attributes`` names the dBase fields to keep (matched regardless of
    case) with their Spark types; by default the zone id, name and borough.
    Returns one row per shape record: the attributes, ``bbox``, ``parts``
    (0-based ring offsets) and ``points``. A record present in only one file
    of a pair keeps NULLs for the other side.
    """
    attributes = attributes or [("LocationID", T.IntegerType()), ("zone", T.StringType()),
                                ("borough", T.StringType())]
    # The decoders travel to the executors with the task, so executors need
    # no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shapes = _files(spark, folder, "shp").mapInArrow(_decode_shape_files, SHAPE_RECORD_SCHEMA)
    attr_schema = T.StructType([T.StructField("stem", T.StringType()), T.StructField("rec_no", T.IntegerType())]
                               + [T.StructField(n, t) for n, t in attributes])
    attrs = _files(spark, folder, "dbf").mapInArrow(_attribute_decoder(attributes, encoding), attr_schema)
    # A record missing from one file of a pair keeps NULLs for that side instead of vanishing.
    joined = attrs.join(shapes, ["stem", "rec_no"], "full")
    return joined.select(*[n for n, _ in attributes], "bbox", "parts", "points")
