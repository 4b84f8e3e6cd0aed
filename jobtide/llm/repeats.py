"""Remove passages that occur earlier in the corpus: a distributed take on suffix sorting.

A byte goes if it lies in a stretch of `LENGTH` equal bytes that also starts
earlier, in a document with a smaller id or earlier in the same one.  Finding
these stretches is suffix sorting to a depth of `LENGTH` bytes, done by
bucket-pointer refinement:

1. Suffixes get their first bucket from a q-gram.  Only one suffix stands for
   the stretches around it: the one whose q-gram has the least hash of all in
   the stretch, which any equal stretch agrees on.
2. Each bucket is refined by the identifier of the longer context that the
   suffix stands for.  Within a refined bucket all but the first suffix are
   repeats, and suffixes alone in their first bucket are done.  The identifier
   is a 64-bit hash: among a million different contexts of one q-gram, the
   chance that any two share it is about 3 in 100 million.
3. What is left (equal q-grams in unequal contexts, found where a repeated
   passage begins and ends) is refined once more, stretch by stretch.

Positions travel as packed arrays, a few rows for each task, and every task
settles its own repeats before it sends anything, so a passage that a third of
all documents share sends one position per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tables import task_count
from jobtide.llm.words import Buffer
from jobtide.session import materialize

LENGTH = 100
GRAM = 32
#: Bytes handled at a time; a longer text is cut into overlapping segments.
_BLOCK = 1 << 20
_PLACE = (1 << 24) - 1

_PARCEL = "part int, kind int, bucket binary, context binary, doc binary, start binary, count binary"
_TYPES = {"bucket": np.uint64, "context": np.uint64, "doc": np.int64, "start": np.int64, "count": np.int32}
#: What a parcel holds: positions to compare, repeats that are settled, and stretches to refine.
_COMPARE, _GONE, _OPEN = 0, 1, 2


def _blocks(docs: list[int], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes, np.ndarray]]:
    """(doc ids, offset in the doc, joined bytes, where each segment starts) for stretches of about `_BLOCK` bytes."""
    held, size = [], 0
    for doc, text in zip(docs, texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), _BLOCK):
            part = text[at : at + _BLOCK + LENGTH - 1]
            if held and size + len(part) > _BLOCK:
                yield _joined(held)
                held, size = [], 0
            held.append((doc, at, part))
            size += len(part)
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]):
    parts = [p for _, _, p in held]
    return np.array([d for d, _, _ in held], np.int64), np.array([a for _, a, _ in held], np.int64), b"".join(parts), np.cumsum([0] + [len(p) for p in parts])


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring keys."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    more = width - span
    return np.minimum(keys[: len(keys) - more], keys[more:]) if more else keys


def _anchors(docs: np.ndarray, base: np.ndarray, data: bytes, begin: np.ndarray) -> dict[str, np.ndarray]:
    """For each suffix that stands for a run of stretches: q-gram bucket, context, document, and the run."""
    buffer = Buffer(data)
    at = np.arange(len(data) - GRAM + 1)
    gram = buffer.hashes(at, at + GRAM)
    least = _least((gram & np.uint64(~_PLACE & (1 << 64) - 1)) | at.astype(np.uint64), LENGTH - GRAM + 1)
    inside = np.ones(len(data) + 1, bool)
    for end in begin[1:]:
        inside[max(end - LENGTH + 1, 0) : end] = False
    start = np.flatnonzero(inside[: len(least)])
    anchor = (least[start] & np.uint64(_PLACE)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(anchor) != 0)))
    count = np.diff(np.append(new, len(start)))
    first = start[new]
    segment = np.searchsorted(begin, first, side="right") - 1
    return {
        "bucket": gram[anchor[new]],
        "context": buffer.hashes(first, first + count - 1 + LENGTH),
        "doc": docs[segment],
        "start": first - begin[segment] + base[segment],
        "count": count.astype(np.int32),
    }


def _take(rows: dict[str, np.ndarray], which: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[which] for k, v in rows.items()}


def _join(many: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: np.concatenate([np.zeros(0, t), *[m[k] for m in many]]) for k, t in _TYPES.items()}


def _parcels(part: np.ndarray, kind: int, rows: dict[str, np.ndarray]) -> list[tuple]:
    """Rows packed by the task they go to."""
    needed = _TYPES if kind == _COMPARE else ("doc", "start", "count")
    order = np.lexsort((rows["start"], rows["doc"], part))
    part, rows = part[order], _take({k: rows[k] for k in needed}, order)
    cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part)) if len(part) else np.zeros(1, np.int64)
    return [
        (int(part[a]), kind, *[rows[k][a:b].tobytes() if k in needed else b"" for k in _TYPES])
        for a, b in zip(cuts[:-1], cuts[1:])
    ]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["part", "kind", *_TYPES]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * len(_TYPES)]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _unpacked(batch: pa.RecordBatch, kinds: tuple[int, ...]) -> list[dict[str, np.ndarray]]:
    columns = [batch.column(batch.schema.get_field_index(k)) for k in _TYPES]
    kind = batch.column(batch.schema.get_field_index("kind")).to_pylist()
    return [
        {k: np.frombuffer(c[i].as_py() or b"", t) for (k, t), c in zip(_TYPES.items(), columns)}
        for i, own in enumerate(kind)
        if own in kinds
    ]


def _settle(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are the first of their refined bucket, and which are repeats of an earlier one."""
    order = np.lexsort((rows["start"], rows["doc"], rows["context"], rows["bucket"]))
    b, c, d, s = (rows[k][order] for k in ("bucket", "context", "doc", "start"))
    new = np.append(True, (b[1:] != b[:-1]) | (c[1:] != c[:-1])) if len(b) else np.zeros(0, bool)
    head = np.maximum.accumulate(np.where(new, np.arange(len(b)), 0)) if len(b) else np.zeros(0, np.int64)
    # A row repeated under the same id lies at the same place, which isn't earlier.
    same = (d == d[head]) & (s == s[head])
    return order[new], order[~new & ~same]


def _place(docs: np.ndarray, parts: int) -> np.ndarray:
    """The task of a document; `_document_part` gives the same in SQL."""
    return np.mod(docs, np.int64(1_000_003)) % parts


def _document_part(key: str, parts: int):
    return F.pmod(F.pmod(F.col(key), F.lit(1_000_003)), F.lit(parts)).cast("int")


def _send(found: list[dict[str, np.ndarray]], compare: int, parts: int) -> list[tuple]:
    """First positions to the task of their bucket, settled repeats to the task of their document."""
    rows = _join(found)
    first, gone = _settle(rows)
    first, gone = _take(rows, first), _take(rows, gone)
    to = (first["bucket"] % np.uint64(compare)).astype(np.int64)
    return _parcels(to, _COMPARE, first) + _parcels(compare + _place(gone["doc"], parts), _GONE, gone)


def _find(compare: int, parts: int):
    """Texts to parcels of suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1)]
            found = [_anchors(*block) for block in _blocks(batch.column(0).to_pylist(), texts)]
            if found:
                yield _batch(_send(found, compare, parts))

    return run


def _compare(compare: int, parts: int, refine: bool):
    """Parcels of positions to parcels of repeats and, with `refine`, of stretches that need another look."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            found += _unpacked(batch, (_COMPARE,))
            if passed := _unpacked(batch, (_GONE,)):
                rows = _join(passed)
                yield _batch(_parcels(_place(rows["doc"], parts), _GONE, rows))
        if not found:
            return
        rows = _join(found)
        by_bucket = np.sort(rows["bucket"])
        shared = np.unique(by_bucket[1:][by_bucket[1:] == by_bucket[:-1]])
        rows = _take(rows, np.isin(rows["bucket"], shared))
        first, gone = _settle(rows)
        gone, first = _take(rows, gone), _take(rows, first)
        yield _batch(_parcels(_place(gone["doc"], parts), _GONE, gone))
        if refine:
            bucket, n = np.unique(first["bucket"], return_counts=True)
            first = _take(first, np.isin(first["bucket"], bucket[n > 1]))
            yield _batch(_parcels(_place(first["doc"], parts), _OPEN, first))

    return run


def _ranges(parcels: list[dict[str, np.ndarray]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Each document's runs of stretches: first start and count."""
    rows = _join(parcels)
    order = np.lexsort((rows["start"], rows["doc"]))
    doc, start, count = (rows[k][order] for k in ("doc", "start", "count"))
    cuts = np.append(np.flatnonzero(np.append(True, doc[1:] != doc[:-1])), len(doc)) if len(doc) else np.zeros(1, np.int64)
    return {int(doc[a]): (start[a:b], count[a:b]) for a, b in zip(cuts[:-1], cuts[1:])}


def _refine(compare: int, parts: int):
    """Documents and their unsettled stretches to parcels with one position per stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcels, runs = [], None
        for batch in batches:  # parcels come before documents
            parcels += _unpacked(batch, (_OPEN,))
            docs = batch.filter(pa.compute.equal(batch.column(batch.schema.get_field_index("kind")), 9))
            if not docs.num_rows:
                continue
            runs = _ranges(parcels) if runs is None else runs
            found = []
            for doc, text in zip(docs.column("doc_id").to_pylist(), docs.column("text")):
                if doc in runs:
                    data = text.as_buffer().to_pybytes()
                    start, count = runs[doc]
                    at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    at = np.unique(at)
                    buffer = Buffer(data)
                    h = buffer.hashes(at, at + LENGTH)
                    found.append({"bucket": h, "context": np.zeros(len(h), np.uint64), "doc": np.full(len(h), doc), "start": at, "count": np.ones(len(h), np.int32)})
            if found:
                yield _batch(_send(found, compare, parts))

    return run


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and their repeats to what is left of the documents."""
    parcels, runs = [], None
    for batch in batches:
        parcels += _unpacked(batch, (_GONE,))
        docs = batch.filter(pa.compute.equal(batch.column(batch.schema.get_field_index("kind")), 9))
        if not docs.num_rows:
            continue
        runs = _ranges(parcels) if runs is None else runs
        out = []
        for doc, text in zip(docs.column("doc_id").to_pylist(), docs.column("text")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            removed = spans = 0
            kept = data
            if doc in runs:
                start, count = runs[doc]
                end = np.maximum.accumulate(start + count - 1 + LENGTH)
                new = np.append(True, start[1:] > end[:-1])
                begin, end = start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
                kept = b"".join(data[a:b] for a, b in zip(np.append(0, end), np.append(begin, len(data))))
                removed, spans = int((end - begin).sum()), len(begin)
            out.append((doc, len(data), removed, spans, kept))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], [c.split()[0] for c in _RESULT.split(", ")])


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (the bytes left, joined).

    Repeats are judged on the input, not on what is left of it, and never
    reach across documents.  A removed run may begin or end inside a
    character, so `kept` is binary.  A null text counts as empty; texts
    shorter than 100 bytes stay whole.  Keys are integers; rows repeated under
    one key must have the same text, and don't count as earlier than each
    other.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    docs = df.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = task_count(spark, size, 32 << 20)
    compare = parts

    found = docs.mapInArrow(_find(compare, parts), _PARCEL).repartitionById(compare + parts, F.col("part"))
    settled = materialize(found.mapInArrow(_compare(compare, parts, True), _PARCEL), "repeats")

    def with_documents(parcels: DataFrame) -> DataFrame:
        """Parcels and documents in the documents' tasks, parcels first."""
        placed = docs.select(_document_part("doc_id", parts).alias("part"), F.lit(9).alias("kind"), "doc_id", "text")
        both = parcels.unionByName(placed, allowMissingColumns=True)
        return both.repartitionById(parts, F.col("part")).sortWithinPartitions("kind")

    left = with_documents(settled.filter(F.col("kind") == _OPEN)).mapInArrow(_refine(compare, parts), _PARCEL)
    more = left.repartitionById(compare + parts, F.col("part")).mapInArrow(_compare(compare, parts, False), _PARCEL)
    return with_documents(settled.filter(F.col("kind") == _GONE).unionByName(more)).mapInArrow(_cut, _RESULT)
