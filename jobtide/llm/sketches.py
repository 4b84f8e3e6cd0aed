"""Document fingerprints: threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so
its size follows the text's and two sketches compare texts of any lengths.
Where fewer than `FLOOR` hashes lie below it, the `FLOOR` smallest are kept,
which gives short texts a usable fingerprint.  Sketches merge: the sketch of
several texts together follows from their sketches alone.

Shingles are stretches of 16 UTF-8 bytes; a shorter text is one shingle.  A
fingerprint is the sketch's 32-bit hashes in ascending order, eight
hexadecimal digits each; an empty text's is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tables import task_count
from jobtide.llm.words import Buffer

SHINGLE = 16
#: One hash in this many is kept.
SCALE = 32
FLOOR = 16
_CUT = (1 << 32) // SCALE
#: Bytes hashed at a time.
_CHUNK = 1 << 20


def _kept(hashes: np.ndarray) -> np.ndarray:
    """Those of some distinct hashes, ascending, that a sketch keeps."""
    return hashes[: max(FLOOR, int(np.searchsorted(hashes, _CUT)))]


def sketch(text: str | None) -> np.ndarray:
    """The sketch of a whole text, as ascending 32-bit hashes."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return np.zeros(0, np.uint32)
    found = []
    for at in range(0, max(len(data) - SHINGLE + 1, 1), _CHUNK):
        part = data[at : at + _CHUNK + SHINGLE - 1]
        start = np.arange(max(len(part) - SHINGLE + 1, 1))
        h = (Buffer(part).hashes(start, np.minimum(start + SHINGLE, len(part))) >> np.uint64(32)).astype(np.uint32)
        low = np.unique(h[h < _CUT])
        found.append(low if len(low) >= FLOOR else _kept(np.unique(h)))
    return found[0] if len(found) == 1 else merge(*found)


def merge(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of all the sketched texts' shingles together."""
    return _kept(np.unique(np.concatenate(sketches)))


def _common(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Shared hashes and each side's number, below the bound up to which both sketches are complete."""
    bound = 1 << 32
    for s in (a, b):
        if len(s) >= FLOOR:
            bound = min(bound, max(_CUT - 1, int(s[-1])))
    a, b = (s[: np.searchsorted(s, bound, side="right")] for s in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of all their shingles that two texts have in common; 1 for two empty texts."""
    both, n, m = _common(a, b)
    return both / (n + m - both) if n + m else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has too; an empty text is contained in any."""
    both, n, _ = _common(a, b)
    return both / n if n else 1.0


def written(s: np.ndarray) -> str:
    return s.astype(">u4").tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def fingerprints(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """`df` with the fingerprint of each whole text; a null text counts as empty.  The column must be new."""
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has a column {name}")
    return df.withColumn(name, F.pandas_udf(lambda s: s.map(lambda t: written(sketch(t))), "string")(F.coalesce(text, F.lit(""))))


_EDIT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, kept_in_edited double"
)


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in reading order, each compared with the one after it; rows marked as followers only end the run."""
    last = None
    ended = False
    for rows in batches:
        out = []
        for doc_id, text, follower in zip(rows["doc_id"], rows["text"], rows["follower"]):
            if ended:
                break
            own = sketch(text)
            if last is not None:
                last_id, before, held = last
                half = len(before) // 2
                edited = before[: len(before) - half] + text[:half]
                new = sketch(edited)
                digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                out.append((last_id, len(before), digest, written(held), written(new), likeness(held, new), likeness(held, own), containment(held, new)))
            last, ended = (doc_id, text, own), bool(follower)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _EDIT_SCHEMA.split(", ")])


def compare_with_edits(docs: DataFrame, rows_per_task: int = 10_000) -> DataFrame:
    """Fingerprint every text and an edited copy of it, to measure how well fingerprints follow edits.

    The edit puts the beginning of the next document (by falling doc_id; the
    last one takes the first) in place of the text's second half.  Documents
    are dealt into ranges of doc_id; a range also gets the document that
    follows its last one, so each text moves once.  Null texts count as empty.
    Rows that share a doc_id follow each other in order of text.  A single
    document is followed by itself; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows, top = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    if not rows:
        return spark.createDataFrame([], _EDIT_SCHEMA)
    parts = task_count(spark, rows, rows_per_task)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    ends = np.array(sorted({*cuts} - {top}), np.int64)

    # A range ends with its largest doc_id, which also follows the range above; the very first follows the lowest range.
    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(ends, ids.to_numpy())
        shared = np.isin(ids, ends)
        return pd.Series([[a, a + 1] if s else [a, 0] if i == top else [a] for a, s, i in zip(at, shared, ids)])

    dealt = (
        docs.filter("doc_id is not null")
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), places("doc_id").alias("places"))
        .select("doc_id", "text", F.posexplode("places").alias("follower", "place"))
    )
    ordered = dealt.repartitionById(len(ends) + 1, F.col("place")).sortWithinPartitions("follower", F.desc("doc_id"), "text")
    return ordered.select("doc_id", "text", "follower").mapInPandas(_compare_neighbours, _EDIT_SCHEMA)
