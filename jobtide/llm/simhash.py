"""Near-duplicate texts by SimHash, searched with a Golay code.

A text's 64-bit fingerprint takes the majority of each bit over the hashes of
its word shingles.  Texts whose fingerprints differ in few bits are linked,
and linked texts form groups.

To find close fingerprints without comparing all, a fingerprint is cut into
three segments.  If two fingerprints differ in at most four bits, some two
segments differ in at most two together.  The binary Golay code has a codeword
within three bits of every 23-bit word; words that differ in at most two bits
both lie within four bits of some codeword.  So each segment is decoded to
every codeword within four bits (one or six of them), and pairs of such
codewords are the keys under which fingerprints meet.  Those that meet are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobtide.llm.components import components
from jobtide.llm.tables import fresh, task_count
from jobtide.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
_GENERATOR = 0b110001110101
#: First bit and width of each segment.
_SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Fingerprints that meet under a more frequent key are compared in cells of about this many.
CELL = 100_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a whole text; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    starts = [0, *ends]
    hashes = [xxh64_intdigest(line[a : b - 1], 42) for a, b in zip(starts, ends[shingle - 1 :])] or [xxh64_intdigest(line, 42)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of 23-bit words by the generator (in two halves), and for each remainder the error patterns of up to four bits."""

    def rest(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= _GENERATOR << (bit - 11)
        return word

    single = [rest(1 << i) for i in range(23)]
    halves = np.zeros((2, 1 << 12), np.int64)
    for half in (0, 1):
        for i in range(12 - half):
            block = 1 << i
            halves[half, block : 2 * block] = halves[half, :block] ^ single[12 * half + i]
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            found = 0
            for b in bits:
                found ^= single[b]
            patterns[found].append(sum(1 << b for b in bits))
    return halves, np.array([p + [-1] * (6 - len(p)) for p in patterns], np.int64)


def codewords(words: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each 23-bit word: six columns, -1 where there are fewer."""
    halves, patterns = _decoder()
    error = patterns[halves[0][words & 0xFFF] ^ halves[1][words >> 12]]
    return np.where(error >= 0, (words[:, None] ^ error) >> 11, -1)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which fingerprint, key) for every pair of segments and of their codewords."""
    codes = [codewords(((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in _SEGMENTS]
    rows, out = [], []
    for n, (i, j) in enumerate(combinations(range(3), 2)):
        pair = (codes[i][:, :, None] << 12) | codes[j][:, None, :]
        good = (codes[i][:, :, None] >= 0) & (codes[j][:, None, :] >= 0)
        rows.append(np.nonzero(good)[0])
        out.append(pair[good] | n << 24)
    return np.concatenate(rows), np.concatenate(out)


def close_pairs(key: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Pairs of fingerprints that share a key and differ in at most `max_bits`: enough of them to connect all.

    Keys with few fingerprints give every close pair.  Under a frequent key a
    search from fingerprint to fingerprint gives a spanning tree of each group,
    so the copies of one text don't give all their pairs.
    """
    order = np.lexsort((prints, key))
    key, prints = key[order], prints[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    length = np.diff(np.append(start, len(key)))
    found = []
    small = (length > 1) & (length <= 32)
    left = np.repeat(length[small] - 1, length[small]) - (np.arange(length[small].sum()) - np.repeat(np.cumsum(length[small]) - length[small], length[small]))
    at = np.flatnonzero(np.repeat(small, length))
    for step in range(1, 32):
        at, left = at[left >= step], left[left >= step]
        if not len(at):
            break
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits
        found.append(np.stack([prints[at[near]], prints[at[near] + step]], axis=1))
    for a, n in zip(start[length > 32], length[length > 32]):
        unseen = prints[a : a + n]
        while len(unseen):
            front, unseen = [unseen[0]], unseen[1:]
            while front and len(unseen):
                here = front.pop()
                near = np.bitwise_count(unseen ^ here) <= max_bits
                if near.any():
                    found.append(np.stack([np.full(near.sum(), here), unseen[near]], axis=1))
                    front.extend(unseen[near])
                    unseen = unseen[~near]
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.uint64)


def _key_rows(crowded: dict[int, int]):
    """Keys of fingerprints.  Under a crowded key, fingerprints are dealt into parts, and each pair of parts is a cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot = np.array(sorted(crowded), np.int64)
        for batch in batches:
            all_ = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(all_), 10_000):
                prints = all_[at : at + 10_000]
                row, key = keys(prints.view(np.uint64))
                cell, chosen = np.zeros(len(key), np.int64), np.isin(key, hot)
                rows, all_keys, cells = [row[~chosen]], [key[~chosen]], [cell[~chosen]]
                for r, k in zip(row[chosen], key[chosen]):
                    parts = crowded[int(k)]
                    own = int(prints[r]) % 1_000_003 % parts
                    pairs = [min(own, j) * parts + max(own, j) for j in range(parts)]
                    rows.append(np.full(parts, r))
                    all_keys.append(np.full(parts, k))
                    cells.append(np.array(pairs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(all_keys)), pa.array(np.concatenate(cells).astype(np.int32)), pa.array(prints[np.concatenate(rows)])],
                    ["key", "cell", "print"],
                )

    return run


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if not got:
            return
        key, cell, prints = (np.concatenate(x) for x in zip(*got))
        pairs = close_pairs(key << 32 | cell, prints.view(np.uint64), max_bits).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["x", "y"])

    return run


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (x, y) that connect all fingerprints differing in at most `max_bits` (0 to 4); `prints` has distinct longs."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints that differ in up to 4 bits")
    spark = prints.sparkSession
    schema = "key long, cell int, print long"
    count = prints.count()
    # Crowded keys are estimated on one fingerprint in 64; the parts only spread work, so any estimate gives all links.
    # At most 84 keys a fingerprint and CELL a crowded key bound their number.
    some = prints.filter("pmod(xxhash64(3, print), 64) = 0").mapInArrow(_key_rows({}), schema)
    crowded = {r[0]: -(-r[1] * 64 // CELL) for r in some.groupBy("key").count().filter(F.col("count") * 64 > CELL).collect()}
    tasks = task_count(spark, count * 84, 2_000_000)
    met = prints.mapInArrow(_key_rows(crowded), schema).repartition(tasks, "key", "cell")
    return met.mapInArrow(_links(max_bits), "x long, y long").distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of `df`: `key`, its fingerprint as a long, and `component_id`, the smallest `key` of its group.

    Null and empty texts have fingerprint 0 and are linked like any others.
    Rows with equal texts are in one group.  Keys are integers; repeated keys
    keep their rows.  An empty table gives an empty result.
    """
    simhash = F.pandas_udf(lambda s: pd.Series(np.array([fingerprint(t, shingle) for t in s], np.uint64).view(np.int64)), "long")
    (words,) = fresh(df, "words")
    rows = df.select(F.col(key), F.coalesce(text, F.lit("")).alias(words)).select(key, simhash(words).alias("fingerprint"))
    rows = materialize(rows, "simhash")
    # From here on each distinct fingerprint stands for its rows, under its smallest key.
    distinct = materialize(rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min(key).alias("first")), "prints")
    links = linked_prints(distinct.select("print"), max_bits)
    named = links.join(distinct.toDF("x", "a"), "x").join(distinct.toDF("y", "b"), "y").select("a", "b")
    groups = distinct.join(components(named).withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select(F.col("print").alias("fingerprint"), F.coalesce("component", "first").alias("component_id"))
    return rows.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def keep_first(df: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """`df` without the rows whose group of near-duplicates has a smaller key; of rows with one key, one stays.

    Rows without a key can't be named as anyone's copy and all stay.  Columns
    and their order stay.
    """
    keyed = df.filter(F.col(key).isNotNull())
    first = near_duplicates(keyed, key, **options).filter(F.col(key) == F.col("component_id")).select(key).distinct()
    kept = keyed.dropDuplicates([key]).join(first, key, "left_semi").select(*df.columns)
    return kept.union(df.filter(F.col(key).isNull()))
