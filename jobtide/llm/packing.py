"""Pack tokenised documents into training sequences of one length.

Shortest-pack-first over the length histogram: lengths are placed from the
longest to the shortest, each into the emptiest packs that it fits.  Packs
with the same contents are one pattern with a count, so the packing works on
at most as many lengths as a sequence has tokens, whatever the number of
documents.  Each length's places are then handed to its documents by rank.

Documents longer than a sequence are cut into whole sequences and a rest.
"""

from __future__ import annotations

import gc
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from itertools import count as count_from
from math import gcd
from string import ascii_letters, punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.memory import return_memory, small_batches
from jobtide.llm.tables import fresh, numbered, quoted
from jobtide.llm.words import Buffer
from jobtide.session import materialize

SEQUENCE = 4096
END_ID = 2
#: Characters of text tokenised at a time; a longer text is treated whole.
BLOCK_CHARS = 1 << 18
#: Words whose ids a worker remembers.
_REMEMBERED = 600_000

#: Bytes of ASCII letters and the first byte of Latin-1 ones; bytes of punctuation, which an apostrophe may not be.
_LETTER = np.isin(np.arange(256), [*ascii_letters.encode(), 0xC3])
_MARK = np.isin(np.arange(256), [*punctuation.replace("'", "").encode()])


class WordTokenizer:
    """Token ids of texts under a tokenizer for which white space only separates words.

    Such a tokenizer treats each word alone, so the ids of a word are worked
    out once and remembered.  Words are told apart by 64-bit hashes and their
    ids lie in one array, which keeps the work per word in numpy.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_str(definition)
        # Lower-case letters in composed form pass the file's own preparation unchanged.  The vocabulary is shared.
        self._bare = Tokenizer(self._whole.model)
        self._bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        """Known words' hashes in order, where each one's ids begin in the pool, and how many they are."""
        self._known, self._begin, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self._pool = np.zeros(0, np.uint32)

    def _encoded(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words."""
        ids = {}
        plain = [w for w in words if w.isalpha() and w == w.lower() and is_normalized("NFC", w)]
        for tokenizer, some in ((self._bare, plain), (self._whole, [*{*words}.difference(plain)])):
            for at in range(0, len(some), 10_000):
                part = some[at : at + 10_000]
                ids.update(zip(part, [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]))
        return [ids[w] for w in words]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember new words, given with their hashes in ascending order."""
        # Millions of small lists are made and none in a cycle: collecting garbage meanwhile only costs time.
        gc.disable()
        try:
            ids = self._encoded(words)
        finally:
            gc.enable()
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = len(self._pool) + np.cumsum(count) - count
        self._pool = np.concatenate([self._pool, np.fromiter(chain.from_iterable(ids), np.uint32, count.sum())])
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._begin, self._count = np.insert(self._begin, at, begin), np.insert(self._count, at, count)

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """Each text's ids and the end id, as 32-bit numbers."""
        parts = [text.encode("utf-8", "replace") for text in texts]
        data = bytearray(b" " + b" ".join(parts) + b" ")
        start, stop = _words(np.frombuffer(data, np.uint8))
        buffer = Buffer(data)
        distinct, first, word = np.unique(buffer.hashes(start, stop), return_index=True, return_inverse=True)
        if len(self._known) > _REMEMBERED:
            self._forget()
        new = np.searchsorted(self._known, distinct) == np.searchsorted(self._known, distinct, side="right")
        if new.any():
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(start[first[new]], stop[first[new]])])
        at = np.searchsorted(self._known, distinct)
        begin, count = self._begin[at][word], self._count[at][word]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self._pool[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        cuts = before[np.searchsorted(start, np.cumsum([1] + [len(p) + 1 for p in parts]))]
        last = np.array([end], np.uint32)
        return [np.concatenate([ids[a:b], last]) for a, b in zip(cuts[:-1], cuts[1:])]


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in UTF-8 bytes that begin and end with a space.

    Where a word is letters and then punctuation, the two are words of their
    own, and the letters are lower-cased in `data`.  The ids stay the same, and
    far fewer words differ.  Only ASCII and Latin-1 letters are looked at;
    other words stay as they are.
    """
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, stop = edges[0::2], edges[1::2]
    accented = np.zeros(len(data), bool)  # second byte of a Latin-1 letter; two of these characters are signs
    accented[1:] = data[:-1] == 0xC3
    accented &= (data != 0x97) & (data != 0xB7)
    letters, marks = np.zeros((2, len(data) + 1), np.int32)
    np.cumsum(_LETTER[data] | accented, out=letters[1:])
    np.cumsum(_MARK[data], out=marks[1:])
    middle = start + letters[stop] - letters[start]
    simple = (letters[middle] - letters[start] == middle - start) & (marks[stop] - marks[middle] == stop - middle)
    capital = np.flatnonzero(((data >= 65) & (data <= 90)) | (accented & (data < 0x9F)))
    data[capital[simple[np.searchsorted(start, capital, side="right") - 1]]] += 32
    middle = np.where(simple, middle, stop)
    start, stop = np.stack([start, middle], 1).ravel(), np.stack([middle, stop], 1).ravel()
    return start[start < stop], stop[start < stop]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenise(df: DataFrame, definition: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE, end: int = END_ID) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids (binary, little-endian 32-bit) and doc_tokens.

    `definition` is the tokenizer file's content.  Each document is its ids
    and the end id, cut after every `length` tokens.  Null texts count as
    empty: one piece with the end id alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    small_batches(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        for rows in batches:
            return_memory()
            block = rows["text"].str.len().cumsum() // BLOCK_CHARS
            for _, some in rows.groupby(block, sort=False):
                out = [
                    (doc, i, len(ids[i : i + length]), ids[i : i + length].astype("<u4").tobytes(), len(ids))
                    for doc, ids in zip(some["doc_id"], tokenizer.encode([*some["text"]], end))
                    for i in range(0, len(ids), length)
                ]
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
                del out
        return_memory()

    rows = df.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, start long, length long, ids binary, doc_tokens long")


def pack_lengths(histogram: dict[int, int], length: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (how many packs, the lengths in each) that hold every length as often as `histogram` says."""
    # Open patterns by the space left; the emptiest first.
    space: list[tuple[int, int]] = []
    packs: list[list] = []
    for own in sorted(histogram, reverse=True):
        left, placed = histogram[own], []
        while left:
            if space and -space[0][0] >= own:
                _, at = heapq.heappop(space)
                count, inside = packs[at]
                used = min(left, count)
                if used < count:
                    packs[at][0] -= used
                    heapq.heappush(space, (sum(inside) - length, at))
                    packs.append([used, (*inside, own)])
                    at = len(packs) - 1
                else:
                    packs[at][1] = (*inside, own)
            else:
                used, at = left, len(packs)
                packs.append([left, (own,)])
            left -= used
            placed.append(at)
            if room := length - sum(packs[at][1]):
                heapq.heappush(space, (-room, at))
    return [(count, inside) for count, inside in packs]


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: where each piece lies, gapless from 0 in its sequence.

    `pieces` needs doc_id, start and length (1 to `length`); other columns
    are carried along.  Repeated rows get places of their own.  An empty table
    gives an empty result.

    Packs of one pattern lie evenly spread over the numbering, so whoever reads
    the sequences in order meets long and short documents, and all sources,
    from start to end.
    """
    if {"sequence_id", "offset"} & {c.lower() for c in pieces.columns}:
        raise ValueError("the table already has a column sequence_id or offset")
    pieces = materialize(pieces, "pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    slots, sequence = [], 0
    for count, inside in pack_lengths(histogram, length):
        offset = 0
        for own in inside:
            slots.append((own, count, sequence, offset))
            offset += own
        sequence += count
    slots.sort()
    table = np.array(slots or [(0, 0, 0, 0)], np.int64)
    begin = np.cumsum(table[:, 1]) - table[:, 1]  # places before each slot, over all lengths
    before = {own: int(begin[np.searchsorted(table[:, 0], own)]) for own in histogram}
    # Steps of this length through all sequences reach each one exactly once.
    step = next(s for s in count_from(min(sequence, 1 << 20) * 5 // 8 + 1) if gcd(s, max(sequence, 1)) == 1)
    shared = pieces.sparkSession.sparkContext.broadcast((table, begin, before))

    @F.pandas_udf("sequence_id long, offset long")
    def places(own: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, begin, before = shared.value
        place = own.map(before).to_numpy(np.int64) + rank.to_numpy()
        slot = np.searchsorted(begin, place, side="right") - 1
        return pd.DataFrame({"sequence_id": (table[slot, 2] + place - begin[slot]) * step % sequence, "offset": table[slot, 3]})

    rank, at = fresh(pieces, "rank", "at")
    ranked = numbered(pieces, "length", ["doc_id", "start"], rank, sum(histogram.values()))
    placed = ranked.withColumn(at, places("length", rank))
    return placed.select(*[F.col(quoted(c)) for c in pieces.columns], F.col(at)["sequence_id"].alias("sequence_id"), F.col(at)["offset"].alias("offset"))
