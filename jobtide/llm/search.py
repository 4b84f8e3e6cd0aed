"""Ranked search of items in whole texts, without an index of the texts.

All terms of the items form one Aho-Corasick automaton, each term guarded by a
space on both sides.  Reading a text once, with everything between terms
turned into spaces, then gives how often each item term occurs in it.  Texts
are read twice: once to count the documents that hold each term, and once to
score every document for every item.

Scores are whole numbers worked out exactly.  For a document of n terms, with N
documents and L terms in all, m = 75 + 25 n N div L; a term that occurs tf times
in it, and in df documents, adds

    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 12 m))

for each time that the item has it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.best import Best
from jobtide.session import materialize

#: Cells (items times distinct terms) of the table that one scan looks up; more items take further scans.
TABLE_CELLS = 1 << 23
#: Documents scored before the best of them are picked.
_AT_ONCE = 500

#: A term's bytes stay, A-Z in lower case; all others become spaces.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _spaced(text: str) -> bytes:
    """The text's terms in UTF-8, parted and enclosed by spaces."""
    return b" %b " % text.encode("utf-8", "replace").translate(_TERM_BYTES)


@dataclass
class Items:
    """Some items: their ids, the automaton that finds their terms, and how often each item has each term."""

    ids: list[int]
    terms: int
    automaton: ahocorasick.Automaton
    times: np.ndarray

    def count(self, text: bytes) -> Counter:
        """Number of occurrences of each term, by its number."""
        # One character for each byte: a term's bytes never start or end inside another character.
        return Counter(map(itemgetter(1), self.automaton.iter(text.decode("latin-1"))))


def _prepare(ids: list[int], terms: list[Counter]) -> Items:
    numbers = {term: i for i, term in enumerate(sorted({t for own in terms for t in own}))}
    automaton = ahocorasick.Automaton()
    for term, i in numbers.items():
        automaton.add_word(f" {term.decode('latin-1')} ", i)
    automaton.make_automaton()
    times = np.zeros((len(numbers), len(ids)))
    for column, own in enumerate(terms):
        for term, n in own.items():
            times[numbers[term], column] = n
    return Items(ids, len(numbers), automaton, times)


def prepare(items: list[tuple[int, str | None]], cells: int = TABLE_CELLS) -> list[Items]:
    """The items in groups whose tables have at most `cells` cells each (or hold one item); items without terms are left out."""
    groups, ids, terms, distinct = [], [], [], set()
    for item, text in items:
        own = Counter(_spaced(text or "").split())
        if not own:
            continue
        if ids and (len(ids) + 1) * len(distinct | own.keys()) > cells:
            groups.append(_prepare(ids, terms))
            ids, terms, distinct = [], [], set()
        ids.append(item)
        terms.append(own)
        distinct |= own.keys()
    return [*groups, _prepare(ids, terms)] if ids else groups


def _texts(df: DataFrame, text: str) -> DataFrame:
    return df.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def _statistics(docs: DataFrame, text: str, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms, and the documents that hold each item term."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        held, documents, total = np.zeros(own.terms, np.int64), 0, 0
        for rows in batches:
            for one in map(_spaced, rows["text"]):
                n = len(one.split())
                documents, total = documents + (n > 0), total + n
                held[[*own.count(one)]] += 1
        yield pd.DataFrame({"term": [-2, -1, *range(own.terms)], "n": [documents, total, *held]})

    sums = _texts(docs, text).mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    # One row for each item term, and their number is bounded.
    found = {r[0]: r[1] for r in sums.collect()}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(items.terms)], np.int64)


def _best_documents(docs: DataFrame, key: str, text: str, items: Items, k: int) -> DataFrame:
    """Each task's `k` best documents for every item."""
    documents, total, held = _statistics(docs, text, items)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((items, weight))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, weight = shared.value
        best = Best(len(own.ids), k)
        for rows in batches:
            for at in range(0, len(rows), _AT_ONCE):
                some = rows.iloc[at : at + _AT_ONCE]
                scores = np.zeros((len(some), len(own.ids)))
                for i, one in enumerate(map(_spaced, some["text"])):
                    if tf := own.count(one):
                        m = 75 + 25 * len(one.split()) * documents // total
                        which, times = np.fromiter(tf, np.int64, len(tf)), np.fromiter(tf.values(), np.int64, len(tf))
                        gain = weight[which] * (1_000_000_000 * times // (1000 * times + 12 * m))
                        # Whole numbers far below 2^53 stay exact in doubles.
                        scores[i] = gain.astype(np.float64) @ own.times[which]
                doc, item = np.nonzero((scores > 0) & (scores >= best.least))
                best.add(item, scores[doc, item], some["id"].to_numpy(np.int64)[doc])
        yield pd.DataFrame({"item_id": np.array(own.ids, np.int64)[best.owner], "doc_id": best.id, "score": best.score.astype(np.int64)})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.filter("id is not null").mapInPandas(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", cells: int = TABLE_CELLS) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's `k` best documents with a score above 0, best first.

    Ranks start at 1; equal scores rank by smaller doc_id.  Null texts have no
    terms.  Documents without an id count towards the frequencies but can't be
    named in the result; items without an id or terms have none.  Repeated
    rows are documents of their own, and each row of `items` with a repeated
    id adds its terms to that item.

    The items come to the driver, which builds their automaton: they are the
    questions, not the corpus.  If there are many, they are searched in groups
    of bounded size, each with scans of its own.
    """
    spark = docs.sparkSession
    asked: dict[int, str] = {}
    for item, words in items.select(F.col(item_key).cast("long"), F.col(item_text).cast("string")).toLocalIterator():
        if item is not None:
            asked[item] = f"{asked.get(item, '')} {words or ''}"
    found = [materialize(_best_documents(docs, key, text, group, k), "found") for group in prepare(sorted(asked.items()), cells)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
