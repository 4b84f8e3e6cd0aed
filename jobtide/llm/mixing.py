"""Temperature mixing: how often each source is repeated, and in which order its rows are read.

A source's weight is its share of all tokens raised to an exponent and
normalised: exponent 1 keeps the natural shares, 0 makes all sources equal.
The exponent is found by bisection against a target: the entropy of the
weights, or the most often that any source may be repeated.

The weights are then realised exactly to the row.  Each source's rows are
dealt into blocks; a pass over the source visits its blocks, and the rows in
them, in a keyed random order; passes are read until the source's token
budget is used up.  Only sums per block are ordered over a whole source, so
one very large source is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.tables import fresh
from jobtide.session import materialize

#: Each aggregate over the sources halves the range of the exponent this many times.
HALVINGS = 5
ROWS_PER_BLOCK = 5_000


def word_count(text: str = "text") -> Column:
    """Tokens of a text counted as runs of non-space characters; at least 1, also for null."""
    return F.greatest(F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def _measures(totals: DataFrame, exponents: list[float], all_tokens: int) -> list[tuple[float, float]]:
    """(entropy of the weights, most repetitions) for each exponent, in one aggregate over the sources.

    Repetitions are counted with every row read at least once, so the source
    repeated least is read exactly once.
    """
    share = F.col("tokens") / F.lit(float(all_tokens))
    sums = []
    for i, a in enumerate(exponents):
        sums += [F.sum(F.pow(share, F.lit(a))).alias(f"z{i}"), F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"e{i}")]
    row = totals.agg(F.min(share).alias("low"), F.max(share).alias("high"), *sums).first()
    return [
        (math.log(row[f"z{i}"]) - a * row[f"e{i}"] / row[f"z{i}"], (row["high"] / row["low"]) ** (1 - a))
        for i, a in enumerate(exponents)
    ]


def exponent_for(totals: DataFrame, all_tokens: int, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent between 0 and 1 that meets the target, by bisection.

    Entropy and repetitions both fall as the exponent rises.  The result is
    the smallest exponent (the flattest mix) that stays within the target; a
    target out of reach gives the nearer end.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either a target entropy or a repetition limit")
    if repeats is not None and repeats < 1:
        raise ValueError("a repetition limit is at least 1")
    within = lambda m: m[0] <= entropy if entropy is not None else m[1] <= repeats
    low, high = 0.0, 1.0
    if within(_measures(totals, [0.0], all_tokens)[0]):
        return 0.0
    for _ in range(5):
        grid = [low + (high - low) * i / 2**HALVINGS for i in range(1, 2**HALVINGS)]
        good = [within(m) for m in _measures(totals, grid, all_tokens)]
        first = good.index(True) if True in good else len(grid)
        low, high = ([low] + grid)[first], (grid + [high])[first]
    return high


def mix_sources(
    df: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
    entropy: float | None = None,
    repeats: float | None = None,
    budget: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Rows of `df` as often as the mix reads them, with three more columns.

    `mix_pass` counts a row's repetitions from 0; `mix_at` (0 to 1) is the
    part of its source's budget read before it, so sorting by `mix_at`
    interleaves the sources at the target weights from start to end;
    `mix_weight` is the source's weight.  These names get a leading
    underscore where `df` has them already.

    Without `budget` the mix is as long as it takes to read every row at
    least once.  With it, a source may be read in part.  A row is read if its
    first token lies within the source's budget.

    A null source is a source of its own.  Null or empty texts count one
    token.  Repeated rows are kept and mixed like any others.  An empty table
    gives an empty result.
    """
    n, s, own, block, at, before, mine, most = fresh(df, "n", "s", "own", "block", "at", "before", "mine", "most")
    pass_, place, weight = fresh(df, "mix_pass", "mix_at", "mix_weight")
    tokens = word_count() if tokens is None else tokens
    # A null source and a source named like its stand-in stay apart by their first letter.
    rows = df.withColumn(n, tokens).withColumn(s, F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit("-")))
    totals = materialize(
        rows.groupBy(F.col(s).alias("source")).agg(F.sum(n).alias("tokens"), F.count(F.lit(1)).alias("rows")), "sources"
    )
    all_tokens = totals.agg(F.sum("tokens")).first()[0]
    if not all_tokens:
        return df.select("*", F.lit(0).alias(pass_), F.lit(0.0).alias(place), F.lit(0.0).alias(weight))
    a = exponent_for(totals, all_tokens, entropy, repeats)
    power = F.pow(F.col("tokens") / F.lit(float(all_tokens)), F.lit(a))
    z, cover = totals.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    length = float(budget) if budget is not None else cover * z
    plan = totals.select(
        "source", "tokens", (power / F.lit(z)).alias(weight),
        # Rounded, so that a source meant to be read exactly once isn't cut by the last bit.
        F.greatest(F.round(power / F.lit(z) * F.lit(length)), F.lit(1.0)).cast("long").alias("quota"),
        F.ceil(F.col("rows") / ROWS_PER_BLOCK).alias("blocks"),
    )

    # The block counts join the rows by source; sums per block are all that is ordered over a source.
    dealt = rows.withColumn(own, F.xxhash64(F.lit(seed), F.col(key)))
    dealt = dealt.join(plan.select(F.col("source").alias(s), F.col("blocks").alias(block)), s)
    dealt = dealt.withColumn(block, F.pmod(F.col(own), F.col(block)))
    sums = dealt.groupBy(F.col(s).alias("source"), F.col(block).alias("block")).agg(F.sum(n).alias("in_block"))
    passes = sums.join(plan.drop("blocks"), "source").withColumn(
        pass_, F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / F.col("tokens")).cast("int")))
    )
    order = Window.partitionBy("source", pass_).orderBy(F.xxhash64(F.lit(seed), pass_, "block"), "block")
    passes = passes.withColumn(
        at, F.sum("in_block").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ).select(
        F.col("source").alias(mine), F.col("block").alias(most), pass_, weight, "quota",
        (F.coalesce(F.col(at), F.lit(0)) + F.col(pass_) * F.col("tokens")).alias(at),
    ).filter(F.col(at) < F.col("quota")).withColumnRenamed("quota", before + "_quota")
    inside = Window.partitionBy(s, block).orderBy(own, key, n).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn(before, F.coalesce(F.sum(n).over(inside), F.lit(0)))
    out = placed.join(passes, (F.col(s) == F.col(mine)) & (F.col(block) == F.col(most)))
    start = F.col(at) + F.col(before)
    return out.filter(start < F.col(before + "_quota")).select(
        *[F.col(f"`{c}`") for c in df.columns], pass_, (start / F.col(before + "_quota")).alias(place), weight
    )
