"""Sampling documents so that their tokens follow target shares of several categories at once.

Every document belongs to a cell: one category of each margin, say a source, a language and a topic.
The cells' token counts are scaled to the targets of one margin after the other, again and again, until
all margins fit (iterative proportional fitting).  The scaled shares of a token budget say how many tokens
each cell should give.  A cell that has fewer is drawn whole, and only its own tokens are missing: a rare
cell doesn't shrink the others.  Nothing is drawn twice.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import free_name, stored, word_count

log = logging.getLogger(__name__)
OTHER, MISSING = "(other)", "(missing)"
FEW_CELLS = 100_000  # up to so many are fitted in the driver, more by Spark, with the same result


def topic(text: Column) -> Column:
    """A coarse topic of a text, from what it mentions: legal terms, contact details, or neither (by length)."""
    small = F.lower(F.coalesce(text, F.lit("")))
    return (
        F.when(small.contains("license") | small.contains("copyright"), "legal")
        .when(small.contains("@") | small.contains("http"), "contact")
        .when(F.length(small) < 600, "note")
        .otherwise("article")
    )


def rake(cells: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], rounds: int = 1000,
         tolerance: float = 1e-9) -> np.ndarray:
    """Scale ``cells`` until each margin has its target shares.

    ``codes`` has the category of each cell in each margin and ``targets`` the shares by category.  Where
    targets contradict each other, as when a category has no cell left, the last margin is met.
    """
    fitted = cells / max(cells.sum(), 1e-300)
    for _ in range(rounds):
        change = 0.0
        for code, target in zip(codes, targets):
            have = np.bincount(code, fitted, len(target))
            factor = np.divide(target, have, out=np.ones(len(target)), where=have > 0)
            fitted = fitted * factor[code]
            change = max(change, float(np.abs(factor[have > 0] - 1).max(initial=0.0)))
        if change < tolerance:
            break
    return fitted


def tempered(shares: dict[str, float], power: float) -> dict[str, float]:
    """Target shares between the present ones (power 1) and equal ones (power 0)."""
    raised = {k: v**power for k, v in shares.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def _rake_here(cells: DataFrame, size: str, targets: dict[str, dict[str, float] | None], power: float, share: str) -> DataFrame:
    """``cells`` with their fitted ``share``, computed in the driver."""
    rows = cells.select(*targets, size).collect()
    counts = np.array([r[-1] for r in rows], float)
    codes, shares = [], []
    for i, given in enumerate(targets.values()):
        names, code = np.unique(np.array([r[i] for r in rows], object).astype(str), return_inverse=True)
        present = dict(zip(names.tolist(), (np.bincount(code, counts, len(names)) / max(counts.sum(), 1)).tolist()))
        wanted = given or tempered(present, power)
        codes.append(code)
        shares.append(np.array([wanted.get(n, 0.0) for n in names.tolist()]))
    return cells.sparkSession.createDataFrame(
        [(*r, float(f)) for r, f in zip(rows, rake(counts, codes, shares))],
        ", ".join([*(f"{k} string" for k in targets), f"{size} long", f"{share} double"]))


def _rake_spread(cells: DataFrame, size: str, targets: dict[str, dict[str, float] | None], power: float, share: str,
                 rounds: int = 1000, tolerance: float = 1e-9) -> DataFrame:
    """The same for any number of cells: each category has a factor, and a cell's share is its count times its factors."""
    spark, total = cells.sparkSession, float(cells.agg(F.sum(size)).first()[0] or 1)
    wanted, factors = {}, {}
    for key, given in targets.items():
        if given:
            wanted[key] = spark.createDataFrame([(k, float(v)) for k, v in given.items()], f"{key} string, wanted double")
        else:
            raised = stored(cells.groupBy(key).agg(F.sum(size).alias("n")).where("n > 0").select(
                key, F.pow(F.col("n") / total, F.lit(power)).alias("wanted")), "mixing", "targets")
            wanted[key] = raised.withColumn("wanted", F.col("wanted") / (raised.agg(F.sum("wanted")).first()[0] or 1.0))

    def scaled(but: str | None = None) -> DataFrame:
        out = cells.withColumn(share, F.col(size) / total)
        for key, factor in factors.items():
            if key != but:
                out = out.join(factor.select(key, "factor"), key).withColumn(share, F.col(share) * F.col("factor")).drop("factor")
        return out

    for _ in range(rounds):
        change = 0.0
        for key in targets:
            have = scaled(but=key).groupBy(key).agg(F.sum(share).alias("have")).join(wanted[key], key, "left")
            old = factors[key].select(key, F.col("factor").alias("old")) if key in factors else have.select(key, F.lit(1.0).alias("old"))
            factors[key] = stored(have.join(old, key).select(
                key, "old", F.when(F.col("have") > 0, F.coalesce("wanted", F.lit(0.0)) / F.col("have")).otherwise(F.col("old")).alias("factor")),
                "mixing", "factors")
            change = max(change, factors[key].where("old > 0").agg(F.max(F.abs(F.col("factor") / F.col("old") - 1))).first()[0] or 0.0)
        if change < tolerance:
            break
    return stored(scaled(), "mixing", "shares")


def with_probability(docs: DataFrame, margins: dict[str, Column], tokens: Column, into: str = "probability",
                     targets: dict[str, dict[str, float]] | None = None, power: float = 0.9,
                     max_categories: int | None = None, budget: float | None = None) -> DataFrame:
    """``docs`` with the probability ``into`` of drawing each document.

    The sample should have ``budget`` times all tokens; what cells lack for that is logged.  Without a
    budget it is as large as the targets allow when they are met exactly.

    ``margins`` names the categories and ``targets`` their shares of all tokens; a margin without targets
    gets ``tempered`` ones.  Every category counts by itself, unless ``max_categories`` is given: then the
    largest do, and all others together as ``(other)``.  A null is the category ``(missing)``.  Documents
    without tokens don't change the mix and are always drawn.  A category with no target share is never
    drawn.
    """
    keys = {m: free_name(docs, f"cell_{i}") for i, m in enumerate(margins)}
    size, share, drawn = (free_name(docs, f"cell_{n}") for n in ("tokens", "share", "probability"))
    given = {keys[m]: (targets or {}).get(m) for m in margins}
    named = docs.withColumns({keys[m]: F.coalesce(c.cast("string"), F.lit(MISSING)) for m, c in margins.items()})
    total = F.coalesce(F.sum(size), F.lit(0)).cast("long").alias(size)
    cells = stored(named.withColumn(size, tokens).groupBy(*given).agg(total), "mixing", "cells")
    if max_categories is not None:
        for key in given:
            top = cells.groupBy(key).agg(F.sum(size).alias("n")).orderBy(F.desc("n"), key).limit(max_categories).collect()
            fold = F.when(F.col(key).isin([r[0] for r in top] + list(given[key] or {})), F.col(key)).otherwise(OTHER)
            named, cells = named.withColumn(key, fold), cells.withColumn(key, fold)
        cells = cells.groupBy(*given).agg(total)
    few = cells.count() <= FEW_CELLS
    cells = (_rake_here if few else _rake_spread)(cells, size, given, power, share)
    everything, exact = cells.agg(F.sum(size), F.min(F.when(F.col(share) > 0, F.col(size) / F.col(share)))).first()
    wanted = float((exact if budget is None else budget * (everything or 0)) or 0)
    missing = cells.agg(F.sum(F.greatest(F.col(share) * wanted - F.col(size), F.lit(0.0)))).first()[0]
    log.info("%.0f tokens wanted, %.0f missing in small cells", wanted, missing or 0)
    chances = cells.select(*given, F.when(F.col(size) > 0, F.least(F.col(share) * wanted / F.col(size), F.lit(1.0))).otherwise(1.0).alias(drawn))
    joined = named.join(F.broadcast(chances) if few else chances, list(given), "left")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns],
                         F.when(tokens == 0, 1.0).otherwise(F.col(drawn)).alias(into))


def is_drawn(probability: Column, *identity: Column, seed: int = 7) -> Column:
    """A draw that depends only on the document and the seed, so that a repeated task draws the same."""
    return F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 40)) < probability * float(1 << 40)


def standard_margins() -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}


def sample(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 7,
           budget: float | None = None) -> DataFrame:
    """A sample of ``docs`` by source, language and topic, columns unchanged."""
    chance = free_name(docs, "probability")
    drawn = with_probability(docs, standard_margins(), word_count(F.col("text")), chance, targets, budget=budget)
    return drawn.where(is_drawn(F.col(chance), F.col("doc_id"), F.col("text"), seed=seed)).drop(chance)
