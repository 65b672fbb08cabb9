"""Mixing documents to target weights: token weights are raked to the shares that each source, language and topic should have."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import saved

log = logging.getLogger(__name__)

#: Phrases that tell a document's topic, the first match counting; all other documents are ``general``.
TOPICS = {"licensing": ("icensed under", "License, version"), "contact details": ("@",), "tables": (" | ",)}
DIMENSIONS = ("source", "lang", "topic")


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The first topic with a phrase that occurs in the text."""
    found = F.lit(None).cast("string")
    for name, phrases in reversed(topics.items()):
        hit = F.lit(False)
        for phrase in phrases:
            hit = hit | F.contains(text, F.lit(phrase))
        found = F.when(hit, F.lit(name)).otherwise(found)
    return F.coalesce(found, F.lit("general"))


def _level(sums: DataFrame, wanted: float) -> float:
    """The factor for ``_share`` with which the values together get the wanted number of tokens, none more than its ``_tokens``."""
    part, level = F.col("_share"), wanted
    while True:
        room = F.col("_tokens") > part * level
        there, free = sums.agg(F.sum(F.least(F.col("_tokens"), part * level)), F.sum(F.when(room, part).otherwise(0.0))).first()
        if not free or wanted - there <= 1e-9 * wanted:
            return level
        level += (wanted - there) / free  # never too far, as more values can only become full


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], flatten: float = 0.5, rounds: int = 4, tolerance: float = 0.002, most_rounds: int = 40,
         keep: float | None = None) -> DataFrame:
    """Add ``weight`` to rows of ``source, lang, topic, tokens``, so that its sums meet the target shares of every dimension.

    ``targets`` holds shares by dimension and value. Values without one share what is left in proportion to their tokens raised
    to ``flatten``: 1 keeps the present mix, 0 makes all values equal. Proportional fitting scales the weights to one dimension after the
    other. Every ``rounds`` rounds the cells are saved and their largest relative error is looked at, until it is below ``tolerance``.
    If no weights can meet all targets, the last dimension's are met and the loop ends after ``most_rounds``.

    With ``keep``, the weights are tokens to keep: they sum to that part of all tokens, and no cell gets more than it has. Full cells are held
    while the others are scaled. A value with fewer tokens than its target keeps all, the others share the rest as their targets ask,
    and a warning names each target that is missed.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("weight", F.lit(0.0))
    shares, kept = {}, total if keep is None else keep * total
    for name in DIMENSIONS:
        given = {k: float(v) for k, v in targets.get(name, {}).items()}
        sums = cells.groupBy(name).agg(F.sum("tokens").alias("_tokens"))
        fixed = F.create_map(*(F.lit(x) for pair in given.items() for x in pair))[F.col(name)] if given else F.lit(None).cast("double")
        sums = sums.withColumn("_given", fixed).withColumn("_free", F.when(F.col("_given").isNull(), F.pow("_tokens", F.lit(flatten))).otherwise(0.0))
        known, free = sums.agg(F.sum(F.coalesce("_given", F.lit(0.0))), F.sum("_free")).first()
        left = max(0.0, 1 - known) if free else 0.0
        share = F.coalesce("_given", F.col("_free") / (free or 1) * left) / (known + left)
        shares[name] = sums.select(name, F.col("_tokens").cast("double").alias("_tokens"), share.alias("_share"))
        if keep is not None:
            kept = min(kept, shares[name].where("_share > 0").agg(F.sum("_tokens")).first()[0] or 0.0)
    for name, sums in shares.items():
        goal = F.col("_share") * kept if keep is None else F.least(F.col("_tokens"), F.col("_share") * _level(sums, kept))
        cells = cells.join(sums.select(name, goal.alias(f"_{name}"), F.col("_share").alias(f"_wanted_{name}")), name)
    cells = cells.withColumn("weight", F.col("tokens").cast("double")).withColumn("_most", F.lit(float("inf")) if keep is None else F.col("weight"))
    # A few cells fit in one task, where the windows need no shuffle.
    tasks = max(1, cells.count() // 100_000)
    cells = saved(cells, "cells_to_rake").coalesce(tasks)
    for _ in range(0, most_rounds, rounds):
        for _ in range(rounds):
            for name in DIMENSIONS:
                same, goal = Window.partitionBy(name), F.col(f"_{name}")
                cells = cells.withColumn("_there", F.sum(F.least("weight", "_most")).over(same)) \
                    .withColumn("_free", F.sum(F.when(F.col("weight") < F.col("_most"), F.col("weight")).otherwise(0.0)).over(same))
                factor = F.when(F.col("_there") >= goal, goal / F.col("_there")).when(F.col("_free") > 0, 1 + (goal - F.col("_there")) / F.col("_free")).otherwise(1.0)
                cells = cells.withColumn("weight", F.when(F.col("_there") > 0, F.least(F.col("weight") * factor, F.col("_most") * 1e9)).otherwise(0.0))
        cells = saved(cells, "raked_cells").coalesce(tasks)
        if all(_error(cells, name) < tolerance for name in DIMENSIONS):
            break
    if keep is not None and kept:
        _report_unmet(cells, kept)
    return cells.select(*DIMENSIONS, "tokens", F.least("weight", "_most").alias("weight"))


def _error(cells: DataFrame, name: str) -> float:
    """The largest relative error of a dimension's sums."""
    goal = F.first(f"_{name}")
    return cells.groupBy(name).agg((F.abs(F.sum(F.least("weight", "_most")) - goal) / F.greatest(goal, F.lit(1.0))).alias("e")).agg(F.max("e")).first()[0]


def _report_unmet(cells: DataFrame, kept: float, least: float = 0.01) -> None:
    """Log the values whose share of the kept tokens is off by ``least`` or more, at most 20 of each dimension."""
    for name in DIMENSIONS:
        shares = cells.groupBy(name).agg((F.sum(F.least("weight", "_most")) / kept).alias("share"), F.first(f"_wanted_{name}").alias("wanted"))
        gap = F.abs(F.col("share") - F.col("wanted"))
        for value, share, wanted in shares.where(gap >= least).orderBy(gap.desc(), name).limit(20).collect():
            log.warning("%s %r gets %.1f%% of the kept tokens; its target of %.1f%% can't be met", name, value, 100 * share, 100 * wanted)


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.7, flatten: float = 0.5, seed: int = 17,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """A sample of the rows whose tokens are spread over ``source``, ``lang`` and ``topic`` as the targets ask (see :func:`rake`).

    About ``keep`` of all tokens (runs of non-blank characters) stay. This goes before the targets: what is too small for its target stays whole. A document's ``chance`` depends on its source, language and topic only,
    and a hash of its key and text decides, so a new run gives the same sample. Null sources and languages are a value of their own. Documents without a token count as one token.
    All columns are kept, and ``topic``, ``tokens`` and ``chance`` are added or replaced.
    """
    columns = [c for c in docs.columns if c not in ("topic", "tokens", "chance")]
    marked = docs.select(*columns, topic_of(F.col(text)).alias("topic"), F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)), F.lit(1)).alias("tokens"))
    names = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in DIMENSIONS}
    cells = saved(marked.groupBy(*(c.alias(n) for n, c in names.items())).agg(F.sum("tokens").alias("tokens")), "cells")
    raked = saved(rake(cells, targets or {}, flatten, keep=keep), "weights")
    chances = raked.select(F.struct(*DIMENSIONS).alias("cell"), (F.col("weight") / F.col("tokens")).alias("chance"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 40)) / (1 << 40)
    # The row is one column, so that its names can't clash with those used here.
    rows = marked.select(F.struct(*marked.columns).alias("row"), F.struct(*(c.alias(n) for n, c in names.items())).alias("cell"), draw.alias("draw"))
    return rows.join(chances, "cell").where("draw < chance").select("row.*", "chance")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix in which large sources and languages weigh less than their size, with the chance that each had."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "tokens", "chance")
