"""Repeating and thinning documents until each source has its intended share. Only built-in functions are used.

Sizes are summed per source before they are shuffled, and the rates are joined back, so a huge source is no burden.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adswing.llm.frames import null_safe_join, quoted_col, uniform
from adswing.relational.broadcasts import measured
from adswing.relational.ranking import number_rows, build_sort_order
from adswing.session import materialize


@dataclass(frozen=True)
class MixConfig:
    """The intended mix.

    ``weights`` either maps sources to their weights, leaving out all others, or is a cycle of weights that is dealt
    to the sources in order of code points, null last. The mix has ``volume`` times the size of the corpus. No source
    is repeated more than ``max_epochs`` times; what it can't supply is shared among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.volume, self.max_epochs)
        ):
            raise ValueError(
                "a mix needs weights, and its numbers must be finite and not negative"
            )


def word_count(text_column: str = "text") -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(
        F.regexp_count(quoted_col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def plan_mix(
    docs: DataFrame,
    mix: MixConfig,
    size: Column,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add the ``source_size``, ``target`` and ``rate`` of each document's source, and its own number of ``copies``.

    A document gets ``floor(rate)`` copies, and one more with a probability of the rate's fraction. That draw is a
    hash of the seed and the id, so reruns and retried tasks agree, and so do rows with the same id or with none.
    Null is a source like any other, a null ``size`` counts as 0, and a source without any size has rate 0.
    Repeated rows count each time, and an empty table stays empty. Input columns with the added names are replaced.

    A source meets its target on average. With ``f`` as the rate's fraction, the variance of what it supplies is
    ``f * (1 - f) * sum(size ** 2)``, so one of only a few dozen documents may miss by half.
    """
    rates = _compute_sampling_rates(
        docs.select(quoted_col(source_column).alias("source"), size.alias("size")), mix
    )
    rated = null_safe_join(docs, source_column, measured(rates))
    draw = uniform(F.lit(mix.seed), quoted_col(id_column))
    return rated.withColumn(
        "copies", F.floor("rate") + (draw < F.col("rate") % 1).cast("long")
    )


def mix_sources(
    docs: DataFrame,
    mix: MixConfig,
    size: Column,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Each row as many times as :func:`plan_mix` says, with all its columns unchanged, its id included."""
    keys = [
        quoted_col(id_column).alias("doc_id"),
        quoted_col(source_column).alias("source"),
        size.alias("size"),
    ]
    planned = plan_mix(
        docs.select(*keys, F.struct("*").alias("given")), mix, F.col("size")
    )
    return planned.selectExpr("given", "explode(array_repeat(0, int(copies)))").select(
        "given.*"
    )


def _compute_sampling_rates(sized: DataFrame, mix: MixConfig) -> DataFrame:
    totals = materialize(
        sized.groupBy("source").agg(F.expr("ifnull(sum(size), 0) AS source_size"))
    )
    sources = _assign_weights(totals, mix.weights).withColumn(
        "supply", F.col("source_size") * float(mix.max_epochs)
    )
    target = F.least(
        "supply", F.col("weight") * _solve_size_per_weight(sources, mix.volume)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _assign_weights(
    totals: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        table = F.map_from_arrays(F.lit(list(named)), F.lit(list(named.values()))).cast(
            "map<string, double>"
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(table[F.col("source")])
        return totals.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    cycle = F.lit([float(weight) for weight in weights])
    numbered = number_rows(totals, build_sort_order(then=["source"]))
    return numbered.withColumn("weight", cycle[(F.col("position") - 1) % len(weights)])


def _solve_size_per_weight(sources: DataFrame, volume: float) -> float:
    """Share the mix among the sources that aren't exhausted, again and again until no further one is.

    Each pass is one aggregate over the sources, so there may be millions of them.
    """
    level, settled = 0.0, None
    while True:
        exhausted = F.col("supply") < F.col("weight") * level
        state = sources.agg(
            F.count_if(exhausted).alias("exhausted"),
            (
                F.sum("source_size") * volume
                - F.sum(F.when(exhausted, F.col("supply")).otherwise(0.0))
            ).alias("left"),
            F.sum(F.when(~exhausted, F.col("weight"))).alias("weight"),
        ).first()
        if state.exhausted == settled or not state.weight:
            return level
        level = max(level, state.left / state.weight)
        settled = state.exhausted
