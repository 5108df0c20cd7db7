"""Mix data sources according to a curriculum in which source weights change during training.

Training time runs from 0 to 1. A source's *schedule* gives its weight at evenly spaced times, with linear
interpolation in between. The integral of the schedule determines the source's total word budget and its
cumulative demand over time. A document's ``position`` is the time at which that demand reaches its midpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.documents import (
    WORD_PATTERN,
    join_documents_by_row_key,
    row_key,
    text_or_empty,
)
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import materialize, stage


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``row_key``, ``source`` and ``size`` in words, materialized because mixing reads it often."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return materialize(
        documents.select(
            row_key(),
            F.col("source").cast("string").alias("source"),
            word_count.alias("size"),
        )
    )


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times, and when, each row from `compute_document_sizes` is sampled.

    ``schedules`` must have one row per ``source`` with ``weights``, an array of two or more finite,
    non-negative numbers; anything else raises an error. The word budget is ``share`` times the total word
    count, allocated in proportion to mean weight. Each source is capped at ``max_epochs`` times its size,
    and any excess is redistributed to the other sources by weight.

    The result adds ``doc_id``, ``source_size``, ``target`` (the source's word budget), ``taken`` (the words
    the row contributes) and ``positions`` (one training time per copy). Whole documents are sampled in a random
    order determined by ``seed``, so a source deviates from its target by at most half a document.

    A null source is treated as a regular source. Sources without a schedule and null or empty texts are never
    sampled. Long texts are counted and sampled without truncation. Null IDs are allowed, and duplicate rows
    count as separate documents.
    """
    sizes = sizes.withColumn("source_key", F.struct("source"))
    source_sizes = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    with_schedules = source_sizes.join(
        _integrate_schedules(schedules), "source_key", "left"
    )
    sources = stage(
        with_schedules,
        words=F.sum("source_size"),
        distinct=F.count_distinct("source_key"),
    )
    if sources.metrics["distinct"] < sources.count:
        raise ValueError("a source has more than one schedule")
    targets = _allocate_word_targets(
        sources.rows, share * (sources.metrics["words"] or 0), max_epochs
    )

    with_sort_key = sizes.withColumn("draw", F.xxhash64("row_key", F.lit(seed)))
    by_source = OrderedGroups.whole(
        with_sort_key, ["source", "draw", "row_key"]
    ).within("source")
    with_offsets = join_counted(
        by_source.running_total("end", F.col("size")).rows,
        targets,
        sources.count,
        "source_key",
    )

    midpoint = F.col("end") - F.col("size") / 2
    epoch_offsets = F.array(
        *[midpoint + epoch * F.col("source_size") for epoch in range(max_epochs)]
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda x: (x < F.col("target")) & (F.col("size") > 0)
    )
    plan = with_offsets.withColumn(
        "positions",
        F.transform(
            sampled_offsets, lambda x: _invert_cumulative_demand(x / F.col("target"))
        ),
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return plan.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "positions",
        "row_key",
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document copy in ``plan``, range-sorted by position with ties broken by ID."""
    copies = plan.select("row_key", F.explode("positions").alias("position"))
    return (
        join_documents_by_row_key(documents, copies)
        .orderBy("position", "row_key")
        .select("row.*")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate the schedules and add ``areas``, the cumulative integral from time 0 to each schedule point."""
    raw_weights = F.col("weights").cast("array<double>")
    is_valid = (F.size(raw_weights) >= 2) & F.forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    validation_error = F.raise_error(
        "a schedule needs two or more finite weights, none of them negative"
    )
    validated = schedules.select(
        F.struct(F.col("source").cast("string").alias("source")).alias("source_key"),
        F.when(is_valid, raw_weights).otherwise(validation_error).alias("weights"),
    )
    weights = F.col("weights")
    num_segments = F.size("weights") - 1

    def add_trapezoid(acc: Column, segment: Column) -> Column:
        return F.array_append(
            acc,
            acc[segment] + (weights[segment] + weights[segment + 1]) / 2 / num_segments,
        )

    initial = F.array(F.lit(0.0)).cast("array<double>")
    return validated.withColumn(
        "areas",
        F.aggregate(F.sequence(F.lit(0), num_segments - 1), initial, add_trapezoid),
    )


def _allocate_word_targets(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``word_budget`` by mean weight using water-filling.

    The number of words per unit of weight increases until no further source reaches its cap.
    """
    mean_weight = F.coalesce(F.element_at("areas", -1), F.lit(0.0))
    max_words = (F.col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = mean_weight * scale >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words)), F.sum(F.when(~is_capped, mean_weight))
        ).first()
        next_scale = (
            (word_budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(mean_weight * scale, max_words))
        scale = next_scale


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the time at which cumulative demand reaches a positive ``fraction`` of the source's target."""
    weights, areas = F.col("weights"), F.col("areas")
    num_segments = F.size(weights) - 1
    target_area = fraction * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = (target_area - areas[segment]) * num_segments
    slope = weights[segment + 1] - weights[segment]
    # Solve weight * x + slope * x**2 / 2 = remaining_area, using the form that is also valid for a slope of 0.
    sqrt_discriminant = F.sqrt(
        F.greatest(
            weights[segment] * weights[segment] + 2 * slope * remaining_area, F.lit(0.0)
        )
    )
    return (
        segment + 2 * remaining_area / (weights[segment] + sqrt_discriminant)
    ) / num_segments
