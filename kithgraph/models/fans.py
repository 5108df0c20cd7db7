"""Candidate generation for *fans* (friends of celebrities) without enumerating all pairs.

A fans DataFrame has ``user_id``, ``celebrities``, ``fan_counts``, ``city`` and the birth year (``born``).
Matching also requires ``kind``, a numeric id for each combination of those four attributes.
Circles and clubs are defined in `kithgraph.operators.suggestions`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.ids import empty_id_array
from kithgraph.operators.suggestions import common_celebrities
from kithgraph.plans.hot_keys import HotKeys, tiled_join
from kithgraph.plans.ordered import OrderedGroups, join_first_n_per_group
from kithgraph.plans.scratch import Staged, materialize, stage
from kithgraph.plans.union import union_all
from kithgraph.settings import LIST_BLOCK_SIZE

_FAN_ATTRIBUTES = ("celebrities", "fan_counts", "city", "born")


def fan_matches(
    fans: Staged, score_fn: Callable[[DataFrame], DataFrame] | None
) -> list[DataFrame]:
    """Return rows of ``fans`` with candidates (``guests``) that include each fan's top ``need`` `closest_fans`.

    Fans of the same ``kind`` have identical attributes and therefore the same top matches. If ``score_fn`` is given
    to add a ``score`` to pairs, the search runs for one representative per kind. Only fans whose ``need`` is too
    large to fit in one row are searched individually.
    """
    top_k = F.col("need")
    candidate_cols = [F.col("user_b").alias("user_id"), F.col("kind_b").alias("kind")]

    def to_single_candidate_rows(pairs: DataFrame) -> DataFrame:
        renamed = pairs.withColumnsRenamed(
            {"user_a": "user_id"} | {f"{name}_a": name for name in _FAN_ATTRIBUTES}
        )
        return renamed.select(
            *fans.rows.columns, F.array(F.struct(*candidate_cols)).alias("guests")
        )

    if score_fn is None:
        return [to_single_candidate_rows(closest_fans(fans))]
    fits_in_row = top_k.between(1, LIST_BLOCK_SIZE.get(fans.rows.sparkSession))
    small_k_fans = fans.rows.filter(fits_in_row)
    representatives = materialize(
        small_k_fans.groupBy("kind").agg(
            F.min("user_id").alias("user_id"), F.max(top_k).alias("most")
        )
    )
    queries = fans.rows.join(representatives.drop("kind"), "user_id", "left")
    queries = queries.withColumn(
        "need", F.when(fits_in_row, F.zeroifnull("most")).otherwise(top_k)
    ).drop("most")
    closest = closest_fans(stage(queries))

    scored = score_fn(closest.filter(fits_in_row)).select(
        "user_a", top_k, F.struct(-F.col("score"), *candidate_cols).alias("guest")
    )
    ranked = F.slice(
        F.sort_array(F.collect_set("guest")), 1, F.max(top_k).cast("int")
    ).alias("guests")
    top_matches = (
        scored.repartition("user_a")
        .groupBy(F.col("user_a").alias("user_id"))
        .agg(ranked)
    )
    top_matches = top_matches.join(representatives, "user_id").select("kind", "guests")
    shared_matches = HotKeys.find(small_k_fans, "kind", at_most=fans.count).join(
        small_k_fans, top_matches, "kind"
    )
    shared_matches = shared_matches.select(
        *fans.rows.columns, F.slice("guests", 1, top_k.cast("int")).alias("guests")
    )
    return [shared_matches, to_single_candidate_rows(closest.filter(~fits_in_row))]


def closest_fans(fans: Staged) -> DataFrame:
    """Pair each fan (``user_a``) with every candidate that could be in their top ``need``. May return duplicates.

    This holds for any score that never decreases with an extra common friend or a common city, that either
    increases with birth year proximity or ignores it, and that breaks ties by the smaller id. Each candidate pool
    is searched in four ways: within the fan's city or globally, and ordered by birth year proximity or by id alone.
    Any pruned candidate is preceded, in one of these search groups, by ``need`` others that all rank higher.
    """
    search_groups = stage(_assign_search_groups(fans))
    hot_groups = HotKeys.find(
        search_groups.rows, "queue", "year", at_most=search_groups.count
    )
    numbered = OrderedGroups.of(
        search_groups.rows.filter("is_member"),
        ["queue", "year"],
        ["user_id"],
        hot_groups,
    ).numbered("seat")
    passthrough_cols = fans.rows.drop("user_id", *_FAN_ATTRIBUTES).columns
    queries = _select_pair_side(
        search_groups.rows.filter(F.col("need") > 0),
        "_a",
        "queue",
        F.col("year").alias("own_year"),
        *passthrough_cols,
    )
    queries = hot_groups.join(
        queries, _candidate_birth_years(search_groups.rows), ["queue", "own_year"]
    )
    limit = F.least("members", F.col("need") - F.col("nearer"))
    members = _select_pair_side(
        numbered.rows, "_b", "queue", "year", "seat", F.col("kind").alias("kind_b")
    )
    pairs = join_first_n_per_group(queries, members, ["queue", "year"], limit)
    return pairs.drop("queue", "year", "own_year", "members", "nearer")


def sample_fan_pairs(fans: DataFrame, max_samples: int) -> DataFrame:
    """Return a weighted sample of pairs of a query fan (``user_a``, flagged by ``asks``) and a fan of a common celebrity.

    For each of their celebrities, a query fan samples up to ``max_samples`` fans from their own city and as many
    globally, so the output scales with the number of query fans rather than possible candidates. The ``pairs``
    column is the sampling weight, chosen so that every pair, including self-pairs, has an expected weight of 1.
    """
    stratum = F.col("crowd")
    stratum_size = F.col("crowd_size")
    entries = stage(
        fans.withColumn(
            "home", F.explode(F.array_distinct(F.array(F.lit(None), "city")))
        )
        .withColumn("via", F.explode("celebrities"))
        .withColumns(
            {
                "crowd": F.struct("via", "home"),
                "turn": F.xxhash64("user_id", "via", "home"),
            }
        )
    )
    hot_strata = HotKeys.find(entries.rows, "crowd", at_most=entries.count)
    numbered = (
        OrderedGroups.of(entries.rows, ["crowd"], ["turn", "user_id"], hot_strata)
        .numbered("seat")
        .rows
    )
    queries = hot_strata.join(
        entries.rows.filter("asks"), entries.rows.groupBy(stratum).count(), "crowd"
    )

    # Each stratum is randomly ordered, so a circular slice from a random offset is a sample without replacement.
    sample_size = F.least(stratum_size, F.lit(max_samples))
    offset = F.pmod(F.xxhash64("turn"), stratum_size)
    probes = queries.withColumnRenamed("count", "crowd_size").withColumn(
        "step", F.explode(F.sequence(F.lit(1), sample_size))
    )
    probes = _select_pair_side(
        probes,
        "_a",
        stratum,
        stratum_size,
        ((offset + F.col("step")) % stratum_size + 1).alias("seat"),
    )
    sampled_pairs = probes.join(
        _select_pair_side(numbered, "_b", stratum, "seat"), ["crowd", "seat"]
    )
    is_same_city = (F.col("city_a") == F.col("city_b")).eqNullSafe(True)
    weight = stratum_size / sample_size / F.size(common_celebrities())
    return sampled_pairs.filter(stratum["home"].isNotNull() == is_same_city).withColumn(
        "pairs", weight
    )


def _select_pair_side(
    fans: DataFrame, suffix: str, *extra_cols: Column | str
) -> DataFrame:
    attribute_cols = [F.col(name).alias(name + suffix) for name in _FAN_ATTRIBUTES]
    return fans.select(
        F.col("user_id").alias("user" + suffix), *attribute_cols, *extra_cols
    )


def _candidate_pools(fans: DataFrame) -> DataFrame:
    """Map each set of ``celebrities`` to its candidate pools, each either a whole ``club`` or a ``partner`` circle.

    Each match is in a pool whose members all share at least the same celebrities with the query fan. Clubs are
    extended by one celebrity per iteration, until it is cheaper to pair their circles directly.
    """
    remaining = F.col("rest")
    is_small = F.col("circle_count") <= F.col("clubs_ahead")
    circles = fans.groupBy("celebrities").agg(F.min("user_id").alias("circle"))
    frontier = circles.withColumns(
        {"club": empty_id_array(), "rest": F.col("celebrities")}
    )
    pools = []
    while True:
        clubs = stage(
            frontier.select("*", F.posexplode(remaining).alias("at", "next"))
            .withColumn("club", F.array_append("club", F.col("next")))
            .withColumn("rest", F.slice(remaining, F.col("at") + 2, F.size(remaining)))
            .select(*circles.columns, "club", remaining)
        )
        expansion_cost = F.avg(F.pow(2, F.size(remaining))).alias("clubs_ahead")
        sizes = clubs.rows.groupBy("club").agg(
            F.count("*").alias("circle_count"), expansion_cost
        )
        hot_clubs = HotKeys.find(clubs.rows, "club", at_most=clubs.count)
        sized = stage(
            hot_clubs.join(clubs.rows, sizes, "club"), large=F.count_if(~is_small)
        )

        small_clubs = sized.rows.filter(is_small)
        frontier = sized.rows.filter(~is_small)
        partners = small_clubs.select(
            "club", "circle_count", F.col("circle").alias("partner")
        )
        circle_pairs = tiled_join(small_clubs, partners, ["club"], "circle_count")
        pools.append(
            circle_pairs.select(
                "celebrities",
                "partner",
                (F.col("circle") == F.col("partner")).alias("is_member"),
            )
        )
        pools.append(
            frontier.select("celebrities", "club", F.lit(True).alias("is_member"))
        )
        if not sized.metrics["large"]:
            return union_all(*pools).distinct()


def _assign_search_groups(fans: Staged) -> DataFrame:
    """Expand each fan to one row per search group (``queue``). ``year`` is 0 in groups ordered by id alone."""
    by_city = F.col("by_city")
    by_age = F.col("by_age")
    city = F.col("city")
    birth_year = F.col("born")
    group_key = F.struct(
        "club", "partner", F.when(by_city, city).alias("city"), by_age
    ).alias("queue")
    hot_circles = HotKeys.find(fans.rows, "celebrities", at_most=fans.count)
    return (
        hot_circles.join(fans.rows, _candidate_pools(fans.rows), "celebrities")
        .filter(F.col("is_member") | (F.col("need") > 0))
        .withColumn("by_city", F.explode(F.lit([False, True])))
        .withColumn("by_age", F.explode(F.lit([False, True])))
        .filter((~by_city | city.isNotNull()) & (~by_age | birth_year.isNotNull()))
        .select(
            *fans.rows.columns,
            "is_member",
            group_key,
            F.when(by_age, birth_year).otherwise(0).alias("year"),
        )
    )


def _candidate_birth_years(search_groups: DataFrame) -> DataFrame:
    """Return each ``year`` to search per ``own_year``, with counts for it (``members``) and closer years (``nearer``).

    The window runs over one row per year.
    """
    aggregates = F.count_if("is_member").alias("members"), F.max("need").alias("need")
    years = materialize(search_groups.groupBy("queue", "year").agg(*aggregates))
    query_years = years.filter(F.col("need") > 0).select(
        "queue", F.col("year").alias("own_year"), "need"
    )
    gap_window = Window.partitionBy("queue", "own_year").orderBy(
        F.abs(F.col("year") - F.col("own_year"))
    )
    nearer_count = F.zeroifnull(
        F.sum("members").over(gap_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    year_pairs = query_years.join(
        years.filter(F.col("members") > 0).drop("need"), "queue"
    ).withColumn("nearer", nearer_count)
    return year_pairs.filter(F.col("nearer") < F.col("need")).drop("need")
