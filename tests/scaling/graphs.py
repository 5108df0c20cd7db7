"""A small test network, with thresholds low enough to partition it like a network of millions of users."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import DataFrame

from kithgraph import settings
from tests.builders import make_mutual_lists

HUB = -1
SMALL_TASKS_CONF = {settings.TASK_ROWS.key: "200", settings.HOT_KEY_ROWS.key: "40"}


def make_circles_with_hub() -> dict[int, list[int]]:
    """Build friend lists for four communities of 16 users, with every second user connected to the hub."""
    rng = random.Random(0)
    community_pairs = [
        pair
        for start in range(0, 64, 16)
        for pair in combinations(range(start, start + 16), 2)
    ]
    return make_mutual_lists(
        [*rng.sample(community_pairs, 260), *((HUB, user) for user in range(0, 64, 2))]
    )


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle in the physical plan, last shuffle first."""
    shuffle_columns = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_columns.append(list(node.schema().fieldNames()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_columns
