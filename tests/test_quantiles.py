import random
import statistics

import pytest

from tests.support import rows, settings
from textgate.operators.quantiles import (
    MAX_IN_MEMORY_GROUP_SIZE,
    compute_exact_statistics,
)
from textgate.sources.tables import create_local_df


@pytest.mark.parametrize(
    "group_limit",
    [MAX_IN_MEMORY_GROUP_SIZE, 100, 0],
    ids=["in memory", "by size", "across tasks"],
)
def test_statistics_match_standard_library(spark, group_limit):
    rng = random.Random(5)
    groups = {
        size: [rng.gauss(0, 50) for _ in range(size)]
        for size in (1, 2, 3, 98, 99, 100, 199, 200, 5000)
    }
    groups[None] = [rng.choice([0.0, 0.0, 0.0, 1.5, 9.0]) for _ in range(3000)]
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = create_local_df(
        spark, rng.sample(values, len(values)), "key int, value double"
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summary = rows(
            compute_exact_statistics(df, ["key"], "value", group_limit=group_limit)
        )
    stats_by_key = {key: stats for key, *stats in summary}
    assert stats_by_key.keys() == groups.keys()
    for key, group in groups.items():
        p99 = statistics.quantiles(group, n=100)[98] if len(group) > 1 else group[0]
        assert stats_by_key[key] == pytest.approx(
            [len(group), sum(group), min(group), statistics.median(group), p99]
        )
