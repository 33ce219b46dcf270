"""Check that sampling- and sketch-based queries stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import date

import pytest

from tests.support import request, rows, run_sql, settings, table
from textgate.analysis.traffic import (
    build_rejected_user_sketches,
    estimate_rejected_users_between,
)
from textgate.plans.inputs_sql import LIST_HITS_CTE
from textgate.plans.lists import estimate_list_hit_rates
from textgate.plans.reviews import review_sample
from textgate.plans.reviews_sql import LABELLED_VERDICTS
from textgate.plans.suites import approx_latency_quantiles
from textgate.plans.traffic import approx_rejected_users
from textgate.plans.traffic_sql import EXACT_REJECTED_USERS
from textgate.storage.outputs import publish


@pytest.fixture(params=["supplied_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_tuples(statement, data_dir):
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir):
    timings_sql = "SELECT cpu, impl, list(elapsed_us ORDER BY elapsed_us) FROM hook_timings WHERE isfinite(elapsed_us)"
    exact = {
        (cpu, impl): values
        for cpu, impl, values in fetch_tuples(f"{timings_sql} GROUP BY ALL", data_dir)
    }
    actual = rows(approx_latency_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in exact.items()
    )
    for cpu, impl, calls, *estimates in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((q - 0.001) * calls), 1)
            high = min(math.ceil((q + 0.001) * calls) + 1, calls)
            assert exact[cpu, impl][low - 1] <= estimate <= exact[cpu, impl][high - 1]


def test_rejected_user_counts_are_within_five_percent(spark, data_dir):
    exact = {row[:3]: row[3:] for row in fetch_tuples(EXACT_REJECTED_USERS, data_dir)}
    actual = rows(approx_rejected_users(spark, data_dir))
    assert len(actual) == len(exact)
    for row in actual:
        assert row[3:] == pytest.approx(exact[row[:3]], rel=0.05, abs=2)


def test_stored_sketches_merge_across_date_range(spark, tmp_path):
    log = [
        request(i, "spam", at=i // 20_000 * 1440, user_id=i % 30_000)
        for i in range(60_000)
    ]
    sketches = publish(
        build_rejected_user_sketches(table(spark, "prompt_requests", log), ["spam"]),
        str(tmp_path),
    )
    ((_, rejected, users),) = rows(
        estimate_rejected_users_between(sketches, date(2025, 3, 2), date(2025, 3, 3))
    )
    assert (rejected, users) == (40_000, pytest.approx(30_000, rel=0.05))


def test_hit_rates_are_within_sampling_error(spark, data_dir):
    statement = f"""
        WITH {LIST_HITS_CTE}
        SELECT list_name, (SELECT count(*) FROM requests), count(DISTINCT request_id)
        FROM word_lists LEFT JOIN hits USING (list_name) GROUP BY list_name ORDER BY list_name"""
    exact = fetch_tuples(statement, data_dir)
    actual = rows(estimate_list_hit_rates(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for (_, total, sample_size, rate), (_, _, hit_count) in zip(actual, exact):
        assert abs(sample_size - total / 10) <= 1.5 * math.sqrt(total) + 1
        if sample_size and hit_count:
            exact_rate = hit_count / total
            assert (
                abs(rate - exact_rate)
                <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
                + 5 / sample_size
            )
        else:
            assert rate == (0 if sample_size else None)


def test_review_sample_fills_each_stratum_and_is_unbiased_and_deterministic(
    spark, data_dir
):
    strata = defaultdict(list)
    for row in run_sql(
        f"{LABELLED_VERDICTS} ORDER BY received, request_id", data_dir
    ).to_pylist():
        if row["label"] is None:
            strata[row["tenant_id"], row["verdict"]].append(row["request_id"])

    sample = rows(review_sample(spark, data_dir))
    assert (
        len({row[0] for row in sample})
        == len(sample)
        == sum(min(10, len(ids)) for ids in strata.values())
    )
    for stratum, ids in strata.items():
        assert [size for _, *key, size in sample if tuple(key) == stratum] == [
            len(ids)
        ] * min(10, len(ids))
    offsets = [
        (strata[tuple(key)].index(request_id) + 0.5) / size - 0.5
        for request_id, *key, size in sample
    ]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(sample))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows(review_sample(spark, data_dir)) == sample
