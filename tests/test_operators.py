"""Tests comparing operators with brute-force results, using many partitions and a skewed group key."""

from collections import Counter
from decimal import Decimal
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.tables import collect_row_counts, collect_rows
from tillwork.operators.claims import claims_to_preconditions
from tillwork.operators.components import connected_components
from tillwork.operators.cooccurrence import find_frequent_pairs
from tillwork.operators.intervals import (
    make_intervals_disjoint,
    merge_intervals,
    find_uncovered_points,
)
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.operators.mutations import append_rows, delete_keys
from tillwork.operators.ordering import (
    OrderedScan,
    max_aggregate,
    lowest,
    number_rows,
    compute_range_bounds,
    total,
)
from tillwork.operators.pruning import transform_prefiltered, prefilter_by_keys
from tillwork.operators.ranking import amount_bucket, with_rank
from tillwork.operators.sequences import resolve_steps


@pytest.fixture
def frame(scattered):
    def create_df(rows, *columns):
        return scattered.createDataFrame(
            pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
        )

    return create_df


@pytest.fixture
def random():
    return Random(5)


def skewed_group(random: Random) -> int | None:
    return random.choice([1, 1, 1, 1, 2, 3, None])


@pytest.mark.parametrize("join", [lookup, isolated_lookup])
def test_lookups_match_null_keys_only_when_enabled(frame, join):
    df = frame([(1,), (None,), (2,)], "key")
    lookup_df = frame([(1, "one"), (None, "none")], "key", "word")
    assert collect_row_counts(join(df, lookup_df, "key", "left")) == Counter(
        [(1, "one"), (None, None), (2, None)]
    )
    assert collect_row_counts(join(df, lookup_df, "key", "left_anti")) == Counter(
        [(None,), (2,)]
    )
    assert collect_row_counts(join(df, lookup_df, "key", match_nulls=True)) == Counter(
        [(1, "one"), (None, "none")]
    )


def test_defaults_fill_omitted_columns_but_not_nulls(frame):
    target_df = frame([(1, 5, "x")], "meal", "qty", "note")
    defaults = {"qty": F.lit(1)}
    defaulted_df = append_rows(target_df, frame([(2,)], "meal"), defaults)
    result_df = append_rows(
        defaulted_df, frame([(None, 3), (4, 4)], "qty", "meal"), defaults
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 5, "x"),
        (2, 1, None),
        (3, None, None),
        (4, 4, None),
    ]


def test_row_numbers_are_consecutive_across_partitions(frame, random):
    keys = [-(2**63), 2**63 - 1, *random.sample(range(10**6), 500)]
    numbered_df = number_rows(frame(zip(keys), "key"), ["key"], "number", after=40)
    assert sorted(collect_rows(numbered_df)) == list(zip(sorted(keys), range(41, 543)))


def test_range_bounds_split_keys_evenly_despite_outlier(frame):
    keys_df = frame(zip([*range(299), 2**62 + 1]), "key")
    first, second, last = compute_range_bounds(keys_df, F.col("key"), 3)
    assert (first, second, last) == (
        pytest.approx(100, abs=3),
        pytest.approx(200, abs=3),
        2**62 + 1,
    )
    assert len(compute_range_bounds(keys_df, F.least("key", F.lit(100)), 3)) == 3
    assert compute_range_bounds(keys_df.limit(0), F.col("key"), 3) == []


@pytest.mark.parametrize("within", [[], ["group"]])
def test_ordered_scan_matches_window_aggregates(frame, random, within):
    rows = [
        (skewed_group(random), position, random.choice([None, -3, 1, position]))
        for position in range(400)
    ]
    df = frame(rows, "group", "at", "x")
    scan = OrderedScan(["at"], within)
    scanned_df = scan.after(
        scan.before(scan.slice(df), sum=total("x"), max=max_aggregate("x")),
        min=lowest("x"),
    )
    window = Window.partitionBy(*within).orderBy("at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    preceding_sum = F.coalesce(F.sum("x").over(preceding), F.lit(0))
    expected_df = df.select(
        "at", preceding_sum, F.max("x").over(preceding), F.min("x").over(following)
    )
    assert collect_row_counts(
        scanned_df, "at", "sum", "max", "min"
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("direction", [F.asc_nulls_last, F.desc_nulls_first])
def test_with_rank_matches_window_rank(frame, random, direction):
    amounts = [
        None,
        *map(
            Decimal,
            "-1000000 -999999.999999 -0.5 0 0.000001 0.9 1 1000000 1e20".split(),
        ),
    ]
    df = frame(
        [(skewed_group(random), random.choice(amounts)) for _ in range(200)],
        "group",
        "amount",
    )
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("group").orderBy(direction("amount")))
    )
    for bucket in (amount_bucket("amount"), None):
        assert collect_row_counts(
            with_rank(df, [F.col("amount")], "rank", direction, bucket, ["group"])
        ) == collect_row_counts(expected_df)


def test_interval_operators_match_brute_force_coverage(frame, random):
    starts = [(skewed_group(random), random.randrange(900)) for _ in range(300)]
    intervals = [
        (group, start, start + random.choice([1, 1, 2, 5])) for group, start in starts
    ] + [(1, 100, 600)]
    intervals_df = frame(intervals, "group", "start", "finish")
    covered = {
        (group, position)
        for group, start, finish in intervals
        for position in range(start, finish)
    }

    merged = collect_rows(merge_intervals(intervals_df, ["group"]))
    for rows in (
        merged,
        collect_rows(make_intervals_disjoint(intervals_df, ["group"])),
    ):
        assert Counter(
            (row[0], position) for row in rows for position in range(row[1], row[2])
        ) == Counter(covered)
    assert not any((group, finish) in covered for group, _, finish, _ in merged)
    assert sum(row[3] for row in merged) == len(intervals)

    points = [
        (key, random.choice([1, 2, 9]), random.randrange(-5, 910)) for key in range(400)
    ]
    expected = Counter(
        (
            *(key, group, position),
            max(
                (
                    finish
                    for interval_group, _, finish in intervals
                    if interval_group == group and finish <= position
                ),
                default=None,
            ),
            min(
                (
                    start
                    for interval_group, start, _ in intervals
                    if interval_group == group and start > position
                ),
                default=None,
            ),
        )
        for key, group, position in points
        if (group, position) not in covered
    )
    assert (
        collect_row_counts(
            find_uncovered_points(
                frame(points, "key", "group", "at"),
                intervals_df,
                ["group"],
                "at",
                "key",
            )
        )
        == expected
    )


def test_connected_components_handles_long_path_star_and_cycles(frame, random):
    path = random.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    expected = {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(1001, 1200), 2000], 1000),
        -1: -2,
    }
    assert collect_row_counts(connected_components(frame(edges, "a", "b"))) == Counter(
        expected.items()
    )


def test_claims_are_granted_atomically_in_claimant_order(frame, random):
    requests = {
        claimant: {f"link{claimant}", f"link{claimant + 1}"}
        for claimant in range(0, 120, 2)
    }
    requests |= {
        claimant: {f"link{random.randrange(120)}", random.choice("aab")}
        for claimant in range(1, 120, 6)
    }
    requests |= {
        claimant: {f"chain{claimant}", f"chain{claimant + 1}"}
        for claimant in range(200, 260)
    }
    requests[150] = {f"bulk{index}" for index in range(150)}
    requests[151] = {"bulk7", "chain200"}
    owners = {}
    for claimant, requested in sorted(requests.items()):
        if not requested & owners.keys():
            owners |= dict.fromkeys(requested, claimant)
    claims_df = frame(
        [
            (claimant, claim)
            for claimant, requested in requests.items()
            for claim in requested
        ],
        "claimant",
        "claim",
    )
    granted_df, num_passes = resolve_steps(claims_to_preconditions(claims_df))
    assert (
        collect_row_counts(granted_df, "thing", "step") == Counter(owners.items())
        and num_passes <= 3
    )


def test_conflict_free_and_unsatisfiable_steps_resolve_in_zero_passes(scattered):
    claims_df = scattered.range(3000).selectExpr(
        "id AS claimant", "if(id % 3 = 0, 'stored', string(id)) AS claim"
    )
    preconditions_df = claims_to_preconditions(claims_df).withColumn(
        "initial", (F.col("thing") == "stored").cast("int")
    )
    granted_df, num_passes = resolve_steps(preconditions_df)
    assert (
        sorted(collect_rows(granted_df, "step"))
        == [(step,) for step in range(3000) if step % 3]
        and num_passes == 0
    )


def test_independent_components_resolve_in_one_pass_across_ranges(frame, random):
    preconditions, states, last_steps, expected = [], {}, {}, Counter()
    for step in range(180):
        released, acquired = (
            10 * (step % 10) + offset for offset in random.sample(range(4), 2)
        )
        preconditions += [
            (step, released, released % 2, 0b10, 0),
            (step, acquired, acquired % 2, 0b01, 1),
        ]
        if states.get(released, released % 2) and not states.get(
            acquired, acquired % 2
        ):
            expected.update(
                (step, resource, last_steps.get(resource))
                for resource in (released, acquired)
            )
            states |= {released: 0, acquired: 1}
            last_steps |= {released: step, acquired: step}
    satisfied_df, num_passes = resolve_steps(
        frame(preconditions, "step", "thing", "initial", "accepts", "leaves")
    )
    assert (
        collect_row_counts(satisfied_df, "step", "thing", "provider") == expected
        and num_passes == 1
    )


def test_prefilter_has_no_false_negatives_and_transform_preserves_unmatched_rows(frame):
    target_keys = [-(2**63), -65, -1, 0, 63, 64, 2**26, 2**63 - 1]
    other_keys = [None, *range(100, 600)]
    df = frame(zip(target_keys * 2 + other_keys), "key")
    keys_df = frame(zip([*target_keys, 0, None]), "key")
    filtered_counts = collect_row_counts(prefilter_by_keys(df, keys_df, "key"))
    assert (
        filtered_counts >= Counter(zip(target_keys * 2))
        and filtered_counts.total() < 25
    )
    assert collect_row_counts(
        transform_prefiltered(
            df,
            keys_df,
            "key",
            lambda candidates_df: delete_keys(candidates_df, keys_df, "key"),
        )
    ) == Counter(zip(other_keys))


def test_frequent_pairs_match_brute_force_counts(frame, random):
    baskets = [
        list(range(-5, 35)),
        *(random.sample(range(-5, 35), random.randint(0, 6)) for _ in range(200)),
    ]
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = Counter(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )
    assert (
        collect_row_counts(find_frequent_pairs(frame(zip(baskets), "items"), 2))
        == expected
    )
