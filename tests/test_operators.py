"""Test the DataFrame operators against hand-written results and brute-force implementations."""

import random

import pytest
from pyspark.sql.functions import count

from starforge.errors import AmbiguousKeysError, MissingColumnsError
from starforge.frames import create_literal_df
from starforge.operators import columns, dimensions, joins, merge, star, summaries
from starforge.operators.components import group_by_shared_values
from starforge.operators.numbering import with_sequential_ids
from starforge.operators.profiling import profile_columns
from starforge.sinks.scratch import create_scratch_table
from starforge.sinks.versioned import VersionedTable
from tests.comparing import assert_rows_equal

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def table(spark):
    return lambda rows, **types: create_literal_df(spark, rows, **types)


@pytest.mark.parametrize(
    "step",
    [
        lambda df: columns.drop_columns(df, "a", "B"),
        lambda df: columns.rename_columns(df, {"B": "c"}),
        lambda df: columns.fill_nulls(df, {"B": 0}),
        lambda df: columns.replace_values(df, "B", {"0": "none"}),
    ],
)
def test_cleaning_fails_on_missing_column(table, step):
    with pytest.raises(MissingColumnsError, match="missing columns: B"):
        step(table([], a="int", b="string"))


def test_cleaning_steps(table):
    types = {" n": "int", "t ": "string", "l": "string"}
    df = table([(None, None, "0"), (1, "x", "10")], **types)
    filled_df = columns.fill_nulls(columns.trim_column_names(df), {"n": -1, "t": -1})
    assert_rows_equal(
        columns.replace_values(filled_df, "l", {"0": "?"}),
        [(-1, "-1", "?"), (1, "x", "10")],
    )


def test_null_join_keys_match_nulls_but_not_empty_strings(table):
    df = table([("a",), (None,), ("",)], key="string")
    dim_df = table([("a", 1), (None, 2), (None, 3), ("z", 4)], key="string", id="int")
    assert_rows_equal(
        joins.left_join(df, dim_df, ["key"]),
        [("a", 1), (None, 2), (None, 3), ("", None)],
    )
    assert_rows_equal(joins.semi_join(df, dim_df, ["key"]), [("a",), (None,)])
    assert_rows_equal(joins.anti_join(df, dim_df, ["key"]), [("",)])


def test_distinct_members_match_full_outer_join(table):
    left = table([(1,), (None,), (2,)], n="int")
    right = table([(2,), (3,), (None,)], n="int")
    expected = [(1,), (2,), (3,), (None,)]
    assert_rows_equal(joins.full_outer_natural_join(left, right), expected)
    assert_rows_equal(dimensions.get_distinct_members([left, right], "n"), expected)


def test_join_without_keys_raises(table):
    with pytest.raises(ValueError, match="at least one key"):
        joins.full_outer_natural_join(table([], a="int"), table([], b="int"))


@pytest.mark.parametrize("partitions", [1, 5])
def test_ids_follow_code_point_order_across_range_partitions(
    table, configure, partitions
):
    configure(MANY_PARTITIONS_CONF)
    names = [
        *sorted({f"{n * 7919 % 500}" for n in range(500)} | {"", "É", "ｚ", "𝒜"}),
        None,
    ]
    df = table([(name,) for name in reversed(names)], name="string").repartition(
        partitions
    )
    numbered_df = with_sequential_ids(df, ["name"], "id", start=-2)
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df, [(name, row_id) for row_id, name in enumerate(names, start=-2)]
    )


def test_ids_have_no_gaps_with_empty_partitions(table, configure):
    configure(MANY_PARTITIONS_CONF)
    df = table([(5,)] * 30 + [(9,)], n="int")
    assert_rows_equal(
        with_sequential_ids(df, ["n"], "id"), [*[(5, n) for n in range(30)], (9, 30)]
    )
    assert_rows_equal(with_sequential_ids(df.filter("n = 0"), ["n"], "id"), [])


def test_extend_dimension_preserves_surrogate_keys(spark, table, tmp_path):
    dimension = VersionedTable(spark, str(tmp_path))
    batches = [["m", None, "m"], ["z", "a", None], ["a"]]
    start_ids = [
        dimensions.extend_dimension(
            dimension, table([(n,) for n in names], name="string"), "id"
        )
        for names in batches
    ]
    assert start_ids == [0, 2, 4]
    assert_rows_equal(dimension.read(), [("m", 0), (None, 1), ("a", 2), ("z", 3)])


def test_require_unique_codes_rejects_duplicates(table):
    dim_df = table([(1, "a"), (None, "b"), (None, "c")], code="int", label="string")
    dimensions.require_unique_codes({"dim": dim_df.filter("label < 'c'")})
    with pytest.raises(AmbiguousKeysError, match="dim None"):
        dimensions.require_unique_codes({"dim": dim_df})


def test_most_frequent_per_key_breaks_ties_with_nulls_last(table):
    rows = [(1, "b"), (1, "b"), (1, "a"), (2, "b"), (2, "a"), (2, None), (3, None)]
    df = table(rows, key="int", label="string")
    assert_rows_equal(
        dimensions.get_most_frequent_per_key(df, ["key"], ["label"]),
        [(1, "b"), (2, "a"), (3, None)],
    )


def test_scd2_creates_new_version_when_value_reverts(table):
    rows = [("d", 2011, None), ("d", 2014, None), ("d", 2015, "B"), ("d", 2016, None)]
    history_df = table(rows, key="string", year="int", label="string")
    assert_rows_equal(
        dimensions.build_scd2_versions(history_df, "key", "year"),
        [
            ("d", 1, None, 2011, 2015),
            ("d", 2, "B", 2015, 2016),
            ("d", 3, None, 2016, None),
        ],
    )


def test_expanded_star_join_matches_chained_left_joins(table):
    fact_df = table([(1, "x"), (1, "x"), (None, "y"), (7, None)], a="int", b="string")
    dim_dfs = {
        "first": table(
            [(1, "p"), (1, "q"), (None, "r"), (None, "s")], a="int", label="string"
        ),
        "second": table(
            [("x", 10), ("x", 11), ("x", 11), (None, 12)], b="string", b_id="int"
        ),
    }
    dim_joins = [
        star.DimensionJoin("first", on="a"),
        star.DimensionJoin("second", on="b", take="b_id"),
    ]
    expected_df = joins.left_join(
        joins.left_join(fact_df, dim_dfs["first"], ["a"]), dim_dfs["second"], ["b"]
    )
    expanded_df = star.expand_copies(star.star_join(fact_df, dim_joins, dim_dfs))
    assert_rows_equal(expanded_df, expected_df.drop("label").collect())
    assert_rows_equal(
        star.count_join_fanout(fact_df, dim_joins, dim_dfs),
        [(1, "x", 6), (1, "x", 6), (None, "y", 2), (7, None, 1)],
    )


def test_latest_per_key_keeps_latest_row_with_null_value(table):
    df = table(
        [(None, 1, 5), (None, 2, None), ("k", 1, 7)],
        key="string",
        at="int",
        value="int",
    )
    latest_df = merge.get_latest_per_key(df, ["key"], ["at"], n=count("*"))
    assert_rows_equal(latest_df, [(None, 2, None, 2), ("k", 1, 7, 1)])


def test_each_merge_reports_its_own_row_actions(table):
    types = {"year": "bigint", "site": "string", "value": "int"}
    keys = ["year", "site"]
    df = table(
        [(1, "a", 1), (1, "a", 2), (1, "b", 3), (1, "b", 3), (None, None, 4)], **types
    )
    target = create_scratch_table(df, "target", slice_by="year")
    duplicate_rows = [(1, "b", 3, "kept")] * 2

    first_result = merge.merge_into(
        target, table([(1, "a", None), (2, "a", 5)], **types), keys
    )
    second_result = merge.merge_into(target, table([(None, None, 6)], **types), keys)

    expected = [
        (1, "a", None, "updated"),
        (2, "a", 5, "inserted"),
        (None, None, 4, "kept"),
    ]
    assert_rows_equal(first_result, duplicate_rows + expected)
    expected = [(1, "a", None, "kept"), (2, "a", 5, "kept"), (None, None, 6, "updated")]
    assert_rows_equal(second_result, duplicate_rows + expected)
    assert target.read().columns == list(types)
    with pytest.raises(ValueError, match="must include year"):
        merge.merge_into(target, df, ["site"])


def test_head_and_tail_do_not_duplicate_rows_of_short_tables(table):
    rng = random.Random(3)
    values = {str(n): rng.choices([1, 2, 3, 4, None], k=n) for n in (0, 2, 5, 7, 40)}
    tables = {
        name: table([(v,) for v in column], v="int") for name, column in values.items()
    }
    expected = [
        (name, index, value)
        for name, column in values.items()
        for index, value in enumerate(sorted(column, key=lambda v: (v is None, v)))
        if index < 3 or index >= len(column) - 3
    ]
    assert_rows_equal(summaries.get_head_and_tail_rows(tables, 3), expected)


def test_profile_compares_numbers_by_value(table):
    df = table(
        [(2**62, 0.0), (2**62 + 1, -0.0), (None, None)], big="bigint", real="double"
    )
    assert_rows_equal(
        profile_columns({"t": df}),
        [
            ("t", "big", 3, 1, 2, 2.0**62, 2.0**62, None),
            ("t", "real", 3, 1, 1, 0.0, 0.0, None),
        ],
    )


def reference_connected_components(edges):
    """Propagate the minimum label among nodes that share a value until convergence."""
    nodes_by_value = {}
    for node, value in edges:
        nodes_by_value.setdefault(value, set()).add(node)
    node_groups = [nodes for nodes in nodes_by_value.values() if len(nodes) > 1]
    labels = {node: node for nodes in node_groups for node in nodes}
    while unconverged := [
        nodes for nodes in node_groups if len({labels[n] for n in nodes}) > 1
    ]:
        for nodes in unconverged:
            labels.update(dict.fromkeys(nodes, min(labels[n] for n in nodes)))
    return labels.items()


def test_connected_components_with_long_chains_hot_keys_and_random_edges(
    table, configure
):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(5)
    chains = [range(-200, 0), rng.sample(range(200), 200)]
    edges = [
        (node, f"chain {chain_id} {position + offset}")
        for chain_id, chain in enumerate(chains)
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "hot") for node in range(1000, 1300)]
    edges += [(rng.randrange(1290, 1600), str(rng.randrange(300))) for _ in range(350)]
    edges += [(2000, "alone"), (2000, "alone")]
    components_df = group_by_shared_values(
        table(edges, id="bigint", shared="string"), "id", "shared", "group_id"
    )
    assert_rows_equal(components_df, reference_connected_components(edges))
