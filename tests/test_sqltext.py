from __future__ import annotations

from bisect import bisect_left

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from foldcraft.functions.sqltext import (
    count_cuts_below,
    literal,
    quoted,
    deduplicate_column_names,
    wide_array_expr,
)
from tests.support import by_id

LITERAL_VALUES = st.one_of(
    st.text(),
    st.integers(-(2**63), 2**63 - 1),
    st.floats(allow_nan=False),
    st.booleans(),
)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(values=st.lists(LITERAL_VALUES, min_size=1, max_size=20))
@example(
    values=[
        "${spark.app.name}",
        "it's",
        "back\\slash",
        "-- no comment",
        "",
        -(2**63),
        5e-324,
        1e308,
    ]
)
def test_literal_round_trip_preserves_values(spark, values):
    assert list(spark.range(1).selectExpr(literal(tuple(values))).first()[0]) == values


def test_quoted_handles_special_characters_in_column_names(spark):
    names = ["petal length (cm)", "3SsnPorch", "a.b", "tick`ed"]
    assert (
        spark.range(1)
        .selectExpr(*"1234")
        .toDF(*names)
        .selectExpr(*map(quoted, names))
        .columns
        == names
    )


@pytest.mark.parametrize("count", [0, 1, 16, 17, 31, 32, 100])
def test_count_cuts_below_matches_bisect_left(spark, count):
    cuts = [3 * (i // 2) for i in range(count)]
    actual = by_id(
        spark.range(-2, 160).selectExpr(
            "id", f"{count_cuts_below('id', cuts, 'bigint')} AS n"
        ),
        "n",
    )
    assert actual == [bisect_left(cuts, value) for value in range(-2, 160)]


def test_wide_array_expr_preserves_elements(spark):
    assert spark.range(1).selectExpr(
        wide_array_expr([f"id + {i}" for i in range(40)])
    ).first()[0] == list(range(40))


def test_column_names_are_deduplicated_case_insensitively():
    assert deduplicate_column_names(["a_x", "a_X", "a_x~2", "b"]) == [
        "a_x",
        "a_X~2",
        "a_x~2~2",
        "b",
    ]
