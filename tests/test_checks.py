"""Test the uniqueness check on input that exceeds the per-task aggregation limit."""

import re

import pytest

from tests.helpers import get_physical_plan
from trailhouse.errors import IntegrityError
from trailhouse.quality.checks import require_unique


def test_require_unique_repartitions_for_input_size_before_aggregating(
    spark, monkeypatch
):
    members = spark.range(0, 600_001, 1, 1).selectExpr("id", "id % 600000 AS key")
    original_first, plans = type(members).first, []
    monkeypatch.setattr(
        type(members),
        "first",
        lambda df: plans.append(get_physical_plan(df)) or original_first(df),
    )
    with pytest.raises(IntegrityError, match="repeats key '0'"):
        require_unique("the members", members, "id", "key")
    assert re.findall(r"\) (Exchange|\w+Aggregate)", plans[0])[0] == "Exchange"
    assert re.search(r"hashpartitioning\(column#\d+, value#\d+, 3\)", plans[0])
