"""The "next row" operator against a brute-force pandas version."""

from __future__ import annotations

import pandas as pd
import pytest
from compare import data_dir

from clicklens.operators.sequence import ordered_lists, with_next
from clicklens.sources import tables


@pytest.fixture(scope="module")
def actions(spark):
    return tables.read_actions(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def brute(actions):
    pdf = actions.select("session_id", "action_time", "page_id").toPandas()
    pdf = pdf.sort_values(["session_id", "action_time", "page_id"], kind="mergesort").reset_index(drop=True)
    grouped = pdf.groupby("session_id", sort=False)["page_id"]
    pdf["n1"] = grouped.shift(-1).astype("Int64")
    pdf["n2"] = grouped.shift(-2).astype("Int64")
    pdf["n3"] = grouped.shift(-3).astype("Int64")
    return pdf


def as_rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(None if pd.isna(v) else v for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_next_rows_match_brute_force(actions, brute, steps):
    got = with_next(actions, "session_id", ["action_time"], "page_id", steps=steps).toPandas()
    names = ["n1", "n2", "n3"][:steps]
    got.columns = ["session_id", "action_time", "page_id", *names]
    assert as_rows(got) == as_rows(brute[["session_id", "action_time", "page_id", *names]])


def test_next_rows_do_not_depend_on_partitions(actions, brute):
    want = as_rows(brute[["session_id", "action_time", "page_id", "n1"]])
    spread = with_next(actions.repartition(16), "session_id", ["action_time"], "page_id")
    assert as_rows(spread.coalesce(1).toPandas()) == want
    days = spread.where("action_time < '2025-09-10'").union(spread.where("action_time >= '2025-09-10'"))
    assert as_rows(days.toPandas()) == want


def test_an_hour_is_the_largest_unit_of_a_session(actions):
    """No window or sort of the plan sees a whole session's rows."""
    plan = with_next(actions, "session_id", ["action_time"], "page_id")._jdf.queryExecution().optimizedPlan().toString()
    leads = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert leads and all("_part" in line.split("], [")[1] for line in leads)


def test_ordered_lists_match_brute_force(spark, actions, brute):
    got = ordered_lists(actions, "session_id", "action_time", "page_id").collect()
    want = brute.groupby("session_id", sort=False)["page_id"].apply(list).to_dict()
    assert len(got) == len(want)
    for row in got:
        assert list(row["values"]) == want[row["session_id"]]
        assert row["n"] == len(want[row["session_id"]])
