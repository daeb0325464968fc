"""Writers replace what they held, and data read back is what was written."""

from __future__ import annotations

import os

import pytest
from compare import data_dir

from clicklens.operators import quality
from clicklens.sources import  tables


def test_dedup_keeps_each_distinct_row_once(spark):
    actions = tables.read_actions(spark, data_dir("odd"))
    deduped = quality.dedup_actions(actions)
    assert deduped.count() == actions.distinct().count()
    copies = quality.duplicate_action_rows(actions).agg({"copies": "sum"}).first()[0]
    groups = quality.duplicate_action_rows(actions).count()
    assert deduped.count() == actions.count() - (copies - groups)
