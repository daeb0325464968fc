"""Only tables that were made and noted in the same run are removed."""

from __future__ import annotations

import os

from clicklens.sources.shared import materialize, remove_tables, tables_made


def test_noted_tables_go_and_others_stay(spark):
    before = materialize(spark.range(3), "before")
    with tables_made() as made:
        inside = materialize(spark.range(4), "inside")
        with tables_made() as inner:
            materialize(spark.range(5), "inner")
    after = materialize(inside, "after")
    assert len(made) == len(inner) == 1 and os.path.isdir(made[0])
    remove_tables(spark, made)
    assert not os.path.exists(made[0]) and os.path.isdir(inner[0])
    assert (before.count(), after.count()) == (3, 4)
