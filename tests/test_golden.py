"""Golden cases on a small hand-made log whose results are worked out by hand."""

from __future__ import annotations

import pytest

from clicklens.operators import  sessions
from clicklens.operators.areas import city_groups, remark_text
from clicklens.functions.percent import COMPACT_SHARE_PATTERN

# Made-up log lines for the test: sessions s1..s6, pages, clicks, orders
# and payments chosen so each line exercises one rule.
GOLDEN_LOG = [
    "2024-03-01_1_s1_1_2024-03-01 10:00:00_phone_-1_-1_null_null_null_null_1",
    "2024-03-01_1_s1_2_2024-03-01 10:00:05_null_1_10_null_null_null_null_1",
    "2024-03-01_1_s1_3_2024-03-01 10:00:09_null_1_10_null_null_null_null_1",
    "2024-03-01_1_s1_4_2024-03-01 10:00:20_null_-1_-1_1,2,2_10,20,20_null_null_1",
    "2024-03-01_2_s2_2_2024-03-01 11:00:09_null_2_20_null_null_null_null_2",
    "2024-03-01_2_s2_1_2024-03-01 11:00:00_null_1_10_null_null_null_null_2",
    "2024-03-01_2_s2_9_2024-03-01 11:00:04_null_1_11_3_30_null_null_2",
    "2024-03-01_3_s3_1_2024-03-01 12:00:00_null_1_10_null_null_null_null_3",
    "2024-03-01_3_s3_2_2024-03-01 12:00:00_null_-1_-1_3,_30_2_20_3",
    "2024-03-01_3_s3_2_2024-03-01 12:00:07_null_-1_-1_null_null_3,4_30,40_3",
    "2024-03-01_4_s4_1_2024-03-01 13:00:00_null_2_20_null_null_null_null_4",
    "2024-03-01_5_s5_7_2024-03-01 14:00:00_null_3_30_null_null_null_null_1",
    "2024-03-01_5_s5_8_2024-03-01 14:00:03_null_3_40_null_null_null_null_1",
    "2024-03-01_6_s6_5_2024-03-01 15:00:00_null_4_99_null_null_null_null_1",
]
# Made-up catalogs: two product ids share a name, one product is unknown.
PRODUCTS = [(10, "kettle"), (11, "kettle"), (20, "lamp"), (30, "mug"), (40, "rug")]
CITIES = [(1, "Alder", "North"), (2, "Birch", "North"), (3, "Cedar", "North"), (4, "Dune", "South")]


def lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def rows(df, *cols):
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(got, key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


@pytest.mark.parametrize(
    "counts, plain, compact",
    [
        ([("A", 4), ("B", 1)], "A:80.0%,B:20.0%,其他:-0.0%", "A80.0%,B20.0%,其他-.0%"),
        ([("A", 2), ("B", 1)], "A:66.7%,B:33.3%,其他:0.0%", "A66.7%,B33.3%,其他.0%"),
        ([("A", 15), ("B", 1)], "A:93.8%,B:6.2%,其他:0.0%", "A93.8%,B6.2%,其他.0%"),
        ([("A", 199), ("B", 1)], "A:99.5%,B:0.5%,其他:0.0%", "A99.5%,B.5%,其他.0%"),
        ([("C", 1), ("B", 1), ("A", 1)], "A:33.3%,B:33.3%,其他:33.3%", "A33.3%,B33.3%,其他33.3%"),
        ([("A", 1), (None, 3)], "A:100.0%,其他:0.0%", "A100.0%,其他.0%"),
        ([(None, 2)], "其他:100.0%", "其他100.0%"),
    ],
)
def test_remark_edge_cases(spark, counts, plain, compact):
    df = spark.createDataFrame(
        [("X", "p", city, n) for city, n in counts], "area string, product_name string, city_name string, n bigint"
    )
    groups = city_groups(df)
    got = groups.select(
        remark_text("top", "named").alias("plain"),
        remark_text("top", "named", "", COMPACT_SHARE_PATTERN).alias("compact"),
        "ct",
    ).first()
    assert (got["plain"], got["compact"], got["ct"]) == (plain, compact, sum(n for _, n in counts))


def test_remark_is_callable_from_sql(spark):
    from clicklens.plans.sql_views import register_remark_functions

    register_remark_functions(spark)
    # Made-up per-city counts for the test, grouped by an arbitrary key.
    got = spark.sql(
        """
        SELECT g, city_remark(collect_list(named_struct('city_name', c, 'n', n))) AS r,
               city_remark_compact(collect_list(named_struct('city_name', c, 'n', n))) AS rc
        FROM VALUES ('x', 'A', 4L), ('x', 'B', 1L), ('y', NULL, 2L) AS t(g, c, n)
        GROUP BY g ORDER BY g
        """
    ).collect()
    assert [(r.g, r.r, r.rc) for r in got] == [
        ("x", "A:80.0%,B:20.0%,其他:-0.0%", "A80.0%,B20.0%,其他-.0%"),
        ("y", "其他:100.0%", "其他100.0%"),
    ]
