"""Streams give the batch result after all rows arrive, across stops,
restarts and replayed micro-batches, in any arrival order."""

from __future__ import annotations

import os

import pytest
from compare import data_dir, spark_rows
from pyspark.sql import functions as F

from clicklens.operators import categories, conversion, quality
from clicklens.plans import streams
from clicklens.sources import tables
from clicklens.streaming import buyers, hops, queries
from clicklens.streaming.sources import stream_parquet


@pytest.fixture(scope="module")
def actions(spark):
    return tables.read_actions(spark, data_dir("odd"))


def add_files(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def drop_last_commit(checkpoint):
    """Forget the last commit, as if the query died after running the batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def halves(df):
    # A random split: the stream sees rows out of time order.
    return df.randomSplit([0.5, 0.5], seed=11)


def test_category_totals_survive_restart_and_replay(spark, actions, workdir):
    source, out, ck = (os.path.join(workdir, x) for x in ("src", "out", "ck"))
    first, second = halves(actions)
    add_files(first, source, 3)

    def run():
        stream = queries.category_totals_stream(stream_parquet(spark, source, tables.ACTION_SCHEMA, 1))
        queries.replace_each_batch(stream, out, ck).awaitTermination()

    run()
    add_files(second, source, 3)
    run()
    drop_last_commit(ck)
    run()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(categories.category_totals(actions))


def test_top_categories_stream(spark, actions, workdir):
    source, out, ck = (os.path.join(workdir, x) for x in ("src", "out", "ck"))
    add_files(actions, source, 4)
    stream = queries.category_totals_stream(stream_parquet(spark, source, tables.ACTION_SCHEMA, 2))
    queries.replace_each_batch(stream, out, ck, queries.top_categories_of(10)).awaitTermination()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(categories.top_categories(actions, 10))


def test_dedup_stream_writes_each_row_once(spark, actions, workdir):
    source, out, ck = (os.path.join(workdir, x) for x in ("src", "out", "ck"))
    first, second = halves(actions)
    add_files(first, source, 2)

    def run():
        stream = queries.dedup_stream(stream_parquet(spark, source, tables.ACTION_SCHEMA, 1))
        queries.append_to_files(stream, out, ck).awaitTermination()

    run()
    # The second half re-delivers every row of the first as well.
    add_files(second.unionByName(first), source, 2)
    run()
    drop_last_commit(ck)
    run()
    back = spark.read.schema(tables.ACTION_SCHEMA).parquet(out)
    assert spark_rows(back) == spark_rows(quality.dedup_actions(actions))


def test_page_conversion_stream_out_of_order(spark, actions, workdir):
    source, state, out, ck = (os.path.join(workdir, x) for x in ("src", "state", "out", "ck"))
    late, early = actions.randomSplit([0.3, 0.7], seed=5)
    add_files(early, source, 2)

    def run():
        stream = stream_parquet(spark, source, tables.ACTION_SCHEMA, 1)
        hops.page_conversion_stream(stream, state, out, ck).awaitTermination()

    run()
    add_files(late, source, 2)
    run()
    drop_last_commit(ck)
    run()
    got = spark.read.parquet(out)
    assert spark_rows(got) == spark_rows(conversion.page_conversion(actions))


def test_hourly_clicks_count_late_rows(spark, actions, workdir):
    source, out, ck = (os.path.join(workdir, x) for x in ("src", "out", "ck"))
    newest_first = actions.orderBy(F.desc("action_time"))
    add_files(newest_first, source, 3)
    stream = queries.hourly_category_clicks_stream(stream_parquet(spark, source, tables.ACTION_SCHEMA, 1))
    queries.replace_each_batch(stream, out, ck).awaitTermination()
    clicks = actions.where(F.col("click_category_id") != -1).groupBy(
        F.substring("action_time", 1, 13).alias("hour"), F.col("click_category_id").cast("string").alias("category_id")
    ).count()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(clicks)


JOBS = [
    streams.action_log_stream_ingest,
    streams.streaming_category_totals,
    streams.streaming_top_categories,
    streams.streaming_page_hop_counts,
    streams.streaming_area_product_clicks,
    streams.streaming_hourly_category_clicks,
    streams.streaming_action_dedup,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_job_started_again_reads_only_new_files(spark, workdir, job):
    source = f"{workdir}/data"
    for name in ("user_visit_action", "action_log"):
        table = tables.read_table(spark, data_dir("sf0.001"), name)
        table.limit(200).write.parquet(f"{source}/{name}.parquet")
    for name in ("product_info", "city_info"):
        tables.read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{source}/{name}.parquet")
    folder = f"{workdir}/job"
    first = job(spark, source, folder).collect()
    assert sorted(map(repr, job(spark, source, folder).collect())) == sorted(map(repr, first))
    for name in ("user_visit_action", "action_log"):
        tables.read_table(spark, data_dir("odd"), name).limit(300).write.mode("append").parquet(f"{source}/{name}.parquet")
    again = job(spark, source, folder).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, job(spark, source).collect()))


def test_page_conversion_of_an_empty_stream(spark, workdir):
    tables.read_actions(spark, data_dir("odd")).limit(0).write.parquet(f"{workdir}/user_visit_action.parquet")
    assert streams.streaming_page_hop_counts(spark, workdir).count() == 0


def test_abandoned_sessions_are_corrected_by_late_rows(spark, actions, workdir):
    source, out, ck = (os.path.join(workdir, x) for x in ("src", "out", "ck"))
    first, second = halves(actions)

    def run(new):
        add_files(new, source, 2)
        stream = buyers.session_orders(stream_parquet(spark, source, tables.ACTION_SCHEMA, 1))
        queries.replace_each_batch(stream, out, ck, buyers.abandoned).awaitTermination()
        return spark_rows(spark.read.parquet(out))

    early = run(first)
    assert early == spark_rows(buyers.abandoned(buyers.session_orders(first)))
    # The second half comes with all rows of the first once more.
    run(second.unionByName(first))
    drop_last_commit(ck)
    final = run(actions.limit(0))
    assert final == spark_rows(buyers.abandoned(buyers.session_orders(actions)))
    # Some sessions were listed before their payment arrived.
    assert {r[0] for r in early} - {r[0] for r in final}


def test_paid_clicks_match_whichever_side_comes_first(spark, actions, workdir):
    source, state, out, ck = (os.path.join(workdir, x) for x in ("src", "state", "out", "ck"))
    pays = F.coalesce(F.col("pay_category_ids") != "null", F.lit(False))
    some = F.pmod(F.xxhash64("user_id"), F.lit(2)) == 0

    def run(new):
        add_files(new, source, 2)
        stream = stream_parquet(spark, source, tables.ACTION_SCHEMA, 1)
        buyers.paid_clicks_stream(stream, state, out, ck).awaitTermination()

    # Half of the users pay before their clicks arrive, the others after.
    run(actions.where(pays == some))
    run(actions.where(pays != some))
    drop_last_commit(ck)
    run(actions.limit(0))
    want = spark_rows(buyers.paid_clicks(buyers.click_and_pay_events(actions)))
    assert want and spark_rows(buyers.read_paid_clicks(spark, out)) == want
