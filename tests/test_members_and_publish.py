"""Member activity against SQL, and hours held back until their ingests succeed."""

from pathlib import Path

from pyspark.sql import functions as F

from hourstar.plans import members
from hourstar.plans.common import wide_all_hours
from hourstar.plans.jobs import open_space
from hourstar.plans.publish import ready_hours_publish
from hourstar.sources.landing import HOUR, STAR_TABLES
from tests.compare import compare, duck
from tests.conftest import data_dir


def test_member_activity_matches_sql(spark):
    root = data_dir("odd")
    sql = Path(members.__file__).with_name("dimension_member_activity.sql").read_text()
    assert compare(members.dimension_member_activity(spark, root).collect(), duck(root).execute(sql).fetchall()) == []


def test_only_ready_hours_are_published_and_held_ones_stay(spark, scratch):
    root = data_dir("sf0.001")
    for t in STAR_TABLES:
        spark.read.parquet(f"{root}/{t}.parquet").where(F.col(HOUR) < "2026030512").write.parquet(f"{scratch}/{t}.parquet")
    runs = spark.read.parquet(f"{root}/load_runs.parquet").where(F.col(HOUR) < "2026030512")
    runs.write.parquet(f"{scratch}/load_runs.parquet")
    # Made-up run: the hour's dimension_2 was tried again later and failed.
    held = "2026030503"
    space = open_space(spark, "publish_test")
    first = {r[HOUR]: r for r in ready_hours_publish(spark, scratch, space).collect()}
    wide = {r[HOUR]: r["count"] for r in wide_all_hours(spark, scratch).groupBy(HOUR).count().collect()}
    assert first[held].published and {h: r.wide_rows for h, r in first.items() if r.published} == {h: wide.get(h, 0) for h, r in first.items() if r.published}
    failed = runs.where((F.col(HOUR) == held) & (F.col("table_name") == "dimension_2")).limit(1)
    failed = failed.withColumn("state", F.lit("failed")).withColumn("run_id", F.lit(10**9).cast("long")).withColumn("start_date", F.expr("start_date + INTERVAL 30 DAYS"))
    failed.write.mode("append").parquet(f"{scratch}/load_runs.parquet")
    second = {r[HOUR]: r for r in ready_hours_publish(spark, scratch, space).collect()}
    assert tuple(second[held])[1:] == (False, "dimension_2", 0, None)
    assert spark.table(space.table("wide_table_hours")).where(F.col(HOUR) == held).count() == wide[held]
    assert all(second[h] == first[h] for h in first if h != held)
