"""Landing tables stored as hour-partitioned folders give the same results as single files."""

import pytest

from hourstar.plans import audit, star
from hourstar.plans.common import wide_at
from tests.compare import compare
from tests.conftest import data_dir

STAR = ("fact_table", "dimension_1", "dimension_2", "dimension_3")


@pytest.fixture(scope="module")
def partitioned(spark, tmp_path_factory):
    src = data_dir("sf0.001")
    out = str(tmp_path_factory.mktemp("landing"))
    for t in STAR:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        if t == "fact_table":
            # Early hours written without metric_6, as before the column was added.
            early = df.where("partition_time < '2026030800'").drop("metric_6")
            late = df.where("partition_time >= '2026030800'")
            early.write.partitionBy("partition_time").parquet(f"{out}/{t}.parquet")
            late.write.mode("append").partitionBy("partition_time").parquet(f"{out}/{t}.parquet")
        else:
            df.write.partitionBy("partition_time").parquet(f"{out}/{t}.parquet")
    return src, out


@pytest.mark.parametrize("job", [star.totals_history_by_hour, star.dim_1_code_totals_by_hour, audit.landing_load_inventory])
def test_same_results_from_partitioned_folders(spark, partitioned, job):
    src, out = partitioned
    assert not compare(job(spark, out).collect(), job(spark, src).collect())


def test_hour_keys_stay_strings_and_prune_folders(spark, partitioned):
    _, out = partitioned
    wide = wide_at(spark, out, "2026030912")
    assert dict(wide.dtypes)["metric_6"] == "double"
    text = wide._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_time" in text and "2026030912" in text


def test_added_column_reads_null_in_early_hours(spark, partitioned):
    _, out = partitioned
    first = audit.column_first_seen(spark, out).where("table_name = 'fact_table' AND column_name = 'metric_6'").first()
    assert first.first_hour >= "2026030800"


def test_a_column_added_by_a_later_plain_file_is_read(spark, scratch):
    from hourstar.sources.landing import read_table

    folder = f"{scratch}/t.parquet"
    spark.createDataFrame([(1, "2026030500")], "id bigint, partition_time string").write.parquet(folder)
    spark.createDataFrame([(2, "2026030501", 5)], "id bigint, partition_time string, extra int").write.mode("append").parquet(folder)
    assert sorted((r.id, r.extra) for r in read_table(spark, scratch, "t").collect()) == [(1, None), (2, 5)]


def test_columns_load_by_name_in_any_letter_case(spark, scratch):
    import uuid

    from hourstar.sources.warehouse import load_partition

    db = f"hs_case_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    load_partition(spark, spark.createDataFrame([(1,)], "Id bigint"), f"{db}.t", "2026030500")
    load_partition(spark, spark.createDataFrame([(2,)], "id bigint"), f"{db}.t", "2026030501")
    assert sorted(r[0] for r in spark.table(f"{db}.t").select("id").collect()) == [1, 2]
