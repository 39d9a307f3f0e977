"""Generated tables: shape, ranges, determinism across partitionings and seeds."""

from pyspark.sql import functions as F

from hourstar.sources.synthetic import LETTERS, synthetic_table


def test_small_shapes(spark):
    t = synthetic_table(spark, "t", n_row=3, n_id=2, n_code=1, n_metric=2)
    assert t.columns == ["id", "id_1", "id_2", "code1", "metric_1", "metric_2"] and t.count() == 3
    d = synthetic_table(spark, "d")
    assert d.columns == ["id", "code1", "code2", "metric_1", "metric_2", "metric_3"] and d.count() == 10
    assert synthetic_table(spark, "e", n_row=0).count() == 0


def test_values_and_determinism(spark):
    a = synthetic_table(spark, "fact_table", 2000, 3, 3, 5, seed=7, key_max=40, partitions=1)
    b = synthetic_table(spark, "fact_table", 2000, 3, 3, 5, seed=7, key_max=40, partitions=13)
    c = synthetic_table(spark, "fact_table", 2000, 3, 3, 5, seed=8, key_max=40, partitions=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(c).count() == 2000
    stats = a.agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.count_distinct("id").alias("n"),
        F.min("id_1").alias("kmin"), F.max("id_2").alias("kmax"),
        F.min("metric_1").alias("mmin"), F.max("metric_5").alias("mmax"),
    ).first()
    assert (stats.lo, stats.hi, stats.n) == (1, 2000, 2000)
    assert stats.kmin == 1 and stats.kmax == 40
    assert 1.0 <= stats.mmin and stats.mmax <= 100.0
    codes = [r.code3 for r in a.select("code3").collect()]
    assert all(len(c) == 10 and set(c) <= set(LETTERS) for c in codes)
    assert a.where(F.greatest(*[F.col(c).isNull() for c in a.columns])).count() == 0
