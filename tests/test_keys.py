"""Dense ids."""

from pyspark.sql import functions as F

from renta.operators.keys import dense_ids
from renta.plans.loading import _line_ids
from renta.session import configure


def test_few_rows_are_numbered_in_one_task(spark):
    configure(spark)
    found = dense_ids(spark.createDataFrame([(i,) for i in (5, 3, 9, 7)], "k int"), ["k"], "id", 10)
    assert sorted(tuple(r) for r in found.select("k", "id").collect()) == [(3, 11), (5, 12), (7, 13), (9, 14)]
    assert found.select(F.spark_partition_id()).distinct().count() == 1


def test_line_ids_follow_file_and_line_also_where_lines_repeat(spark):
    configure(spark)
    lines = spark.createDataFrame([(7, 2), (3, 1), (7, 1), (3, 2), (3, 3)], "file_id bigint, line_no bigint")
    assert [tuple(r) for r in _line_ids(lines).select("file_id", "line_no", "line_id").orderBy("line_id").collect()] == [
        (3, 1, 1), (3, 2, 2), (3, 3, 3), (7, 1, 4), (7, 2, 5)]
    again = _line_ids(lines.unionByName(lines.where("file_id = 3")))
    assert sorted(r["line_id"] for r in again.collect()) == list(range(1, 9))
