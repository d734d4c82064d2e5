"""Session settings that large tables depend on."""

from renta.session import configure


def test_unions_claim_no_partitioning(spark):
    spark.conf.set("spark.sql.unionOutputPartitioning", "true")
    assert configure(spark).conf.get("spark.sql.unionOutputPartitioning") == "false"
