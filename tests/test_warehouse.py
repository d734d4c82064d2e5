"""The declaration fact."""

from pyspark.sql import functions as F

from renta import contract as C
from renta.operators import warehouse as W
from renta.session import configure


def _declarations(spark, rows):
    """rows: (id_declaracion, rfc_anon, ejercicio, status, it_aa); made up for these tests."""
    df = spark.createDataFrame(rows, "id_declaracion bigint, rfc_anon bigint, ejercicio int, estadovalidacion string, it_aa int")
    return C.conform(df.withColumns({c: F.lit(None) for c in C.columns_of(C.DECLARATIONS) if c not in df.columns}), C.DECLARATIONS)


def test_repeated_declarations_are_facts_with_keys_of_their_own(spark):
    configure(spark)
    rows = [(3, 10, 2014, C.VALID, 5), (1, 11, 2014, C.VALID, 7), (3, 10, 2014, C.VALID, 5), (3, 9, 2013, C.VALID, None),
            (2, None, 2014, C.VALID, 1), (4, 11, 2013, None, 2), (5, 9, 2014, C.VALID, 8)]
    made = W.rebuild(_declarations(spark, rows), spark.createDataFrame([], C.SCHEMAS[C.ERRORS]), W.AS_OTHER)
    facts = made.fact.select("declaracion_key", "contribuyente_key", "tiempo_key", F.col("it_aa").cast("int")).collect()
    assert sorted(map(tuple, facts)) == [(1, 3, 2, 7), (2, 1, 1, None), (3, 2, 2, 5), (4, 2, 2, 5), (5, 3, 1, 2), (6, 1, 2, 8)]


def test_amounts_move_once_to_build_the_fact(spark, capsys):
    configure(spark)
    declarations = _declarations(spark, [(i, 10 + i % 7, 2014, C.VALID, i) for i in range(50)]).checkpoint()
    made = W.rebuild(declarations, spark.createDataFrame([], C.SCHEMAS[C.ERRORS]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        made.fact.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = capsys.readouterr().out.split("\n\n")
    assert len([s for s in steps if ") Exchange\n" in s and "it_aa#" in s]) == 1


def test_amounts_move_once_to_add_new_facts(spark, capsys):
    configure(spark)
    errors = spark.createDataFrame([], C.SCHEMAS[C.ERRORS])
    old = W.rebuild(_declarations(spark, [(1, 10, 2014, C.VALID, 5), (2, 11, 2014, C.VALID, 6)]), errors)
    added = W.merge_increment(old, _declarations(spark, [(4, 9, 2015, C.VALID, 8), (3, 11, 2013, C.VALID, 7)]).checkpoint(), errors)
    facts = added.fact.select("declaracion_key", "contribuyente_key", "tiempo_key", F.col("it_aa").cast("int")).collect()
    assert sorted(map(tuple, facts)) == [(3, 2, 2, 7), (4, 3, 3, 8)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        added.fact.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = capsys.readouterr().out.split("\n\n")
    assert len([s for s in steps if ") Exchange\n" in s and "it_aa#" in s]) == 1
