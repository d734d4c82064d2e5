"""Rule violations of incoming files, listed before anything is loaded."""

from renta import contract as C
from renta.plans.jobs import validate_lines
from renta.sources.store import scratch_root
from tests.helpers import files, line, lines


def test_lines_are_checked_without_a_store(spark):
    folder = scratch_root(spark, "incoming")
    rules = [(c.position, c.name, c.description, c.storage_type, c.required, c.non_negative, c.expects_load_year) for c in C.CONTRACT]
    tables = {
        "return_files": files(spark, [(1, 2014)]),
        # Made-up lines: both have one key, which a load would store only once.
        "return_lines": lines(spark, [line(1, 1, "10", "2014", ptu_aa="-1"), line(2, 1, "10", "2013", ptu_aa="3")]),
        "column_rules": spark.createDataFrame(rules, "position int, column_name string, description string, storage_type string, "
                                                     "required boolean, non_negative boolean, expects_load_year boolean"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    found = validate_lines(spark, folder).select("line_id", "seq", "codigoerror").collect()
    assert sorted(map(tuple, found)) == [(1, 1, C.E_NEGATIVE), (2, 1, C.E_UNEXPECTED)]
