import pytest

from scanledger import jobs
from scanledger.sources import load
from scanledger.sources.tables import SCHEMAS
from tests.oracle import duckdb_rows


def test_load_sources_copies_every_table(spark, small):
    got = {r["table"]: r["rows"] for r in jobs.load_sources(spark, small).collect()}
    want = {name: duckdb_rows(small, f"SELECT count(*) FROM {name}")[0][0] for name in load.SOURCE_TABLES}
    assert got == want


@pytest.mark.parametrize("name", load.SOURCE_TABLES)
def test_typed_reads_relations_as_the_databases_have_them(spark, name):
    """Only the mapped columns exist at the source; positions are not among them."""
    _, columns = load.OPERATIONAL_NAMES[name]
    source = spark.createDataFrame([(None,) * len(columns)], ", ".join(f"{c} string" for c in columns.values()))
    out = load.typed(source, name, columns)
    assert out.schema.simpleString() == "struct<" + ",".join(f.replace(" ", ":", 1) for f in SCHEMAS[name].split(", ")) + ">"
    position = load.POSITIONS.get(name, (None,))[0]
    assert position is None or out.first()[position] == 1


def test_positions_follow_the_source_ids(spark):
    _, columns = load.OPERATIONAL_NAMES["label_master"]
    source = spark.createDataFrame(
        [(1000000123, "COCINA", "P2", "B", False), (1000000123, "COCINA", "P1", "A", True), (7, "COCINA", None, "C", None)],
        "numero bigint, tipo string, producto_id string, producto_n string, control_final boolean",
    )
    got = {(r["label"], r["product_name"]): r["candidate_pos"] for r in load.typed(source, "label_master", columns).collect()}
    assert got == {("1000000123", "A"): 1, ("1000000123", "B"): 2, ("7", "C"): 1}
