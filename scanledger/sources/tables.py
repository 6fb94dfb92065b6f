"""Typed access to the warehouse relations.

Every table has one explicit schema; files are read with it instead of inferring one, so a
column that changes type upstream fails loudly at the scan rather than deep inside a join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Spark DDL for each relation. All columns are nullable; the business keys that the source
# systems guarantee (scan_id, line_id, product_id, ext_id, seq) are unique where stated.
SCHEMAS: dict[str, str] = {
    "note_items": (
        "note_id string, note_no string, customer_id string, customer_name string, "
        "family string, consignment boolean, allows_dispatch boolean"
    ),
    "note_lines": (
        "line_id string, note_id string, product_id string, quantity decimal(18,4), "
        "note_no string, customer_name string, line_pos int"
    ),
    "products": "product_id string, ext_id string",
    "product_ext": "ext_id string, description string",
    "label_master": (
        "label string, family string, product_id string, product_name string, "
        "final_control boolean, candidate_pos int"
    ),
    "label_catalog": (
        "label string, family string, product_id string, product_name string, candidate_pos int"
    ),
    "ledger": (
        "scan_id string, is_dispatch boolean, note_id string, note_no string, label string, "
        "line_id string, product_id string, product_name string, scanned_at timestamp_ntz, "
        "migrated boolean, seq bigint"
    ),
    "commands": (
        "seq bigint, ts timestamp_ntz, op string, is_dispatch boolean, note_id string, "
        "note_no string, label string, family string"
    ),
    "raw_commands": (
        "seq bigint, ts timestamp_ntz, op string, is_dispatch string, note_id string, body string"
    ),
    "lookups": "label string, family string",
}

LEDGER_COLUMNS = [f.split()[0] for f in SCHEMAS["ledger"].split(", ")]


def table_path(root: str, name: str) -> str:
    """Location of relation ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one relation from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazily opened relations of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def note_items(self) -> DataFrame:
        return self._read("note_items")

    @cached_property
    def note_lines(self) -> DataFrame:
        return self._read("note_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def product_ext(self) -> DataFrame:
        return self._read("product_ext")

    @cached_property
    def label_master(self) -> DataFrame:
        return self._read("label_master")

    @cached_property
    def label_catalog(self) -> DataFrame:
        return self._read("label_catalog")

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("ledger")

    @cached_property
    def commands(self) -> DataFrame:
        return self._read("commands")

    @cached_property
    def raw_commands(self) -> DataFrame:
        return self._read("raw_commands")

    @cached_property
    def lookups(self) -> DataFrame:
        return self._read("lookups")
