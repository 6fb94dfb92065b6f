"""Copy the operational relations into typed tables.

The note, line, product, catalog and ledger relations live in one database and the label
master in another. Each is read (JDBC with a partitioned read, or files), its columns are
renamed to ours, cast to the declared schema, and written as Parquet under a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanledger.operators.running import row_positions
from scanledger.sources.tables import SCHEMAS, table_path

# Source relation and column names of the operational databases, per table of ours:
# (relation, {our column: source column}). The label master is the only relation of the
# second database.
OPERATIONAL_NAMES: dict[str, tuple[str, dict[str, str]]] = {
    "ledger": ("aux_expedicion", {
        "scan_id": "id", "is_dispatch": "es_despacho", "note_id": "remito_id", "note_no": "remito_n",
        "label": "etiqueta", "line_id": "itemremito_id", "product_id": "producto_id", "product_name": "producto_n",
        "scanned_at": "fechahora", "migrated": "migrado",
    }),
    "note_items": ("vp_itemremito", {
        "note_id": "remito_id", "note_no": "remito_n", "customer_id": "cliente_id", "customer_name": "cliente_n",
        "family": "tipo", "consignment": "consignacion", "allows_dispatch": "permite_despacho",
    }),
    "note_lines": ("v_itemegresoinventario", {
        "line_id": "id", "note_id": "placeowner_id", "product_id": "referenciatipo_id", "quantity": "cantidad2_cantidad",
        "note_no": "numerodocumento", "customer_name": "nombredestinatariotr",
    }),
    "products": ("v_producto", {"product_id": "id", "ext_id": "boextension_id"}),
    "product_ext": ("v_ud_producto", {"ext_id": "id", "description": "descripcionapp"}),
    "label_master": ("etiquetas_expedicion", {
        "label": "numero", "family": "tipo", "product_id": "producto_id", "product_name": "producto_n",
        "final_control": "control_final",
    }),
    "label_catalog": ("vp_etiquetas", {
        "label": "numero", "family": "tipo", "product_id": "producto_id", "product_name": "producto_n",
    }),
}

# The databases store no position for ledger rows, lines and candidates. Ours is the rank of a
# row among those with the same keys: (column, keys, order).
POSITIONS: dict[str, tuple[str, list[str], list[str]]] = {
    "ledger": ("seq", [], ["scan_id"]),
    "note_lines": ("line_pos", ["note_id"], ["line_id"]),
    "label_master": ("candidate_pos", ["label", "family"], ["product_id", "product_name"]),
    "label_catalog": ("candidate_pos", ["label", "family"], ["product_id", "product_name"]),
}

SOURCE_TABLES = list(OPERATIONAL_NAMES)


@dataclass
class JdbcSource:
    """A JDBC database; ``partitions`` maps a relation to (column, lower, upper, count) for a
    parallel read split on a numeric column."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)

    def read(self, spark: SparkSession, relation: str) -> DataFrame:
        if relation in self.partitions:
            column, lower, upper, count = self.partitions[relation]
            return spark.read.jdbc(self.url, relation, column=column, lowerBound=lower, upperBound=upper,
                                   numPartitions=count, properties=self.properties)
        return spark.read.jdbc(self.url, relation, properties=self.properties)


def typed(df: DataFrame, name: str, columns: dict[str, str]) -> DataFrame:
    """Rename source columns to ours and cast to the declared schema (label text included).

    A position column that the source lacks is ranked from the columns it has.
    """
    types = dict(f.split(" ", 1) for f in SCHEMAS[name].split(", "))
    position, keys, order = POSITIONS.get(name, (None, [], []))
    missing = position if position and columns.get(position, position) not in df.columns else None
    out = df.select(*[F.col(columns.get(c, c)).cast(t).alias(c) for c, t in types.items() if c != missing])
    if missing and keys:
        ranked = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
        out = out.withColumn(missing, F.row_number().over(ranked))
    elif missing:
        out = row_positions(out, order[0], missing)
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def load_from_jdbc(spark: SparkSession, main: JdbcSource, labels: JdbcSource) -> dict[str, DataFrame]:
    """Read every relation from the two databases as typed DataFrames."""
    out = {}
    for name, (relation, columns) in OPERATIONAL_NAMES.items():
        source = labels if name == "label_master" else main
        out[name] = typed(source.read(spark, relation), name, columns)
    return out


def load_from_files(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read relations already exported under our names as Parquet files."""
    return {name: typed(spark.read.parquet(table_path(root, name)), name, {}) for name in SOURCE_TABLES}


def write_tables(tables: dict[str, DataFrame], target: str) -> None:
    """Write each typed relation to ``target``/<name>.parquet (the folder must be new)."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(target, name))


def table_summary(spark: SparkSession, target: str) -> DataFrame:
    """Rows and columns of every loaded table, read back from ``target``."""
    parts = [
        spark.read.parquet(table_path(target, name)).groupBy().count().select(
            F.lit(name).alias("table"), F.col("count").alias("rows"), F.lit(len(SCHEMAS[name].split(", "))).alias("columns")
        )
        for name in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
