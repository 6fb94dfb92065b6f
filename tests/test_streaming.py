"""Streams must end where the batch jobs are, across batch boundaries and a restart."""

import collections
import os
import tempfile

import duckdb

from scanledger import jobs
from scanledger.sources import Tables
from tests.oracle import spark_rows


def _landing(root, name, parts, order="seq"):
    """Split a table into ``parts`` files by ``order``, as rows would arrive over time."""
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{root}/{name}.parquet')").fetchall()[0][0]
    size = max(1, -(-n // parts))
    for i in range(parts):
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{root}/{name}.parquet') ORDER BY {order} LIMIT {size} OFFSET {i * size}) "
            f"TO '{folder}/stage-{i:03d}.parquet' (FORMAT PARQUET)"
        )
    return folder


def _release(folder, name, upto):
    """Move staged files 0..upto-1 into view of the stream (named <name>-NNN)."""
    for i in range(upto):
        src = os.path.join(folder, f"stage-{i:03d}.parquet")
        if os.path.exists(src):
            os.rename(src, os.path.join(folder, f"{name}-{i:03d}.parquet"))


def _same(a, b):
    assert collections.Counter(spark_rows(a)) == collections.Counter(spark_rows(b.select(*a.columns)))


def test_streams_read_tables_of_part_files(spark, small):
    root = tempfile.mkdtemp(prefix="folder-table-")
    Tables(spark, small).ledger.repartition(3).write.parquet(f"{root}/ledger.parquet")
    got = collections.Counter(spark_rows(jobs.stream_label_state(spark, root)))
    assert got and got == collections.Counter(spark_rows(jobs.label_state(spark, small)))
