"""scanledger: Spark jobs that validate, reconcile and trace serial-labelled goods.

Units (cookers and water heaters) leave a warehouse on delivery notes and come back on
return notes. Every accepted label scan is a row of the ``ledger``. The jobs in this package
decide which scans are accepted and on which note line, compare what was scanned with what was
ordered, apply corrections and report where each unit last went. All of them are DataFrame
transformations over whole tables (or streams); a refusal is a row with an outcome code, never
an exception.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
