"""ledgerline: spreadsheet sales records to validated, keyed tables and reports on Spark.

The library reads landed sales sheets (decoded rows or raw ``.xlsx`` workbooks),
types and validates them against the sales table contract, loads them into a keyed
fact table with insert-if-absent semantics and per-file audit counts, and builds
summary reports such as the category by region pivot.  Everything is expressed with
the DataFrame API so Catalyst plans it and executors do the work.
"""

from ledgerline.contract import (
    SALES,
    LoadError,
    ReadError,
    SummaryError,
    TableContract,
)

__all__ = [
    "SALES",
    "LoadError",
    "ReadError",
    "SummaryError",
    "TableContract",
]
