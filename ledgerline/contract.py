"""The table contract: names, types, key and checks of the sales fact table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


class ReadError(Exception):
    """A source could not be read: missing sheet, missing header, fractional quantity."""


class LoadError(Exception):
    """A batch could not be written: key or check violations, out-of-range values."""


class SummaryError(Exception):
    """A summary cannot be built from the data, e.g. no rows or an unusable column name."""


MONEY = T.DecimalType(18, 2)


@dataclass(frozen=True)
class TableContract:
    """Declares how sheet headers map to stored columns and what the table guarantees.

    ``headers`` maps each required sheet header to its stored column name, in
    stored column order.  ``not_null`` and ``not_blank`` are the stored columns the
    completeness test needs; ``non_negative`` maps check names to the columns they
    guard.  ``key`` is the primary key column.  ``date_formats`` are notations that
    dates may have besides those read anyway, such as ``dd.MM.yyyy``.
    """

    headers: tuple[tuple[str, str], ...]
    types: dict[str, T.DataType]
    key: str
    not_null: tuple[str, ...]
    not_blank: tuple[str, ...]
    non_negative: tuple[tuple[str, str], ...]
    nullable: dict[str, bool] = field(default_factory=dict)
    date_formats: tuple[str, ...] = ()

    @property
    def sheet_headers(self) -> list[str]:
        return [h for h, _ in self.headers]

    @property
    def columns(self) -> list[str]:
        return [c for _, c in self.headers]

    @property
    def rename_map(self) -> dict[str, str]:
        return dict(self.headers)

    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c, self.types[c], self.nullable.get(c, True))
                for c in self.columns
            ]
        )

    def ddl(self) -> str:
        parts = []
        for c in self.columns:
            not_null = "" if self.nullable.get(c, True) else " NOT NULL"
            parts.append(f"`{c}` {self.types[c].simpleString()}{not_null}")
        return ", ".join(parts)


# The sales sheet: required headers in stored order with the stored (lower-case) names.
SALES = TableContract(
    headers=(
        ("ID", "id"),
        ("Date", "date"),
        ("Region", "region"),
        ("City", "city"),
        ("Category", "category"),
        ("Product", "product"),
        ("Qty", "qty"),
        ("UnitPrice", "unitprice"),
        ("TotalPrice", "totalprice"),
    ),
    types={
        "id": T.StringType(),
        "date": T.DateType(),
        "region": T.StringType(),
        "city": T.StringType(),
        "category": T.StringType(),
        "product": T.StringType(),
        "qty": T.IntegerType(),
        "unitprice": MONEY,
        "totalprice": MONEY,
    },
    key="id",
    not_null=("date", "totalprice"),
    not_blank=("id", "region", "category", "product"),
    non_negative=(
        ("chk_qty_nonneg", "qty"),
        ("chk_unitprice_nonneg", "unitprice"),
        ("chk_totalprice_nonneg", "totalprice"),
    ),
    nullable={"id": False},
)

FACT_COLUMNS = SALES.columns
