"""Versions of sales and what held when; made-up sales."""

import datetime as dt
from decimal import Decimal

from ledgerline.contract import SALES
from ledgerline.plans.history import as_of, sale_versions


def sale(key, total, region="Norland"):
    return (key, dt.date(2025, 1, 1), region, None, "Granola", "Oat", None, None, Decimal(total))


def day(n):
    return dt.datetime(2025, 5, n)


def test_versions_and_what_held(spark):
    stored = spark.createDataFrame([sale("a", "1.00"), sale("s", "1.00")], SALES.schema())
    accepted = spark.createDataFrame(
        [
            (*sale("a", "1.00"), 5, day(1)),  # repeats the stored row
            (*sale("a", "2.00"), 4, day(2)),
            (*sale("a", "1.00"), 6, day(3)),
            (*sale("a", "1.00", "norland"), 7, day(3)),  # the same arrival time, the greater file last
            (*sale("a", "8.00"), 1, None),  # unregistered files come last
            (*sale("n", "3.00"), 6, day(3)),
        ],
        SALES.ddl() + ", file_id long, received_at timestamp",
    )
    history = sale_versions(accepted, stored).cache()
    found = [(r.version, str(r.totalprice), r.file_id, r.valid_from, r.valid_to, r.current) for r in history.where("id = 'a'").orderBy("version").collect()]
    assert found == [
        (1, "1.00", None, None, day(2), False),
        (2, "2.00", 4, day(2), day(3), False),
        (3, "1.00", 6, day(3), day(3), False),
        (4, "1.00", 7, day(3), None, False),
        (5, "8.00", 1, None, None, True),
    ]

    def held(time):
        return {r.id: (r.version, str(r.totalprice)) for r in as_of(history, time).collect()}

    assert held(day(1)) == {"a": (1, "1.00"), "s": (1, "1.00")}
    assert held(day(2)) == {"a": (2, "2.00"), "s": (1, "1.00")}
    assert held(day(4)) == {"a": (4, "1.00"), "s": (1, "1.00"), "n": (1, "3.00")}
