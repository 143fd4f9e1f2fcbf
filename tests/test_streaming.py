"""Running summaries when micro-batches stop part way and run again; made-up totals."""

from decimal import Decimal

from ledgerline.session import fresh_folder
from ledgerline.streaming.loader import TOTALS_SCHEMA, running_totals


def test_repeated_and_unfinished_micro_batches_count_once(spark):
    folder = fresh_folder(spark, "stream")

    def add(batch_id, total):
        sales = spark.createDataFrame([("Granola", "Norland", Decimal(total), 1)], TOTALS_SCHEMA)
        running_totals(spark, folder).add(batch_id, sales)

    def latest():
        return [(str(r.total), r.rows) for r in running_totals(spark, folder).before().collect()]

    assert latest() == []
    add(0, "1.00")
    add(1, "2.00")
    add(1, "2.00")
    assert latest() == [("3.00", 2)]
    # rows without the mark of a finished write, as a stop in the middle of the next one leaves them
    left = spark.createDataFrame([("Granola", "Norland", Decimal("9.00"), 9)], TOTALS_SCHEMA)
    left.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/totals/batch_id=2")
    assert latest() == [("3.00", 2)]
    add(2, "4.00")
    assert latest() == [("7.00", 3)]
