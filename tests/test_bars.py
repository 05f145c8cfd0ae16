from pyspark.sql import functions as F

from tests.conftest import duck, duck_rows, rows_of
from tidemark.plans import bars as B
from tidemark.sources.tables import read_table


def test_prepare_bars_matches_sql(spark, sf_dir):
    got = B.prepare_bars(read_table(spark, sf_dir, "minute_bars"))
    want = duck_rows(duck(sf_dir), B.PREPARE_BARS_SQL)
    assert rows_of(got) == want
    assert len(want) > 1000


def test_prepare_bars_odd_rows(spark, odd_dir):
    got = B.prepare_bars(read_table(spark, odd_dir, "minute_bars"))
    assert rows_of(got) == duck_rows(duck(odd_dir), B.PREPARE_BARS_SQL)


def test_worked_case(spark):
    # Friday 2018-12-14 and Monday 2018-12-17; -1 marks a missing value.
    rows = [("KQZN", "20181214", "15:56", -1.0, 5), ("KQZN", "20181214", "15:57", 10.0, 1),
            ("KQZN", "20181214", "15:58", -1.0, 2), ("KQZN", "20181214", "15:59", 12.0, 3),
            ("KQZN", "20181217", "09:30", 14.0, -1), ("KQZN", "20181217", "09:31", 18.0, 4)]
    df = spark.createDataFrame(rows, "symbol string, date string, minute string, average double, volume bigint")
    got = B.clean_bars(df).orderBy("date_col").select(
        F.date_format("date_col", "MM-dd HH:mm"), "stock_price_col", "volume").collect()
    assert [tuple(r) for r in got] == [("12-14 15:57", 10.0, 1), ("12-14 15:58", 12.0, 2),
                                       ("12-14 15:59", 14.0, 3), ("12-17 09:30", 18.0, 3)]


def test_split_counts(spark):
    rows = [("A", f"2018121{d}", f"10:0{m}", 1.0 + m) for d in (1, 2) for m in range(4)]
    df = spark.createDataFrame(rows, "symbol string, date string, minute string, average double")
    split = B.chronological_split(df).orderBy("date_col").collect()
    # 8 bars, the last has no target: 7 clean bars give 5 train and 2 test.
    assert [r.is_train for r in split] == [True] * 5 + [False] * 2
    assert [r.row_index for r in split] == list(range(7))


def test_next_bar_crosses_days_with_first_bar(spark):
    # The last bar of a day takes the next day's first price, not its second.
    rows = [("A", "20181211", "15:58", 1.0), ("A", "20181211", "15:59", 2.0),
            ("A", "20181212", "09:30", 3.0), ("A", "20181212", "09:31", 4.0), ("A", "20181212", "09:32", 5.0)]
    df = spark.createDataFrame(rows, "symbol string, date string, minute string, average double")
    got = [(r.average, r.stock_price_col) for r in B.clean_bars(df).orderBy("date_col").collect()]
    assert got == [(1.0, 2.0), (2.0, 3.0), (3.0, 4.0), (4.0, 5.0)]
