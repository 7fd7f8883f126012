"""CSV export round trip: a folder read back with the table's schema equals
the table, also for multi-line texts, quotes, white space and nulls.
The texts are made up for the test."""

import datetime as dt
import tempfile

from crease.sources import sinks

from .compare import rows_of


def test_csv_round_trip(spark):
    rows = [
        ("a", 1, 1.25, dt.date(2020, 1, 1), True, "INSIGHT: line one\nline two"),
        ("b, with comma", None, None, None, None, '  "quoted" and trailing  \r\n'),
        ("", 3, -0.5, dt.date(2021, 5, 6), False, None),
        ("d", 4, 2.0, dt.date(2022, 2, 2), True, ""),
    ]
    df = spark.createDataFrame(rows, "name string, n bigint, x double, d date, b boolean, text string")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    sinks.export_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    cols = df.columns
    assert rows_of(back.toPandas(), cols) == rows_of(df.toPandas(), cols)
