from insolelab.functions.clock import clock_hour, hour_text

# Date and time cells with the hour they stand for; None where they stand for none.
CELLS = [
    ("2024-02-29", "23:59:59", "2024-02-29 23:00:00"),
    ("29.02.2024", "00:00:00.999", "2024-02-29 00:00:00"),
    ("45231", "0.5423611", "2023-11-01 13:00:00"),
    ("2024-12-31", "0.999999", "2025-01-01 00:00:00"),
    ("1969-12-31", "05:00:00", "1969-12-31 05:00:00"),
    ("2023-02-29", "12:00:00", None),
    ("31.04.2023", "12:00:00", None),
    ("2023-04-01", "24:00:00", None),
    ("2023-04-01", "12:60:00", None),
    ("2023-04-01 ", "12:00:00", None),
    ("2023-04-01", "12:00:00\n", None),
    ("2023-04-01", "1.5", None),
    ("452310", "12:00:00", None),
    (None, "12:00:00", None),
    ("2023-04-01", None, None),
]


def test_hour_of_date_and_time_cells(spark):
    rows = spark.createDataFrame(CELLS, "d string, t string, expected string")
    found = rows.withColumn("hour", clock_hour("d", "t")).withColumn("found", hour_text("hour")).collect()
    assert [(r.d, r.t, r.found) for r in found] == [(r.d, r.t, r.expected) for r in found]
