"""Small landing areas built in the tests: listing rows and file lines."""

from __future__ import annotations

import datetime as dt

FILES_SCHEMA = "file_id bigint, path string, header string, arrived_at timestamp, byte_size bigint"
ROWS_SCHEMA = "file_id bigint, line_no int, line string"


def landing(spark, files: list[tuple[int, str, str, dt.datetime, list[str]]]):
    """files: (file_id, path, csv text, arrived_at).  Returns (listing, lines)."""
    listing, lines = [], []
    for file_id, path, text, arrived in files:
        physical = text.split("\n")
        listing.append((file_id, path, physical[0], arrived, len(text.encode())))
        for no, line in enumerate(physical[1:], start=2):
            lines.append((file_id, no, line))
    return spark.createDataFrame(listing, FILES_SCHEMA), spark.createDataFrame(lines, ROWS_SCHEMA)


# Batch 1 (run at 2024-01-01 00:00): a repeated row, padding, half cents,
# reordered columns with an extra column, and a file without a cost column.
A_CSV = "\n".join([
    "restaurant_names,food_names,first_name,food_cost",
    "north-grill,soup,Ada,3.00",
    "north-grill,soup,Ada,3.00",
    '" north-grill "," steak ",Bo,12.504',
    "south-cafe,tea,Ada,2.00",
    "south-cafe,,Cy,4.00",
    "south-cafe,cake,Cy,",
])
B_CSV = "\n".join([
    "first_name,food_cost,restaurant_names,food_names,note",
    "Cy,4.125,south-cafe,cake,patio",
    "Cy,2.00,south-cafe,tea,",
])
C_CSV = "\n".join([
    "restaurant_names,food_names,first_name",
    "south-cafe,tea,Di",
])
# Batch 2 (run at 01:00): returning names, a new restaurant and ties.
D_CSV = "\n".join([
    "restaurant_names,food_names,first_name,food_cost",
    "south-cafe,cake,Bo,4.00",
    "east-bar,tea,Bo,1.50",
    "north-grill,tea,Ada,2.00",
])
BATCH1 = dt.datetime(2024, 1, 1, 0, 0)
BATCH2 = dt.datetime(2024, 1, 1, 1, 0)
IN_HOUR_BEFORE_1 = dt.datetime(2023, 12, 31, 23, 30)
IN_HOUR_BEFORE_2 = dt.datetime(2024, 1, 1, 0, 30)


def two_batches(spark):
    return landing(spark, [
        (1, "raw/a.csv", A_CSV, IN_HOUR_BEFORE_1),
        (2, "raw/b.csv", B_CSV, IN_HOUR_BEFORE_1 + dt.timedelta(minutes=5)),
        (3, "raw/c.csv", C_CSV, IN_HOUR_BEFORE_1 + dt.timedelta(minutes=10)),
        (4, "raw/d.csv", D_CSV, IN_HOUR_BEFORE_2),
    ])
