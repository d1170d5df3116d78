"""Small hand-made line tables for the tests. All ids, names and classes are
made up for the tests."""

from __future__ import annotations

import datetime as dt

DAY = dt.date(2026, 11, 30)
OPEN = dt.date(4712, 12, 31)

LINE_SCHEMA = "dt date, file string, line_no bigint, line string"
STOCK_SCHEMA = "dp string, dt date, end_date date, file string, line_no bigint, line string"

# (item_id, name, status, class_id, class_name): the golden catalog. It trips
# every filter and gives positive, zero and negative idf.
GOLDEN_CATALOG = [
    ("1", "红苹果", "1", "10", "水果"),
    ("1", "红,苹果", "1", "10", "水果"),
    ("2", "青苹果", "1", "10", "水果"),
    ("3", "苹果汁", "1", "20", "饮料"),
    ("3", "苹果汁", "1", "10", "水果"),
    ("4", "橙 汁", "04", "20", "饮料"),
    ("5", "哈哈哈哈", "", "030", "零食"),
    ("6", "米", "1", "30", "粮油"),
    ("7", "可可可", "1", "20", "饮料"),
    ("8", ",", "1", "20", "饮料"),
    ("9", "测,试品", "1", "10", "水果"),
    ("10", "香蕉", "4", "10", "水果"),
    ("11", "牛奶", "1", "1a", "乳品"),
    ("12", "面包", "1", "50", "烘焙"),
]
# (item_id, station): one open stock row each for 1-11 and 99, a second for 1.
GOLDEN_STOCK = [(str(i), "s1") for i in range(1, 12) if i != 5] + [("5", ""), ("99", "s1"), ("1", "s2")]


def catalog_line(item_id, name, status, class_id, class_name, width=32):
    fields = ["x"] * width
    fields[0], fields[1], fields[24], fields[30] = item_id, name, status, class_id
    if width > 31:
        fields[31] = class_name
    return "\t".join(fields)


def stock_line(item_id, station, width=6):
    fields = ["x"] * width
    fields[3] = item_id
    if width > 4:
        fields[4] = station
    return "\t".join(fields)


def catalog_lines(spark, rows, day=DAY, width=32):
    data = [(day, "part-m-00000.lzo", i, catalog_line(*r, width=width)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LINE_SCHEMA)


def stock_lines(spark, rows, dp="ACTIVE", day=OPEN):
    data = [(dp, day, day, "part-m-00000.lzo", i, stock_line(*r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, STOCK_SCHEMA)
