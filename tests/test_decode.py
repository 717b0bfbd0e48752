"""Strict decoding: only a whole JSON object counts, and only ASCII digits make a number."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockflow.functions.decode import json_object_fields, json_value, strict_int
from dockflow.sources.tables import read_csv

# Made-up message values and the count that each holds.
MESSAGES = [
    ('{"n":7}', 7), (' {"n":"7"}\n', 7), ('{"n":-3,"s":"} {"}', -3), ('{"n":7,"l":[{"a":1},{"a":2}]}', 7),
    ("{'n':7}", None), ('{"n":7} junk', None), ('{"n":7} {"n":8}', None), ('{"n":7},{"n":8}', None), ('[{"n":7}]', None),
    ('{"n":7}}', None), ('{"n":7} junk}', None), ('{"n":7}], {"n":1}', None), ('{"n":7}], {"end of text":1}', None), ('{"n":7', None),
    ('{"n":"7\\n"}', None), ('{"n":"7.0"}', None), ('{"n":"\u0667"}', None), ("", None), (None, None), ("7", None),
]


def test_messages_are_decoded_strictly(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(MESSAGES)], "i int, m string")
    fields = df.select("i", strict_int(json_object_fields(F.col("m"), ["n"])["n"]).alias("n")).orderBy("i").collect()
    assert [r.n for r in fields] == [n for _, n in MESSAGES]
    variant = df.select("i", json_value(F.col("m")).alias("v")).select("i", strict_int(
        F.expr("try_variant_get(v, '$.n', 'string')")).alias("n")).orderBy("i").collect()
    assert [r.n for r in variant] == [n for _, n in MESSAGES]


def test_csv_keeps_quotes_line_breaks_and_microseconds(spark, scratch_dir):
    rows = [('5" pipe, "new"', "2024-04-05 06:07:08.123456"), ("two\nlines", "2024-04-05 06:07:08.123457")]
    df = spark.createDataFrame(rows, "name string, t string").withColumn("t", F.col("t").cast("timestamp"))
    (df.write.option("header", True).option("escape", '"')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(scratch_dir + "/c"))
    back = read_csv(spark, scratch_dir + "/c", "name string, t timestamp", multiline=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
