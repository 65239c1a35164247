"""CSV exports give back exactly the texts that were written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.sources.sinks import export_csv, read_csv_export


def test_texts_survive_a_csv_export(spark, scratch_dir):
    # Made-up texts with everything that CSV treats in a special way.
    texts = [None, "", " ", " lead", "trail ", "a,b", 'a "quoted" word', '"', "back\\slash\\", "two\nlines", "\r\n", "\\N", "null"]
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType())])
    path = os.path.join(scratch_dir, "export")
    export_csv(spark.createDataFrame(list(enumerate(texts)), schema), path)
    back = read_csv_export(spark, path, schema).orderBy("id").collect()
    assert [r["text"] for r in back] == texts


@pytest.mark.parametrize("text", ["a\rb", "\r", " ", "a\nb", '"', "x"])
def test_each_special_text_alone_survives_a_csv_export(spark, scratch_dir, text):
    rows = spark.createDataFrame([(1, text), (2, None)], "id int, text string")
    export_csv(rows, os.path.join(scratch_dir, "export"))
    back = read_csv_export(spark, os.path.join(scratch_dir, "export"), rows.schema)
    assert sorted(map(tuple, back.collect())) == [(1, text), (2, None)]


def test_many_tasks_sort_write_and_read_one_csv_file(spark, scratch_dir):
    rows = spark.range(0, 300_000, 1, 6).select(((F.col("id") * 7919) % 300_000).alias("id"), F.lit("a, b").alias("text"))
    path = os.path.join(scratch_dir, "export")
    export_csv(rows, path, order_by=[F.col("id")])
    (name,) = [name for name in os.listdir(path) if not name.startswith(("_", "."))]
    with open(os.path.join(path, name), encoding="utf-8") as file:
        assert file.readline() == "id,text\n"
        assert [line.split(",")[0] for line in file] == [str(i) for i in range(300_000)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        back = read_csv_export(spark, path, rows.schema)
        sizes = [len(part) for part in back.rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sum(sizes) == 300_000 and max(sizes) < 150_000
