"""Round trips of the exchange formats."""

from __future__ import annotations

import json
import os

import pytest

from wardflow.sources import files, pair_text


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def test_pair_text_round_trip(spark, scratch):
    rows = spark.createDataFrame([(1, "adm one\nline", "dis one"), (2, "adm two", "dis\ntwo"), (3, "", "x")],
                                 "doc_id long, admission string, discharge string")
    pair_text.write_pair_text(rows, scratch + "/p", order_col="doc_id")
    got = sorted(tuple(r) for r in pair_text.read_pair_text(spark, scratch + "/p").collect())
    assert got == [("adm one line", "dis one"), ("adm two", "dis two")]


def test_pair_text_reader_keeps_lines_and_last_record(spark, scratch):
    path = os.path.join(scratch, "pairs.txt")
    with open(path, "w") as f:
        f.write("a1\na2\n[SEP]\nd1\n\nb1\n[SEP]\ne1\ne2")
    got = [tuple(r) for r in pair_text.read_pair_text(spark, path).collect()]
    assert got == [("a1\na2", "d1"), ("b1", "e1\ne2")]
    with open(os.path.join(scratch, "one.txt"), "w") as f:
        f.write("a\n[SEP]\nb\n\n")
    with pytest.raises(ValueError):
        pair_text.read_pair_text(spark, os.path.join(scratch, "one.txt"))


def test_clinical_csv_keeps_null_and_empty_apart(spark, scratch):
    path = os.path.join(scratch, "notes.csv")
    with open(path, "w", newline="") as f:
        f.write('"row_id","text"\n"1",\n"2",""\n"3","a ""q""\r\nb, c "\n"x","bad id"\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("text", T.StringType())])
    parsed = files.parse_clinical_csv(spark, path, schema=schema)
    parsed.write.parquet(scratch + "/parsed")
    rows, rejected = files.split_parsed(spark.read.parquet(scratch + "/parsed"))
    assert sorted(rows.collect()) == [(1, None), (2, ""), (3, 'a "q"\r\nb, c ')]
    assert rejected.count() == 1


def test_json_corpus_both_shapes(spark, scratch):
    doc = {"doc_id": 1, "corpus": "qa", "text": "t", "annotations": [{"begin": 0, "length": 1, "aspect": "x"}]}
    with open(os.path.join(scratch, "a.json"), "w") as f:
        json.dump([doc, {**doc, "doc_id": 2}], f)
    with open(os.path.join(scratch, "b.json"), "w") as f:
        json.dump({"documents": [{**doc, "doc_id": 3}]}, f, indent=2)
    got = files.read_json_corpus(spark, [os.path.join(scratch, "a.json"), os.path.join(scratch, "b.json")])
    rows = sorted(got.collect(), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == [1, 2, 3]
    assert rows[2]["title"] is None and rows[2]["annotations"][0]["aspect"] == "x"
    assert rows[2]["annotations"][0]["focus"] is None


def test_lookup_lists_disjoint_check(spark, scratch):
    with open(os.path.join(scratch, "adm.txt"), "w") as f:
        f.write("symptoms  \n\ncauses\ncauses\n")
    with open(os.path.join(scratch, "dis.txt"), "w") as f:
        f.write("treatment\nsymptoms\n")
    sides = {"admission": os.path.join(scratch, "adm.txt"), "discharge": os.path.join(scratch, "dis.txt")}
    with pytest.raises(ValueError):
        files.read_lookup_lists(spark, sides)
    rows = files.read_lookup_lists(spark, sides, require_disjoint=False).collect()
    assert sorted(tuple(r) for r in rows) == [("admission", "causes"), ("admission", "symptoms"),
                                              ("discharge", "symptoms"), ("discharge", "treatment")]


def test_task_splits_round_trip(spark, scratch):
    from pyspark.sql import types as T

    from wardflow.sources import task_files as tf
    rows = spark.createDataFrame([(1, ' edge "q" \r\nx\\', 0, "train"), (2, "", 1, "train"), (3, "é", 0, "test")],
                                 "id long, text string, flag int, split string")
    tf.write_task_splits(rows, scratch + "/t", ["id", "text", "flag"])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("flag", T.IntegerType())])
    back = tf.read_task_splits(spark, scratch + "/t", schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def test_replaced_task_splits_are_whole_versions(spark, scratch):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from wardflow.sources import task_files as tf
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    root = scratch + "/dataset"
    first = spark.createDataFrame([(1, "old", "train"), (2, "old", "test")], "id long, text string, split string")
    tf.replace_task_splits(first, root, ["id", "text"])
    reader = tf.read_current_task_splits(spark, root, schema)
    tf.replace_task_splits(first.where("id = 1").withColumn("text", F.lit("new")), root, ["id", "text"])
    assert [tuple(r) for r in tf.read_current_task_splits(spark, root, schema).collect()] == [(1, "new", "train")]
    # Who opened the earlier version still reads all of it.
    assert sorted(r.text for r in reader.collect()) == ["old", "old"]
    # A run that fails changes nothing.
    broken = first.withColumn("text", F.when(F.col("id") == 2, F.raise_error(F.lit("broken"))).otherwise("x"))
    with pytest.raises(PySparkException):
        tf.replace_task_splits(broken, root, ["id", "text"])
    assert [r.text for r in tf.read_current_task_splits(spark, root, schema).collect()] == ["new"]


def test_vocabulary_is_one_line_in_order(spark, scratch):
    from wardflow.sources import task_files as tf
    labels = spark.createDataFrame([("b", 10), ("a", 9), ("V45", 1)], "code string, place int").repartition(3)
    tf.write_vocabulary(tf.vocabulary_line(labels, "code", "place"), scratch + "/vocabulary")
    assert [r.value for r in spark.read.text(scratch + "/vocabulary").collect()] == ["V45 a b"]
    assert tf.vocabulary_line(labels.limit(0), "code", "place").first()[0] == ""
