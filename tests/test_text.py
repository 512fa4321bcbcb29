"""Parsing point records and rendering results."""

from __future__ import annotations

from pyspark.sql import functions as F

from pareto.functions.text import render_point
from pareto.sources.records import parse_records, rejected_records
from pareto.sources.topics import TopicSpec

D2 = TopicSpec("t2", 2, 10)


def parse(spark, values):
    df = spark.createDataFrame([("t2", v) for v in values], "topic string, value string")
    return [(r.reason, r.x0, r.x1) for r in parse_records(df, (D2,)).collect()]


def test_accepted_records(spark):
    assert parse(spark, ["1 2", "1 2 ", "+1 -2", "2147483647 -2147483648"]) == [
        (None, 1, 2), (None, 1, 2), (None, 1, -2), (None, 2147483647, -2147483648)]


def test_rejected_records_name_the_first_problem(spark):
    values = [None, "", "1", "1 2 3", " 1 2", "1,2", "1.5 2", "a b", "1  2", "90162 10166\r",
              "2147483648 0", "１ 2"]
    got = [r[0] for r in parse(spark, values)]
    assert got == ["null", "arity", "arity", "arity", "arity", "arity", "token", "token", "arity",
                   "token", "range", "token"]


def test_rejected_records_keep_their_text(spark):
    df = spark.createDataFrame([("t2", "1 x"), ("t2", "3 4")], "topic string, value string")
    rows = rejected_records(df, (D2,)).select("value", "reason").collect()
    assert [(r.value, r.reason) for r in rows] == [("1 x", "token")]


def test_render_point(spark):
    df = spark.createDataFrame([(1, 9), (-3, 0)], "x0 int, x1 int")
    got = [r.v for r in df.select(render_point([F.col("x0"), F.col("x1")]).alias("v")).collect()]
    assert got == ["[1, 9]", "[-3, 0]"]


def test_parsing_runs_in_generated_code(spark):
    df = spark.createDataFrame([("t2", "1 2")], "topic string, value string")
    plan = parse_records(df, (D2,))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
