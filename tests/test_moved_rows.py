"""Jobs on the store move its rows no more often than they need to. Figures and registers are made up."""

from pyspark.sql import functions as F

from vintagekit.llm.spellings import word_counts
from vintagekit.plans.store import dedupe_figures, reresolve_stored_figures
from vintagekit.sources.tables import FIGURES_SCHEMA, SCHEMAS, Tables


def figures(spark):
    rows = [("1", 2020, 1, "a", "A", 5, 4, "Original"), ("2", 2021, 1, None, "B", 7, 6, "Original"), ("3", 2022, 1, None, "C", 9, 8, "Original")]
    return spark.createDataFrame(rows, FIGURES_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def register(spark, **tables):
    return Tables(spark, "unused", **{n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()} | tables)


def test_texts_from_a_function_are_made_once(spark):
    texts = spark.createDataFrame([("One two",), (None,), ("two",)], "text string")
    made = texts.select(F.udf(lambda t: t, "string")("text").alias("text"))
    assert plan(word_counts(made)).count("EvalPython") == 1
    assert {r.word: r.n for r in word_counts(made).collect()} == {"one": 1, "two": 2}
