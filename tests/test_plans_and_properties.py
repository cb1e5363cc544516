import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapCoGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_per_partition(spark, sf0001):
    from ragtables.plans import search
    df = search.knn_join(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned(spark, sf0001):
    from ragtables.plans import addlog
    plan = plan_of(addlog.adds_per_day(spark, sf0001))
    assert "document" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_state_does_not_depend_on_partitioning(spark, sf001):
    from ragtables.operators.collection import collection_state
    from ragtables.sources import tables
    from tests.oracle import as_tuples, spark_rows
    adds, cols = tables.index_adds(spark, sf001), tables.collections(spark, sf001)
    a = collection_state(adds, cols)
    b = collection_state(adds.repartition(13, "batch_id").sortWithinPartitions(F.rand(7)), cols)
    c = a.columns
    assert as_tuples(spark_rows(a), c) == as_tuples(spark_rows(b), c)


TEXT = st.text(alphabet=string.ascii_letters + string.digits + " ,;.é\"\\/-" + "é中",
               max_size=12).map(str.strip)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, max_size=6), st.sampled_from(["contexts", "labels", "meshes"]))
def test_decode_inverts_encode(spark, items, field):
    from ragtables.functions.qa import decode_list, json_list_text
    df = spark.createDataFrame([(items,)], "xs array<string>")
    got = df.select(decode_list(json_list_text("xs"), field).alias("d")).collect()[0].d
    assert got == items


@settings(max_examples=20, deadline=None)
@given(st.text(max_size=40))
def test_strip_matches_python(spark, s):
    from ragtables.functions.text import strip
    got = spark.createDataFrame([(s,)], "s string").select(strip("s").alias("t")).collect()[0].t
    assert got == s.strip()


@settings(max_examples=20, deadline=None)
@given(st.text(max_size=60))
def test_hashed_embedding_matches_python(spark, s):
    from ragtables.functions.hashing import hashed_embedding
    from ragtables.operators.embed import hashed_vector
    got = spark.createDataFrame([(s,)], "s string").select(
        hashed_embedding("s").alias("e")).collect()[0].e
    want = hashed_vector(s)
    assert len(got) == 64 and all(abs(a - b) < 1e-6 for a, b in zip(got, want))
