"""Token splitting and request-index parsing against plain-Python statements
of the same rules, on generated strings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recflow.functions.columns import parse_index, split_tokens


def jvm_split(line: str, sep: str) -> list[str]:
    """String.split semantics: trailing empty tokens dropped, '' stays ['']."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def index_of(value):
    if value is None:
        return None
    stripped = value
    while stripped and ord(stripped[0]) <= 32:
        stripped = stripped[1:]
    while stripped and ord(stripped[-1]) <= 32:
        stripped = stripped[:-1]
    body = stripped[1:] if stripped[:1] in ("+", "-") else stripped
    if not body or any(c not in "0123456789" for c in body):
        return None
    number = int(stripped)
    return number if -2**31 <= number < 2**31 else None


# Pieces include a composed and a decomposed "e" with an acute accent.
LINE = st.lists(st.sampled_from(["a", "B", ",", " ", "\n", "\u00e9", "e\u0301"]),
                max_size=12).map("".join)
VALUE = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789+-. \t\nx") + ["١", " "]),
            max_size=14),
    st.integers(min_value=-2**33, max_value=2**33).map(str))
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=40), sep=st.sampled_from([",", " "]))
def test_split_tokens_matches_jvm_split(spark, lines, sep):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", split_tokens(F.col("v"), sep).alias("t")).collect()}
    assert all(got[i] == jvm_split(s, sep) for i, s in enumerate(lines))


@SETTINGS
@given(values=st.lists(VALUE, min_size=1, max_size=40))
def test_parse_index_matches_rule(spark, values):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(values)], "i int, v string")
    got = {r.i: r.p for r in df.select("i", parse_index(F.col("v")).alias("p")).collect()}
    assert all(got[i] == index_of(v) for i, v in enumerate(values))


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=300),
       parts=st.integers(min_value=1, max_value=9))
def test_global_positions_match_single_task_ranking(spark, keys, parts):
    from pyspark.sql import Window

    from recflow.operators.ranking import global_positions
    df = spark.createDataFrame([(k, f"id{i:04d}") for i, k in enumerate(keys)],
                               "k int, s string").repartition(parts)
    order = [F.col("k").desc(), F.col("s").asc()]
    got = {r.s: r.pos for r in global_positions(df, order, "pos", 1).collect()}
    want = {r.s: r.pos for r in df.withColumn(
        "pos", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
