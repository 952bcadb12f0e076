"""Property: gap-free numbering equals a sort-and-enumerate of the same rows, for any partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placecraft.operators.numbering import number_rows

keys = st.lists(
    st.tuples(st.one_of(st.none(), st.text(max_size=4)), st.integers(min_value=-5, max_value=5)),
    min_size=0,
    max_size=60,
    unique=True,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keys, parts=st.integers(min_value=1, max_value=9))
def test_numbering_is_sort_and_enumerate(spark, rows, parts):
    df = spark.createDataFrame(rows, "s string, k int").repartition(parts)
    got = {(r.s, r.k): r.n for r in number_rows(df, [F.col("s").asc_nulls_first(), F.col("k").asc()], "n").collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode("utf-8"), r[1]))
    assert got == {row: i for i, row in enumerate(ordered, start=1)}
