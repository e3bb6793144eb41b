"""Property tests: exact rounding and first-row-per-key against brute force on random rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feira.functions.exact import ratio
from feira.sources.feeds import POS_FILE, POS_ROW, first_wins

cents = st.integers(min_value=-10**12, max_value=10**12)
counts = st.integers(min_value=0, max_value=10**9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40), st.sampled_from([0, 2, 4, 8]))
def test_ratio_equals_decimal_half_up(spark, pairs, places):
    rows = [(Decimal(n).scaleb(-2), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(20,2), d bigint")
    got = [r[0] for r in df.select(ratio("n", "d", places, precision=30)).collect()]
    quantum = Decimal(1).scaleb(-places)
    want = [None if d == 0 else (n / Decimal(d)).quantize(quantum, rounding=ROUND_HALF_UP)
            for n, d in rows]
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a.parquet", "b.parquet", "c.parquet"]),
                          st.integers(min_value=0, max_value=50),
                          st.sampled_from(["k1", "k2", "k3", None]),
                          st.integers(min_value=0, max_value=9)),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])))
def test_first_wins_keeps_the_earliest_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, f"{POS_FILE} string, {POS_ROW} long, key string, v int")
    got = sorted(((r["key"] or ""), r["v"], r[POS_FILE], r[POS_ROW])
                 for r in first_wins(df.repartition(4), ["key"]).collect())
    earliest = {}
    for f, pos, key, v in rows:
        if key not in earliest or (f, pos) < earliest[key][:2]:
            earliest[key] = (f, pos, v)
    want = sorted(((k or ""), v, f, pos) for k, (f, pos, v) in earliest.items())
    assert got == want
