import datetime as dt
import random

import pytest
from tessera.operators.intervals import in_force


def test_periods_in_force_are_those_of_a_plain_comparison(spark):
    rng = random.Random(2)
    day = dt.date(2020, 1, 1)

    def some(share):
        return None if rng.random() < share else day + dt.timedelta(rng.randrange(900))

    days = [(k % 3, day + dt.timedelta(rng.randrange(900))) for k in range(60)]
    periods = [(rng.randrange(4), k, some(0.1), some(0.1)) for k in range(80)]
    want = sorted((k, d, p) for k, d in days for q, p, a, b in periods if k == q and (a is None or a <= d) and (b is None or d <= b))
    got = in_force(spark.createDataFrame(days, "k int, day date"), spark.createDataFrame(periods, "k int, p int, a date, b date"), ["k"], "day", "a", "b", bucket_days=50)
    assert sorted((r["k"], r["day"], r["p"]) for r in got.collect()) == want
