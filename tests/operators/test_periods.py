import random
from datetime import date, timedelta

import pytest

from tallyhouse.operators.periods import join_point_in_time
from tests.support import assert_rows_equal


@pytest.mark.parametrize("days", [12, 2000])
@pytest.mark.parametrize(
    "keys", [40, 3, 1], ids=["short histories", "mixed", "long history"]
)
def test_point_in_time_join_matches_brute_force(frame, keys, days):
    rng = random.Random(keys)

    def make_random_date():
        return date(1970, 1, 1) + timedelta(rng.randrange(days) - days // 2)

    def make_random_period():
        (end_date,) = rng.choices(
            [make_random_date(), None, date(9999, 1, 1)], [20, 1, 1]
        )
        return rng.randrange(keys), rng.choice("abc"), make_random_date(), end_date

    def get_value_as_of(key, day):
        active_periods = [
            p for p in periods if p[0] == key and p[3] and p[2] <= day < p[3]
        ]
        return (
            min(active_periods, key=lambda p: (day - p[2], p[1]))[1]
            if active_periods
            else None
        )

    periods = [make_random_period() for _ in range(200)]
    events = {(rng.randrange(keys + 1), make_random_date()) for _ in range(600)}

    joined_df = join_point_in_time(
        frame("key int, day date", events),
        frame("key int, value string, from_date date, to_date date", periods),
        "key",
        "day",
        "value",
    )
    assert_rows_equal(
        joined_df, [(key, day, get_value_as_of(key, day)) for key, day in events]
    )
