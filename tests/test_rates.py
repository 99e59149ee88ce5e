"""Rate intervals against a day-by-day model, with rates that never end among them."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlake.operators import rates

SCHEMA = "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource double, code_iso_num string"
START = dt.date(2023, 12, 1)
FOREVER = dt.date(9999, 12, 31)


def _draw(seed: int) -> list[tuple]:
    """Made-up intervals, some reversed, open or without a rate."""
    draw, rows = random.Random(seed), []
    for _ in range(40):
        first = START + dt.timedelta(draw.randrange(60))
        last = draw.choice([first + dt.timedelta(draw.randrange(-2, 20))] * 8 + [None, FOREVER])
        rows.append((draw.randrange(3), first, last, draw.choice([None, 1.5, 2.0, 3.25]), "840"))
    return rows


def _rate(rows: list[tuple], currency: int, day: dt.date) -> float | None:
    return max((r[3] for r in rows if r[0] == currency and r[2] and r[1] <= day <= r[2] and r[3]), default=None)


def test_changed_periods_cover_the_days_with_another_rate(spark):
    old = _draw(1)
    new = old[5:] + [(1, START, FOREVER, 1.75, "840")]
    got = rates.changed_periods(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()
    days = [START + dt.timedelta(k) for k in range(-3, 100)] + [FOREVER]
    covered = [(c, d) for c in range(3) for d in days for r in got if r.currency_rk == c and r.first_day <= d <= r.last_day]
    assert covered == [(c, d) for c in range(3) for d in days if _rate(old, c, d) != _rate(new, c, d)]
    assert covered


def test_overlaps_equal_comparing_all_pairs(spark):
    rows = list(dict.fromkeys(r for r in _draw(2) if r[2] and r[1] <= r[2]))
    got = rates.rate_interval_overlaps(spark.createDataFrame(_draw(2) + rows[:3], SCHEMA)).collect()
    want = []
    for k, a in enumerate(rows):
        for b in rows[k + 1 :]:
            shared = (min(a[2], b[2]) - max(a[1], b[1])).days + 1
            if a[0] == b[0] and shared > 0:
                want.append((a[0], *sorted([a[1], b[1]]), shared))
    assert sorted((r.currency_rk, r.first_start, r.second_start, r.overlap_days) for r in got) == sorted(want)
    assert want
