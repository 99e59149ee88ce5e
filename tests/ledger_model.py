"""A plain day-by-day Decimal model of turnover, opening and daily balances.

It follows the definitions literally, one account and one day at a time, so
the Spark plans can be checked against it on small made-up ledgers.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

EIGHT = Decimal("1e-8")
ACTIVE, PASSIVE = "А", "П"


def money(x) -> Decimal | None:
    if x is None:
        return None
    return Decimal(repr(float(x))).quantize(EIGHT, rounding=ROUND_HALF_UP)


def parse_day(text: str) -> dt.date | None:
    for fmt in ("%d.%m.%Y", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text.strip(), fmt).date()
        except ValueError:
            pass
    return None


def rate_on(rates, currencies, day) -> Decimal:
    best = None
    for start, end, cur, value, _code in set(rates):
        if cur in currencies and value is not None and end is not None and start <= day <= end:
            r = Decimal(repr(float(value))).quantize(EIGHT, rounding=ROUND_HALF_UP)
            best = r if best is None or r > best else best
    return best if best is not None else Decimal(1)


def turnover(postings, balances, rates) -> dict:
    """``{(day, account): (credit, credit_rub, debit, debit_rub)}``."""
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for day, credit_acct, debit_acct, credit, debit, *_ in postings:
        sums[(day, credit_acct)]
        sums[(day, debit_acct)]
        if credit is not None:
            sums[(day, credit_acct)][0] += money(credit)
        if debit is not None:
            sums[(day, debit_acct)][1] += money(debit)
    pairs = defaultdict(set)
    for _on, acct, cur, _bal in balances:
        if cur is not None:
            pairs[acct].add(cur)
    out = {}
    for (day, acct), (c, d) in sums.items():
        if c > 0 or d > 0:
            r = rate_on(rates, pairs[acct], day)
            out[(day, acct)] = (
                c,
                (c * r).quantize(EIGHT, rounding=ROUND_HALF_UP),
                d,
                (d * r).quantize(EIGHT, rounding=ROUND_HALF_UP),
            )
    return out


def opening(balances, rates, opening_day) -> dict:
    """``{account: (balance, balance_rub)}`` of the snapshot rows dated ``opening_day``."""
    out = {}
    for on, acct, cur, bal in set(balances):
        if parse_day(on) != opening_day:
            continue
        b = money(bal)
        r = rate_on(rates, {cur} if cur is not None else set(), opening_day)
        out[acct] = (b, None if b is None else (b * r).quantize(EIGHT, rounding=ROUND_HALF_UP))
    return out


def daily_balances(postings, balances, accounts, rates, opening_day, lo, hi) -> dict:
    """``{(day, account): (balance, balance_rub)}``, opening rows included."""
    turn = turnover(postings, balances, rates)
    open_rows = opening(balances, rates, opening_day)
    out = {(opening_day, a): v for a, v in open_rows.items()}
    for acct in sorted({a[2] for a in accounts}):
        versions = [a for a in accounts if a[2] == acct]
        prev = open_rows.get(acct)
        day = lo
        while day <= hi:
            valid = [v for v in versions if v[0] <= day <= v[1]]
            if valid:
                kind = max(valid, key=lambda v: v[0])[4]
                assert kind in (ACTIVE, PASSIVE)
                c, cr, d, dr = turn.get((day, acct), (Decimal(0),) * 4)
                sign = 1 if kind == ACTIVE else -1
                p, pr = prev if prev is not None else (None, None)
                bal = (p or Decimal(0)) + sign * (d - c)
                bal_rub = (pr or Decimal(0)) + sign * (dr - cr)
                prev = (bal, bal_rub)
                out[(day, acct)] = prev
            day += dt.timedelta(days=1)
    return out
