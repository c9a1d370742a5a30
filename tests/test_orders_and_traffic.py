"""Cancellations, baskets, names, subtotals, shoppers and comparisons on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tests.lines import line, lines_df
from tillroll.plans.baskets import products_bought_together
from tillroll.plans.differences import line_differences
from tillroll.plans.returns import cancellations_with_original_sale
from tillroll.plans.traffic import add_day_summaries, distinct_customers_by_date_range, peak_shoppers_by_day
from tillroll.session import shared_dir
from tillroll.sources.snapshots import new_version

rng = random.Random(11)
T0 = dt.datetime(2010, 3, 1, 9, 0)


def minutes(n: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=n)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_cancellation_finds_the_latest_sale_that_is_large_enough(spark):
    lines = []
    for _ in range(400):
        units = rng.choice([1, 1, 2, 3, 4, 7, 8, 12, 100, 2**31 - 1])
        cancels = rng.random() < 0.4
        lines.append(line(
            invoice=("C" if cancels else "") + str(rng.randrange(60)), quantity=-units if cancels else units, ts=minutes(rng.randrange(50)),
            customer_id=rng.choice(["a", "b", None]), stockcode=rng.choice(["P", "p"]),
        ))
    lines += [line(invoice="C9", quantity=-(2**31), customer_id="a"), line(invoice="A1", quantity=-5), line(invoice="C8", quantity=5)]
    expected = []
    for c in lines:
        if not c[0].startswith("C") or c[3] >= 0 or c[6] is None:
            continue
        sales = [s for s in lines if s[6] == c[6] and s[1] == c[1] and not s[0].startswith("C") and s[3] >= -c[3] and s[4] <= c[4]]
        latest = max((s[4] for s in sales), default=None)
        invoice = min((s[0] for s in sales if s[4] == latest), default=None)
        expected.append((c[0], c[1], c[6], c[4], c[3], invoice, latest, (c[4].date() - latest.date()).days if latest else None))
    assert rows_of(cancellations_with_original_sale(lines_df(spark, lines))) == sorted(expected, key=repr)


def test_pairs_are_counted_per_order(spark):
    baskets = {f"I{i}": {rng.choice("ABCDEFGh") for _ in range(rng.randrange(1, 7))} for i in range(60)}
    baskets["I0"] |= {f"rare{i}" for i in range(300)}
    lines = [line(invoice=i, stockcode=code) for i, codes in baskets.items() for code in codes for _ in range(rng.randrange(1, 3))]
    lines += [line(invoice="I1", stockcode="returned", quantity=-1), line(invoice="I1", stockcode="guest", customer_id=None)]
    n, single = len(baskets), Counter(c for codes in baskets.values() for c in codes)
    both = Counter(p for codes in baskets.values() for p in combinations(sorted(codes), 2))

    def rounded(a: int, b: int) -> Decimal:
        return Decimal((2 * a * 10**6 + b) // (2 * b)).scaleb(-6)

    expected = [
        (a, b, k, rounded(k, n), rounded(k, single[a]), rounded(k * n, single[a] * single[b]))
        for pair, k in both.items() if 10 * k >= n for a, b in (pair, pair[::-1])
    ]
    assert expected and rows_of(products_bought_together(lines_df(spark, lines), "0.1")) == sorted(expected, key=repr)
    assert products_bought_together(lines_df(spark, []), "0.1").count() == 0


def test_shoppers_are_counted_at_every_instant(spark):
    lines = [line(customer_id=f"c{rng.randrange(6)}", ts=dt.datetime(2010, 3, 1, 21, 30) + dt.timedelta(minutes=rng.randrange(400))) for _ in range(60)]
    # One customer shops through a whole day without a break.
    lines += [line(customer_id="night", ts=dt.datetime(2010, 3, 3, 23, 0) + dt.timedelta(minutes=30 * i)) for i in range(60)]
    lines += lines[:5] + [line(customer_id=None), line(quantity=-1)]
    visits = {(x[6], x[4]) for x in lines if x[6] and x[3] > 0}
    first = dt.datetime(2010, 3, 1)
    number = [
        len({c for c, s in visits if s <= first + dt.timedelta(minutes=i) < s + dt.timedelta(minutes=30)}) for i in range(6 * 1440)
    ]
    expected = []
    for day in range(5):
        here = number[day * 1440 : (day + 1) * 1440]
        if max(here):
            start = day * 1440 + here.index(max(here))
            end = next(i for i in range(start, len(number)) if number[i] != number[start])
            at = [first + dt.timedelta(minutes=i) for i in (start, end)]
            expected.append((first.date() + dt.timedelta(days=day), max(here), *at))
    assert len(expected) == 5 and rows_of(peak_shoppers_by_day(lines_df(spark, lines))) == sorted(expected, key=repr)


def test_summaries_of_several_runs_answer_any_range(spark):
    lines = [line(customer_id=f"c{rng.randrange(900)}", ts=dt.datetime(2010, 1, 1) + dt.timedelta(days=rng.choice([0, 1, 2, 40, 41, 300]))) for _ in range(3000)]
    folder = f"{new_version(shared_dir(spark))}/days"
    add_day_summaries(lines_df(spark, lines[:1800]), folder)
    add_day_summaries(lines_df(spark, lines[1500:]), folder)
    found = distinct_customers_by_date_range(spark, folder, [1, 3, 30, 365]).collect()
    assert len(found) == 4 * 6
    for last, days, estimate in found:
        exact = len({x[6] for x in lines if 0 <= (last - x[4].date()).days < days})
        assert estimate == pytest.approx(exact, rel=0.05)


def test_differences_count_copies(spark):
    a, b, c, d = (line(invoice=i, customer_id=None, price=None) for i in "abcd")
    old, new = lines_df(spark, [a, a, b, c, c]), lines_df(spark, [a, c, c, d, d, d])
    expected = [(*a, 2, 1, "repeated differently"), (*b, 1, 0, "lost"), (*d, 0, 3, "added")]
    assert rows_of(line_differences(old, new)) == sorted(expected, key=repr)
    assert Counter(r["change"] for r in line_differences(new, old).collect()) == {"repeated differently": 1, "added": 1, "lost": 1}
    assert line_differences(old, old).count() == 0
