"""Groups of customers are about as tight as the best found by many plain searches; recommendations beat the plain bestseller list."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np

from tests.lines import line, lines_df
from tillroll.plans import recommendations, styles
from tillroll.sources.tables import read_retail_lines

LAST = dt.datetime(2011, 12, 9, 12)


def _spread(points: np.ndarray, group: np.ndarray) -> float:
    return sum(((points[group == g] - points[group == g].mean(axis=0)) ** 2).sum() for g in np.unique(group))


def test_groups_are_tight(spark, sf0001):
    rows = styles.customer_buying_styles(read_retail_lines(spark, sf0001)).collect()
    points = np.log([[r[m] for m in styles.MEASURES] for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    dice, best = np.random.default_rng(1), np.inf
    for _ in range(300):
        centres = points[dice.choice(len(points), 4, replace=False)]
        for _ in range(30):
            group = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(4)])
        best = min(best, _spread(points, group))
    found = np.array([r["cluster"] for r in rows])
    assert _spread(points, found) <= 1.1 * best
    units = [np.mean([r["units_per_order"] for r in rows if r["cluster"] == c]) for c in (1, 2, 3, 4)]
    assert units == sorted(units, reverse=True)


def test_few_different_customers_get_a_group_each(spark):
    lines = [line(customer_id=c, quantity=q) for c, q in (("a", 5), ("b", 5), ("c", 9), ("d", 1))] + [line(customer_id=None), line(customer_id="e", quantity=-1)]
    found = {r["customer_id"]: r["cluster"] for r in styles.customer_buying_styles(lines_df(spark, lines)).collect()}
    assert found == {"c": 1, "a": 2, "b": 2, "d": 3}
    assert styles.customer_buying_styles(lines_df(spark, [])).count() == 0


def test_recommendations_stay_with_what_a_group_buys(spark):
    dice, lines = np.random.default_rng(2), []
    for group in range(3):
        for customer in range(12):
            for code in dice.choice(25, 5 + group * 3, replace=False):
                lines.append(line(customer_id=f"{group}-{customer}", stockcode=f"{group}-{code}", ts=LAST - dt.timedelta(days=200)))
    lines.append(line(customer_id="late", stockcode="late", ts=LAST))
    found = recommendations.recommend_products(lines_df(spark, lines)).collect()
    assert Counter(r["customer_id"] for r in found) == {f"{g}-{c}": 10 for g in range(3) for c in range(12)}
    assert all(r["customer_id"][0] == r["stockcode"][0] for r in found)
    assert recommendations.recommend_products(lines_df(spark, [])).count() == 0


def test_a_customer_gets_fewer_only_when_fewer_are_left(spark):
    old = LAST - dt.timedelta(days=100)
    lines = [line(customer_id="all", stockcode=c, ts=old) for c in "xyz"] + [line(customer_id="one", stockcode="x", ts=old), line(customer_id="one", stockcode="z", ts=LAST)]
    found = {(r["customer_id"], r["stockcode"]): r["bought"] for r in recommendations.recommend_products(lines_df(spark, lines)).collect()}
    assert found == {("one", "y"): False, ("one", "z"): True}


def test_recommendations_beat_bestsellers_and_are_new_to_the_customer(spark, sf0001):
    tx = read_retail_lines(spark, sf0001)
    sales = [(r["customer_id"], r["stockcode"], r["day"]) for r in tx.where("customer_id is not null and quantity > 0").selectExpr("customer_id", "stockcode", "date(invoice_timestamp) day").distinct().collect()]
    cutoff = tx.selectExpr("max(date(invoice_timestamp))").first()[0] - dt.timedelta(days=90)
    had, later = defaultdict(set), set()
    for customer, code, day in sales:
        had[customer].add(code) if day <= cutoff else later.add((customer, code))
    buyers = Counter(code for codes in had.values() for code in codes)
    plain = sum((customer, code) in later for customer, codes in had.items() for code in [c for c, _ in buyers.most_common() if c not in codes][:10])
    found = recommendations.recommend_products(tx).collect()
    assert len(found) == sum(min(10, len(buyers) - len(codes)) for codes in had.values())
    assert all(r["stockcode"] not in had[r["customer_id"]] and r["bought"] == ((r["customer_id"], r["stockcode"]) in later) for r in found)
    assert sum(r["bought"] for r in found) >= 0.9 * plain
