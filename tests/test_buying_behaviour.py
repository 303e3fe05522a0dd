"""Baskets, returns, spells, prices, churn, forecasts and look-alike descriptions on small made-up lines."""

from __future__ import annotations

import itertools
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest
from conftest import data_root

from salesmart.operators import churn, demand, purchases, similar_texts
from salesmart.plans import reports

SILVER = "invoice string, stock_code string, description string, quantity int, invoice_date timestamp, price double, customer_id double, country string"
DAY = datetime(2024, 1, 1, 9)


def _lines(spark, rows):
    """Lines from (invoice, product, quantity, days after DAY or None, price, customer)."""
    full = [(i, p, p.lower(), q, None if d is None else DAY + timedelta(days=d), price, c, "UK") for i, p, q, d, price, c in rows]
    return spark.createDataFrame(full, SILVER)


def test_returns_find_the_latest_sale_by_then(spark):
    rows = [
        ("10", "A", 2, 0, 1.0, 1.0), ("12", "A", 1, 5, 1.0, 1.0), ("11", "A", 1, 5, 1.0, 1.0), ("13", "A", 1, 9, 1.0, 1.0), ("14", "A", 1, None, 1.0, 1.0),
        ("C1", "A", -1, 5, 1.0, 1.0), ("C2", "A", -3, 8, 1.0, 1.0), ("C2", "A", -3, 8, 1.0, 1.0), ("C3", "A", -1, None, 1.0, 1.0), ("C4", "A", -1, 9, 1.0, 2.0),
        ("C5", "B", -1, 9, 1.0, 1.0), ("15", "B", 0, 1, 1.0, 1.0),
    ]
    got = sorted((r.invoice, r.units, r.sale_invoice, r.days_kept) for r in purchases.match_returns(_lines(spark, rows)).collect())
    assert got == [("C1", 1, "11", 0), ("C2", 3, "11", 3), ("C2", 3, "11", 3), ("C3", 1, None, None), ("C4", 1, None, None), ("C5", 1, None, None)]


def test_a_gap_of_exactly_the_limit_continues_a_spell(spark):
    rows = [("1", "A", 1, 0, 2.0, 1.0), ("2", "A", 1, 14, 2.0, 1.0), ("2", "B", 2, 14, 2.0, 1.0), ("3", "A", 1, 28.00001, 2.0, 1.0), ("4", "A", 1, None, 2.0, 1.0), ("5", "A", 1, 3, 2.0, 2.0)]
    got = sorted((r.customer_id, r.spell, r.invoices, r.amount, r.days_away) for r in purchases.buying_spells(_lines(spark, rows)).collect())
    assert got == [(1.0, 1, 2, 8.0, None), (1.0, 2, 1, 2.0, 14), (2.0, 1, 1, 2.0, None)]


def test_a_price_that_returns_begins_a_new_run(spark):
    prices = [(0, 2.0), (0, 2.0), (0, 1.0), (3, 2.0), (4, 1.0), (4, 3.0), (9, 2.0), (10, 0.0), (10, float("nan")), (None, 5.0)]
    rows = [(str(k), "A", 1, d, p, 1.0) for k, (d, p) in enumerate(prices)]
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.price, r.previous_price, r.sale_days) for r in purchases.price_history(_lines(spark, rows)).orderBy("valid_from").collect()]
    assert got == [(1, 4, 2.0, None, 2), (5, 9, 1.0, 2.0, 1), (10, None, 2.0, 1.0, 1)]


def _order(rows, value):
    """Share of pairs of one who stayed away and one who did not in which ``value`` is higher for the former."""
    away, back = ([value(r) for r in rows if r.stayed_away is s] for s in (True, False))
    back.sort()
    return sum(bisect_left(back, v) + bisect_right(back, v) for v in away) / (2 * len(away) * len(back))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_churn_risk_keeps_its_laws(spark, folder):
    rows = reports.customer_churn_risk(spark, str(data_root() / folder)).collect()
    then = [r for r in rows if r.stayed_away is not None]
    assert abs(sum(r.risk for r in then) - sum(r.stayed_away for r in then)) <= 0.05 * len(then)
    assert _order(then, lambda r: r.risk) >= _order(then, lambda r: -r.frequency) - 0.03
    assert all(0 <= r.risk <= 1 for r in rows)
    assert len({(r.recency, r.frequency, r.monetary, r.risk) for r in rows}) == len({(r.recency, r.frequency, r.monetary) for r in rows})


def test_churn_risk_without_anything_to_learn(spark):
    one_day = _lines(spark, [("1", "A", 1, 0, 2.0, 1.0), ("2", "A", 1, 1, 2.0, 2.0)])
    assert [r.risk for r in churn.churn_risk(one_day).collect()] == [0.5, 0.5]
    all_left = one_day.union(_lines(spark, [("3", "A", 1, 200, 2.0, 3.0)]))
    assert {r.risk for r in churn.churn_risk(all_left).collect()} == {1.0}


def test_forecasts_equal_a_plain_loop(spark):
    r = random.Random(2)
    units = {p: [(d, r.randint(1, 30)) for d in sorted(r.sample(range(1, 70), n))] for p, n in (("A", 40), ("B", 3), ("C", 1))}
    units["C"] = [(70, 5)]
    rows = [("1", p, q, d, 1.0, 1.0) for p, sold in units.items() for d, q in sold]
    got = {x.stock_code: tuple(x)[1:] for x in demand.forecast_demand(_lines(spark, rows)).collect()}
    for p, sold in units.items():
        weeks = [0.0] * (1 + (70 - sold[0][0]) // 7)
        for d, q in sold:
            weeks[len(weeks) - 1 - (70 - d) // 7] += q
        tried = []
        for k in range(1, 10):
            forecast, errors = weeks[0], []
            for week in weeks[1:]:
                errors.append(week - forecast)
                forecast += k / 10 * errors[-1]
            tried.append((sum(e * e for e in errors), k / 10, forecast, sum(map(abs, errors)) / len(errors) if errors else None))
        best = next(t for t in tried if t[0] <= 1.000001 * min(tried)[0] + 0.000001)
        assert got[p] == (len(weeks), best[1], pytest.approx(best[2]), best[3] if best[3] is None else pytest.approx(best[3]))


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    r = random.Random(4)
    words = ["a", "ab", "é", "blue mug", "blue jug"] + ["".join(r.choices("abé ", k=r.randint(1, 9))).strip() for _ in range(150)]
    for word in r.sample(words, 60):
        at = r.randint(0, len(word))
        words.append(word[:at] + r.choice("abé") + word[at + r.randint(0, 1) :])
    texts = sorted(set(words) - {""})
    got = sorted(map(tuple, similar_texts.similar_pairs(spark.createDataFrame([(w,) for w in [*texts, texts[0], "", None]], "text string")).collect()))
    assert got == [(a, b, d) for a, b in itertools.combinations(texts, 2) if (d := _distance(a, b)) <= 2]
    folded = spark.createDataFrame([("\tRED  Mug ",)], "t string").select(similar_texts.folded_text("t")).first()[0]
    assert folded == "red mug"
