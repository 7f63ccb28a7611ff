"""Teams, customer scores and product pairs against plain Python, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

from cleanledger.plans import baskets, teams, trends

LINES = "order_id long, product_id long, unit_price double, quantity int, discount double"
ORDERS = "order_id long, customer_code string, employee_id long, order_date date"


def test_chain_of_a_thousand_takes_few_rounds(spark, monkeypatch):
    rounds = []
    write = teams.write_table
    monkeypatch.setattr(teams, "write_table", lambda df, path: rounds.append(path) or write(df, path))
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)], "head long, member long")
    found = teams.everyone_below(links)
    assert found.count() == 1000 * 1001 // 2
    assert len(rounds) <= 12


def test_loops_and_unknown_heads_end(spark):
    people = {1: None, 2: 1, 3: 2, 4: 6, 5: 4, 6: 5, 7: 7, 8: 99, 9: 4}     # 4, 5 and 6 form a loop
    staff = spark.createDataFrame(list(people.items()) * 2, "employee_id long, reports_to long")
    orders = spark.createDataFrame([(i, "A", i % 9 + 1, dt.date(2020, 1, 1)) for i in range(40)], ORDERS)
    lines = spark.createDataFrame([(i, 1, 2.0, i, 0.0) for i in range(0, 40, 2)], LINES)
    below = {p: {p} for p in people}
    for _ in people:
        for p, head in people.items():
            for team in below.values():
                if head in team:
                    team.add(p)
    own = {p: [i for i in range(40) if i % 9 + 1 == p] for p in people}

    def worth(team):
        return sum(2.0 * i for p in team for i in own[p] if i % 2 == 0)
    got = {r.employee_id: tuple(r[1:]) for r in teams.team_sales(staff, orders, lines).collect()}
    assert got == {p: (len(t), sum(len(own[m]) for m in t), worth({p}), worth(t)) for p, t in below.items()}


def test_scores_of_ties(spark):
    counts = {"A": 1, "B": 1, "C": 2, "D": 4, "E": 9}
    ids = iter(range(99))
    orders = [(next(ids), c, 1, dt.date(2020, 1, 10 - n)) for c, n in counts.items() for _ in range(n)]
    # Spends of 0.1 + 0.2 and 0.3 are equal once added exactly.
    prices = {"A": [0.3], "B": [0.1, 0.2], "C": [0.1], "D": [5.0], "E": [7.0]}
    first = {c: next(o[0] for o in orders if o[1] == c) for c in counts}
    lines = [(first[c], i, p, 1, 0.0) for c, ps in prices.items() for i, p in enumerate(ps)]
    lines += [(o[0], 9, None, 1, 0.0) for o in orders]
    got = {r.customer_code: tuple(r[4:]) for r in trends.rfm_scores(
        spark.createDataFrame(orders + orders[:3], ORDERS), spark.createDataFrame(lines, LINES)).collect()}
    assert got == {"A": (5, 2, 3), "B": (5, 2, 3), "C": (3, 3, 1), "D": (2, 4, 4), "E": (1, 5, 5)}


def test_pairs_of_a_huge_order_are_made_by_many_tasks(spark):
    rng = random.Random(4)
    orders = {o: set(rng.sample(range(300), rng.randrange(1, 6))) for o in range(200)} | {-1: set(range(300))}
    rows = [(o, p, 1.0, 1, 0.0) for o, ps in orders.items() for p in ps]
    df = spark.createDataFrame(rows + rows[:50], LINES)
    got = {(r[0], r[1]): tuple(r[2:]) for r in baskets.products_bought_together(df, part_products=20).collect()}
    single = Counter(p for ps in orders.values() for p in ps)
    both = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    assert got.keys() == both.keys()
    for (a, b), (together, in_a, in_b, lift) in got.items():
        assert (together, in_a, in_b) == (both[a, b], single[a], single[b])
        assert math.isclose(lift, together * len(orders) / (in_a * in_b))


def test_gaps_between_months_are_not_bridged(spark):
    days = [dt.date(2020, 1, 5), dt.date(2020, 2, 5), dt.date(2020, 4, 5), dt.date(2021, 2, 1), dt.date(2021, 4, 1)]
    orders = spark.createDataFrame([(i, "A", 1, d) for i, d in enumerate(days)], ORDERS)
    lines = spark.createDataFrame([(i, 1, float(10 * (i + 1)), 1, 0.0) for i in range(4)], LINES)
    got = sorted(tuple(r) for r in trends.monthly_sales_trend(orders, lines).collect())
    assert [r[3] for r in got] == [None, 2.0, None, None, None]
    assert [r[4] for r in got] == [None, None, None, 2.0, None]
