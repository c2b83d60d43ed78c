"""Sums that are the same however rows are partitioned, and equal to exact arithmetic."""

import random
from fractions import Fraction


from adlens.functions.exact import exact_sum
from adlens.operators.recommend import advertiser_rates, rank_advertisers


def test_equals_exact_arithmetic(spark):
    draw = random.Random(2)
    kinds = [lambda: draw.uniform(-1, 1), lambda: round(draw.uniform(0, 9), 2), lambda: draw.uniform(-1, 1) * 10.0 ** draw.randrange(-12, 16), lambda: draw.choice([2.0**53, -(2.0**53), 1.0, 2.0**-50, 2.0**-60, 0.5])]
    groups = {n: [draw.choice(kinds)() if n % 5 == 4 else kinds[n % 5]() for _ in range(draw.randrange(1, 60))] for n in range(600)}
    groups[1000], groups[1001], groups[1002] = [None, None], [1e300, 1.0], [None, 0.1, 0.2, -0.3]
    rows = [(n, x) for n, values in groups.items() for x in values]
    found = {r.n: r.total for r in spark.createDataFrame(rows, "n int, x double").groupBy("n").agg(exact_sum("x").alias("total")).collect()}
    for n, values in groups.items():
        known = [Fraction(x) for x in values if x is not None]
        assert found[n] == (float(sum(known)) if known else None), values


def test_partitioning_changes_no_rank(spark):
    draw = random.Random(3)
    money = [0.1, 0.2, 0.3, 1e9 + 0.1, -1e9, 0.7, 1e-9]
    shown = spark.createDataFrame([(f"{adv}-{n}", 1, "IT", adv) for adv in range(12) for n in range(40)], "id string, app_id int, country_code string, advertiser_id int")
    order = [draw.choice(money) for _ in range(40)]
    clicked = [(f"{adv}-{n}", x) for adv in range(12) for n, x in enumerate(draw.sample(order, 40))]  # equal sums in other orders
    results = set()
    for parts in range(1, 21):
        draw.shuffle(clicked)
        clicks = spark.createDataFrame(clicked, "impression_id string, revenue double").repartition(parts)
        results.add(tuple(map(tuple, rank_advertisers(advertiser_rates(shown.repartition(parts), clicks)).orderBy("rank").collect())))
    assert len(results) == 1 and [r[2] for r in next(iter(results))] == list(range(12))
