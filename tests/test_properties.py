"""Generated inputs checked against plain-Python definitions."""

import math
import random
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions.cleaning import null_if_marker, strict_decimal, strict_int
from adlens.operators import attribution, recommend, summary

TEXT = st.text(alphabet="0123456789+-.eE ,$aAnNuUlL\t", max_size=8) | st.sampled_from(
    ["", "NA", "na", "NULL", "null", "NaN", "Infinity", "2147483647", "2147483648", "-2147483648", "1e400"])


def _int(v):
    if v is None or v.upper() in ("", "NULL", "NA") or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def _decimal(v):
    if v is None or not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", v):
        return None
    x = float(v.strip())
    return x if math.isfinite(x) else None


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(null_if_marker("v").alias("m"), strict_int("v").alias("i"), strict_decimal("v").alias("d")).collect()
    for v, r in zip(values, got):
        assert r.m == (None if v.upper() in ("", "NULL", "NA") else v)
        assert r.i == _int(v)
        assert r.d == _decimal(v)


def _generated(seed=7, rows=3000):
    """Impressions and clicks made up for the test: one hot id with a third of
    all rows spread over many segments, null ids, repeats, ids under two
    advertisers, orphan clicks and zero or negative revenue."""
    rnd = random.Random(seed)
    apps, countries = [1, 2, 3, None], ["US", "DE", None]
    imps = []
    for n in range(rows):
        if n % 3 == 0:
            ident = "hot"
        elif n % 17 == 0:
            ident = None
        else:
            ident = f"id{rnd.randrange(400)}"
        imps.append((ident, rnd.choice(apps), rnd.choice(countries), rnd.choice([10, 11, 12, None]), "f", n, None))
    clicks = [(rnd.choice(["hot", "hot", "orphan"] + [f"id{i}" for i in range(400)]), rnd.choice([0.0, -0.5, 0.25, 1.5, 2.0]))
              for _ in range(900)]
    return imps, clicks


def test_reports_match_brute_force(spark):
    imps, clicks = _generated()
    import datetime as dt

    imp_df = spark.createDataFrame(
        [(i, a, c, adv, f, n, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=n)) for i, a, c, adv, f, n, _ in imps],
        "id string, app_id int, country_code string, advertiser_id int, source_file string, record_no bigint, "
        "landed_at timestamp").repartition(5)
    click_df = spark.createDataFrame(clicks, "impression_id string, revenue double").repartition(3)

    per_id = defaultdict(lambda: [0, 0.0])
    for i, r in clicks:
        per_id[i][0] += 1
        per_id[i][1] += r

    seg_rows, seg_ids = defaultdict(int), defaultdict(set)
    adv_rows, adv_ids = defaultdict(int), defaultdict(set)
    for i, a, c, adv, *_ in imps:
        seg_rows[(a, c)] += 1
        adv_rows[(a, c, adv)] += 1
        if i is not None:
            seg_ids[(a, c)].add(i)
            adv_ids[(a, c, adv)].add(i)
    want = {}
    for seg, n in seg_rows.items():
        clicked = [per_id[i] for i in seg_ids[seg] if i in per_id]
        want[seg] = (n, sum(x[0] for x in clicked), sum(x[1] for x in clicked))
    got = {(r.app_id, r.country_code): (r.impressions, r.clicks, r.revenue)
           for r in summary.segment_summary(imp_df, click_df).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-9)

    rates = {}
    for key, n in adv_rows.items():
        clicked = [per_id[i][1] for i in adv_ids[key] if i in per_id]
        rates[key] = (sum(clicked) / n) if clicked else None
    lists = defaultdict(list)
    for key, rate in rates.items():
        lists[key[:2]].append((rate is None, -(rate or 0.0), key[2] is None, key[2] or 0, key[2]))
    want_recs = {seg: [x[4] for x in sorted(v)[:5] if x[4] is not None] for seg, v in lists.items()}
    got_recs = {(r.app_id, r.country_code): r.recommended_advertiser_ids
                for r in recommend.recommend_advertisers(imp_df, click_df).collect()}
    assert got_recs == want_recs

    last = {}
    for i, a, c, adv, f, n, _ in imps:
        last[i] = (a, c)
    counts = defaultdict(int)
    for i, *_ in imps:
        counts[i] += 1
    got_last = {r.id: ((r.app_id, r.country_code), r.impressions)
                for r in attribution.last_row_attribution(imp_df).collect()}
    assert got_last == {i: (last[i], counts[i]) for i in last}
