"""Daily summaries stay within their error, and bursts are the heaviest runs of hours."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

from lodestar.operators import day_summaries as D
from lodestar.operators.bursts import hashtag_bursts, heaviest_runs
from tests.tables import rows

POSTS = "post_id long, created_at timestamp, text string"


def _at(hour: int) -> datetime:
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hour)


def test_ranges_from_summaries_of_several_deliveries(spark, tmp_path, monkeypatch):
    size = 20
    monkeypatch.setattr(D.summarized, "__defaults__", (size,))
    rng = random.Random(6)
    posts = [(i, _at(rng.randrange(24 * 5)), " ".join(f"#t{int(rng.paretovariate(0.7)) % 300}" for _ in range(3))) for i in range(3000)]
    posts.append((9999, _at(24 * 9), "no hashtag"))
    table = str(tmp_path / "summaries")
    for part in range(3):
        D.add_posts(spark, spark.createDataFrame(posts[part::3], POSTS), table)
    stored = D.read_summaries(spark, table)
    assert stored.groupBy("day").count().agg({"count": "max"}).first()[0] <= size + 1
    assert stored.where("day = '2026-03-10'").count() == 1
    ranges = [(date(2026, 3, a), date(2026, 3, b)) for a, b in ((1, 1), (2, 4), (1, 5), (7, 20))]
    got = rows(D.range_ranking(stored, spark.createDataFrame(ranges, "first_day date, last_day date"), 10))
    for first, last in ranges[:3]:
        true = Counter(t for _, at, text in posts if first <= at.date() <= last for t in text.split() if t[0] == "#")
        n, found = sum(true.values()), [r for r in got if r[:2] == (first, last)]
        assert len(found) == 10 == len({r[3] for r in found})
        assert all(true[r[3]] - n / size <= r[4] <= true[r[3]] for r in found)
    assert len(got) == 30


def test_runs_are_the_heaviest_separate_ones():
    rng = random.Random(8)
    for _ in range(60):
        posts = [rng.randint(1, 9) for _ in range(8)]
        held = [min(p, max(0, rng.randint(-4, 9))) for p in posts]
        cost, price = 0.3, rng.choice([0.1, 1.0, 2.5])
        gains = [h * math.log(2) - p * cost for h, p in zip(held, posts)]
        spans = [(a, b, sum(gains[a:b + 1]) - price) for a in range(8) for b in range(a, 8)]
        spans = [s for s in spans if s[2] > 0]
        best = max((sum(s[2] for s in chosen) for n in range(5) for chosen in combinations(spans, n)
                    if all(x[1] < y[0] for x, y in zip(chosen, chosen[1:]))), default=0)
        uses = [(h, p, sum(posts[:i])) for i, (h, p) in enumerate(zip(held, posts)) if h]
        assert math.isclose(sum(r[3] for r in heaviest_runs(uses, cost, price)), best, abs_tol=1e-9)


def test_a_planted_burst_is_found(spark):
    posts = [(h * 10 + i, _at(h), "#Sale, now #sale," if 30 <= h < 36 or i == 0 and h % 9 == 4 else "nothing new")
             for h in range(100) for i in range(10) if h != 33]
    got = rows(hashtag_bursts(spark.createDataFrame(posts + posts[:50], POSTS)))
    assert [(r[0], r[1].astimezone(timezone.utc), r[2].astimezone(timezone.utc), r[3]) for r in got] == [
        ("#sale,", _at(30), _at(35), 50)]
