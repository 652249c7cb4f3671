"""Shards: exact balance and gapless slots always, few cut links where groups fit."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lodestar.llm.sharding import balance_shards


def shards_of(df, n):
    rows = df.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(n))
    for taken in slots.values():
        assert sorted(taken) == list(range(len(taken)))
    sizes = [len(slots[s]) for s in range(n)]
    assert max(sizes) - min(sizes) <= 1
    return rows


def test_groups_stay_together_and_a_huge_one_takes_few_shards(spark):
    rows = [(i, "huge") for i in range(400)]
    rows += [(1000 + i, f"pair{i // 2}") for i in range(300)]
    rows += [(2000 + i, f"single{i}") for i in range(400)] + [(3000 + i, None) for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, link string")
    got = shards_of(balance_shards(docs, "link", n_shards=8), 8)
    assert sorted(r.row.doc_id for r in got) == sorted(r[0] for r in rows)
    where = defaultdict(Counter)
    for r in got:
        where[r.row.link][r.shard] += 1
    # 150 rows fit into a shard, so a group of 400 needs three at least.
    assert sum(sorted(where["huge"].values())[-4:]) >= 300
    assert sum(len(c) == 1 for k, c in where.items() if k and k.startswith("pair")) >= 130


@pytest.mark.parametrize("rows", [
    [], [(None, None)], [(1, "a")] * 7, [(None, "x"), (None, "x"), (2, None)],
    [(i, f"g{i % 2}") for i in range(50)],
])
def test_odd_tables_keep_the_law(spark, rows):
    docs = spark.createDataFrame(rows, "shard long, link string")
    assert len(shards_of(balance_shards(docs, "link", n_shards=4), 4)) == len(rows)


def test_cut_groups_against_the_least_possible(spark):
    """Two shards: groups that can't be parted into equal halves need a cut, found by trying all parts."""
    for sizes in ([3, 3, 2, 2, 1, 1], [5, 4, 3], [4, 4, 4], [2] * 7):
        half = sum(sizes) // 2
        sums = {sum(chosen) for n in range(len(sizes) + 1) for chosen in combinations(sizes, n)}
        least = 0 if sums & {half, sum(sizes) - half} else 1
        rows = [(i, f"g{group}") for group, size in enumerate(sizes) for i in range(size)]
        where = defaultdict(set)
        for r in shards_of(balance_shards(spark.createDataFrame(rows, "id int, link string"), "link", 2), 2):
            where[r.row.link].add(r.shard)
        assert least <= sum(len(shards) > 1 for shards in where.values()) <= least + 1


def test_groups_stay_whole_where_every_row_has_a_partner(spark):
    """Shards are full of linked rows then, so none has free room to gather a group in."""
    def cut(rows):
        docs = spark.createDataFrame(rows, "doc_id long, link string")
        where = defaultdict(set)
        for r in shards_of(balance_shards(docs, "link", n_shards=8), 8):
            where[r.row.link].add(r.shard)
        return {link: len(shards) for link, shards in where.items() if len(shards) > 1}

    assert len(cut([(i, f"pair{i // 2}") for i in range(8000)])) <= 16
    # A third of all rows fits into three of the eight shards.
    spread = cut([(i, "huge" if i < 3000 else f"group{i // 50}") for i in range(9000)])
    assert spread.pop("huge") == 3
    assert len(spread) <= 16
