"""Even shards that keep linked documents together, by label propagation.

Every row starts with a shard drawn by hash. In each round linked rows ask for the shard
that most of their group have, and move there as far as its quota reaches: its free room
and the room of those that ask to leave it. Rounds end when no fewer groups are split.
What a shard then holds beyond its size moves on in the order of the links, so few more
groups are cut. Large groups are seated first, on as few shards as can hold them.
"""

from __future__ import annotations

import itertools
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.session import discard, stored

N_SHARDS = 16

#: A link's rows are counted in this many parts per shard, so a huge group is never one unit.
PARTS_PER_SHARD = 4

#: A group of more than this share of a shard is seated by itself.
LARGE_GROUPS_PER_SHARD = 32

#: During the rounds a shard may hold this share more than its size, so that groups find room where
#: all shards are full. The last step moves the surplus on in whole groups.
SURPLUS_SHARE = 1 / 32

#: Requests for a shard are admitted in this many steps, so the quota needs no sort of all requests.
QUOTA_STEPS = 1024

#: The rows of a shard or a large group are numbered in this many buckets at once.
BUCKETS = 64


def _requests(labels: DataFrame, turn: int) -> DataFrame:
    """Each part with its group's favourite shard as ``wish``: the one that most of its rows have.

    Ties are drawn anew in every turn, so a group that found one shard full tries another.
    """
    own = F.sum("n").over(Window.partitionBy("link", "label"))
    pull = F.struct("own", F.xxhash64("link", "label", F.lit(turn)).alias("tie"), "label")
    return (
        labels.withColumn("own", own)
        .withColumn("wish", F.max(pull).over(Window.partitionBy("link"))["label"]).drop("own")
        .withColumn("step", F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(QUOTA_STEPS)).cast("int"))
    )


def _admitted(requests: DataFrame, sizes: DataFrame) -> DataFrame:
    """(wish, step) whose requests the quota of the shard covers; at most ``QUOTA_STEPS`` rows a shard."""
    moving = F.col("label") != F.col("wish")
    entering = requests.where(moving).groupBy("wish", "step").agg(F.sum("n").alias("n"))
    # Those that stay take room first; those that leave give theirs up.
    staying = requests.where(~moving).groupBy("wish").agg(F.sum("n").alias("taken"))
    so_far = F.sum("n").over(Window.partitionBy("wish").orderBy("step"))
    return (
        entering.withColumn("so_far", so_far).join(F.broadcast(sizes), "wish")
        .join(staying, "wish", "left")
        .where(F.col("so_far") <= F.col("size") - F.coalesce("taken", F.lit(0)))
        .select("wish", "step", F.lit(True).alias("admitted"))
    )


def _split_groups(labels: DataFrame) -> int:
    shards = labels.groupBy("link").agg(F.min("label").alias("a"), F.max("label").alias("b"))
    return shards.where("a != b").count()


def propagate_labels(labels: DataFrame, sizes: list[int]) -> DataFrame:
    """Move parts of groups, (link, part, n, label), towards their groups' shards in rounds.

    A shard takes no more rows than its size and ``SURPLUS_SHARE`` allow, once those that asked
    to leave have left. Ends with the round after which no fewer groups are split, or none is.
    """
    room = labels.sparkSession.createDataFrame(pa.table({
        "wish": pa.array(range(len(sizes)), pa.int32()), "size": pa.array([math.ceil(size * (1 + SURPLUS_SHARE)) for size in sizes], pa.int64())}))
    split = _split_groups(labels)
    for turn in itertools.count():
        if not split:
            break
        requests = _requests(labels, turn)
        moved = stored(
            requests.join(F.broadcast(_admitted(requests, room)), ["wish", "step"], "left")
            .select("link", "part", "n", F.when(F.col("admitted"), F.col("wish")).otherwise(F.col("label")).alias("label")),
            "shard-labels")
        left = _split_groups(moved)
        if left >= split:
            discard(moved)
            break
        if turn:
            discard(labels)
        labels, split = moved, left
    return labels


def _homes(rows: DataFrame, large_from: int, sizes: list[int]) -> DataFrame:
    """(link, part, large, home) of links with several rows: the shard that the rounds gave them.

    The home of a large group is a number of its own, from the number of shards on.
    """
    n_shards = len(sizes)
    counted = rows.where("link IS NOT NULL").groupBy("link", "part").agg(F.count("*").alias("n"))
    linked = stored(
        counted.withColumn("total", F.sum("n").over(Window.partitionBy("link"))).where("total > 1")
        .withColumn("label", F.col("part") % n_shards),
        "shard-parts")
    totals = linked.where(F.col("total") > large_from).groupBy("link").agg(F.first("total").alias("total"))
    large = [r.link for r in totals.select("link").collect()]
    seats = rows.sparkSession.createDataFrame(pa.table({
        "link": pa.array(large, pa.string()),
        "home": pa.array(range(n_shards, n_shards + len(large)), pa.int32())}))
    seated = linked.join(F.broadcast(seats), "link")
    settled = propagate_labels(
        linked.join(F.broadcast(seats), "link", "left_anti").select("link", "part", "n", "label"), sizes)
    return seated.select("link", "part", F.lit(True).alias("large"), "home").union(
        settled.select("link", "part", F.lit(False), "label"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each home from 0: groups one after the other, then rows without a partner."""
    whole = F.col("linked") & ~F.col("large")
    spread = F.when(whole, F.xxhash64("link", F.lit(1))).otherwise(F.xxhash64("row", F.lit(2)))
    rows = rows.withColumn("bucket", F.pmod(spread, F.lit(BUCKETS)) + F.when(F.col("linked"), 0).otherwise(BUCKETS))
    before = Window.partitionBy("home").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("home", "bucket").agg(F.count("*").alias("n")).select(
        "home", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("home", "bucket").orderBy("link", "row"))
    return rows.join(starts, ["home", "bucket"]).withColumn("number", F.col("before") + within - 1)


def seat_homes(loads: dict[int, int], sizes: list[int]) -> list[dict[str, int]]:
    """Ranges of each home's row numbers with the shard and first slot they get.

    Large groups come first, then each shard takes its own rows. What is left goes
    where most room is.
    """
    free, seated, ranges = list(sizes), dict.fromkeys(loads, 0), []

    def seat(home: int, shard: int) -> None:
        n = min(loads[home] - seated[home], free[shard])
        if n:
            ranges.append({"home": home, "first": seated[home], "end": seated[home] + n,
                           "shard": shard, "slot": sizes[shard] - free[shard]})
        seated[home] += n
        free[shard] -= n

    def seat_rest(home: int) -> None:
        while seated[home] < loads[home]:
            seat(home, max(range(len(sizes)), key=free.__getitem__))

    own = [home for home in sorted(loads) if home < len(sizes)]
    for home in sorted(loads.keys() - set(own), key=lambda home: (-loads[home], home)):
        seat_rest(home)
    for home in own:
        seat(home, home)
    for home in own:
        seat_rest(home)
    return ranges


def balance_shards(docs: DataFrame, link: str, n_shards: int = N_SHARDS) -> DataFrame:
    """Every input row as ``row`` with its ``shard`` and its ``slot`` there, counted from 0.

    ``link`` names a string column; rows with equal links belong together, null
    links to nothing. Shard sizes differ by one row at most. Repeated rows count
    one by one. A group beyond a shard's size spreads over as few shards as can
    hold it; of the smaller groups only a few per shard are cut, however many
    rows have partners. No rows give no rows.
    """
    part = F.pmod(F.xxhash64("row"), F.lit(n_shards * PARTS_PER_SHARD)).cast("int")
    rows = stored(docs.select(F.struct("*").alias("row"), F.col(link).alias("link"))
                  .withColumn("part", part), "shard-rows")
    n_rows = rows.count()
    sizes = [n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)]

    homes = stored(_homes(rows, n_rows // (n_shards * LARGE_GROUPS_PER_SHARD), sizes), "shard-homes")
    placed = stored(
        rows.join(homes, ["link", "part"], "left").select(
            "row", "link", F.col("home").isNotNull().alias("linked"),
            F.coalesce("large", F.lit(False)).alias("large"),
            F.coalesce("home", F.col("part") % n_shards).alias("home")),
        "shard-placed")
    loads = {r.home: r.n for r in placed.groupBy("home").agg(F.count("*").alias("n")).collect()}
    names = ["home", "first", "end", "shard", "slot"]
    ranges = docs.sparkSession.createDataFrame(pa.Table.from_pylist(
        seat_homes(loads, sizes), pa.schema([(name, pa.int64()) for name in names])))
    return (
        _numbered(placed).join(F.broadcast(ranges), "home").where("number >= first AND number < end")
        .select("row", F.col("shard").cast("int").alias("shard"),
                (F.col("slot") + F.col("number") - F.col("first")).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("text_md5"))
    return balance_shards(docs, "text_md5").select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
