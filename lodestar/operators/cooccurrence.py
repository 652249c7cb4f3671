"""Forward word co-occurrence within a line: pair counts, relative frequencies, stripes.

Every position pair i < j of a line is a forward pair, so a line of t terms
gives t(t-1)/2 pairs and a few very long lines dominate the work. Terms are dealt
over ``SHARES`` shares, and a line is sent to the shares of its terms, each time
from the first such term on. A share's task expands the pairs that its own terms start
and counts them on the spot: what is shuffled are lines, never pairs, and
a long line's work is spread over all shares.

Pairs are counted on term ids rather than strings: hashing and
comparing two numbers is about twice as fast as two strings, and the shuffled
lines are smaller. Ids are 32-bit hashes of the terms, or 64-bit ones where the
vocabulary is too large for those; terms that share a hash get numbers of their own. The distinct pairs are decoded back to terms
after counting, so the extra work is linear in the vocabulary and in the
distinct pairs while the savings grow with the quadratic raw pairs.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.text import tokenize
from lodestar.operators.relational import share_of_group, top_k_per_group
from lodestar.session import new_output_path

# Shares that the terms are dealt over by default; a long line is sent to every one of them.
SHARES = 64

# Terms of a line whose pairs one row of a share starts.
CHUNK_TERMS = 4096

# Lines of up to so many terms repeat few of them, so they aren't searched for repeats.
FEW_TERMS = 64

# Terms that may share a 32-bit id; every term of the corpus is compared with each of them.
MAX_CLASHES = 16


def line_terms(lines: DataFrame, profile: str, line: str = "line",
               keys: tuple[str, ...] = ("doc", "line_no")) -> DataFrame:
    """One row per line with at least two terms: ``keys`` and ``terms``."""
    return (
        lines.select(*keys, tokenize(F.col(line), profile).alias("terms"))
        .where(F.size("terms") >= 2)
    )


def _share_numbers(spark: SparkSession, partitions: int, shares: int) -> list[int]:
    """A number for every share, such that hashing deals them evenly over ``partitions``.

    Shares that met in one partition would have to keep all their distinct pairs in one task's memory.
    """
    number = F.col("id").cast("int")
    tried = spark.range(max(2000, 20 * partitions)).select(number.alias("number"), F.pmod(F.hash(number), F.lit(partitions)).alias("partition"))
    turns: dict[int, int] = defaultdict(int)
    order = []
    for row in sorted(tried.collect()):
        order.append((turns[row.partition], row.number))
        turns[row.partition] += 1
    return [number for _, number in sorted(order)[:shares]]


def _first_terms(ids: DataFrame, chunk_terms: int, partitions: int | None, shares: int = SHARES,
                 repeats: bool = True) -> DataFrame:
    """``(share, own, w1, rest)``: every term occurrence with the terms after it, in the task of its share.

    ``own`` says how many of the terms that w1 was sent with may start pairs there. It is null for all of them:
    a length in every row would make short lines larger when compressed.

    Without ``repeats``, ``rest`` holds every later term at least once, but not each time. Of a long line's
    terms of other shares only the last occurrence is sent then: it is after all that any is after.
    """
    partitions = partitions or shares
    numbers = F.array(*map(F.lit, _share_numbers(ids.sparkSession, partitions, shares)))

    def share_of(term: Column) -> Column:
        return F.get(numbers, F.pmod(term, F.lit(shares)).cast("int"))

    # At least one start: this may run before filters on empty lines.
    starts = F.sequence(F.lit(0), F.greatest(F.size("terms"), F.lit(1)) - 1, F.lit(chunk_terms))
    chunks = ids.select("terms", F.explode(starts).alias("start"))
    of_terms = F.transform(F.slice("terms", F.col("start") + 1, chunk_terms), share_of)
    # The share that alone needs a term where it stands, or -1 for all.
    needed = F.transform("terms", lambda term, i: F.struct(term.alias("term"), F.when(
        F.array_contains(F.slice("terms", i + 2, F.size("terms")), term), share_of(term)).otherwise(-1).alias("by")))
    needed = F.when(F.lit(not repeats) & (F.size("terms") > FEW_TERMS), needed)
    sent = chunks.select("*", needed.alias("needed"), of_terms.alias("shares"))
    sent = sent.select("*", F.explode(F.array_distinct("shares")).alias("share"))
    first = F.col("start") + F.array_position("shares", F.col("share")).cast("int")
    end = F.col("start") + chunk_terms
    sent = sent.where(first < F.size("terms"))  # else nothing comes after it

    def part(start: Column, length: Column) -> Column:
        selected = F.filter(F.slice("needed", start, length), lambda x: (x["by"] == -1) | (x["by"] == F.col("share")))
        return F.coalesce(selected["term"], F.slice("terms", start, length))

    own, others = part(first, end - first + 1), part(end + 1, F.size("terms"))
    sent = sent.select("share", own.alias("own"), others.alias("others")).select(
        "share", F.when(F.size("others") > 0, F.size("own")).alias("own"), F.concat("own", "others").alias("terms"))
    sent = sent.repartition(partitions, "share")
    # With plain posexplode, filters on empty and null lists would select the terms several times before they are sent.
    firsts = sent.select("share", "own", "terms", F.posexplode_outer("terms").alias("k", "w1"))
    starts_pairs = F.col("own").isNull() | (F.col("k") < F.col("own"))
    return firsts.where(starts_pairs & (share_of(F.col("w1")) == F.col("share"))).select(
        "share", "own", "w1", F.slice("terms", F.col("k") + 2, F.size("terms")).alias("rest"))


def _counted(pairs: DataFrame, w2: str) -> DataFrame:
    """Rows per pair. The pairs of a share are in one task already, so they are counted there."""
    return pairs.groupBy("share", "w1", w2).agg(F.count(F.lit(1)).alias("n"))


def term_id(term: Column | str) -> Column:
    """A 32-bit hash of a term."""
    return F.hash(term)


def _clashing_terms(vocabulary: DataFrame) -> DataFrame:
    """The terms of ``(id, term)`` that share an id."""
    shared = vocabulary.groupBy("id").agg(F.count(F.lit(1)).alias("terms")).where("terms > 1")
    return vocabulary.join(shared, "id", "left_semi").select("term")


def _own_numbers(vocabulary: DataFrame) -> dict[str, int]:
    """Unused ids for the few terms of ``(id, term)`` that share an id."""
    clashing = sorted(r.term for r in _clashing_terms(vocabulary).collect())
    free: list[int] = []
    start = 0
    while len(free) < len(clashing):
        tried = range(start, start + 2 * len(clashing))
        used = {r.id for r in vocabulary.where(F.col("id").isin(list(tried))).select("id").collect()}
        free += [number for number in tried if number not in used]
        start = tried.stop
    return dict(zip(clashing, free))


def encode_terms(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with their terms replaced by ids, and the ``(id, term)`` vocabulary.

    The distinct terms are stored once in the shared folder.
    """
    path = new_output_path(terms.sparkSession, "vocabulary")
    terms.select(F.explode("terms").alias("term")).distinct().write.parquet(path)
    words = terms.sparkSession.read.schema("term string").parquet(path)
    hashed = term_id
    if _clashing_terms(words.select(hashed("term").alias("id"), "term")).limit(MAX_CLASHES + 1).count() > MAX_CLASHES:
        hashed = F.xxhash64
    own = _own_numbers(words.select(hashed("term").alias("id"), "term"))

    def number(term: Column) -> Column:
        if not own:
            return hashed(term)
        numbers = F.create_map(*(F.lit(x) for pair in own.items() for x in pair))
        return F.coalesce(F.try_element_at(numbers, term), hashed(term))

    return (terms.withColumn("terms", F.transform("terms", number)),
            words.select(number(F.col("term")).alias("id"), "term"))


def decode_terms(df: DataFrame, vocabulary: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace id ``columns`` by their terms; ids are unique in the vocabulary."""
    out = df
    for name in columns:
        terms = vocabulary.select(F.col("id").alias(name), F.col("term").alias("_term"))
        out = out.join(terms, name).drop(name).withColumnRenamed("_term", name)
    return out.select(*df.columns)


def _id_pair_counts(ids: DataFrame, chunk_terms: int = CHUNK_TERMS, partitions: int | None = None,
                    shares: int = SHARES) -> DataFrame:
    firsts = _first_terms(ids, chunk_terms, partitions, shares)
    return _counted(firsts.select("share", "w1", F.explode("rest").alias("w2")), "w2").drop("share")


def pair_counts(terms: DataFrame, **kwargs) -> DataFrame:
    """``(w1, w2, n)``: how many position pairs i < j in a line hold w1 then w2."""
    ids, vocabulary = encode_terms(terms)
    return decode_terms(_id_pair_counts(ids, **kwargs), vocabulary, ("w1", "w2"))


def follower_marginals(terms: DataFrame) -> DataFrame:
    """``(w1, m)``: forward pairs started by w1, i.e. terms after each of its occurrences.

    Linear in the corpus: no pair is generated.
    """
    occ = terms.select(F.size("terms").alias("n"), F.posexplode("terms").alias("i", "w1"))
    return (
        occ.groupBy("w1")
        .agg(F.sum(F.col("n") - F.col("i") - 1).alias("m"))
        .where(F.col("m") > 0)
    )


def relative_frequencies(counts: DataFrame, marginals: DataFrame) -> DataFrame:
    """``(w1, w2, rel_freq)`` with rel_freq = n(w1, w2) / m(w1)."""
    return share_of_group(counts, marginals, "w1", "n", "m", "rel_freq").select(
        "w1", "w2", "rel_freq"
    )


def top_follower_candidates(terms: DataFrame, k: int = 5, **kwargs) -> DataFrame:
    """``(w1, w2, n)`` holding, per w1, every follower that can rank in its top ``k``.

    A follower's relative frequency is its count over the marginal of w1,
    which all followers of w1 share, so counts order them exactly as relative
    frequencies do. ``rank() <= k`` on the count keeps every follower tied
    with the k-th, so the top ``k`` by relative frequency and then w2 is among
    the candidates whatever the tie-break. The cut runs on term ids and is
    planned as a window group limit, trimmed within each task before the
    shuffle; only the candidates are decoded to terms.
    """
    ids, vocabulary = encode_terms(terms)
    counts = _id_pair_counts(ids, **kwargs)
    by_count = Window.partitionBy("w1").orderBy(F.col("n").desc())
    candidates = (
        counts.withColumn("_cut", F.rank().over(by_count))
        .where(F.col("_cut") <= k)
        .drop("_cut")
    )
    return decode_terms(candidates, vocabulary, ("w1", "w2"))


def top_followers(rel_freq: DataFrame, k: int = 5) -> DataFrame:
    """Per w1 the ``k`` followers with the highest relative frequency (ties by w2)."""
    ranked = top_k_per_group(
        rel_freq, ["w1"], [F.col("rel_freq").desc(), F.col("w2").asc()], k
    )
    return ranked.select("w1", "rank", "w2", "rel_freq")


def follower_presence_counts(terms: DataFrame, chunk_terms: int = CHUNK_TERMS,
                             partitions: int | None = None, shares: int = SHARES) -> DataFrame:
    """``(share, w1, u, n)``: occurrences of w1 followed at least once by u later in the line.

    All rows of a w1 are in the task of its ``share``.
    """
    ids, vocabulary = encode_terms(terms)
    firsts = _first_terms(ids, chunk_terms, partitions, shares, repeats=False)
    counts = _counted(firsts.select("share", "w1", F.explode(F.array_distinct("rest")).alias("u")), "u")
    return decode_terms(counts, vocabulary, ("w1", "u"))


def stripes(presence: DataFrame) -> DataFrame:
    """``(w1, stripe map<u, n>)`` from follower presence counts."""
    return presence.groupBy("share", "w1").agg(
        F.map_from_entries(F.collect_list(F.struct("u", "n"))).alias("stripe")
    ).drop("share")
