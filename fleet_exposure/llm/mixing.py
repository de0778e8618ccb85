"""Mixing the sources of a collection to target weights by Poisson replication.

Each document is repeated a random number of times, drawn from a Poisson
distribution whose mean is the repetition rate of its source: the source's
share of the tokens wanted over the tokens that it has. The draw inverts the
distribution at a number in [0, 1) hashed from the seed and the document, so
that a run can be repeated and a lost task gives the same rows again. The
repetitions are then shuffled over the whole collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.session import bounded_broadcast, ensure_checkpoint_dir

# A larger mean is drawn as a sum of Poisson numbers of at most this mean,
# as exp(-mean) has to be a number above zero.
LARGEST_MEAN = 500.0


def size_shares(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights (source, weight) that follow the sources' sizes to a power.

    1 keeps the present shares, 0 gives every source the same.
    """
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters per source, at least 1; a null source is a source of its own."""
    return docs.groupBy("source").agg(F.greatest(F.lit(1), F.sum(F.coalesce(F.length("text"), F.lit(0)))).alias("size"))


def _cumulative(mean: Column) -> Column:
    """Array of the Poisson probabilities of at most 0, 1, 2, ... up to where they are 1 in double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 25).cast("int")
    first = F.exp(-mean)
    zero = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def step(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        total = F.element_at(so_far["sums"], -1) + p
        return F.struct(p.alias("p"), F.concat(so_far["sums"], F.array(total)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), zero, step, lambda x: x["sums"])


def _count(seed: int) -> Column:
    """Number of repetitions: per summand, how many cumulative probabilities lie at or below its hashed number."""

    def draw(part: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), part, "doc_id", "text"), 11)
        u = bits.cast("double") / float(1 << 53)
        return F.size(F.filter("cumulative", lambda c: c <= u))

    return F.aggregate(F.sequence(F.lit(1), "summands"), F.lit(0), lambda n, part: n + draw(part))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source, ...) repeated and shuffled so that sources have target weights.

    ``weights`` has (source, weight), needs not add up to 1 and leaves out
    sources that it doesn't name or gives no positive weight; by default
    weights are the square roots of the sources' sizes. ``total`` is the
    number of characters wanted, by default as many as there are. All columns
    and rows can hold nulls. Equal rows are repeated equally often.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = source_sizes(docs).checkpoint()
    weights = size_shares(sizes) if weights is None else weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    known = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    known = known.where("weight > 0").select("s.source", "size", F.col("weight").cast("double").alias("weight")).checkpoint()
    sums = known.agg(F.sum("weight").alias("w"), F.sum("size").alias("n"), F.count("*").alias("sources")).first()
    rate = F.col("weight") / F.lit(sums["w"] or 1.0) * F.lit(float(total or sums["n"] or 0)) / F.col("size")
    summands = F.greatest(F.lit(1), F.ceil(rate / LARGEST_MEAN)).cast("int")
    rates = known.select(F.col("source").alias("named"), rate.alias("rate"), summands.alias("summands"))
    rates = rates.withColumn("cumulative", _cumulative(F.col("rate") / F.col("summands")))

    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    # The row number parts equal rows in the shuffle, however many they are.
    rows = docs.select(whole, "doc_id", "text", "source", F.monotonically_increasing_id().alias("number"))
    rates = bounded_broadcast(rates, sums["sources"], limit=10_000)
    drawn = rows.join(rates, F.col("source").eqNullSafe(F.col("named"))).select("row", "number", _count(seed).alias("times"))
    copies = drawn.where("times > 0").select("row", "number", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    place = F.xxhash64(F.lit(seed), "number", "copy")
    shuffled = copies.select("row", place.alias("place")).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*")
