"""Mix sources to target weights by Pareto order sampling.

Every document of a source is taken a certain whole number of times; the words
still missing come from a random sample without replacement.  For the sample,
each document's random odds are divided by its inclusion odds, and documents
are taken in ascending order of that ratio until the missing words are
reached.  Inclusion odds grow with a document's length.  Everything here is
built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlake.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
SCORE_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words each source should contribute.

    ``sizes`` has source and source_size.  Sources in code-point order, null
    last, take the weights in turn and share the total; a share above
    ``max_repeats`` times its source stops there and the excess goes to the
    others by weight.  Sources that reach their limit are those with the
    smallest limit per weight, so running sums over that order settle it.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = full_first.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("words_left", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
              .withColumn("full", F.col("cap") * F.col("weight_left") <= F.col("words_left") * F.col("weight")))
    # What one unit of weight gets once the full sources are settled.
    first_open = F.min(F.when(~F.col("full"), F.struct(
        (F.col("cap") / F.col("weight")).alias("limit"),
        (F.col("words_left") / F.col("weight_left")).alias("level")))).over(everything)
    return ranked.select("source", "source_size", "full", F.when(
        F.col("full"), F.col("cap")).otherwise(
        F.col("weight") * first_open["level"]).alias("target"))


def mixture_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                 seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sampling decisions for all documents, as two tables.

    The first has one row per document: doc_id, source, size (its words) and
    score, the ratio of random to inclusion odds mapped to 0..1.  The second
    has one row per source: source_size, target, whole (copies every document
    gets) and the last score and doc_id that get one copy more.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                              word_count(F.col("text")).alias("size")), "mixing-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum((F.col("size") > 0).cast("long")).alias("filled"))
    counts = stored(sizes, "mixing-sources")
    targets = source_targets(counts.select("source", "source_size"), weights, max_repeats)
    times = F.try_divide("target", "source_size")  # a source may have no words
    whole = F.when(F.col("source_size") == 0, 0).when(F.col("full"), max_repeats).otherwise(F.floor(times))
    plan = stored(
        targets.withColumnRenamed("source", "its")
        .join(counts.select("source", "filled"), F.col("its").eqNullSafe(F.col("source")))
        .select("source", "source_size", "target", whole.cast("int").alias("whole"),
                F.greatest(F.lit(0.0), F.coalesce(times - whole, F.lit(0.0))).alias("part"),
                F.try_divide("source_size", "filled").alias("mean")), "mixing-targets")

    # Uniform on (0, 1), the same for a document in every run.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(float(1 << 53))
    odds = F.col("part") / (1 - F.col("part")) * F.col("size") / F.col("mean")
    score = F.when(F.col("size") > 0, draw / (draw + (1 - draw) * odds)).otherwise(F.lit(1.0))
    scored = (rows.withColumnRenamed("source", "its")
              .join(plan, F.col("its").eqNullSafe(F.col("source")))
              .select("doc_id", "source", "size", score.alias("score"),
                      (F.col("part") * F.col("source_size")).alias("missing"))
              .withColumn("bin", F.floor(F.col("score") * SCORE_BINS)))

    # The bin in which a source's missing words run out, then the document in it.
    upto = Window.partitionBy("source").orderBy("bin")
    last_bin = (scored.where("missing > 0").groupBy("source", "bin")
                .agg(F.sum("size").alias("words"), F.max("missing").alias("missing"))
                .withColumn("before", F.sum("words").over(upto) - F.col("words"))
                .where("before < missing AND before + words >= missing")
                .select(F.col("source").alias("its"), F.col("bin").alias("last"), "before"))
    order = Window.partitionBy("source").orderBy("score", "doc_id")
    last = (scored.join(last_bin, F.col("its").eqNullSafe(F.col("source")) & (F.col("bin") == F.col("last")))
            .withColumn("reached", F.col("before") + F.sum("size").over(order))
            .where(F.col("reached") - F.col("size") / 2 <= F.col("missing"))
            .groupBy("source").agg(F.max(F.struct("score", "doc_id")).alias("cut"))
            .select(F.col("source").alias("its"), "cut"))
    # Where even the bin's first document overshoots, everything before the bin is taken.
    cuts = (plan.join(last_bin.select(F.col("its").alias("binned"), "last"),
                      F.col("binned").eqNullSafe(F.col("source")), "left")
            .join(last, F.col("its").eqNullSafe(F.col("source")), "left")
            .select("source", "source_size", "target", "whole", "part", "mean",
                    F.coalesce(F.col("cut.score"), F.col("last") / SCORE_BINS, F.lit(-1.0)).alias("last_score"),
                    F.coalesce(F.col("cut.doc_id"), F.lit(-(1 << 63))).alias("last_id")))
    return scored.select("doc_id", "source", "size", "score"), stored(cuts, "mixing-cuts")


def sample_mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                   seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size, source_size, target, copies (0 to
    ``max_repeats``) and taken (size times copies).  A null text has no words
    and gets its source's whole copies.  Rows that share doc_id and source
    share the random draw.  The same input gives the same mix in every run.
    """
    scored, plan = mixture_plan(docs, weights, max_repeats, seed)
    plan = plan.withColumnRenamed("source", "its")
    extra = ((F.col("score") < F.col("last_score"))
             | ((F.col("score") == F.col("last_score")) & (F.col("doc_id") <= F.col("last_id"))))
    copies = F.col("whole") + (extra & (F.col("size") > 0)).cast("int")
    return (scored.join(plan, F.col("its").eqNullSafe(F.col("source")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).cast("long").alias("taken")))
