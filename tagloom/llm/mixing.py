"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the number of copies it should have on average.  Among all rates
that give each source its target number of words, the balanced ones stay closest (in relative
entropy) to one copy of each document.  They have the form ``exp(tilt * size)``, with one tilt
per source and no rate above the allowed number of copies: a source that must shrink gives up
long documents first and so keeps as many different documents as it can.

The tilts solve a convex problem, by Newton steps on a table of distinct document sizes per
source.  A source of ``n`` words has under ``sqrt(2 n)`` distinct sizes, so even one that holds
most of the collection is a short table there.  Rates are then rounded to whole copies by a hash
of the document, and the few documents that bring each source closest to its target are corrected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.text import saved, word_count

STEEPEST = 1e5


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_copies: int) -> DataFrame:
    """Target of each source: its weight's part of ``share`` times all words.

    ``sizes`` has ``source, source_size``.  Sources in code-point order (null last) take the
    weights in turn.  A target stops at ``max_copies`` times its source; what is left over is
    shared again by weight until no target is above its limit.  Adds ``source_no, target``.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = saved(sizes.withColumn("source_no", F.row_number().over(in_order)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)), "source-weights")
    limit = max_copies * F.col("source_size")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = None, F.lit(False)
    while True:
        taken, open_weight = ranked.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        level = (total - (taken or 0)) / open_weight if open_weight else per_weight or 0.0
        if per_weight is not None and level <= per_weight:
            break
        per_weight = level
        full = F.lit(per_weight) * F.col("weight") >= limit
    return ranked.select("source", "source_no", "source_size",
                         F.least(limit.cast("double"), F.lit(per_weight) * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)), F.exp(F.least(tilt * size, F.lit(50.0))))


def balance(histogram: DataFrame, targets: DataFrame, max_copies: int,
            tolerance: float = 1e-6, max_rounds: int = 60) -> DataFrame:
    """The ``tilt`` of each source, as ``source_no, tilt``.

    ``histogram`` counts documents ``n`` per ``source_no, size``.  A Newton step on the logarithm
    of the source's words that would leave the known bracket is replaced by halving the bracket.
    A ``RuntimeError`` says if a source still misses its target after ``max_rounds``.
    """
    state = saved(targets.select("source_no", "target", F.lit(0.0).alias("tilt"),
                                 F.lit(-STEEPEST).alias("low"), F.lit(STEEPEST).alias("high")), "tilts")
    for _ in range(max_rounds):
        rate = _rate(F.col("tilt"), F.col("size"), max_copies)
        words = F.col("n") * F.col("size") * rate
        free = F.when(rate < max_copies, words * F.col("size")).otherwise(0.0)
        tilt, high, low = F.col("tilt"), F.col("high"), F.col("low")
        above = F.col("words") > F.col("target")
        step = tilt + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
        new_low, new_high = F.when(above, low).otherwise(tilt), F.when(above, tilt).otherwise(high)
        off = F.abs(F.col("words") / F.col("target") - 1) > tolerance
        state = saved(
            state.join(histogram, "source_no").groupBy("source_no", "target", "tilt", "low", "high")
            .agg(F.sum(words).alias("words"), F.sum(free).alias("slope"))
            .withColumns({"new_low": new_low, "new_high": new_high, "off": off,
                          "step": F.when(F.col("slope") > 0, step)})
            .select("source_no", "target",
                    F.when(~F.col("off"), tilt)
                    .when((F.col("step") > F.col("new_low")) & (F.col("step") < F.col("new_high")), F.col("step"))
                    .otherwise((F.col("new_low") + F.col("new_high")) / 2).alias("tilt"),
                    F.col("new_low").alias("low"), F.col("new_high").alias("high"), "off"), "tilts")
        if not state.where("off").limit(1).count():
            return state.select("source_no", "tilt")
        state = state.drop("off")
    raise RuntimeError(f"some source still missed its target after {max_rounds} rounds")


def _corrections(rounded: DataFrame, targets: DataFrame, max_copies: int, rounds: int) -> DataFrame:
    """One copy more or less for single documents, as ``row, change``.

    Each round takes, in every source, the document whose change brings the source closest to
    its target; sources that no single document improves stay as they are.
    """
    state = saved(rounded.groupBy("source_no").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
                  .join(targets, "source_no")
                  .select("source_no", (F.col("target") - F.col("words")).alias("missing"),
                          F.array().cast("array<struct<row:bigint,change:bigint>>").alias("changes")), "corrections")
    for _ in range(rounds):
        change = F.when(F.col("missing") > 0, 1).otherwise(-1).cast("long")
        left = F.abs(F.col("missing") - change * F.col("size"))
        usable = ((F.col("copies") + change).between(0, max_copies) & (left < F.abs("missing"))
                  & ~F.exists("changes", lambda c: c["row"] == F.col("row")))
        best = F.min(F.when(usable, F.struct(left.alias("left"), F.xxhash64("size", "doc_id").alias("tie"), "row",
                                             "size", change.alias("change")))).alias("best")
        picked = rounded.join(state, "source_no").groupBy("source_no").agg(best)
        state = saved(state.join(picked, "source_no").select(
            "source_no",
            F.coalesce(F.col("missing") - F.col("best.change") * F.col("best.size"), "missing").alias("missing"),
            F.when(F.col("best").isNull(), F.col("changes")).otherwise(
                F.array_append("changes", F.struct("best.row", "best.change"))).alias("changes")), "corrections")
    return state.select(F.explode("changes").alias("c")).select("c.row", "c.change")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, max_copies: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                correction_rounds: int = 6) -> DataFrame:
    """Copies of every document in a mix of ``share`` times all words.

    Returns ``doc_id, source, size`` (words of the text), ``source_size``, ``target``, ``rate``,
    ``copies`` (0 to ``max_copies``) and ``taken`` (words in all copies), one row per input row.
    Documents without words, null texts included, keep their one copy and count nothing.  A null
    source is a source.  Equal input gives an equal result; an empty table gives no rows.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights, share, max_copies), "source-targets")
    numbered = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "t.source_no", "t.source_size", "t.target")
    wanted = targets.where("target > 0")
    histogram = saved(numbered.where("size > 0").groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("n")),
                      "size-histogram")
    tilts = balance(histogram, wanted.where(F.col("target") < max_copies * F.col("source_size")), max_copies)
    rate = (F.when(F.col("size") == 0, 1.0)
            .when(F.col("target") <= 0, 0.0)
            .when(F.col("tilt").isNull(), float(max_copies))
            .otherwise(_rate(F.col("tilt"), F.col("size"), max_copies)))
    chance = F.pmod(F.xxhash64("doc_id", "size", F.lit("copies")), F.lit(2 ** 52)) / F.lit(float(2 ** 52))
    rounded = saved(numbered.join(tilts, "source_no", "left").withColumn("rate", rate)
                    .withColumn("copies", F.floor(F.col("rate") + chance).cast("long")).drop("tilt"), "copies")
    changes = _corrections(rounded.where("size > 0"), wanted.select("source_no", "target"),
                           max_copies, correction_rounds)
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    return rounded.join(changes, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", "rate", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def copies_of(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it.

    Rows that share id, source and number of words are taken equally often; so are rows without an id.
    """
    keys = ["doc_id", "source", "size"]
    copies = mix_sources(docs, weights, **options).groupBy(*keys).agg(F.max("copies").alias("copies"))
    # Whole rows are packed, so that no column of theirs can clash with the ones added here.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    return (rows.alias("d").join(copies.alias("c"), same).where("c.copies > 0")
            .select(F.explode(F.array_repeat("d.row", F.col("c.copies").cast("int"))).alias("row")).select("row.*"))
