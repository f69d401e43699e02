"""Mixing sources to target weights by pivotal dependent rounding, in built-in functions only.

A source's target makes each of its documents worth a fractional number of copies. Two documents
at a time trade their fractions at random until one is whole (Deville and Tillé, 1998). Trades keep
each document's expected copies and the pair's words, so a source misses its target by less than one
document. Small groups trade first and hand their one open document up a reduction tree.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ratehouse.llm.identity import deduplicate_documents, row_key
from ratehouse.llm.ordering import uniform, with_exclusive_prefix_sum
from ratehouse.llm.texts import word_count
from ratehouse.session import get_shuffle_partitions
from ratehouse.sources.scratch import MAX_BROADCAST_ROWS, materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds the column ``weight`` to a table with one row per ``source``."""

DOCUMENTS_PER_SALT = 100_000
REPEATS_PER_TASK = 100_000


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFunction:
    """Weigh sources by name. All others, and the null source, weigh ``others``."""
    table = create_map(
        *(lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    weight = try_element_at(table.cast("map<string,double>"), col("source"))
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight, lit(float(others)))
    )


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Deal ``cycle`` out again and again to the sources in code point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumn("unnamed", col("source").isNull())
        place = (col("place") % len(cycle)).cast("int")
        return (
            with_exclusive_prefix_sum(keyed, ["unnamed", "source"], lit(1), "place")
            .withColumn("weight", get(lit([float(weight) for weight in cycle]), place))
            .drop("unnamed", "place")
        )

    return weigh


def plan_mix(
    documents: DataFrame,
    weigh: WeightFunction,
    volume: float = 1.0,
    max_copies: int = 2,
    fan_in: int = 64,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each of ``documents`` (doc_id, text, source).

    The sources share ``volume`` times the corpus's words by weight. No target exceeds
    ``max_copies`` times its source's words; the excess goes to the other sources. Each row gets
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and the
    ``row_key`` that ``apply_mix`` needs. The plan depends on the rows and the seed alone.

    A null or empty text has size 0 and is drawn on its own, at its source's rate. A long text is
    taken whole or not at all. Null is a source, and an id, like any other. Repeated rows each
    count. No rows give an empty plan, and other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("the reduction tree needs a fan-in of at least 2")
    sized = _number_duplicates(
        documents.select(
            row_key().alias("row_key"),
            col("source").cast("string").alias("source"),
            word_count().alias("size"),
        )
    )
    sources = materialize(
        sized.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
    )
    targets = _with_targets(materialize(weigh(sources)), volume, max_copies)
    source_count, most_documents = sources.agg(F.count("*"), F.max("documents")).first()

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    contenders = _join_sources(sized, targets, source_count).select(
        struct("source", "source_size", "target", floor(rate).alias("certain")).alias(
            "quota"
        ),
        col("documents").alias("width"),
        struct(
            xxhash64("row_key", "repeat", lit(seed)).alias("turn"),
            "row_key",
            "size",
            (rate - floor(rate)).alias("chance"),
        ).alias("document"),
    )
    return _round_probabilities(contenders, most_documents or 0, fan_in).select(
        "document.row_key.doc_id",
        "quota.source",
        "document.size",
        "quota.source_size",
        "quota.target",
        (col("quota.certain") + col("drawn").cast("long")).alias("copies"),
        "document.row_key",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` with all their columns, each as often as its ``plan_mix`` takes it.

    Of rows with the same id and text, one stands for the copies of all.
    """
    copies = plan.select(explode(array_repeat("row_key", col("copies").cast("int"))))
    taken = copies.toDF("row_key").join(deduplicate_documents(documents), "row_key")
    return taken.select("document.*")


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` in which equal ones differ in ``repeat``, so that they share no node."""
    counted = materialize(rows.groupBy(*rows.columns).count())
    count = col("count")
    runs = explode(sequence(lit(0), count - 1, lit(REPEATS_PER_TASK)))
    last = F.least(col("first") + REPEATS_PER_TASK, count) - 1
    repeated = (
        counted.filter(count > 1)
        .withColumn("first", runs)
        .repartition(get_shuffle_partitions(rows.sparkSession), "row_key", "first")
        .select(*rows.columns, explode(sequence("first", last)).alias("repeat"))
    )
    return repeated.union(counted.filter(count == 1).select(*rows.columns, lit(0)))


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its limit."""
    limit = col("source_size") * float(max_copies)
    level, full_before = 0.0, -1
    while True:
        full = col("weight") * level > limit
        found = sources.agg(
            count_if(full).alias("full"),
            try_divide(
                F.sum("source_size") * float(volume)
                - F.sum(when(full, limit).otherwise(0.0)),
                F.sum(when(~full, col("weight"))),
            ).alias("level"),
        ).first()
        if found.full <= full_before or found.level is None:
            return sources.withColumn("target", F.least(limit, col("weight") * level))
        level, full_before = found.level, found.full


def _join_sources(sized: DataFrame, sources: DataFrame, source_count: int) -> DataFrame:
    """Broadcast a short list of sources. With a long one, salt each source by its documents."""
    if source_count <= MAX_BROADCAST_ROWS:
        return _join_on_source(sized, broadcast(sources))
    salts = ceil(col("documents") / DOCUMENTS_PER_SALT).alias("salts")
    largest = sources.orderBy(desc("documents"), "source").limit(MAX_BROADCAST_ROWS)
    hot = broadcast(largest.select("source", salts))
    count = coalesce("salts", lit(1))
    one_salt = pmod(xxhash64("row_key", "repeat"), count)
    every_salt = explode(sequence(lit(0), count - 1))
    return _join_on_source(
        _join_on_source(sized, hot, how="left")
        .withColumn("salt", one_salt)
        .drop("salts"),
        _join_on_source(sources, hot, how="left").withColumn("salt", every_salt),
        "salt",
    )


def _join_on_source(
    left: DataFrame, right: DataFrame, *more: str, how: str = "inner"
) -> DataFrame:
    # Inside a struct, null equals null.
    boxed = struct("source")
    return (
        left.withColumn("boxed", boxed)
        .join(right.withColumn("boxed", boxed).drop("source"), ["boxed", *more], how)
        .drop("boxed")
    )


def _round_probabilities(contenders: DataFrame, widest: int, fan_in: int) -> DataFrame:
    """Decide for each ``document`` whether its chance of one more copy is ``drawn``.

    ``width`` is the number of nodes that a source has on the level of the tree reached so far.
    """
    can_trade = (col("document.size") > 0) & (col("document.chance") > 0)
    settled = [contenders.filter(~can_trade).select("quota", "document")]
    contenders = contenders.filter(can_trade)
    while widest > 1:
        widest = -(-widest // fan_in)
        nodes = materialize(
            contenders.withColumn("width", ceil(col("width") / fan_in))
            .groupBy("quota", "width", pmod("document.turn", "width"))
            .agg(sort_array(collect_list("document")).alias("documents"))
            .select(
                "quota",
                "width",
                _pivotal_sample(col("documents"), len(settled)).alias("end"),
            )
        )
        settled.append(nodes.select("quota", explode("end.settled").alias("document")))
        contenders = nodes.select("quota", "width", col("end.open").alias("document"))
    everyone = reduce(
        DataFrame.unionByName, settled, contenders.select("quota", "document")
    )
    return everyone.withColumn(
        "drawn", uniform("document.turn") < col("document.chance")
    )


def _pivotal_sample(documents: Column, level: int) -> Column:
    """Fold a node's documents into those ``settled`` at chance 0 or 1, and one still ``open``."""

    def trade(state: Column, rival: Column) -> Column:
        holder = state["open"]
        held = holder["size"] * holder["chance"]
        words = held + rival["size"] * rival["chance"]
        most = F.least(holder["size"], words)
        least = words - F.least(rival["size"], words)
        draw = uniform(
            holder["turn"], rival["turn"], size(state["settled"]), lit(level)
        )

        def outcome(
            done: Column, chance: float, still_open: Column, its_words: Column
        ) -> Column:
            return struct(
                array_append(
                    state["settled"], done.withField("chance", lit(chance))
                ).alias("settled"),
                still_open.withField("chance", its_words / still_open["size"]).alias(
                    "open"
                ),
            )

        def give(winner: Column, loser: Column) -> Column:
            return when(
                words >= winner["size"],
                outcome(winner, 1.0, loser, words - winner["size"]),
            ).otherwise(outcome(loser, 0.0, winner, words))

        holder_wins = draw * (most - least) < held - least
        return when(holder_wins, give(holder, rival)).otherwise(give(rival, holder))

    start = struct(
        F.slice(documents, 1, 0).alias("settled"), documents[0].alias("open")
    )
    return aggregate(F.slice(documents, 2, size(documents)), start, trade)
