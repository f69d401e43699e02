"""Uniformly shuffle rows into exactly sized shards using only built-in Spark functions.

Follows Gustedt, "Efficient sampling of random permutations" (2008). A communication matrix gives
the number of rows each partition sends to each shard, and is sampled from the hypergeometric
distribution induced by a uniform permutation. Each partition permutes its rows and assigns them to
shards according to its row of the matrix. Each shard then permutes the rows it receives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratehouse.llm.ordering import bind, uniform, with_exclusive_prefix_sum
from ratehouse.session import get_shuffle_partitions
from ratehouse.sources.scratch import materialize

HALVINGS_PER_STAGE = 6
MAX_IMBALANCE = 4
# By Hoeffding's bound, a deviation from the mean above this times sqrt(n) has probability < 1e-21.
MAX_STDDEVS = 5.0
ROWS_PER_BLOCK = 1 << 18
MAX_BROADCAST_BYTES = 64 << 20
SWAP_ROUNDS = 64


def shuffle_table_into_shards(
    spark: SparkSession,
    path: str,
    shards: int,
    seed: int = 0,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Read a Parquet table and add a ``shard`` and a contiguous ``slot``, shuffling each row once.

    Logical partitions are blocks of consecutive rows in a file. The scan needs only a row's index
    in its file to permute it within its block and assign it to a shard. The result therefore
    depends only on the files and the seed, regardless of input splits or task retries. Shard sizes
    differ by at most one, and no task holds a whole shard. If the matrix is too large to broadcast,
    the join costs a second shuffle but produces the same result.

    All rows are assigned, including duplicates and rows with nulls or empty or long texts. Empty
    input gives empty output. All columns are kept, but ``shard`` and ``slot`` are overwritten.
    """
    if shards < 1 or rows_per_block < 1:
        raise ValueError("there must be at least one shard, and one row in a block")
    source_df = spark.read.parquet(path)
    metadata = source_df.metadataColumn("_metadata")
    index = metadata["row_index"] % rows_per_block
    block_keys = ["file", "block"]
    data_cols = [
        source_df[f"`{name.replace('`', '``')}`"]
        for name in source_df.drop("shard", "slot").columns
    ]
    indexed_df = source_df.select(
        metadata["file_path"].alias("file"),
        (metadata["row_index"] - index).alias("block"),
        index.alias("index"),
        struct(*data_cols).alias("row"),
    )

    block_sizes_df = materialize(
        indexed_df.groupBy(*block_keys).agg(F.count("*").alias("size"))
    )
    matrix_row_bytes = octet_length("file") + 64 + 32 * least("size", lit(shards))
    stats = block_sizes_df.agg(
        F.count("*"), F.sum("size"), F.sum(matrix_row_bytes)
    ).first()
    partitions, total, matrix_bytes = (value or 0 for value in stats)
    blocks_df = materialize(
        with_exclusive_prefix_sum(block_sizes_df, block_keys, lit(1), "partition")
    )
    halvings = max(partitions - 1, 1).bit_length()
    sizes_df = _partition_sizes(blocks_df, 1 << halvings, col("size"))
    matrix_df = materialize(
        communication_matrix(sizes_df, total, halvings, shards, seed)
    )

    shard_ranges = sort_array(collect_list(struct("last", "shard"))).alias("runs")
    routing_df = blocks_df.join(
        matrix_df.groupBy("partition").agg(shard_ranges), "partition"
    )
    if matrix_bytes <= MAX_BROADCAST_BYTES:
        routing_df = broadcast(routing_df)
    position = (
        permute_index(col("index"), col("size"), xxhash64("partition", lit(seed))) + 1
    )
    assigned_df = (
        indexed_df.join(routing_df, block_keys, "left")
        .withColumn("place", position)
        .withColumn(
            "shard", F.filter("runs", lambda run: col("place") <= run.last)[0].shard
        )
        .select("partition", "place", "shard", "row")
    )
    return _with_slots(assigned_df, matrix_df, total, shards, seed)


def shuffle_into_shards(
    df: DataFrame, shards: int, key: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add a ``shard`` and a contiguous ``slot`` within it. Shard sizes differ by at most one.

    Rows are hash-partitioned on ``key`` into roughly sqrt(row count) logical partitions. Unlike
    input splits, these are stable under executor loss, so the result depends only on the rows and
    the seed. If a hot key skews its partition, the rows are instead partitioned by position and
    materialized. No task holds a whole shard. Partitioning costs an extra shuffle, which
    ``shuffle_table_into_shards`` avoids for data that is already stored.

    All rows are assigned, including duplicates and rows with nulls or empty or long texts. Empty
    input gives empty output. All columns are kept, but ``shard`` and ``slot`` are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    total = df.count()
    halvings = _root_bits(total)

    def assign_partitions(*cols: Column | str) -> DataFrame:
        partition = pmod(xxhash64(*cols, lit(seed)), lit(1 << halvings))
        return df.select(partition.alias("partition"), struct("*").alias("row"))

    keyed_df = assign_partitions(*key)
    sizes_df = _partition_sizes(keyed_df, 1 << halvings, lit(1))
    if sizes_df.select(array_max("sizes")).first()[0] > MAX_IMBALANCE * (
        (total >> halvings) + 16
    ):
        keyed_df = materialize(assign_partitions(monotonically_increasing_id()))
        sizes_df = _partition_sizes(keyed_df, 1 << halvings, lit(1))
    matrix_df = materialize(
        communication_matrix(sizes_df, total, halvings, shards, seed)
    )

    content_hash = xxhash64(col("row").cast("string"), lit(seed))
    partition_window = Window.partitionBy("partition").orderBy(content_hash)
    assigned_df = (
        keyed_df.withColumn("place", row_number().over(partition_window).cast("long"))
        .join(matrix_df, "partition")
        .filter(col("place").between(col("first"), col("last")))
    )
    return _with_slots(assigned_df, matrix_df, total, shards, seed)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shuffle_into_shards`` output to a new path, partitioned by shard, sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    sizes: DataFrame, total: int, halvings: int, shards: int, seed: int
) -> DataFrame:
    """Sample the 1-based range ``first`` to ``last`` that each ``partition`` sends to a ``shard``.

    ``sizes`` holds the row counts of ``2 ** halvings`` partitions, which are bisected recursively.
    Each range of partitions starts with a quota per shard, samples the share of its left half, and
    assigns the remainder to its right half.
    """
    spark = sizes.sparkSession
    shard_sizes = transform(
        sequence(lit(0), lit(shards - 1)),
        lambda shard: (shard < total % shards).cast("long") + total // shards,
    )
    ranges_df = sizes.select(
        lit(0).cast("long").alias("partition"), "sizes", shard_sizes.alias("due")
    )

    half = shiftright(F.size("sizes"), 1)
    left_sizes = F.slice("sizes", 1, half)
    right_sizes = F.slice("sizes", half + 1, half)
    left_quotas = _multivariate_hypergeometric(
        col("due"), _array_sum(left_sizes), xxhash64("partition", half, lit(seed))
    )
    halves = bind(
        left_quotas,
        lambda quotas: array(
            _partition_range_struct(col("partition"), left_sizes, quotas),
            _partition_range_struct(
                col("partition") + half,
                right_sizes,
                zip_with("due", quotas, lambda a, b: a - b),
            ),
        ),
    )
    for depth in range(halvings):
        if depth and depth % HALVINGS_PER_STAGE == 0:
            ranges_df = ranges_df.repartition(
                get_shuffle_partitions(spark), "partition"
            )
        ranges_df = ranges_df.select(inline(halves))

    range_end = F.sum("sent").over(Window.partitionBy("partition").orderBy("shard"))
    return (
        ranges_df.select("partition", posexplode("due").alias("shard", "sent"))
        .filter(col("sent") > 0)
        .select(
            "partition",
            "shard",
            (range_end - col("sent") + 1).alias("first"),
            range_end.alias("last"),
        )
    )


def hypergeometric(good: Column, bad: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of good items drawn without replacement, using the hash ``seed``.

    Iterates over the possible counts using the ratio of consecutive probabilities, and picks the
    one with the largest log probability plus Gumbel noise (the Gumbel-max trick). This works for
    counts of any size.
    """
    mean = draws.cast("double") * good / greatest(good + bad, lit(1))
    max_deviation = MAX_STDDEVS * sqrt(least(good, draws))
    min_count = greatest(draws - bad, floor(mean - max_deviation), lit(0))
    max_count = least(good, draws, ceil(mean + max_deviation))

    def add_gumbel_noise(log_weight: Column, count: Column) -> Column:
        noise = -log(-log(uniform(seed, count)))
        return struct((log_weight + noise).alias("height"), count.alias("count"))

    def step(state: Column, count: Column) -> Column:
        ratio = (good - count + 1) / count * (draws - count + 1) / (bad - draws + count)
        log_weight = state["log_weight"] + log(ratio)
        best = greatest(state["best"], add_gumbel_noise(log_weight, count))
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    initial_state = struct(
        lit(0.0).alias("log_weight"),
        add_gumbel_noise(lit(0.0), min_count).alias("best"),
    )
    final_state = aggregate(sequence(min_count + 1, max_count), initial_state, step)
    return when(min_count < max_count, final_state["best"]["count"]).otherwise(
        min_count
    )


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)`` keyed by ``seed``.

    Uses the swap-or-not shuffle (Hoang et al., 2012). Each round pairs up all positions and swaps
    each pair with probability 1/2, so a row's position is computed independently of other rows.
    """

    def swap(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_num), size) - position, size)
        should_swap = xxhash64(seed, round_num, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(SWAP_ROUNDS)), index.cast("long"), swap)


def _root_bits(total: int) -> int:
    return total.bit_length() // 2 + 1


def _with_slots(
    assigned_df: DataFrame, matrix_df: DataFrame, total: int, shards: int, seed: int
) -> DataFrame:
    """Shuffle each ``row`` to its ``shard`` and assign it a random ``slot`` within that shard."""
    # Each shard is split into buckets that separate tasks sort by a random key. The key depends
    # only on row positions, so each bucket's offset can be computed from the matrix alone.
    sort_key = xxhash64("partition", "place", lit(seed))
    bucket = pmod(sort_key, lit(-(-(1 << _root_bits(total)) // shards)))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    )
    offsets_df = (
        matrix_df.repartition(
            get_shuffle_partitions(assigned_df.sparkSession), "partition", "shard"
        )
        .withColumn("place", explode(sequence("first", "last")))
        .groupBy("shard", bucket.alias("stretch"))
        .count()
        .select("shard", "stretch", (cumulative_count - col("count")).alias("before"))
    )
    bucket_window = Window.partitionBy("shard", "stretch").orderBy(
        sort_key, "partition", "place"
    )
    slot = col("before") + row_number().over(bucket_window) - 1
    return (
        assigned_df.withColumn("stretch", bucket)
        .join(offsets_df, ["shard", "stretch"], "left")
        .withColumn("slot", slot)
        .select("row.*", "shard", "slot")
    )


def _partition_sizes(df: DataFrame, partitions: int, size: Column) -> DataFrame:
    """Materialize one row whose ``sizes`` array holds the sum of ``size`` for each partition."""
    all_partitions_df = df.sparkSession.range(partitions).selectExpr(
        "id AS partition", "0 AS size"
    )
    sizes_df = (
        all_partitions_df.union(df.select("partition", size))
        .groupBy("partition")
        .agg(F.sum("size").alias("size"))
    )
    ordered_sizes = sort_array(collect_list(struct("partition", "size")))
    return materialize(sizes_df.agg(ordered_sizes["size"].alias("sizes")))


def _multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Draw a multivariate hypergeometric sample from ``counts[i]`` items of each category."""

    def make_state(samples: Column, items_left: Column, draws_left: Column) -> Column:
        return struct(
            samples.alias("shares"),
            items_left.alias("items"),
            draws_left.alias("draws"),
        )

    def sample_category(state: Column, good: Column) -> Column:
        items_left = state["items"] - good
        category_seed = xxhash64(seed, F.size(state["shares"]))
        return bind(
            hypergeometric(good, items_left, state["draws"], category_seed),
            lambda drawn: make_state(
                array_append(state["shares"], drawn), items_left, state["draws"] - drawn
            ),
        )

    return aggregate(
        counts,
        make_state(array().cast("array<bigint>"), _array_sum(counts), draws),
        sample_category,
    )["shares"]


def _partition_range_struct(partition: Column, sizes: Column, quotas: Column) -> Column:
    return struct(
        partition.alias("partition"), sizes.alias("sizes"), quotas.alias("due")
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
