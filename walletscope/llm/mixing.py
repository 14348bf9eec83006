"""Mix the sources of a corpus to target weights in fixed-length blocks.

1. Every source's documents are laid end to end and cut into blocks of
   ``block_words`` words, so a block may span documents and a long document
   spans blocks.
2. Each source has a target: its weight's share of all words, but never more
   than ``max_repeats`` times its size; what a full source can't take is shared
   again by weight.
3. The output is dealt into shards. Each shard draws how many blocks it takes
   from each source: the whole part of the expected count, and a multinomial
   draw for the slots that remain, stratified so that small sources stay near
   their target. A source at its limit gives every block ``max_repeats`` times,
   spread over the shards.
4. A source's n-th slot maps to a block through a pseudorandom permutation of
   the block indexes, a new one for each pass over the source, and slots and
   blocks are joined by index.

Documents of one source are packed in many buckets, so a source with most of
the corpus is no single task. All draws are hashes of ``seed`` and an index:
reruns and lost executors give the same mix.

Null texts and texts without words have size 0 and are never taken. Null is a
source of its own, ordered last. Repeated rows count each time. An empty table
gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.llm.words import word_count, words
from walletscope.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)  # dealt to the sources in order, repeating
MAX_REPEATS = 3
BLOCK_WORDS = 128
BUCKET_WORDS = 1_000_000
SHARD_SLOTS = 1024
PERMUTATION_ROUNDS = 16
IDENTITY = ["doc_id", "source", "text_key"]


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, source, text_key and size of every document row, written once."""
    return materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_key"), word_count(F.col("text")).alias("size")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size and target (words) of each source.

    Sources fill up in the order of ``max_repeats * size / weight``. If the
    first k are full, the others get ``rate`` words per unit of weight; k is
    right once the next source isn't above its limit at that rate.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "position")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.withColumn("position", F.row_number().over(by_name))
    weighted = ranked.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * max_repeats)
    rated = weighted.withColumn(
        "rate", (F.sum("source_size").over(everything)
                 - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))
    final = rated.withColumn("final_rate", F.max(fits).over(everything))
    return final.select(
        "source", "source_size",
        F.least(F.col("final_rate") * F.col("weight"), F.col("limit").cast("double"))
        .alias("target"))


def packed(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``start``, the place of a document's first word within its
    source, and the row's own key ``bucket``, ``place``."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    buckets = total // BUCKET_WORDS + 1
    dealt = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(buckets)))
    order = Window.partitionBy("source", "bucket").orderBy("doc_id", "text_key")
    inside = dealt.withColumns({
        "place": F.row_number().over(order),
        "start": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")})
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("bucket").alias("at"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    return (inside.join(offsets, F.col("source").eqNullSafe(F.col("of"))
                        & (F.col("bucket") == F.col("at")))
            .withColumn("start", F.col("start") + F.col("offset")).drop("of", "at", "offset"))


def pieces(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each block that a document reaches into: ``block``, its first
    word ``from_word`` within the document, and ``n_words``."""
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return cut.withColumns({"from_word": begin - F.col("start"), "n_words": end - begin})


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A keyed pseudorandom permutation of 0 .. size-1, for any size.

    Each round pairs every index with ``shift - index`` and swaps the pair or
    not, as a hash of the round and the pair's larger index says.
    """
    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - x, size)
        return F.when(F.xxhash64(turn, F.greatest(x, partner), *key) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swap_or_not)


def drawn_slots(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """shard, source, turn and block of every slot of the mix; ``turn`` numbers
    the slots of one source in one shard."""
    # The counts are a small table, the slots made from them are not: a fixed number
    # of tasks makes them, where Spark would join small partitions into one.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everything = Window.partitionBy()
    running = Window.orderBy(F.col("source").asc_nulls_last())
    wanted = targets.where("source_size > 0").withColumn(
        "n_blocks", F.ceil(F.col("source_size") / block_words)
    ).withColumn("wanted", F.col("target") / F.col("source_size") * F.col("n_blocks"))
    # Shards hold many more slots than there are sources, so the table of
    # counts by shard and source stays smaller than the mix.
    slots = F.greatest(F.lit(SHARD_SLOTS), F.count("*").over(everything) * 16)
    shares = (wanted.withColumn("shards", F.ceil(F.sum("wanted").over(everything) / slots))
              .withColumn("expected", F.col("wanted") / F.col("shards"))
              .withColumn("whole", F.floor("expected"))
              .withColumn("full", F.col("target") >= F.col("source_size") * max_repeats)
              .withColumn("part", F.when(F.col("full"), 0.0).otherwise(F.col("expected") - F.col("whole")))
              .withColumn("parts", F.sum("part").over(everything))
              .withColumn("high", F.try_divide(F.sum("part").over(running), "parts"))
              .withColumn("low", F.col("high") - F.try_divide("part", "parts")))
    by_shard = shares.withColumn("shard", F.explode(F.sequence(F.lit(1), F.col("shards"))))
    # Every source of a shard sees the same draws, one from each of equal ranges, and
    # counts those in its own range.
    n_draws = F.round("parts").cast("int")

    def draw(i: Column) -> Column:
        return (i - 1 + uniform(F.lit(seed), F.col("shard"), i)) / n_draws

    draws = F.filter(F.sequence(F.lit(0), n_draws),
                     lambda i: (i > 0) & (draw(i) >= F.col("low")) & (draw(i) < F.col("high")))

    def up_to(shard: Column) -> Column:
        return F.floor(F.col("n_blocks") * max_repeats * shard / F.col("shards"))

    counted = by_shard.withColumn("n", F.when(F.col("full"), up_to(F.col("shard")) - up_to(F.col("shard") - 1))
                                  .otherwise(F.col("whole") + F.size(draws)))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
                .where("n > 0").repartition(tasks, "shard")
                .withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
                .withColumn("index", F.col("before") + F.col("turn") - 1)
                .withColumn("lap", F.floor(F.col("index") / F.col("n_blocks"))))
    # A source close to its limit may draw a block more than it has.
    return numbered.where(F.col("lap") < max_repeats).select(
        "shard", "source", "turn",
        permuted(F.col("index") % F.col("n_blocks"), F.col("n_blocks"), F.lit(seed),
                 F.coalesce("source", F.lit("")), F.col("lap")).alias("block"))


def shuffled(slots: DataFrame) -> DataFrame:
    """``slots`` marked for a merge join. They are made from one row per source, so
    Spark takes them for a small table and would send all of them to every task."""
    return slots.hint("merge")


def same_block() -> Column:
    return F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_block"))


def mixture(documents: DataFrame, seed: int = 0) -> DataFrame:
    """How much of every document the mix takes: doc_id, size, source, source_size,
    target and taken, one row per document row."""
    sizes = measured(documents)
    targets = source_targets(sizes)
    placed = packed(sizes)
    times = drawn_slots(targets, seed).groupBy("source", "block").agg(F.count("*").alias("times"))
    times = shuffled(times.withColumnsRenamed({"source": "slot_source", "block": "slot_block"}))
    taken = (pieces(placed).join(times, same_block())
             .groupBy("source", "bucket", "place")
             .agg(F.sum(F.col("n_words") * F.col("times")).alias("taken"))
             .withColumnsRenamed({"source": "of", "bucket": "of_bucket", "place": "of_place"}))
    of = targets.select(F.col("source").alias("target_source"), "source_size", "target")
    return (placed.join(taken, F.col("source").eqNullSafe(F.col("of"))
                        & (F.col("bucket") == F.col("of_bucket"))
                        & (F.col("place") == F.col("of_place")), "left")
            .join(of, F.col("source").eqNullSafe(F.col("target_source")))
            .select("doc_id", "size", "source", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_texts(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: shard, source, turn, part, doc_id and text.

    The parts of one turn in order make a block. The texts move once: what a
    document gives is worked out from the sizes and then joined to its text.
    """
    sizes = measured(documents)
    slots = shuffled(drawn_slots(source_targets(sizes), seed).withColumnsRenamed(
        {"source": "slot_source", "block": "slot_block"}))
    given = (pieces(packed(sizes)).join(slots, same_block()).groupBy(*IDENTITY)
             .agg(F.collect_list(F.struct(
                 "shard", "turn",
                 (F.col("start") + F.col("from_word") - F.col("block") * BLOCK_WORDS).alias("part"),
                 "from_word", "n_words")).alias("given"))
             .withColumnsRenamed({c: f"given_{c}" for c in IDENTITY}))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("source").cast("string").alias("source"),
                             F.xxhash64("text").alias("text_key"), "text")
    joined = texts.join(given, F.col("doc_id").eqNullSafe(F.col("given_doc_id"))
                        & F.col("source").eqNullSafe(F.col("given_source"))
                        & (F.col("text_key") == F.col("given_text_key")))
    # Equal rows share one list of places, so only one of them hands it out.
    once = joined.withColumn("copy", F.row_number().over(
        Window.partitionBy(*IDENTITY).orderBy("text_key"))).where("copy = 1")
    return (once.select("doc_id", "source", words(F.col("text")).alias("words"), "given")
            .select("doc_id", "source", "words", F.explode("given").alias("g"))
            .select("g.shard", "source", "g.turn", "g.part", "doc_id",
                    F.array_join(F.slice("words", (F.col("g.from_word") + 1).cast("int"),
                                         F.col("g.n_words").cast("int")), " ").alias("text")))
