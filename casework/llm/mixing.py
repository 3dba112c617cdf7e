"""Mixing document sources to target weights, block by block.

The words of each source form one long stream, cut into blocks of fixed length.
Every output shard draws its number of blocks per source from a multinomial
distribution; the few draws by which a source misses its share in total are
handed to the sources that lack them.  A source's n-th draw is mapped to a block
by a pseudorandom permutation of the block numbers, a new one for each pass, so
that no block comes a second time before all have come once.  Blocks and draws
then meet in a join on (source, block).  All of it is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.tables import stored, text_of

WORD = r"([^\x20\x09-\x0D]+)"
#: Rounds of the permutation; each moves about half of all numbers.
ROUNDS = 24
#: Sources whose running sums one task works out.
SPAN = 65_536


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """The place of ``number`` in a pseudorandom permutation of 0 .. size - 1 that ``key`` selects.

    In every round a number may swap places with its mirror image around a
    random point; both of the pair decide alike, so no two ever meet.
    """
    def swap(x: Column, step: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(step, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirror), step, *key) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number, swap)


def _with_earlier_sums(rows: DataFrame, **values: Column) -> DataFrame:
    """``rows`` (rank, ...) with the sum of each value over all smaller ranks, for any number of ranks."""
    rows = rows.withColumns({"span": F.floor(F.col("rank") / SPAN)} | values)
    totals = rows.groupBy("span").agg(*[F.sum(name).alias(f"{name}_all") for name in values])
    within = Window.partitionBy("span").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)  # one row per span
    offsets = totals.select("span", *[F.coalesce(F.sum(f"{name}_all").over(before), F.lit(0)).alias(f"{name}_all") for name in values])
    own = {name: F.coalesce(F.sum(name).over(within), F.lit(0)) for name in values}
    return (rows.withColumns(own).join(offsets, "span")
            .withColumns({name: F.col(name) + F.col(f"{name}_all") for name in values})
            .drop("span", *[f"{name}_all" for name in values]))


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column], most: float = 3.0) -> DataFrame:
    """``sizes`` (key, source_size) with ``rank`` in key order, from 0, and ``target``.

    Targets add up to all sizes and follow ``weight(rank)``, but stop at ``most``
    times the source's size; what is cut off is shared by weight among the rest.
    """
    # Sorted partitions are numbered by themselves, then moved up by the rows before them: one row per partition.
    ordered = stored(sizes.orderBy("key").select("key", "source_size", F.spark_partition_id().alias("part"),
                                                 F.monotonically_increasing_id().alias("id")), "sources")
    parts = (ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
             .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")))
    ranked = (ordered.join(parts, "part").withColumn("rank", F.col("id") - F.col("first") + F.col("before"))
              .select("key", "source_size", "rank", weight(F.col("rank")).cast("double").alias("weight"),
                      (F.col("source_size") * most).alias("limit")))
    total = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, capped = 0.0, -1
    while True:  # each time more sources reach their limit, until none is above it
        full = F.col("weight") * level >= F.col("limit")
        cut, free, count = ranked.agg(F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
                                      F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
                                      F.count_if(full)).first()
        if count == capped or not free:
            return ranked.select("key", "source_size", "rank", F.least("limit", F.col("weight") * level).alias("target")
                                 if free else F.col("limit").alias("target"))
        level, capped = (total - cut) / free, count


def word_streams(docs: DataFrame, row: Column) -> DataFrame:
    """doc_id, ``row``, key, size and ``start``, the place of each document's first word in its source's stream.

    Documents follow one another by a hash of their id.  A running sum within
    each of many hash ranges, and one over the ranges' totals, spread a source
    of any size over all tasks.
    """
    text = text_of(docs)
    words = stored(docs.select(
        docs["doc_id"], F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit("~")).alias("key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text).alias("tie"),
        row.alias("row")), "document-sizes")
    ranges = max(1, round(words.count() ** 0.5))
    words = words.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))
    within = Window.partitionBy("key", "range").orderBy("doc_id", "size", "tie", "row").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (words.groupBy("key", "range").agg(F.sum("size").alias("n"))
               .select("key", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return (words.withColumn("own", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["key", "range"])
            .select("doc_id", "row", "key", "size", (F.col("own") + F.col("offset")).alias("start")))


def drawn_blocks(sources: DataFrame, block: int, shard_blocks: int, seed: int) -> DataFrame:
    """shard, key, block: one row per block that an output shard takes.

    ``sources`` has key, source_size and target.
    """
    number = F.ceil(F.col("source_size") / block).cast("long")
    passes = F.floor(F.col("target") / F.col("source_size")).cast("long")
    last = F.least(number, F.round((F.col("target") - passes * F.col("source_size")) / block).cast("long"))
    quotas = (sources.where("source_size > 0").select("key", "rank", number.alias("blocks"), (passes * number + last).alias("quota"))
              .where("quota > 0"))
    # The sources side by side on a line of ``total`` places.
    quotas = stored(_with_earlier_sums(quotas, low=F.col("quota")).withColumn("high", F.col("low") + F.col("quota")), "source-quotas")
    total, count = quotas.agg(F.coalesce(F.max("high"), F.lit(0)), F.count(F.lit(1))).first()
    # A draw is a random place on the line.  It finds its source through a grid at least as fine as the sources are many.
    width = max(1, total // max(1024, 2 * count))
    grid = quotas.select("key", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell"))
    draws = (quotas.sparkSession.range(total)
             .select(F.floor(F.col("id") / shard_blocks).alias("shard"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(total)).alias("place"))
             .withColumn("cell", F.floor(F.col("place") / width)))
    counts = stored(draws.join(grid, "cell").where("place >= low AND place < high")
                    .groupBy("shard", "key").agg(F.count(F.lit(1)).alias("n")), "shard-counts")
    # What a source drew too often goes to those that drew too little, in order: both sides are numbered alike.
    drawn = counts.groupBy("key").agg(F.sum("n").alias("drawn"))
    known = quotas.join(drawn, "key", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
    over, under = F.greatest(F.col("drawn") - F.col("quota"), F.lit(0)), F.greatest(F.col("quota") - F.col("drawn"), F.lit(0))
    known = stored(_with_earlier_sums(known, over_from=over, under_from=under).select(
        "key", "blocks", "quota", "drawn", "over_from", "under_from"), "source-draws")
    earlier = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # The few rows stand for many draws, so they are dealt to a fixed number of tasks instead of one by their size.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(known, "key")
                .repartition(tasks, "shard", "key")
                .select("shard", "key", "blocks", "quota", "over_from",
                        F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("draw")))
    kept = numbered.where("draw < quota").select("shard", "key", "blocks", "draw")
    lacking = known.where("quota > drawn").select(
        F.col("key"), "blocks", F.posexplode(F.sequence(F.col("drawn"), F.col("quota") - 1)).alias("at", "draw"),
        "under_from").select("key", "blocks", "draw", (F.col("under_from") + F.col("at")).alias("turn"))
    moved = (numbered.where("draw >= quota").select("shard", (F.col("over_from") + F.col("draw") - F.col("quota")).alias("turn"))
             .join(lacking, "turn").select("shard", "key", "blocks", "draw"))
    in_pass = F.floor(F.col("draw") / F.col("blocks"))
    return kept.unionByName(moved).select("shard", "key", permuted(
        F.pmod("draw", "blocks"), F.col("blocks"), F.col("key"), in_pass, F.lit(seed)).alias("block"))


def _pieces(streams: DataFrame, block: int) -> DataFrame:
    """One row per document and block that it reaches into: the words from ``start`` of it, ``words`` of them."""
    end = F.col("start") + F.col("size")
    spread = streams.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((end - 1) / block))))
    low = F.greatest(F.col("start"), F.col("block") * block)
    return spread.select("row", "key", "block", low.alias("place"), (low - F.col("start")).alias("from"),
                         (F.least(end, (F.col("block") + 1) * block) - low).alias("words"))


def mixture(docs: DataFrame, weight: Callable[[Column], Column], most: float = 3.0, block: int = 64,
            shard_blocks: int = 4096, seed: int = 0, row: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(documents, draws, pieces) of a mix of ``docs`` (doc_id, text, source).

    ``documents`` has every row's doc_id, row, key, size, source_size and target;
    ``draws`` the blocks of each output shard; ``pieces`` says which words of
    which row a block holds.  A null text has no words; null is a source of its
    own, the last in order.  Repeated rows are mixed like any others.  ``row``
    tells rows apart; by default they are numbered.
    """
    streams = stored(word_streams(docs, F.monotonically_increasing_id() if row is None else row), "word-streams")
    sources = stored(source_targets(streams.groupBy("key").agg(F.sum("size").alias("source_size")), weight, most), "source-targets")
    documents = streams.join(sources, "key").select("doc_id", "row", "key", "size", "source_size", "target")
    return documents, drawn_blocks(sources, block, shard_blocks, seed), _pieces(streams, block)


def words_taken(docs: DataFrame, weight: Callable[[Column], Column], **settings) -> DataFrame:
    """doc_id, size, source_size, target and ``taken`` of every row: the words that the mix takes, repeats counted.

    ``settings`` are those of :func:`mixture`.  No rows in, no rows out.
    """
    documents, draws, pieces = mixture(docs, weight, **settings)
    times = draws.groupBy("key", "block").agg(F.count(F.lit(1)).alias("times"))
    taken = (pieces.join(times, ["key", "block"]).groupBy("row")
             .agg(F.sum(F.col("times") * F.col("words")).alias("taken")))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_texts(docs: DataFrame, weight: Callable[[Column], Column], **settings) -> DataFrame:
    """shard, slot, source and text: the blocks of the mix, words separated by single spaces, in random order per shard."""
    docs = stored(docs.select("doc_id", "text", "source", F.monotonically_increasing_id().alias("row")), "numbered-documents")
    _, draws, pieces = mixture(docs, weight, row=F.col("row"), **settings)
    words = docs.select("row", F.regexp_extract_all(text_of(docs), F.lit(WORD)).alias("all"))
    part = F.slice("all", (F.col("from") + 1).cast("int"), F.col("words").cast("int"))
    blocks = (pieces.join(words, "row").select("key", "block", F.struct("place", F.array_join(part, " ").alias("part")).alias("part"))
              .groupBy("key", "block").agg(F.sort_array(F.collect_list("part")).alias("parts")))
    order = Window.partitionBy("shard").orderBy(F.xxhash64("shard", "key", "block"), "key", "block")
    return (draws.withColumn("slot", F.row_number().over(order) - 1).join(blocks, ["key", "block"])
            .select("shard", "slot", F.when(F.col("key") != "~", F.substr("key", F.lit(2))).alias("source"),
                    F.array_join("parts.part", " ").alias("text")))
