"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a link key (equal text, the same thread, the same near-copy group) are
neighbours. Each round joins the documents with their neighbours' shards and moves those that
have more neighbours in another shard there, as far as its quota has room or others leave it.

Documents without neighbours fill what is left, which makes the row counts of any two shards
differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwise.llm.tables import read_table, stored, unused
from shipwise.operators.numbering import numbered

SHARDS = 8
ROUNDS = 16
SLICES = 1024


def _admitted(wishes: dict[tuple[int, int], int], load: dict[int, int], quota: int,
              shards: int) -> list[int]:
    """How many nodes may move between each two shards: as many as move the other way, and
    more as far as the quota has room. One number per pair, in order."""
    out = [min(wishes.get((a, b), 0), wishes.get((b, a), 0)) for a in range(shards) for b in range(shards)]
    for b in range(shards):
        room = max(quota - load.get(b, 0), 0)
        for a in range(shards):
            more = min(wishes.get((a, b), 0) - out[a * shards + b], room)
            out[a * shards + b] += more
            room -= more
    return out


def propagate(links: DataFrame, quota: int, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(node, shard) for the nodes of ``links`` (columns node, via).

    Nodes with the same ``via`` are neighbours. A shard takes newcomers up to ``quota`` nodes,
    and beyond that in exchange for others; those that gain most go first. A
    ``via`` draws its nodes up and down the shard numbers in turn, so neighbours never just swap.
    """
    places = stored(links.select("node").distinct().withColumn(
        "shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")), "places")
    idle = 0
    for turn in range(rounds):
        load = {r["shard"]: r["count"] for r in places.groupBy("shard").count().collect()}
        # Two rounds of exchanges, then two in which full shards don't hold up a second choice.
        open_to = F.array(*[F.lit(turn % 4 < 2 or load.get(s, 0) < quota) for s in range(shards)])
        held = links.join(places, "node")
        near = (held.groupBy("via", "shard").agg(F.count("*").alias("n")).groupBy("via")
                .agg(F.collect_list(F.struct(F.col("shard").alias("to"), "n")).alias("near")))
        up = F.pmod(F.xxhash64("via"), F.lit(2)) == turn % 2
        votes = (held.join(near, "via").select("node", "shard", up.alias("up"), F.explode("near").alias("x"))
                 .select("node", "shard", "up", "x.to", F.col("x.n") - (F.col("x.to") == F.col("shard")).cast("int"))
                 .toDF("node", "shard", "up", "to", "n")
                 .filter((F.col("to") == F.col("shard")) | (F.col("up") == (F.col("to") > F.col("shard"))))
                 .groupBy("node", "shard", "to").agg(F.sum("n").alias("n")))
        away = F.max(F.when((F.col("to") != F.col("shard")) & F.get(open_to, "to"), F.struct("n", "to"))).alias("best")
        here = F.max(F.when(F.col("to") == F.col("shard"), F.col("n"))).alias("here")
        gain = F.col("best.n") - F.col("here")
        # Newcomers queue by gain, and in slices of equal gain, so the quotas cut between slices.
        queue = (64 - F.floor(F.log2(gain))) * SLICES + F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(SLICES))
        movers = stored(votes.groupBy("node", "shard").agg(away, here).filter(gain > 0).select(
            "node", (F.col("shard") * shards + F.col("best.to")).alias("way"), queue.alias("queue")), "movers")

        ways = movers.groupBy("way", "queue").count()
        wishes = {divmod(r["way"], shards): r["n"] for r in
                  ways.groupBy("way").agg(F.sum("count").alias("n")).collect()}
        admitted = F.array(*map(F.lit, _admitted(wishes, load, quota, shards)))
        line = Window.partitionBy("way").orderBy("queue")
        last = {r["way"]: r["last"] for r in ways.withColumn("upto", F.sum("count").over(line))
                .filter(F.col("upto") <= F.get(admitted, "way")).groupBy("way")
                .agg(F.max("queue").alias("last")).collect()}
        idle = 0 if last else idle + 1
        if idle == 4:
            break
        if last:
            limit = F.array(*[F.lit(last.get(way, -1)) for way in range(shards * shards)])
            moved = movers.filter(F.col("queue") <= F.get(limit, "way")).select(
                "node", (F.col("way") % shards).cast("int").alias("to"))
            places = stored(places.join(moved, "node", "left").select(
                "node", F.coalesce("to", "shard").alias("shard")), "places")
    return places


def shard_documents(docs: DataFrame, links: DataFrame, key: str = "doc_id", shards: int = SHARDS,
                    rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its gapless place in the shard from 0.

    ``links`` has the columns node (a document's key) and via; keys that ``docs`` lacks and
    NULLs link nothing. Row counts differ by one at most. Repeated keys are separate rows that
    want the same shard. If ``docs`` has columns of these names, the new ones get an underscore.
    """
    rows = docs.count()
    links = links.dropna().distinct()
    shared = links.groupBy("via").count().filter("count > 1").select("via")
    links = stored(links.join(shared, "via").select("node", "via"), "links")
    places = propagate(links, max(rows // shards, 1), shards, rounds)

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.col(f"`{key}`").alias("key"))
    wanted = row.join(places, F.col("key") == F.col("node"), "left").select(
        "row", F.coalesce("shard", F.lit(shards)).alias("wanted"), F.xxhash64("key").alias("mix"))
    placed = numbered(wanted, [F.col("mix")], ["wanted"], "place")
    counts = {r["wanted"]: r["n"] for r in
              placed.groupBy("wanted").agg((F.max("place") + 1).alias("n")).collect()}

    # Unlinked rows, and linked ones beyond a shard's size, fill the free slots in one line.
    sizes = [rows // shards + (s < rows % shards) for s in range(shards)] + [0]
    over, free, queued, filled = [], [], 0, 0
    for s, size in enumerate(sizes):
        kept = min(counts.get(s, 0), size)
        over.append(queued - kept)
        queued += counts.get(s, 0) - kept
        free.append((s, filled, filled + size - kept, kept))
        filled += size - kept
    stays = F.col("place") < F.get(F.array(*map(F.lit, sizes)), "wanted")
    queue = F.col("place") + F.get(F.array(*map(F.lit, over)), "wanted")
    shard, slot = F.col("wanted"), F.col("place")
    for s, first, end, kept in free[:-1]:
        here = ~stays & (queue >= first) & (queue < end)
        shard, slot = F.when(here, s).otherwise(shard), F.when(here, queue - first + kept).otherwise(slot)
    return placed.select("row.*", shard.cast("int").alias(unused(docs, "shard")),
                         slot.cast("long").alias(unused(docs, "slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("via")), "document-sizes")
    placed = shard_documents(docs.drop("via"), docs.select(F.col("doc_id").alias("node"), "via"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
