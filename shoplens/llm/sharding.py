"""Deal documents into shards of even counts, keeping linked documents together.

Links are groups of documents with the same text. Shards start as even random
deals; then balanced label propagation moves members towards the shard where most
of their group already is, never past a shard's quota. Documents without links
fill the shards up at the end, so that counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.relational import row_index, slice_of
from ..session import write_once

#: Moves between two shards are accepted by priority, in this many steps.
PRIORITY_STEPS = 32


def even_counts(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _wishes(pools: DataFrame, quota: int, turn: int) -> DataFrame:
    """(grp, shard, n, to, step): members that are better off in another shard.

    A group needs as many shards as its size fills; its largest pools stay, and
    the members of the others choose among those by a hash that changes each turn.
    """
    ranked = F.reverse(F.array_sort(F.collect_list(F.struct("n", F.xxhash64("grp", "shard").alias("tie"), "shard"))))
    homes = pools.groupBy("grp").agg(ranked.alias("pools"), F.sum("n").alias("size")).where(F.size("pools") > 1).select(
        "grp", F.slice("pools.shard", F.lit(1), F.ceil(F.col("size") / max(quota, 1)).cast("int")).alias("homes"))
    choice = F.pmod(F.xxhash64(F.lit(turn), "grp", "shard"), F.size("homes")).cast("int")
    return pools.join(homes, "grp").where(~F.array_contains("homes", F.col("shard"))).select(
        "grp", "shard", "n", F.element_at("homes", choice + 1).alias("to"),
        F.pmod(F.xxhash64(F.lit(-turn), "grp", "shard"), F.lit(PRIORITY_STEPS)).cast("int").alias("step"))


def accepted_shares(asked: list[tuple[int, int, int, int]], room: list[int]) -> list[tuple[int, int, int, float]]:
    """(from, to, step, share of the members that may move) under the shards' room.

    Members that two shards would exchange always may; beyond that a shard takes
    what it has room for. Steps are served in order, the last one in part.
    """
    flow: dict[tuple[int, int], int] = {}
    for a, b, _, n in asked:
        flow[a, b] = flow.get((a, b), 0) + n
    allowed = {}
    for (a, b), n in sorted(flow.items()):
        swapped = min(n, flow.get((b, a), 0))
        extra = min(n - swapped, room[b])
        room[b] -= extra
        allowed[a, b] = swapped + extra
    shares = []
    for a, b, step, n in sorted(asked):
        take = min(n, allowed[a, b])
        allowed[a, b] -= take
        if take:
            shares.append((a, b, step, take / n))
    return shares


def propagate(pools: DataFrame, quota: list[int], rounds: int = 8) -> DataFrame:
    """Move members between pools (grp, shard, n) until groups sit together or the rounds run out.

    Only numbers per pair of shards and priority step reach the driver. A pool of
    which a share may move gives whole members, rounded down.
    """
    for turn in range(1, rounds + 1):
        held = {r["shard"]: r["n"] for r in pools.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [max(0, q - held.get(s, 0)) for s, q in enumerate(quota)]
        wishes = write_once(_wishes(pools, min(quota), turn), "sharding/wishes")
        asked = [tuple(r) for r in wishes.groupBy("shard", "to", "step").agg(F.sum("n").alias("n")).collect()]
        shares = accepted_shares(asked, room)
        if not shares:
            break
        accepted = pools.sparkSession.createDataFrame(shares, "shard int, to int, step int, share double")
        moves = wishes.join(F.broadcast(accepted), ["shard", "to", "step"]).select(
            "grp", "shard", "to", F.floor(F.col("n") * F.col("share") + 1e-9).alias("n")).where("n > 0")
        changed = pools.select("grp", "shard", "n").unionByName(moves.select(
            "grp", F.explode(F.array(F.struct("shard", (-F.col("n")).alias("n")),
                                     F.struct(F.col("to").alias("shard"), "n"))).alias("m")).select("grp", "m.*"))
        pools = write_once(changed.groupBy("grp", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "sharding/pools")
    return pools


def balanced_shards(docs: DataFrame, shards: int = 40, rounds: int = 8) -> DataFrame:
    """Shard and slot of every document, equal texts together as far as even counts allow.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard and
    slot (0, 1, ... within the shard). Shard counts differ by one at most. NULL
    texts count as empty, and empty texts are equal to each other; repeated rows
    are placed each; an empty table gives no rows. A group larger than a shard is
    spread over about as many shards as it fills.

    Propagation says where documents belong. They are then ranked by that shard
    and cut into exactly even counts; documents without links lie at both ends of
    each shard, so that the cuts fall among them.
    """
    if not 1 <= shards <= 1 << 20:
        raise ValueError("shards must be between 1 and 1,048,576")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = write_once(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("grp"), F.monotonically_increasing_id().alias("row")), "sharding/documents")
    groups = write_once(rows.groupBy("grp").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "sharding/groups")
    marked = write_once(rows.join(groups, "grp", "left"), "sharding/marked")
    quota = even_counts(marked.count(), shards)

    members = write_once(row_index(marked.where("members IS NOT NULL"), ["row"], ["grp"], "rank"), "sharding/members")
    dealt = F.pmod(F.xxhash64("grp") + F.col("rank"), F.lit(shards)).cast("int")
    pools = propagate(members.groupBy("grp", dealt.alias("shard")).agg(F.count(F.lit(1)).alias("n")), quota, rounds)
    upto = F.sum("n").over(Window.partitionBy("grp").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    takes = write_once(pools.select("grp", "shard", "n", upto.alias("upto")), "sharding/takes")
    linked = members.join(takes, "grp").where("rank < upto AND rank >= upto - n").select(
        *rows.columns, "shard", F.lit(1).alias("part"))

    # The others go where quotas leave room, in proportion.
    held = {r["shard"]: r["n"] for r in takes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [max(0, q - held.get(s, 0)) for s, q in enumerate(quota)]
    bounds = [sum(room[:s + 1]) / max(1, sum(room)) for s in range(shards - 1)]
    chance = F.pmod(F.xxhash64(F.lit("shard"), "row"), F.lit(1 << 40)) / float(1 << 40)
    others = marked.where("members IS NULL").select(
        *rows.columns, slice_of(chance, bounds).alias("shard"), (F.pmod(F.xxhash64("row"), F.lit(2)) * 2).cast("int").alias("part"))

    # One number orders the rows by shard, part and group, with a hash of the row to keep it distinct.
    low = 60 - shards.bit_length()
    order = (F.shiftleft(F.col("shard").cast("bigint"), low + 2) + F.shiftleft(F.col("part").cast("bigint"), low)
             + F.shiftleft(F.shiftrightunsigned(F.xxhash64("grp"), 40), low - 24)
             + F.shiftrightunsigned(F.xxhash64("row"), 64 - (low - 24)))
    placed = write_once(linked.unionByName(others).withColumn("order", order), "sharding/placed")
    ranked = row_index(placed.drop("shard", "part", "grp"), ["order", "row"], None, "rank")
    firsts = [sum(quota[:s]) for s in range(shards)]
    shard = slice_of(F.col("rank"), [f - 1 for f in firsts[1:]])
    return ranked.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("rank") - F.element_at(F.array(*[F.lit(f) for f in firsts]), F.col("shard") + 1)).cast("bigint").alias("slot"))
