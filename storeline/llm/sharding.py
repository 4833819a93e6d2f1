"""Sharding of linked documents by balanced label propagation.

Linked documents start in hashed shards.  In every round each of them looks at how
the members of its groups are spread and asks for the shard with most of them.
Each shard accepts as many as its quota has room for, whole groups first.
Documents without links then fill the shards, and at last the shards' edges are
moved so that their counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.numbering import running_sum
from storeline.session import ensure_checkpoints

ROUNDS = 6
BANDS = 256  # in which a shard accepts the groups that ask for it
RUN_ROWS = 2_000
PARTS = 64  # over which the members of a large group are dealt


def _unit(*columns) -> F.Column:
    """A number from 0 up to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _of_group(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """``rows`` (id, group) with the one row that ``facts`` has for their group.

    Facts are joined to the parts that a group has, and these to the rows.  So
    a task meets one part of a large group, and a small group has no more parts than members.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    parts = rows.select("group", "part").distinct().join(facts, "group")
    return rows.join(parts, ["group", "part"]).drop("part")


def _move(placed: DataFrame, links: DataFrame, room: float, turn: int) -> DataFrame:
    """One round: ``placed`` (id, shard) after the moves that the quotas allow, with ``moved``."""
    spread = links.join(placed, "id").groupBy("group", "shard").agg(F.count("*").alias("n"))
    votes = (_of_group(links, spread.groupBy("group").agg(F.collect_list(F.struct("shard", "n")).alias("spread")))
             .select("id", "group", F.inline("spread")).groupBy("id", "shard")
             .agg(F.sum("n").alias("n"), F.min("group").alias("group")))
    wish = votes.groupBy("id").agg(F.max(F.struct("n", F.xxhash64("group", "shard").alias("draw"), "shard", "group")).alias("best"))
    asked = (placed.join(wish, "id", "left").select("id", "shard", F.col("best.shard").alias("to"), F.col("best.group").alias("group"))
             .withColumn("band", F.floor(_unit("group") * BANDS)))
    movers = asked.where("to != shard").groupBy("to", "band").agg(F.count("*").alias("n"))
    # What wants to leave a shard makes room in it; one that gets too full that way accepts less in the next round.
    sizes = asked.groupBy(F.col("shard").alias("to")).agg(F.count_if(F.col("to").isNull() | (F.col("to") == F.col("shard"))).alias("size"))
    # The band in which the quota runs out is let in by the share that still fits.
    before = F.sum("n").over(Window.partitionBy("to").orderBy("band")) - F.col("n")
    quota = (movers.withColumn("before", before).join(sizes, "to", "left")
             .select("to", "band", F.greatest(F.lit(0.0), (room - F.coalesce("size", F.lit(0)) - F.col("before")) / F.col("n")).alias("open")))
    moves = (F.col("to") != F.col("shard")) & (_unit("id", F.lit(turn)) < F.coalesce("open", F.lit(0.0)))
    return (asked.join(F.broadcast(quota), ["to", "band"], "left")  # at most BANDS rows for each shard
            .select("id", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"), F.coalesce(moves, F.lit(False)).alias("moved")))


def balanced_shards(documents: DataFrame, links: DataFrame, shards: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """Put ``documents`` (``id``) into shards whose counts differ by one at most, keeping groups together.

    ``links`` has ``id`` and ``group``: rows of a group are neighbours; a document may
    be in several.  Rows with a null or repeated id get places of their own.
    Returns the columns of ``documents`` with ``shard`` and ``slot``, gapless from 0 within the shard.  A group
    larger than a shard, or one at a shard's edge, is split.
    """
    ensure_checkpoints(documents.sparkSession)
    total = documents.count()
    placed = links.select("id").distinct().withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).checkpoint()
    for turn in range(rounds if not placed.isEmpty() else 0):
        step = _move(placed, links, total / shards, turn).checkpoint()
        placed = step.select("id", "shard")
        if step.where("moved").isEmpty():
            break
    # Documents without links go where room is left.
    sizes = dict(placed.groupBy("shard").count().collect())
    room = [max(total / shards - sizes.get(shard, 0), 0.0) for shard in range(shards)]
    ends = [sum(room[: shard + 1]) / (sum(room) or 1) for shard in range(shards)]
    free = F.coalesce(*(F.when(_unit("id", F.lit("free")) < end, shard) for shard, end in enumerate(ends)), F.lit(shards - 1))
    # Along one line: shard by shard, group by group.  Only groups too large for a run are dealt over several.
    runs = max(1, total // shards // RUN_ROWS)
    sizes = links.groupBy("group").agg(F.count("*").alias("n"))
    home = _of_group(links, sizes).groupBy("id").agg(F.max(F.struct("n", "group")).alias("home"))
    part = lambda n, *by: F.floor(_unit(*by) * n).cast("int")
    lined = (documents.select("id", F.struct(*documents.columns).alias("row")).join(placed, "id", "left").join(home, "id", "left")
             .withColumn("run", part(runs, F.coalesce("home.group", F.col("id").cast("string"))))
             .withColumn("rest", F.when(F.col("home.n") > RUN_ROWS, 1 + part(F.ceil(F.col("home.n") / RUN_ROWS), "id", F.lit("rest"))).otherwise(0))
             .select("id", "row", F.coalesce("shard", free).alias("label"), "run", "rest", F.coalesce("home.group", F.lit("")).alias("group"), F.lit(1).alias("one"), F.lit(0).alias("all"))
             .withColumn("place", F.struct("group", "id")).checkpoint())
    line = running_sum(lined, "all", ["label", "run", "rest"], "place", "one", "at")
    shard = F.expr(f"(at * {shards}) div {total or 1}")
    return (line.select("row.*", shard.cast("int").alias("shard"), "at")
            .withColumn("slot", F.col("at") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).drop("at"))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Put every document into one of eight shards of equal counts, with equal texts together.

    A null text has no bytes and is linked to none.
    """
    ensure_checkpoints(spark)
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(F.col("text").cast("binary")).alias("group")).checkpoint()
    repeated = documents.where("group is not null").groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    links = _of_group(documents.select("id", "group"), repeated).select("id", "group").checkpoint()
    return balanced_shards(documents.drop("group"), links, shards).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
