"""Moving a sharded corpus to new shard capacities with the fewest bytes on the move.

The corpus is seen as blocks: the rows of one shard whose texts share a few hash bits, so that equal
texts lie in one block. A minimum-cost flow from the old shards' sizes to the new capacities says how
many bytes each shard gives to each other one, where bytes that stay cost nothing. Whole blocks are
then picked to meet those amounts, and the rows are written to their shards. Only the blocks' sizes,
whose number is fixed by parameters, reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BYTES = 16  # what a row takes besides its text


def transfers(sizes: list[int], capacities: list[int], costs: list[list[int]] | None = None) -> list[list[int]]:
    """Bytes that each old shard gives to each new one, at the least cost.

    ``capacities`` must sum to the sum of ``sizes``. Without ``costs`` a byte costs 0 where it stays
    (old and new shard have the same number) and 1 elsewhere. Solved by successive shortest paths.
    """
    n, m = len(sizes), len(capacities)
    if sum(sizes) != sum(capacities):
        raise ValueError("the capacities must hold exactly what the shards have")
    costs = costs or [[int(i != j) for j in range(m)] for i in range(n)]
    flow = [[0] * m for _ in range(n)]
    left, room = list(sizes), list(capacities)
    lift = [0] * (n + m)  # potentials that keep reduced costs from falling below 0
    for source in range(n):
        while left[source]:
            far, back, done = [float("inf")] * (n + m), [-1] * (n + m), [False] * (n + m)
            far[source], queue = 0, [(0, source)]
            while queue:
                d, v = heapq.heappop(queue)
                if done[v]:
                    continue
                done[v] = True
                steps = (((n + j, costs[v][j]) for j in range(m)) if v < n else
                         ((i, -costs[i][v - n]) for i in range(n) if flow[i][v - n]))
                for w, cost in steps:
                    if (reached := d + cost + lift[v] - lift[w]) < far[w]:
                        far[w], back[w] = reached, v
                        heapq.heappush(queue, (reached, w))
            end = min((n + j for j in range(m) if room[j]), key=lambda w: far[w] + lift[w])
            path, v = [], end
            while v != source:
                path.append((back[v], v))
                v = back[v]
            amount = min([left[source], room[end - n], *(flow[b][a - n] for a, b in path if a >= n)])
            for a, b in path:
                if a < n:
                    flow[a][b - n] += amount
                else:
                    flow[b][a - n] -= amount
            left[source] -= amount
            room[end - n] -= amount
            lift = [x + min(far[v], far[end]) for v, x in enumerate(lift)]
    return flow


def choose_blocks(blocks: list[tuple[int, int, int]], flow: list[list[int]]) -> dict[tuple[int, int], int]:
    """The new shard of each block ``(shard, block, bytes)``: the largest blocks first, each to where its
    shard still owes the most."""
    owed = [list(row) for row in flow]
    chosen = {}
    for shard, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        to = max(range(len(owed[shard])), key=lambda j: (owed[shard][j], j == shard))
        owed[shard][to] -= size
        chosen[shard, block] = to
    return chosen


def reshard(docs: DataFrame, old_shard: F.Column, old_count: int, new_count: int, folder: str,
            blocks: int = 512) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text`` and any others) to ``new_count`` shards of nearly equal bytes.

    ``old_shard`` gives the present shard of a row, from 0 to ``old_count`` - 1, and should follow from
    the text. Equal texts stay together unless they fill more than a 16th of a shard; only the rows of such
    a text are dealt by ``doc_id``. A null text has no bytes of its own. The rows lie under ``folder`` in
    a directory for each shard. Returns them as read back, with ``size``, ``shard`` and ``slot``, the
    row's place in its shard, without gaps from 0. An empty table gives no rows. Columns of ``docs``
    that have one of the added names are replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + ROW_BYTES
    bits = F.xxhash64(F.lit(1), "text")
    own = docs.drop("slot", "shard", "size")  # kept in a column of its own, so that its names can't clash with others
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("doc"), size.alias("size"), bits.alias("bits"),
                         old_shard.cast("int").alias("from_shard"), F.pmod(bits, F.lit(blocks)).cast("int").alias("from_block"))
    block = ["from_shard", "from_block"]
    whole = [tuple(r) for r in placed.groupBy(*block).agg(F.sum("size")).collect()]  # at most old_count x blocks rows
    total = sum(b for *_, b in whole)
    # A block above a 16th of a shard is split into parts of about a quarter of that, so the parts of all
    # heavy blocks together number about 64 x new_count. There are at most 16 x new_count texts above that size.
    limit = max(1, total // new_count // 16)
    heavy = {(s, b): min(4096, -(-4 * n // limit)) for s, b, n in whole if n > limit}
    parts = spark.createDataFrame([(s, b, p) for (s, b), p in heavy.items()], "from_shard int, from_block int, parts int")
    in_heavy = placed.join(F.broadcast(parts.drop("parts")), block)
    hot = [r[0] for r in in_heavy.groupBy("bits").agg(F.sum("size").alias("n")).where(F.col("n") > limit).collect()] if heavy else []
    alone = spark.createDataFrame([(h, True) for h in hot], "bits long, alone boolean")
    by_text, by_row = F.pmod(F.xxhash64(F.lit(2), "bits"), F.col("parts")), F.pmod(F.xxhash64("doc.doc_id"), F.col("parts"))
    part = F.when(F.col("parts").isNull(), 0).when(F.col("alone"), by_row + 1).otherwise(-1 - by_text).cast("int")
    placed = (placed.join(F.broadcast(parts), block, "left").join(F.broadcast(alone), "bits", "left")
              .select("doc", "size", *block, part.alias("part")))
    split = placed.where("part <> 0").groupBy(*block, "part").agg(F.sum("size")).collect() if heavy else []
    pieces = [(s, (b, 0), n) for s, b, n in whole if (s, b) not in heavy] + [(r[0], (r[1], r[2]), r[3]) for r in split]
    old_sizes = [0] * old_count
    for shard, _, n in pieces:
        old_sizes[shard] += n
    capacities = [total // new_count + (j < total % new_count) for j in range(new_count)]
    chosen = choose_blocks(pieces, transfers(old_sizes, capacities))
    moves = spark.createDataFrame([(s, b, p, to) for (s, (b, p)), to in chosen.items()],
                                  "from_shard int, from_block int, part int, shard int")
    order = ["shard", "from_block", "doc.doc_id"]
    (placed.join(F.broadcast(moves), [*block, "part"]).repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc.*", "size", "shard").write.partitionBy("shard").parquet(folder))
    rows = spark.read.schema(own.schema.add("size", "long").add("shard", "integer")).parquet(folder)
    rows = rows.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = (rows.groupBy(F.col("doc.shard").alias("shard"), "file").agg(F.count(F.lit(1)).alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    return rows.join(files, "file").select("doc.*", (F.col("first") + F.col("row")).alias("slot"))
