"""Mix documents of overlapping sources to target shares of words by minimum-cost flow.

Documents are added up by the set of sources that they belong to. Word capacity flows from each such
group to the quotas of its sources; every further use of a group's documents costs more than the one
before, so repetition is spread thinly. The documents that fill a group's flow are then taken in an
order given by a seed.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from streamlearn.llm.components import durable
from streamlearn.llm.occurrences import small_side

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a group are ordered by hash in this many steps; only the last step taken is sorted.
STEPS = 4096


class Mix(NamedTuple):
    """Sizes and targets of the sources, in words, and per group how far its documents are used."""

    sizes: dict[str | None, int]
    targets: dict[str | None, float]
    groups: DataFrame   # group, uses, step, rest
    edge: DataFrame     # group, id, size, extra: documents of the last step taken
    seed: int


def share_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most_uses: int) -> dict[str | None, float]:
    """Split ``total`` by weight; what a source can't give within ``most_uses`` goes to the others by weight."""
    targets = dict.fromkeys(sizes, 0.0)
    open_ = {s for s in sizes if weights[s] > 0}
    while open_:
        left = total - sum(t for s, t in targets.items() if s not in open_)
        whole = sum(weights[s] for s in open_)
        for source in open_:
            targets[source] = left * weights[source] / whole
        full = {s for s in open_ if targets[s] > most_uses * sizes[s]}
        for source in full:
            targets[source] = float(most_uses * sizes[source])
        if not full:
            break
        open_ -= full
    return targets


def cheapest_flow(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], most_uses: int) -> list[int]:
    """Words that each group gives so that the quotas are filled as far as possible at the least cost.

    Group g may give its capacity ``most_uses`` times, to the quotas in ``members[g]``; the k-th use
    costs k per word. Solved by successive cheapest augmenting paths with node potentials.
    """
    start, end = 0, 1 + len(capacity) + len(quotas)
    graph: list[list[int]] = [[] for _ in range(end + 1)]
    to, room, cost = [], [], []

    def arc(a: int, b: int, size: int, price: int) -> None:
        for x, y, amount, value in ((a, b, size, price), (b, a, 0, -price)):
            graph[x].append(len(to))
            to.append(y)
            room.append(amount)
            cost.append(value)

    for group, size in enumerate(capacity):
        for use in range(1, most_uses + 1):
            arc(start, 1 + group, size, use)
        for source in members[group]:
            arc(1 + group, 1 + len(capacity) + source, most_uses * size, 0)
    for source, quota in enumerate(quotas):
        arc(1 + len(capacity) + source, end, quota, 0)
    potential = [0] * (end + 1)
    while True:
        distance, by = [float("inf")] * (end + 1), [-1] * (end + 1)
        distance[start] = 0
        queue = [(0, start)]
        while queue:
            far, node = heapq.heappop(queue)
            if far > distance[node]:
                continue
            for e in graph[node]:
                new = far + cost[e] + potential[node] - potential[to[e]]
                if room[e] > 0 and new < distance[to[e]]:
                    distance[to[e]], by[to[e]] = new, e
                    heapq.heappush(queue, (new, to[e]))
        if by[end] < 0:
            break
        potential = [p + d if d < float("inf") else p for p, d in zip(potential, distance)]
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = to[by[node] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    # what a group gives is the room on the arcs back from it
    return [sum(room[e] for e in graph[1 + group] if to[e] == start) for group in range(len(capacity))]


def _measured(documents: DataFrame, text: str, sources: str, seed: int, id_column: str) -> dict[str, Column]:
    """Columns that both passes over the documents derive in the same way."""
    kind = documents.schema[sources].dataType
    member = F.col(f"`{sources}`")
    member = F.array_sort(F.array_distinct(member)) if isinstance(kind, T.ArrayType) else F.array(member.cast("string"))
    order = F.xxhash64(F.col(f"`{id_column}`"), F.lit(seed))
    return {"size": F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long"),
            "group": F.to_json(F.coalesce(member, F.array().cast("array<string>")), {"ignoreNullFields": "false"}),
            "order": order, "step": F.pmod(order, F.lit(STEPS)).cast("int")}


def plan_mix(documents: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float = 1.0, most_uses: int = 2,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0) -> Mix:
    """Decide how often documents are used so that sources come to their weights.

    ``source_column`` holds a source or an array of them; NULL is a source of its own. Weights are given
    by source, or as a sequence repeated over the sources in code-point order, NULL last. The mix has
    ``share`` times the words of all documents, as far as ``most_uses`` of each allow. Sources and the
    groups of documents with equal sources are few and are handled on the driver; documents are not.
    """
    parts = _measured(documents, text_column, source_column, seed, id_column)
    rows = durable(documents.select(F.col(f"`{id_column}`").alias("id"), *[c.alias(n) for n, c in parts.items()]))
    steps = durable(rows.groupBy("group", "step").agg(F.sum("size").alias("words")))
    capacity = {r["group"]: r["words"] for r in steps.groupBy("group").agg(F.sum("words").alias("words")).collect()}
    groups = sorted(capacity)
    members = [json.loads(g) for g in groups]
    sources = sorted({s for m in members for s in m}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(capacity[g] for g, m in zip(groups, members) if s in m) for s in sources}
    if not isinstance(weights, Mapping):
        weights = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    targets = share_targets(sizes, weights, share * sum(capacity.values()), most_uses)
    flow = cheapest_flow([capacity[g] for g in groups], [[sources.index(s) for s in m] for m in members],
                         [round(targets[s]) for s in sources], most_uses)
    given = [(g, *(divmod(f, capacity[g]) if capacity[g] else (0, 0))) for g, f in zip(groups, flow)]
    spark = documents.sparkSession
    given = spark.createDataFrame(given, "group string, uses long, rest long")

    before = F.sum("words").over(Window.partitionBy("group").orderBy("step")) - F.col("words")
    last = (steps.withColumn("before", before).join(F.broadcast(given), "group").where("before <= rest AND rest < before + words")
            .select("group", "uses", "step", (F.col("rest") - F.col("before")).alias("rest")))
    last = durable(last)
    alike = ["group", "order", "id", "size"]
    part = rows.join(F.broadcast(last), ["group", "step"]).groupBy(*alike).agg(F.count("*").alias("copies"), F.first("rest").alias("rest"))
    words = F.col("size") * F.col("copies")
    ahead = F.sum(words).over(Window.partitionBy("group").orderBy("order", "id", "size")) - words
    taken = F.least(words, F.col("rest") - ahead)
    edge = part.select("group", "id", "size", F.floor(taken / F.col("copies")).alias("extra")).where("extra > 0")
    return Mix(sizes, targets, last, durable(edge), seed)


def take_mix(documents: DataFrame, mix: Mix, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, str]:
    """Add how much of each document the mix takes as one struct column; returns its name, too.

    The struct has ``size`` (words of the whole text, 0 for NULL) and ``taken`` (words that the mix
    takes, each use counted). At most one document of a group is used in part, to meet the quota;
    rows that repeat its id and size share that part. Every input row gives one row.
    """
    name = "mix"
    while name in documents.columns:
        name += "_"
    parts = _measured(documents, text_column, source_column, mix.seed, id_column)
    rows = documents.withColumn(name, F.struct(*[c.alias(n) for n, c in parts.items() if n != "order"]))
    own = mix.groups.toDF("group_", "uses_", "step_", "rest_")
    edge = mix.edge.toDF("edge_group_", "id_", "size_", "extra_")
    of = F.col(name)
    rows = (rows.join(F.broadcast(own), of["group"] == F.col("group_"), "left")
            .join(small_side(edge), F.col(f"`{id_column}`").eqNullSafe(F.col("id_")) & (of["group"] == F.col("edge_group_"))
                  & (of["size"] == F.col("size_")), "left"))
    extra = F.when(of["step"] < F.col("step_"), of["size"]).otherwise(F.coalesce("extra_", F.lit(0)))
    taken = F.coalesce("uses_", F.lit(0)) * of["size"] + extra
    return rows.withColumn(name, F.struct(of["size"].alias("size"), taken.cast("long").alias("taken"))).select(
        *[F.col(f"`{c}`") for c in documents.columns], name), name


def _by_source(values: Mapping[str | None, float], source: Column, kind: str) -> Column:
    named = [F.lit(x) for s, v in values.items() if s is not None for x in (s, v)]
    known = F.element_at(F.create_map(*named), source) if named else F.lit(None)
    return F.when(source.isNull(), F.lit(values.get(None))).otherwise(known).cast(kind)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents to source weights of 3, 1, 2, repeating, at one and a half times their words."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    mix = plan_mix(documents, (3, 1, 2), share=1.5)
    taken, name = take_mix(documents, mix)
    return taken.select("doc_id", F.col(name)["size"].alias("size"), _by_source(mix.sizes, F.col("source"), "long").alias("source_size"),
                        _by_source(mix.targets, F.col("source"), "double").alias("target"), F.col(name)["taken"].alias("taken"))
