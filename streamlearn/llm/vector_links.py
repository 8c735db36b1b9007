"""Exact near-duplicate links between embeddings through products of int8 tiles.

Vectors are scaled to length 1 and rounded to int8 codes. How far a code lies from its vector is
kept, so the product of two codes bounds the true cosine from both sides. Pairs whose bounds
leave the threshold open are computed again in double precision; the others are settled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.components import connected_components, durable

THRESHOLD = 0.95
TILE_ROWS = 4096
_STRIP = 512
_PAIRS = 1 << 16
#: Products of int8 codes stay exact in single precision up to this many dimensions at a time.
_EXACT = 1024


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their int8 codes as single-precision numbers, the scale of each code and its error."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # no overflow in the squares
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(units).max(1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    errors = np.linalg.norm(units - codes * scale[:, None], axis=1)
    return units, codes.astype(np.float32), scale, errors


def tile_links(left: tuple, right: tuple, threshold: float) -> np.ndarray:
    """Which rows of one encoded tile have a cosine of at least ``threshold`` with which of the other."""
    (units_a, codes_a, scale_a, error_a), (units_b, codes_b, scale_b, error_b) = left, right
    linked = np.zeros((len(codes_a), len(codes_b)), bool)
    for top in range(0, len(codes_a), _STRIP):
        rows = slice(top, top + _STRIP)
        product = np.zeros((len(codes_a[rows]), len(codes_b)), np.float32)
        for part in range(0, codes_a.shape[1], _EXACT):
            product += codes_a[rows, part:part + _EXACT] @ codes_b[:, part:part + _EXACT].T
        # x.y = x'.y' + x'.(y - y') + (x - x').y, and x' is no longer than 1 + its error
        slack = error_b.max(initial=0) * (1 + error_a[rows]) + error_a[rows] + 1e-6
        near = product * scale_b.astype(np.float32) >= ((threshold - slack) / scale_a[rows]).astype(np.float32)[:, None]
        at, to = np.nonzero(near)
        value = product[at, to].astype(np.float64) * scale_a[rows][at] * scale_b[to]
        sure = value - slack[at] >= threshold
        linked[at[sure] + top, to[sure]] = True
        at, to = at[~sure] + top, to[~sure]
        for part in range(0, len(at), _PAIRS):
            i, j = at[part:part + _PAIRS], to[part:part + _PAIRS]
            linked[i, j] = np.einsum("ij,ij->i", units_a[i], units_b[j]) >= threshold
    return linked


def spanning_edges(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One edge for every row and column with a link, so that what is linked stays connected."""
    open_a, open_b = linked.any(1), linked.any(0)
    nodes, heads = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in np.flatnonzero(open_a):
        if not open_a[start]:
            continue
        wave = np.array([start])
        while len(wave):
            open_a[wave] = False
            columns = np.flatnonzero(linked[wave].any(0) & open_b)
            open_b[columns] = False
            nodes += [ids_a[wave], ids_b[columns]]
            heads += [np.full(len(wave) + len(columns), ids_a[start])]
            wave = np.flatnonzero(linked[:, columns].any(1) & open_a)
    return np.concatenate(nodes), np.concatenate(heads)


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``, which must be above 0.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is its own). Vectors that are NULL,
    empty, zero, or hold NULL or non-finite components link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once and counted as often as they occur. All pairs of
    distinct vectors are compared, so the work grows with their square, spread over tile pairs.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    size = F.col("vector")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0)).where(F.size(size) > 0)
    distinct = durable(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    counts = {r["width"]: r["count"] for r in distinct.groupBy(F.size("vector").alias("width")).count().collect()}
    kind = np.dtype("<f8" if vectors.schema[vector_column].dataType.elementType.simpleString() == "double" else "<f4")
    value = "double" if kind.itemsize == 8 else "float"

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        flat = table.column("vector").combine_chunks()
        flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
        return pa.table({"width": [key[0]], "tile": [key[1]], "ids": [table.column("first").to_numpy().tobytes()],
                         "copies": [table.column("copies").to_numpy().tobytes()],
                         "cells": [flat.flatten().to_numpy(zero_copy_only=False).astype(kind).tobytes()]})

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        tiles = []
        for row in table.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            tiles.append((ids, np.frombuffer(row["copies"], np.int64),
                          encode(np.frombuffer(row["cells"], kind).reshape(len(ids), -1))))
        (ids_a, copies_a, left), (ids_b, copies_b, right) = tiles[0], tiles[-1]
        linked = tile_links(left, right, threshold)
        if len(tiles) == 1:
            np.fill_diagonal(linked, False)
        nodes, heads = spanning_edges(linked, ids_a, ids_b)
        by_a, by_b = linked @ copies_b, copies_a @ linked
        if len(tiles) == 1:
            counted, links = ids_a, by_a
        else:
            counted, links = np.concatenate((ids_a, ids_b)), np.concatenate((by_a, by_b))
        some = links > 0
        none = pa.nulls(len(nodes), pa.int64())
        return pa.concat_tables([
            pa.table({"node": pa.array(counted[some]), "head": pa.nulls(int(some.sum()), pa.int64()), "links": pa.array(links[some])}),
            pa.table({"node": pa.array(nodes), "head": pa.array(heads), "links": none})])

    tiles = {width: math.ceil(count / TILE_ROWS) for width, count in counts.items()}
    if not tiles:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    number = F.element_at(F.create_map(*[F.lit(x) for item in tiles.items() for x in item]), F.size("vector"))
    packed = (distinct.withColumn("width", F.size("vector")).withColumn("tile", F.pmod(F.xxhash64("first"), number).cast("int"))
              .select("width", "tile", "first", "copies", F.col("vector").cast(f"array<{value}>").alias("vector"))
              .groupBy("width", "tile").applyInArrow(pack, "width int, tile int, ids binary, copies binary, cells binary"))
    every = F.element_at(F.create_map(*[F.lit(x) for item in tiles.items() for x in item]), F.col("width"))
    pairs = packed.withColumn("other", F.explode(F.sequence(F.lit(0), every - 1)))
    found = durable(pairs.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
                    .groupBy("width", "low", "high").applyInArrow(compare, "node long, head long, links long"))
    links = found.where("links IS NOT NULL").groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("head IS NOT NULL").select("node", "head"))
    by_vector = (distinct.join(links, distinct["first"] == links["node"], "left").drop("node")
                 .join(components, F.col("first") == components["node"], "left")
                 .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "first").alias("component_id")))
    joined = rows.join(by_vector, "vector", "left")
    own = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                         own.alias("component_id"), (own == F.col("id")).alias("kept"))


def embedding_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings at a cosine of 0.95."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding"))
