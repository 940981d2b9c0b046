"""Near-duplicate embeddings by sorting along random projections.

In each pass every vector gets the signs of its products with a new set of
random directions as a sort key.  Vectors at a small angle agree in most signs
and so come to lie close together in the order, where a bounded window of
neighbours is compared; a pair that one pass tears apart meets in another.  In a
crowd, many vectors around one direction, most signs agree for all of them, so
its members are also compared in blocks.  All
that the passes link is then compared once more, group by group, to count each
vector's links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.llm.columns import quoted
from obralens.llm.groups import linked_groups, merge_labels
from obralens.llm.tables import written
from obralens.session import make_importable

KEY_BITS = 40  # signs in a sort key
CROWD_COSINE = 0.8  # vectors this close to a common direction make a crowd
BLOCK = 2048  # vectors of a crowd that are compared with as many others at a time


def passes_needed(vectors: int, min_cosine: float, window: int, max_miss: float) -> int:
    """Sort passes after which a pair at exactly ``min_cosine`` is missed with a chance of ``max_miss`` at most.

    A pair comes within a window if about log2(vectors / window) leading signs agree.
    """
    agree = 1 - math.acos(min_cosine) / math.pi
    together = agree ** (1 + max(0.0, math.log2(max(1, vectors) / window)))
    return max(1, math.ceil(math.log(max_miss) / math.log(1 - min(together, 1 - 1e-9))))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision; all of the column have one length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _linked(a: np.ndarray, b: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(a @ b.T >= min_cosine)


def _link_table(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    moved = np.nonzero(labels != np.arange(len(ids)))[0]
    return pa.RecordBatch.from_pydict({"a": ids[moved], "b": ids[labels[moved]]})


def _stretch_links(before: pa.Table | None, own: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """Links within one stretch of the order, and from it to the stretch before."""
    table = pa.concat_tables([own, before]) if before is not None else own
    rows, labels = _directions(table.column("vector")), np.arange(len(table))
    for start in range(0, len(own), 512):
        a, b = _linked(rows[start:min(start + 512, len(own))], rows[start:], min_cosine)
        labels = merge_labels(labels, a + start, b + start)
    return _link_table(table.column("id").to_numpy(), labels)


def _by_length(batch: pa.RecordBatch):
    """Parts of a batch whose vectors have one length, with their directions."""
    sizes = batch.column("size").to_numpy()
    for n in np.unique(sizes):
        part = batch.filter(pa.array(sizes == n))
        yield int(n), part, _directions(part.column("vector"))


def _window_pass_links(vectors: DataFrame, total: int, min_cosine: float, window: int, max_miss: float,
                       seed: int) -> DataFrame:
    """Links ``a``, ``b`` found in neighbour windows over all sort passes.

    Spark sorts all passes at once; a task then reads its part of the order
    stretch by stretch and holds two of them.
    """
    passes = passes_needed(total, min_cosine, window, max_miss)

    def keyed(batches):
        for batch in batches:
            for n, part, rows in _by_length(batch):
                for number in range(passes):
                    planes = np.random.default_rng([seed, number, n]).standard_normal((n, KEY_BITS))
                    signs = (rows @ planes > 0) @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_pydict({
                        "size": part.column("size"), "pass": np.full(len(rows), number), "key": signs,
                        "id": part.column("id"), "vector": part.column("vector")})

    def windows(batches):
        order, before, waiting = None, None, []
        for batch in batches:
            places = np.stack([batch.column("size").to_numpy(), batch.column("pass").to_numpy()], 1)
            starts = [0, *(np.nonzero((places[1:] != places[:-1]).any(1))[0] + 1), len(places)]
            for start, end in zip(starts, starts[1:]):
                if end == start:
                    continue
                if order != tuple(places[start]):
                    if waiting:
                        yield _stretch_links(before, pa.concat_tables(waiting), min_cosine)
                    order, before, waiting = tuple(places[start]), None, []
                waiting.append(pa.Table.from_batches([batch.slice(start, end - start)]).select(["id", "vector"]))
                held = pa.concat_tables(waiting)
                while len(held) >= window:
                    own, held = held.slice(0, window), held.slice(window)
                    yield _stretch_links(before, own, min_cosine)
                    before = own
                waiting = [held] if len(held) else []
        if waiting:
            yield _stretch_links(before, pa.concat_tables(waiting), min_cosine)

    kind = vectors.schema["vector"].dataType.simpleString()
    # Where two tasks meet, a window is cut; the places differ from pass to pass, and a task holds a hundred windows.
    tasks = max(1, total * passes // (100 * window))
    return (vectors.mapInArrow(keyed, f"size long, pass long, key long, id long, vector {kind}")
            .repartitionByRange(tasks, "size", "pass", "key", F.xxhash64("id"))
            .sortWithinPartitions("size", "pass", "key", F.xxhash64("id"))
            .mapInArrow(windows, "a long, b long"))


def crowded_centres(rows: np.ndarray, least: int = 8) -> np.ndarray:
    """Middle directions of the crowds in a sample: ``least`` vectors or more within ``CROWD_COSINE`` of one of them."""
    near = np.empty((len(rows), len(rows)), bool)
    for start in range(0, len(rows), 512):
        near[start:start + 512] = rows[start:start + 512] @ rows.T >= CROWD_COSINE
    left, counts, centres = np.ones(len(rows), bool), near.sum(1), []
    while left.any():
        top = int(np.where(left, counts, 0).argmax())
        if counts[top] < least:
            break
        middle = rows[near[top] & left].mean(0)
        centres.append(middle / np.linalg.norm(middle))
        gone = left & (near[top] | (rows @ centres[-1] >= CROWD_COSINE))
        left &= ~gone
        counts -= near[:, gone].sum(1)
    return np.array(centres).reshape(len(centres), rows.shape[1] if rows.ndim == 2 else 0)


def _crowd_links(vectors: DataFrame, min_cosine: float, sample: int) -> DataFrame | None:
    """Links within crowds, where signs hardly tell vectors apart: their members are compared in blocks."""
    picked = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("size", "vector").toArrow()
    centres = {n: crowded_centres(rows) for batch in picked.combine_chunks().to_batches() for n, _, rows in _by_length(batch)}
    if not any(map(len, centres.values())):
        return None

    def members(batches):
        for batch in batches:
            for n, part, rows in _by_length(batch):
                if len(centres.get(n, ())):
                    at, crowd = np.nonzero(rows @ centres[n].T >= CROWD_COSINE)
                    taken = part.take(pa.array(at))
                    yield pa.RecordBatch.from_pydict({"size": taken.column("size"), "crowd": crowd.astype(np.int64),
                                                      "id": taken.column("id"), "vector": taken.column("vector")})

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = written(vectors.mapInArrow(members, f"size long, crowd long, id long, vector {kind}"), "crowds")
    sizes = placed.groupBy("size", "crowd").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("parts"))
    part, other = F.col("part"), F.col("other")
    blocks = (placed.join(sizes, ["size", "crowd"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("size", "crowd", F.least(part, other).alias("low"), F.greatest(part, other).alias("high"), "id", "vector"))
    return blocks.groupBy("size", "crowd", "low", "high").applyInArrow(
        lambda t: pa.Table.from_batches([_stretch_links(None, t, min_cosine)]), "a long, b long")


def _count_links(table: pa.Table, min_cosine: float) -> pa.Table:
    """For each vector of the first part, how many vectors of the second it links with, in its group."""
    first = table.filter(table.column("first"))
    second = table.filter(table.column("second"))
    rows, group, n = _directions(second.column("vector")), second.column("root").to_numpy(), second.column("copies").to_numpy()
    links = np.zeros(len(first), np.int64)
    mine, my_group = _directions(first.column("vector")), first.column("root").to_numpy()
    for start in range(0, len(first), 512):
        near = mine[start:start + 512] @ rows.T >= min_cosine
        links[start:start + 512] = (near & (my_group[start:start + 512, None] == group[None, :])) @ n
    own = first.column("copies").to_numpy() if first.num_rows else np.zeros(0, np.int64)
    same = table.column("low")[0].as_py() == table.column("high")[0].as_py()
    return pa.table({"id": first.column("id"), "links": links - own if same else links})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = 0.95, window: int = 512, max_miss: float = 1e-5,
                           seed: int = 11, sample: int = 8192) -> DataFrame:
    """For each vector its ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``min_cosine`` or more, computed in double
    precision; ``component_id`` is the smallest id that links reach, itself
    included, and the vector of that id is ``kept``.  Equal vectors are
    compared once and counted as many times as they occur.  Vectors that are
    null, empty, all zero or hold null or non-finite components link with
    nothing, and vectors of different lengths don't link with each other.  The
    id is a long without repeats.

    A pair outside crowds is missed with a chance of about ``max_miss``.  Crowds
    are looked for in ``sample`` vectors, so one that holds less than about a
    thousandth of the table is left to the sort passes.
    """
    make_importable(vectors.sparkSession)
    vector = quoted(vector_col)
    rows = vectors.select(quoted(id_col).cast("long").alias("id"), vector.alias("vector"),
                          F.when(usable(vector), F.struct(F.xxhash64(vector).alias("x"), F.xxhash64(F.lit(1), vector).alias("y")))
                          .alias("same"))
    classes = written(rows.filter("same is not null").groupBy("same")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
                      .withColumn("size", F.size("vector").cast("long")), "vectors")
    total = classes.count()
    plain = classes.select("id", "vector", "size")
    found = _window_pass_links(plain, total, min_cosine, window, max_miss, seed)
    crowded = _crowd_links(plain, min_cosine, sample) if total > window else None
    groups = linked_groups(found.union(crowded) if crowded else found).toDF("id", "root")
    groups = written(groups, "vector-groups")

    # Small groups share a cell by the hash of their root; a large one is cut into parts, compared two by two.
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    cells = max(1, groups.count() // 1024)
    parts = F.ceil(F.col("members") / 1024).cast("long")
    placed = (classes.join(groups, "id").join(sizes, "root")
              .withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
              .withColumn("cell", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(cells)))
                          .otherwise(-1 - F.col("root"))))
    pairs = (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("ways", F.when(F.col("other") == F.col("part"), F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2))))
             .withColumn("way", F.explode("ways"))
             .select("cell", F.when(F.col("way") == 2, F.col("other")).otherwise(F.col("part")).alias("low"),
                     F.when(F.col("way") == 2, F.col("part")).otherwise(F.col("other")).alias("high"),
                     (F.col("way") < 2).alias("first"), (F.col("way") != 1).alias("second"),
                     "id", "root", "copies", "vector"))
    links = (pairs.groupBy("cell", "low", "high").applyInArrow(lambda t: _count_links(t, min_cosine), "id long, links long")
             .groupBy("id").agg(F.sum("links").alias("links")))
    counted = (classes.select("same", "id", "copies").join(groups, "id", "left").join(links, "id", "left")
               .select("same", F.coalesce("root", "id").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = rows.select("id", "same").join(counted, "same", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
