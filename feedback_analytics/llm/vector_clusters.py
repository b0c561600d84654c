"""k-means on whole numbers (Lloyd's algorithm), with the components of all vectors dealt over shards.

Vectors are cut into tiles: some thousand vectors by `WIDTH` components. A shard is
all tiles of the same components. In every round

1. each tile gives the part of every squared distance that its components make up,
   from its shard's slice of the centroids alone;
2. the parts of the same vectors are added, and each vector goes to its nearest centroid;
3. each shard adds up its components per centroid and so renews its own slice.

Everything is exact in 64-bit integers, so neither the order of rows nor the number
of tasks changes a result. No task needs whole centroids, and none needs memory that
grows with the number of vectors. Tiles and slices are stored between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.functions.ranking import first_ranked
from feedback_analytics.plans.storage import run_folder, stored

WIDTH = 32
#: Larger components would not fit the 64-bit distances.
LARGEST = float(1 << 27)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold the largest; the first byte is their width."""
    size = next(s for s in (1, 2, 4, 8) if s == 8 or not values.size or -(1 << 8 * s - 1) <= values.min() <= values.max() < 1 << 8 * s - 1)
    return bytes([size]) + values.astype(f"<i{size}").tobytes()


def _unpack(data: pa.BinaryScalar, columns: int = 1) -> np.ndarray:
    raw = data.as_py()
    return np.frombuffer(raw, f"<i{raw[0]}", offset=1).astype(np.int64).reshape(-1, columns)


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """(vec_id, v): the vectors with the given number of components, each as the whole number below `scale` times it.

    Left out are nulls, other lengths, and vectors with a component that is null, not
    finite or, after scaling, beyond `LARGEST`.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))  # NaN counts as greater than any number
    return (
        vectors.where(F.size("embedding") == components)
        .select("vec_id", scaled.alias("v"))
        .where(usable)
        .select("vec_id", F.transform("v", lambda x: F.floor(x).cast("long")).alias("v"))
    )


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tile: which vectors (a number), which shard, the components; ids stand beside the first shard."""
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(b for b in batches if len(b)):
        values = np.asarray(batch.column(1).flatten()).reshape(len(batch), -1)
        cuts = [values[:, at : at + WIDTH] for at in range(0, values.shape[1], WIDTH)]
        ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
        for shard, cut in enumerate(cuts):
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + number]), pa.array([shard], pa.int32()), ids if shard == 0 else pa.nulls(1, ids.type), pa.array([_pack(cut)])],
                ["vectors", "shard", "ids", "tile"],
            )


def _partial_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (vectors, tile, slice): each vector's distance to each centroid, as far as the tile's components go.

    Tiles of the same vectors that follow each other are added right here.
    """
    held, total = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([held]), pa.array([total.shape[1]], pa.int32()), pa.array([_pack(total)])], ["vectors", "k", "part"])

    for batch in batches:
        for vectors, tile, centroids, width in zip(*batch.columns, strict=True):
            c = np.asarray(centroids.values).reshape(-1, width.as_py())
            x = _unpack(tile, c.shape[1])
            part = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
            if held == vectors.as_py():
                total = total + part
                continue
            if held is not None:
                yield row()
            held, total = vectors.as_py(), part
    if held is not None:
        yield row()


def _nearest(parts: pa.Table) -> pa.Table:
    """Add all parts of some vectors; the nearest centroid of each, the first of several."""
    k = parts["k"][0].as_py()
    total = sum(_unpack(p, k) for p in parts["part"])
    nearest = total.argmin(1)
    distance = total[np.arange(len(total)), nearest]
    return pa.table({"vectors": parts["vectors"][:1], "nearest": pa.array([_pack(nearest)]), "distance": pa.array([_pack(distance)])})


def _slices(centroids: DataFrame) -> DataFrame:
    """(shard, slice, width) of centroids (cluster, component, value): one row per shard."""
    ordered = F.array_sort(F.collect_list(F.struct("cluster", "component", "value")))
    width = F.count_distinct("component").cast("int")
    shard = F.floor(F.col("component") / WIDTH).cast("int")
    return centroids.groupBy(shard.alias("shard")).agg(ordered.alias("c"), width.alias("width")).select("shard", F.col("c.value").alias("slice"), "width")


def _assigned(tiles: DataFrame, centroids: DataFrame) -> DataFrame:
    parts = tiles.join(_slices(centroids), "shard").select("vectors", "tile", "slice", "width")
    parts = parts.mapInArrow(_partial_distances, "vectors long, k int, part binary")
    return parts.groupBy("vectors").applyInArrow(_nearest, "vectors long, nearest binary, distance binary")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (shard, tile, nearest): the sum of every component over each cluster's vectors, for all tiles of a task."""
    sums, counts = {}, {}
    for batch in batches:
        for shard, tile, nearest in zip(*batch.columns, strict=True):
            cluster = _unpack(nearest)[:, 0]
            x = _unpack(tile, (len(tile.as_py()) - 1) // tile.as_py()[0] // len(cluster))
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            for c, total, n in zip(present.tolist(), np.add.reduceat(x[order], starts), np.diff(starts, append=len(cluster)), strict=True):
                key = shard.as_py(), c
                sums[key], counts[key] = sums.get(key, 0) + total, counts.get(key, 0) + int(n)
    for (shard, c), total in sums.items():
        at = shard * WIDTH + np.arange(len(total))
        columns = [pa.array(np.full(len(at), c), pa.int32()), pa.array(at, pa.int32()), pa.array(total), pa.array(np.full(len(at), counts[shard, c]))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "component", "total", "n"])


def _renewed(tiles: DataFrame, assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every component of every centroid as the mean of its vectors, rounded down; centroids without vectors stay."""
    sums = tiles.join(assigned, "vectors").select("shard", "tile", "nearest").mapInArrow(_sums, "cluster int, component int, total long, n long")
    sums = sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    mean = F.expr("(total - pmod(total, n)) div n")
    return centroids.join(sums, ["cluster", "component"], "left").select("cluster", "component", F.coalesce(mean, "value").alias("value"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, nearest, distance in zip(*batch.columns, strict=True):
            columns = [ids.values, pa.array(_unpack(nearest)[:, 0], pa.int32()), pa.array(_unpack(distance)[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, components: int = 64, rounds: int = 3, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Cluster (vec_id, embedding): rows (vec_id, cluster, distance) and centroids (cluster, component, value).

    The first centroids are the vectors whose id, after the seed, has the smallest
    SHA-256. `distance` is squared, in scaled units. Vectors left out by `whole_vectors`
    get no row; repeated rows and ids count each; with fewer vectors than clusters there
    are fewer centroids, and an empty table gives empty results. Other columns are ignored.
    """
    folder = run_folder(vectors.sparkSession, "vector_clusters")
    whole = whole_vectors(vectors, components, scale)
    tiles = stored(whole.mapInArrow(_tiles, "vectors long, shard int, ids array<long>, tile binary"), f"{folder}/tiles")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = first_ranked(whole.select(drawn.alias("drawn"), "v"), [F.col("drawn"), F.col("v")], clusters)
    centroids = first.select((F.col("rank") - 1).alias("cluster"), F.posexplode("v").alias("component", "value"))
    centroids = stored(centroids, f"{folder}/centroids_0")
    for k in range(rounds):
        centroids = stored(_renewed(tiles, _assigned(tiles, centroids), centroids), f"{folder}/centroids_{k + 1}")
    ids = tiles.where("shard = 0").select("vectors", "ids")
    rows = ids.join(_assigned(tiles, centroids), "vectors").select("ids", "nearest", "distance")
    return stored(rows.mapInArrow(_rows, "vec_id long, cluster int, distance long"), f"{folder}/rows"), centroids


def cluster_report(vectors: DataFrame, **options: int) -> DataFrame:
    """Each vector's cluster and distance, the sum of distances in its cluster and in all, and a digest of its centroid."""
    rows, centroids = cluster_vectors(vectors, **options)
    total = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = total.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    values = F.array_sort(F.collect_list(F.struct("component", "value")))
    digests = centroids.groupBy("cluster").agg(F.sha2(F.array_join(values["value"].cast("array<string>"), ","), 256).alias("centroid_sha256"))
    facts = F.broadcast(total.join(digests, "cluster"))  # a row per cluster
    return rows.join(facts, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
