"""Near copies among vectors by cosine, found through an inverted index with product quantisation.

Coarse centroids cut the space into lists.  A vector stands in the list of its nearest centroid and visits the lists whose
border is near: of two vectors at the threshold, one is so near the border between their lists that it visits the other's,
unless their difference points across it by more than `SIGMAS` standard deviations.  Differences are taken to spread over
the directions as the sample spreads around its centroids, or evenly where that is more.  In a list, each vector is a
centroid plus a residual, and the residual is a short code, one byte for each of a few dimensions.  A visitor builds a table
of its products with all code words and adds up table entries to estimate its product with each member's code.  Those that
the angle between member and code leaves in reach of the threshold, which no linked pair fails, are then checked by their
exact cosine in double precision.

Centroids and code words are fitted on a sample of at most `SAMPLE` distinct vectors; all vectors are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.components import components
from scorewatch.llm.tables import stored

SAMPLE = 32_768
SIGMAS, LEAST = 4.0, 32
#: Dimensions of a code word, members of a list that are searched at once, and visitors that are compared with them at once.
DIMENSIONS, MEMBERS, VISITORS = 4, 2048, 512


def _clusters(points: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """k-means centroids, from evenly spaced points of the sample."""
    centroids = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)].copy()
    for _ in range(rounds):
        home = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, points)
        sizes = np.bincount(home, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half = (centroids**2).sum(1) / 2
    return np.concatenate([(half - points[i : i + 4096] @ centroids.T).argmin(1) for i in range(0, len(points), 4096)] or [np.zeros(0, int)])


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """(a[i] - a[j]) @ M @ (a[i] - a[j]) for all i and j, where b = a @ M and M is symmetric."""
    products = b @ a.T
    own = products.diagonal()
    return np.maximum(own[:, None] + own - products - products.T, 0)


class Index:
    """Coarse centroids and code words, fitted on unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, cosine: float):
        self.cosine = cosine
        self.centroids = _clusters(sample, lists)
        home = _nearest(sample, self.centroids)
        rest = sample - self.centroids[home]
        self.parts = [slice(i, i + DIMENSIONS) for i in range(0, sample.shape[1], DIMENSIONS)]
        self.words = [_clusters(rest[:, p], 256, 4) for p in self.parts]
        # How far from a border, times the distance of its centroids, two vectors at the threshold can both be.
        rest /= np.maximum(np.linalg.norm(rest, axis=1, keepdims=True), 1e-12)
        apart = _gaps(self.centroids, self.centroids)
        spread = np.maximum(_gaps(self.centroids, self.centroids @ (rest.T @ rest / len(rest))), apart / sample.shape[1])
        # Few members tell little about their list's own directions, so the whole sample's spread counts as LEAST more.
        sizes = np.bincount(home, minlength=len(self.centroids))
        along = np.stack([((rest[home == i] @ (self.centroids - c).T) ** 2).sum(0) for i, c in enumerate(self.centroids)])
        along = (along + LEAST * spread) / (sizes + LEAST)[:, None]
        spread = np.maximum(spread, np.maximum(along, along.T))
        # A centroid is drawn to its own members, which parts a pair by so much more.
        drawn = (1 - cosine) / 2 / np.maximum(sizes, 1)
        half = np.sqrt(2 - 2 * cosine) / 2
        self.reach = np.minimum(SIGMAS * half * np.sqrt(spread) + drawn[:, None] + drawn, half * np.sqrt(apart)) + 1e-9

    def visits(self, x: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Whether each vector visits each list; its own is not visited."""
        near = x @ self.centroids.T - (self.centroids**2).sum(1) / 2
        found = near[np.arange(len(x)), home][:, None] - near <= self.reach[home]
        found[np.arange(len(x)), home] = False
        return found

    def encode(self, x: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the members of a list, and the least product of each one's code with a vector at the threshold or above."""
        rest = x - self.centroids[home]
        codes = np.stack([_nearest(rest[:, p], w) for p, w in zip(self.parts, self.words)])
        coded = self.centroids[home] + np.concatenate([w[c] for w, c in zip(self.words, codes)], axis=1)
        length = np.linalg.norm(coded, axis=1)
        angle = np.arccos(np.clip((x * coded).sum(1) / np.maximum(length, 1e-12), -1, 1))
        return codes, length * np.cos(np.minimum(np.arccos(self.cosine) + angle, np.pi)) - 1e-7

    def linked(self, x: np.ndarray, members: np.ndarray, codes: np.ndarray, least: np.ndarray, home: int) -> np.ndarray:
        """Whether each visitor reaches the threshold with each member."""
        about = np.repeat((x @ self.centroids[home])[:, None], len(members), axis=1)
        for p, words, code in zip(self.parts, self.words, codes):
            about += (x[:, p] @ words.T)[:, code]
        near = about >= least
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        found = np.zeros_like(near)
        if len(rows):
            found[np.ix_(rows, columns)] = x[rows] @ members[columns].T >= self.cosine
        return found & near


def _units(column: pa.Array, width: int) -> np.ndarray:
    x = np.asarray(column.flatten(), np.float64).reshape(-1, width)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _placed(index: Index, width: int):
    """Rows (list, id, copies, home, vector) for a vector's own list and those that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                x = _units(part.column(2), width)
                home = _nearest(x, index.centroids)
                row, place = np.nonzero(index.visits(x, home))
                row, place = np.concatenate([np.arange(len(x)), row]), np.concatenate([home, place])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(home[row]), part.column(2).take(pa.array(row))],
                    ["list", "id", "copies", "home", "vector"])

    return run


class _Members:
    """One block of a list's members, and what its visitors have found in it."""

    def __init__(self, index: Index, home: int, frame: pd.DataFrame, width: int):
        self.index, self.home, self.ids = index, home, frame["id"].to_numpy()
        self.copies, self.x = frame["copies"].to_numpy(), _stacked(frame, width)
        self.codes, self.least = index.encode(self.x, home)
        self.theirs = index.visits(self.x, np.full(len(self.x), home))
        self.links, self.group = np.zeros(len(self.x), np.int64), self.ids.copy()

    def visit(self, frame: pd.DataFrame, width: int) -> Iterator[tuple[int, int, int]]:
        """(id, links, linked id) of the visitors; links of members and their groups are kept for the end."""
        x, homes = _stacked(frame, width), frame["home"].to_numpy()
        found = self.index.linked(x, self.x, self.codes, self.least, self.home)
        found &= frame["id"].to_numpy()[:, None] != self.ids
        # A pair whose vectors visit each other's lists is counted in the smaller one.
        outside = homes != self.home
        twice = self.theirs[:, homes].T & outside[:, None] & (homes < self.home)[:, None]
        found &= ~twice
        self.links += frame["copies"].to_numpy()[outside] @ found[outside]
        for i in np.flatnonzero(found.any(1)):
            groups = np.unique(self.group[found[i]])
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]
            yield int(frame["id"].iloc[i]), int(self.copies[found[i]].sum()), int(groups[0])

    def rows(self) -> Iterator[tuple[int, int, int]]:
        changed = (self.links > 0) | (self.group != self.ids)
        return zip(self.ids[changed].tolist(), self.links[changed].tolist(), self.group[changed].tolist())


def _stacked(frame: pd.DataFrame, width: int) -> np.ndarray:
    x = np.stack(frame["vector"].to_numpy()).astype(np.float64).reshape(-1, width)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _searched(index: Index, width: int):
    """Reads a block's members, then its visitors; (id, links, linked id)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, waiting, members = None, [], None
        for frame in frames:
            out: list[tuple[int, int, int]] = []
            for at, part in frame.groupby(["list", "block"], sort=False):
                if at != key:
                    out += members.rows() if members else ()
                    key, waiting, members = at, [], None
                waiting.append(part[~part["visits"]])
                visitors = part[part["visits"]]
                if len(visitors) and members is None:
                    own = pd.concat(waiting)
                    members = _Members(index, at[0], own, width) if len(own) else None
                for i in range(0, len(visitors) if members else 0, VISITORS):
                    out += members.visit(visitors.iloc[i : i + VISITORS], width)
            yield pd.DataFrame(out, columns=["id", "links", "other"])
        if members:
            yield pd.DataFrame(list(members.rows()), columns=["id", "links", "other"])

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", lists: int | None = None) -> DataFrame:
    """(id_col, n_links, component_id, kept) for each row.

    n_links counts the other vectors at the threshold or above, component_id is the smallest id reachable by links, and
    kept marks the vector with that id.  Equal vectors are searched once and counted each.  Null and zero vectors, those
    with null or non-finite numbers, and rows without an id link with nothing.  Vectors of different widths don't link;
    each width has its own index.  `lists` defaults to the square root of the number of distinct vectors, at most
    SAMPLE / 32.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    sound = F.coalesce(sound & F.col("id").isNotNull(), F.lit(False))
    # Equal vectors are told by two hashes; -0.0 and 0.0 count as equal.
    same = F.transform("vector", lambda v: v + F.lit(0.0))
    rows = rows.select("id", F.when(sound, same).alias("vector"))
    # Squares of very large or small numbers are no numbers any more, so such vectors are brought to a length near 1.
    largest = F.array_max(F.transform("vector", F.abs))
    rows = rows.withColumn("vector", F.when(largest.between(1e-100, 1e100), F.col("vector")).otherwise(F.transform("vector", lambda v: v / largest)))
    rows = rows.withColumns({"mark": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")})
    widths = rows.where("vector is not null").select(F.size("vector")).distinct().collect()
    found = rows.where("vector is null").select("id", F.lit(0).cast("long"), "id", F.col("id").isNotNull())
    for (width,) in widths:
        found = found.union(_of_width(rows.where(F.size("vector") == width), width, cosine, lists))
    return found.toDF(id_col, "n_links", "component_id", "kept")


def _of_width(rows: DataFrame, width: int, cosine: float, lists: int | None) -> DataFrame:
    """(id, links, component, kept) for `rows` (id, vector, mark, check), whose vectors all have `width` numbers."""
    distinct = stored(rows.groupBy("mark", "check", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    n = distinct.count()
    lists = lists or max(1, min(int(n**0.5), SAMPLE // 32))
    sample = distinct.orderBy("mark").limit(min(SAMPLE, 32 * lists + 8192)).select("vector").toPandas()["vector"]
    sample = np.stack(sample.to_numpy())
    index = Index(sample / np.linalg.norm(sample, axis=1, keepdims=True), lists, cosine)

    placed = distinct.select("id", "copies", "vector").mapInArrow(_placed(index, width), "list long, id long, copies long, home long, vector array<double>")
    placed = stored(placed, "placed")
    blocks = placed.where("list = home").groupBy("list").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("blocks"))
    placed = placed.join(F.broadcast(blocks), "list")  # at most `lists` rows
    own = placed.where("list = home").withColumns({"block": F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), "visits": F.lit(False)})
    visitors = placed.withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "visits": F.lit(True)})
    columns = ["list", "block", "visits", "id", "copies", "home", "vector"]
    both = own.select(columns).union(visitors.select(columns)).repartition("list", "block").sortWithinPartitions("list", "block", "visits")
    found = stored(both.mapInPandas(_searched(index, width), "id long, links long, other long"), "vector-links")

    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")).union(
        rows.join(distinct.select("mark", "check", F.col("id").alias("first")), ["mark", "check"]).select("first", "id")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.select("mark", "check", "id", "copies").join(links, "id", "left").select("mark", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    result = rows.select("id", "mark", "check").join(known, ["mark", "check"], "left").join(groups, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select("id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
