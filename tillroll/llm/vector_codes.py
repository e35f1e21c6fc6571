"""Compress vectors to short codes: one codebook entry for each part of a vector.

Entries are read as whole numbers and cut into equal parts.  Each part position
has a codebook, improved by rounds of assigning all parts to their nearest entry
and moving each entry to the mean of its parts.

The nearest entry is searched in a tree over the codebook.  A node holds split
points; the other entries go to the nearest of them.  For each split point the
node knows the range of its distances to each child's entries.  If a part's
distance to the split point lies outside the range by more than the distance to
the best entry so far, the child holds no nearer or equally near entry, and its
whole subtree is skipped.  Square roots are rounded so that this never skips too
much, and entries are compared by their exact squared distance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored
from tillroll.llm.whitening import added_up, entries, usable

cloudpickle.register_pickle_by_value(sys.modules[entries.__module__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLITS = 8
# More than what rounding can move a square root of 64-bit numbers.
SLACK = 1e-6


@dataclass
class Node:
    """places: the split points' places in the codebook.  low, high: (split point, child) the range of distances."""

    places: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list["Node | None"]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact squared distance of each row of ``a`` to each row of ``b``."""
    return ((a[:, None] - b) ** 2).sum(axis=2)


def build_tree(codebook: np.ndarray, places: np.ndarray | None = None) -> Node:
    """A search tree over the entries at ``places``, all of them by default."""
    places = np.arange(len(codebook)) if places is None else places
    # Each further split point is the entry farthest from those before.
    chosen = [0]
    nearest = squared(codebook[places], codebook[places[:1]])[:, 0]
    while len(chosen) < SPLITS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(codebook[places], codebook[places[chosen[-1:]]])[:, 0])
    apart = squared(codebook[places[chosen]], codebook[places])
    child = apart.argmin(axis=0)
    child[chosen] = -1
    members = [np.flatnonzero(child == n) for n in range(len(chosen))]
    distance = np.sqrt(apart.astype(np.float64))
    low, high = np.full((2, len(chosen), len(chosen)), np.inf)
    for n, rows in enumerate(members):
        if len(rows):
            low[:, n], high[:, n] = distance[:, rows].min(axis=1), distance[:, rows].max(axis=1)
    return Node(places[chosen], low, high, [build_tree(codebook, places[rows]) if len(rows) else None for rows in members])


def nearest_entries(node: Node, codebook: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each part's nearest entry, the first of equally near ones, and its squared distance."""
    place, distance = np.full(len(parts), len(codebook)), np.full(len(parts), np.iinfo(np.int64).max)
    _search(node, codebook, parts, np.arange(len(parts)), place, distance)
    return place, distance


def _search(node: Node, codebook: np.ndarray, parts: np.ndarray, rows: np.ndarray, place: np.ndarray, distance: np.ndarray) -> None:
    found = squared(parts[rows], codebook[node.places])
    for n, entry in enumerate(node.places):
        nearer = (found[:, n] < distance[rows]) | ((found[:, n] == distance[rows]) & (entry < place[rows]))
        place[rows[nearer]], distance[rows[nearer]] = entry, found[nearer, n]
    to_split = np.sqrt(found.astype(np.float64))
    for n, child in enumerate(node.children):
        if child is not None:
            reach = np.sqrt(distance[rows].astype(np.float64)) * (1 + SLACK) + SLACK
            outside = (to_split * (1 - SLACK) - node.high[:, n] > reach[:, None]) | (node.low[:, n] - to_split * (1 + SLACK) > reach[:, None])
            left = rows[~outside.any(axis=1)]
            if len(left):
                _search(child, codebook, parts, left, place, distance)


@dataclass
class Codebooks:
    """entries: part, entry, position within the part."""

    entries: np.ndarray
    grid: int

    def __post_init__(self) -> None:
        self.trees = [build_tree(book) for book in self.entries]

    def parts(self, batch: pa.RecordBatch) -> np.ndarray:
        """A batch's vectors as whole numbers: part, row, position within the part."""
        whole = np.floor(self.grid * entries(batch)).astype(np.int64)
        return whole.reshape(len(whole), len(self.entries), -1).swapaxes(0, 1)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(part, row): the entry of each part and its squared distance."""
        found = [nearest_entries(*search) for search in zip(self.trees, self.entries, parts)]
        return np.array([place for place, _ in found]), np.array([distance for _, distance in found])

    def digest(self) -> str:
        """A digest of all entries' numbers, by part, entry and position."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def train_codebooks(vectors: DataFrame, parts: int, size: int, rounds: int, grid: int) -> Codebooks:
    """Codebooks that start as the parts of the vectors with the smallest vec_id, improved over all vectors."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(size).select("embedding").collect()
    start = np.floor(grid * np.array([row["embedding"] for row in first], np.float64)).astype(np.int64)
    books = Codebooks(start.reshape(len(start), parts, -1).swapaxes(0, 1), grid)
    for _ in range(rounds):
        current = books

        def sums(batch: pa.RecordBatch) -> np.ndarray:
            """Per entry: the sum of its parts and their number."""
            total = np.zeros((*current.entries.shape[:2], current.entries.shape[2] + 1), np.int64)
            cut = current.parts(batch)
            for part, places in enumerate(current.assign(cut)[0]):
                np.add.at(total[part, :, :-1], places, cut[part])
                total[part, :, -1] = np.bincount(places, minlength=total.shape[1])
            return total.ravel().astype(object)

        total = np.array([int(value) for value in added_up(vectors, sums)], object).reshape(*current.entries.shape[:2], -1)
        count = total[:, :, -1:]
        moved = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), current.entries)
        books = Codebooks(moved.astype(np.int64), grid)
    return books


def compress(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, grid: int = 256) -> tuple[DataFrame, Codebooks | None]:
    """(vec_id, label, code, error) for every usable row of ``vectors``, and the codebooks.

    An entry x is read as floor(grid * x).  ``code`` has a byte for each part, the
    place of its codebook entry; ``error`` is the sum of the parts' squared distances
    to their entries.  A codebook starts with the parts of the ``size`` vectors with
    the smallest vec_id, null last, or of all if there are fewer.

    Rows whose vector is null or holds null or non-finite entries are left out, and
    so are vectors of another length than most.  Repeated rows and ids count like
    others; further columns are ignored.  Without usable rows there are no codebooks.
    Entries may reach 10^8 / grid.
    """
    if not 0 < size <= 256:
        raise ValueError("a code holds one byte for each part, so a codebook has 1 to 256 entries")
    clean = stored(vectors.where(usable()).select("vec_id", "label", "embedding"), "vectors-to-compress")
    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"
    length = clean.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    if length["size"] % parts:
        raise ValueError(f"vectors of {length['size']} entries can't be cut into {parts} equal parts")
    clean = clean.where(F.size("embedding") == length["size"])
    books = train_codebooks(clean, parts, size, rounds, grid)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places, distances = books.assign(books.parts(batch))
                codes = [row.tobytes() for row in places.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.binary()), pa.array(distances.sum(axis=0))], ["vec_id", "label", "code", "error"]
                )

    return clean.mapInArrow(rows, schema), books
