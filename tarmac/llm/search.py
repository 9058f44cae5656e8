"""The documents that match a text best, by exact inner-product search in ball trees.

A document is a sparse vector: how much each of its terms adds to a score. A
text to search for is the vector of its terms, and a score is the inner product
of the two. Each task gathers slices of its documents into ball trees. A node
knows the centroid and the radius of its documents, which bound every score
below it: at most (text . centroid) + |text| radius. As a text holds few of all
terms, the terms are parted into groups with a radius each, which brings the
bounds closer. The search opens the nodes with the highest bounds first and ends
where a bound is below the best documents found so far. Bounds are rounded up,
and the scores of the leaves are whole numbers, so nothing is lost by rounding.

The texts to search for are taken in blocks of bounded size, each against all
documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.words import NO_LETTER, find_words, row_slices, span_hashes
from tarmac.session import run_dir

BLOCK_TERMS = 1 << 14  # terms of the texts that are searched for together; a longer text is a block of its own
LEAF_DOCUMENTS = 16
SHARED_GROUPS, OWN_GROUPS = 64, 256  # of terms, each with a radius of its own
SLICE_BYTES = 1 << 23  # of text in one tree
# Relative slack of sums in doubles: far above their rounding errors for up to 2**20 terms.
_SLACK = 1e-9


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms, A-Z lower-cased, and where each row's begin."""
    words = find_words(texts, NO_LETTER)
    data = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint8)
    return span_hashes(data, words.start, words.end), words.first


@dataclass
class Block:
    """Texts to search for. Text i has the terms term[first[i]:first[i + 1]] of the sorted `hashes`, each `times` often."""

    ids: list
    hashes: np.ndarray
    first: np.ndarray
    term: np.ndarray
    times: np.ndarray


def _blocks(items: DataFrame) -> Iterator[Block]:
    """The distinct rows (id, text) of a table in blocks; texts without a term are left out."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = _terms(batch["text"])
            found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array([h.view(np.int64) for h, _ in found], pa.list_(pa.int64())),
                pa.array([n for _, n in found], pa.list_(pa.int64()))], ["id", "hashes", "times"])

    def block(rows: list) -> Block:
        hashes, term = np.unique(np.concatenate([np.array(r.hashes, np.int64).view(np.uint64) for r in rows]), return_inverse=True)
        first = np.cumsum([0] + [len(r.hashes) for r in rows])
        return Block([r.id for r in rows], hashes, first, term, np.concatenate([np.array(r.times, np.int64) for r in rows]))

    terms = items.distinct().mapInArrow(
        split, f"id {items.schema['id'].dataType.simpleString()}, hashes array<long>, times array<long>")
    held, size = [], 0
    for row in terms.where(F.size("hashes") > 0).toLocalIterator():
        if held and size + len(row.hashes) > BLOCK_TERMS:
            yield block(held)
            held, size = [], 0
        held.append(row)
        size += len(row.hashes)
    if held:
        yield block(held)


def _matches(hashes: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which terms of `wanted` each row holds: (row, term, times), in order."""
    at = np.searchsorted(wanted, hashes)
    at[at == len(wanted)] = 0
    hit = np.flatnonzero(wanted[at] == hashes)
    row = np.searchsorted(first, hit, side="right") - 1
    pair, times = np.unique(row * len(wanted) + at[hit], return_counts=True)
    return pair // len(wanted), pair % len(wanted), times


def _statistics(docs: DataFrame, wanted: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each wanted term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted) + 2, np.int64)
        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                hashes, first = _terms(part["text"])
                found[-2] += (np.diff(first) > 0).sum()
                found[-1] += len(hashes)
                found[:-2] += np.bincount(_matches(hashes, first, wanted)[1], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["term", "n"])

    total = np.zeros(len(wanted) + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n  # one row for each term of the block
    return int(total[-2]), int(total[-1]), total[:-2]


@dataclass
class Vectors:
    """Sparse vectors of documents: row i has the values value[first[i]:first[i + 1]] at the places `term`."""

    row: np.ndarray
    first: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, chosen: np.ndarray) -> Vectors:
        size = np.diff(self.first)[chosen]
        first = np.append(0, np.cumsum(size))
        at = np.repeat(self.first[chosen] - first[:-1], size) + np.arange(first[-1])
        return Vectors(self.row[chosen], first, self.term[at], self.value[at])

    def dot(self, other: np.ndarray) -> np.ndarray:
        """The inner product of every row with a dense vector."""
        return np.add.reduceat(self.value * other[self.term], self.first[:-1])


@dataclass
class Node:
    """A ball of documents: the bound of its scores for each text, and its halves or its documents."""

    bound: np.ndarray
    halves: tuple[Node, Node] | None
    documents: Vectors | None


@dataclass
class Texts:
    """The texts of a block as vectors, with their terms in groups.

    Terms that only one text holds form a group for each text (or for a few,
    beyond OWN_GROUPS texts); those that several share form SHARED_GROUPS
    groups by weight. `length` has each text's length within each group.
    """

    vectors: Vectors
    group: np.ndarray
    length: np.ndarray


def group_terms(vectors: Vectors, weight: np.ndarray) -> Texts:
    row = np.repeat(np.arange(len(vectors.row)), np.diff(vectors.first))
    shared = np.bincount(vectors.term, minlength=len(weight)) > 1
    group = np.empty(len(weight), np.int64)
    group[vectors.term] = SHARED_GROUPS + row % OWN_GROUPS
    rank = np.argsort(np.argsort(weight[shared], kind="stable"))
    group[shared] = rank * SHARED_GROUPS // max(len(rank), 1)
    groups = SHARED_GROUPS + min(len(vectors.row), OWN_GROUPS)
    square = np.bincount(row * groups + group[vectors.term], np.square(vectors.value.astype(float)), len(vectors.row) * groups)
    return Texts(vectors, group, np.sqrt(square).reshape(-1, groups))


def build_tree(documents: Vectors, texts: Texts, leaf: int = LEAF_DOCUMENTS) -> Node:
    """A ball tree over documents that hold a term each, with its bounds for the given texts."""
    n, groups = len(documents.row), texts.length.shape[1]
    centroid = np.bincount(documents.term, documents.value, minlength=len(texts.group)) / n
    # Squared distance to the centroid within each group: |d|^2 - 2 d.c + |c|^2
    place = np.repeat(np.arange(n) * groups, np.diff(documents.first)) + texts.group[documents.term]
    value = documents.value.astype(float)
    square = np.bincount(place, np.square(value), n * groups).reshape(n, groups)
    cross = np.bincount(place, value * centroid[documents.term], n * groups).reshape(n, groups)
    middle = np.bincount(texts.group, np.square(centroid), groups)
    distance = square - 2 * cross + middle
    radius = np.sqrt(np.maximum(distance.max(axis=0), 0) + _SLACK * (square.max(axis=0) + middle))
    bound = (texts.vectors.dot(centroid) + texts.length @ radius) * (1 + _SLACK) + 1
    if n <= leaf:
        return Node(bound, None, documents)
    # Halve along the line between two documents that are far apart.
    def dense(i: int) -> np.ndarray:
        here, found = slice(documents.first[i], documents.first[i + 1]), np.zeros(len(centroid))
        found[documents.term[here]] = documents.value[here]
        return found

    one = dense(distance.sum(axis=1).argmax())
    other = dense((square.sum(axis=1) - 2 * documents.dot(one)).argmax())
    order = np.argsort(documents.dot(other - one), kind="stable")
    halves = tuple(build_tree(documents.take(np.sort(part)), texts, leaf) for part in (order[:n // 2], order[n // 2:]))
    return Node(bound, halves, None)


def _order(found: tuple) -> tuple:
    """Highest score first, then smallest id; no id comes first."""
    return -found[0], found[1] is not None, found[1]


def search_tree(root: Node, i: int, text: np.ndarray, held: list[tuple], best: int, ids: list) -> list[tuple]:
    """The best of (score, id) among `held` and the documents of a tree, for text i with the dense vector `text`."""
    least = held[-1][0] if len(held) == best else 1
    heap, made = [(-root.bound[i], 0, root)], 0
    while heap:
        bound, _, node = heapq.heappop(heap)
        if -bound < least:
            break
        if node.halves:
            for half in node.halves:
                made += 1
                heapq.heappush(heap, (-half.bound[i], made, half))
            continue
        scores = node.documents.dot(text)
        good = np.flatnonzero(scores >= least)
        if len(good):
            held = sorted(held + [(s, ids[r]) for s, r in zip(scores[good].tolist(), node.documents.row[good].tolist())], key=_order)[:best]
            least = held[-1][0] if len(held) == best else 1
    return held


def _search(docs: DataFrame, block: Block, n_docs: int, n_terms: int, held_by: np.ndarray, best: int) -> DataFrame:
    """The best documents of every partition for each text of a block: (item, doc, score)."""
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held_by.tolist()], np.int64)
    texts = group_terms(Vectors(np.arange(len(block.ids)), block.first, block.term, block.times), weight)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple]] = [[] for _ in block.ids]
        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                hashes, first = _terms(part["text"])
                row, term, times = _matches(hashes, first, block.hashes)
                if not len(row):
                    continue
                size = np.array([75 + 25 * n * n_docs // n_terms for n in np.diff(first).tolist()], np.int64)
                value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * size[row]))
                heads = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                tree = build_tree(Vectors(row[heads], np.append(heads, len(row)), term, value), texts)
                ids, dense = part["doc"].to_pylist(), np.zeros(len(block.hashes), np.int64)
                for i in range(len(held)):
                    here = slice(block.first[i], block.first[i + 1])
                    dense[block.term[here]] = block.times[here]
                    held[i] = search_tree(tree, i, dense, held[i], best, ids)
                    dense[block.term[here]] = 0
        found = [(i, doc, score) for i, pairs in enumerate(held) for score, doc in pairs]
        item, doc, score = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc, kind), pa.array(score, pa.int64())], ["item", "doc", "score"])

    kind = to_arrow_type(docs.schema["doc"].dataType)
    return docs.mapInArrow(search, f"item int, doc {docs.schema['doc'].dataType.simpleString()}, score long")


def rank_documents(
    df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text", best: int = 20,
) -> DataFrame:
    """The `best` documents for each item's text: (item key, rank, document key, score), rank 1 for the highest score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A document's score adds up, over the item's terms with
    repeats, the weight of the term, higher for rarer ones, times a share that
    grows with the term's occurrences and falls with the document's length. All
    of it is in whole numbers but for the logarithm in the weight.

    Only scores above 0 count; equal ones rank by document key, a null key
    first. Null and empty texts match nothing. Repeated items count once, and
    repeated documents each take a rank.
    """
    spark, base = df.sparkSession, run_dir(df.sparkSession, "search")
    docs = df.select(df[key].alias("doc"), df[text].alias("text"))
    kinds = {name: table.schema[column].dataType.simpleString() for name, table, column in (("item", items, item_key), ("doc", df, key))}
    wanted = items.select(items[item_key].alias("id"), items[item_text].alias("text"))
    schema = f"id {kinds['item']}, rank int, doc {kinds['doc']}, score long"
    spark.createDataFrame([], schema).write.parquet(f"{base}/none")  # for items without a single term
    for at, block in enumerate(_blocks(wanted)):
        found = _search(docs, block, *_statistics(docs, block.hashes), best)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc")))
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item int, id {kinds['item']}")  # of one block
        found.withColumn("rank", place).where(F.col("rank") <= best).join(names, "item") \
            .select("id", "rank", "doc", "score").write.parquet(f"{base}/{at}")
    return spark.read.schema(schema).parquet(f"{base}/*").select(F.col("id").alias(item_key), "rank", F.col("doc").alias(key), "score")
