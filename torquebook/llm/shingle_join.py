"""Find documents whose word-shingle sets are alike, by a vertically partitioned similarity join.

Two documents link when ``|A and B| / |A or B|`` reaches a threshold. The join
never lists all pairs of a group; it works in five steps:

1. A count sketch of fixed size puts all shingles in one global order, rare ones first.
2. Documents with equal sets collapse into their smallest id.
3. Two linked documents share a shingle among the first few of either in that
   order, so only those few are shuffled. What follows the first shared shingle
   bounds how much two documents can share, and a parity signature bounds the
   difference of their sets from below. Both discard chance meetings.
4. Each group of candidates is cut into blocks of documents. A task cuts the
   order of its shingles into fragments, counts partial overlaps per fragment,
   and sums them for each pair, a slice of the pairs at a time. It returns at
   most one link per document.
5. Only where a group is still in several parts are the documents outside its
   largest part compared with all others.

Every discarded pair is provably below the threshold, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebook.llm.components import components, spanning_links
from torquebook.llm.words import GRAM_BITS, by_bytes, grams, mix, shingles, text_bytes, words
from torquebook.session import stage

SKETCH_BITS = 21
SKETCH_PARTS = 64
BLOCK_SHINGLES = 1 << 17
BLOCK_DOCUMENTS = 1 << 12
SLICE_PAIRS = 1 << 20  # pairs of documents that a task compares at once
FRAGMENT_COLUMNS = 1024
# Candidate tables up to this many rows (about 16 bytes each) are broadcast to the scan of the texts.
BROADCAST_ROWS = 1_000_000


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur in all texts, summed in ``2**SKETCH_BITS`` hashed cells."""
    cells = 1 << SKETCH_BITS
    width = cells // SKETCH_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in by_bytes(batches, "text"):
            found, _ = grams(words(*text_bytes(batch.column("text"))), size)
            total += np.bincount((found >> np.uint64(GRAM_BITS - SKETCH_BITS)).astype(np.int64), minlength=cells)
        kind = np.min_scalar_type(int(total.max()))
        parts = [total[k * width : (k + 1) * width].astype(kind).tobytes() for k in range(SKETCH_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for one in table.column("counts").to_pylist():
            total += np.frombuffer(one, np.dtype(f"u{len(one) // width}"))
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = docs.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary")
    out = np.zeros(cells, np.int64)
    for part, counts in parts.collect():  # 64 rows of fixed size, whatever the input
        out[part * width : (part + 1) * width] = np.frombuffer(counts, np.int64)
    return out


def _parity(values: np.ndarray, bits: int) -> bytes:
    odd = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _describe(docs: DataFrame, size: int, threshold: Fraction, frequencies) -> DataFrame:
    """Per document: set size, a 128-bit signature of the set, its rarest shingles and its parity bits."""
    up, down = threshold.numerator, threshold.denominator
    schema = "doc_id long, n_shingles long, sign_a long, sign_b long, rare array<long>, parity binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in by_bytes(batches, "text"):
            found, starts = shingles(words(*text_bytes(batch.column("text"))), size)
            sizes = np.diff(starts)
            row = np.repeat(np.arange(len(sizes)), sizes)
            common = counts[(found >> np.uint64(GRAM_BITS - SKETCH_BITS)).astype(np.int64)]
            order = np.lexsort((common, row))  # stable, so ties stay in hash order
            place = np.arange(len(found)) - starts[row]
            first = np.where(sizes > 0, sizes - -(-sizes * up // down) + 1, 0)
            rare = found[order][place < first[row]]
            signs = []
            for salt in (0x51ED270B, 0xA24BAED5):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(salt)), dtype=np.uint64)])
                signs.append(pa.array((total[starts[1:]] - total[starts[:-1]]).view(np.int64)))
            widths = 1 << np.ceil(np.log2(np.maximum(sizes, 256))).astype(np.int64)
            parity = [_parity(found[a:b], w) for a, b, w in zip(starts[:-1], starts[1:], widths, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(first)]), pa.int32()), pa.array(rare.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *signs, lists, pa.array(parity, pa.binary())],
                ["doc_id", "n_shingles", "sign_a", "sign_b", "rare", "parity"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, schema)


_ONES = np.array([bin(k).count("1") for k in range(256)], np.uint8)


def _close_groups(ids: np.ndarray, sizes: np.ndarray, parity: list[bytes], up: int, down: int) -> tuple[np.ndarray, np.ndarray]:
    """Group sets that sizes and parity bits do not prove to be below the threshold.

    The search grows one group at a time and compares only its new members with
    the sets that no group holds yet, so a large group of near copies costs
    little more than one pass. Returns links from each set to its group's first.
    """
    widths = np.array([len(x) for x in parity])
    folded = {}
    for width in np.unique(widths):  # a wider signature folds into a narrower one by exclusive or
        folded[width] = np.zeros((len(ids), width), np.uint8)
        for k in np.flatnonzero(widths >= width):
            folded[width][k] = np.bitwise_xor.reduce(np.frombuffer(parity[k], np.uint8).reshape(-1, width), axis=0)
    free = np.arange(len(ids))
    a, b = [], []
    while len(free) > 1:
        first, free = free[0], free[1:]
        edge = [first]
        while edge and len(free):
            mine = edge.pop()
            fits = free[(sizes[free] * down >= sizes[mine] * up) & (sizes[mine] * down >= sizes[free] * up)]
            near = []
            for width in np.unique(np.minimum(widths[fits], widths[mine])):
                some = fits[np.minimum(widths[fits], widths[mine]) == width]
                apart = _ONES[folded[width][some] ^ folded[width][mine]].sum(axis=1, dtype=np.int64)
                near.append(some[apart * (down + up) <= (sizes[some] + sizes[mine]) * (down - up)])
            if near and sum(map(len, near)):
                new = np.concatenate(near)
                a.append(np.full(len(new), ids[first]))
                b.append(ids[new])
                edge.extend(new.tolist())
                free = np.setdiff1d(free, new, assume_unique=True)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _least_of_others(values: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each row the smallest value of the other rows in its group; groups have two rows or more."""
    order = np.lexsort((values, group))
    least = values[order[starts]][group]
    least[order[starts]] = values[order[starts + 1]]
    return least


def _may_link(gram: np.ndarray, place: np.ndarray, size: np.ndarray, up: int, down: int) -> np.ndarray:
    """Which rows, sorted by ``gram``, may show the first shingle that a document shares with a similar one.

    All that two documents share comes at or after the ``place`` of that shingle
    in either, so a late place leaves room only for small partners.
    """
    edge = np.concatenate([[True], gram[1:] != gram[:-1]])
    starts, group = np.flatnonzero(edge), np.cumsum(edge) - 1
    largest = ((size - place) * (up + down) - up * size) // up  # size of the largest possible partner
    return (_least_of_others(size, starts, group) <= largest) & (-_least_of_others(-largest, starts, group) >= size)


def _candidates(unique: DataFrame, threshold: Fraction) -> DataFrame:
    """Links between documents that share a rare shingle and may reach the threshold."""
    up, down = threshold.numerator, threshold.denominator

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep shingles that two documents share and that may link them; a partition holds all rows of a shingle."""
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        found = pa.Table.from_batches(held)
        gram = found.column("gram").to_numpy()
        order = np.argsort(gram, kind="stable")
        gram = gram[order]
        same = np.concatenate([[False], gram[1:] == gram[:-1], [False]])
        shared = same[1:] | same[:-1]
        gram, found = gram[shared], found.take(pa.array(order[shared]))
        if len(gram) == 0:
            return
        place, size = (found.column(name).to_numpy().astype(np.int64) for name in ("place", "n_shingles"))
        fits = pa.array(_may_link(gram, place, size, up, down))
        yield from found.select(["gram", "doc_id"]).filter(fits).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = right = np.zeros(0, np.int64)
        rest: pa.Table | None = None

        def close(table: pa.Table) -> None:
            nonlocal left, right
            gram = table.column("gram").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1], [True]]))
            ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
            parity = table.column("parity").to_pylist()
            seen: set[bytes] = set()
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                members = np.sort(ids[a:b]).tobytes()
                if b - a < 2 or members in seen:
                    continue
                seen.add(members)
                x, y = _close_groups(ids[a:b], sizes[a:b], parity[a:b], up, down)
                left, right = np.concatenate([left, x]), np.concatenate([right, y])
            left, right = spanning_links(left, right)

        for batch in batches:  # sorted by shingle; the last one may go on in the next batch
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            gram = table.column("gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1])) if len(gram) else 0
            if cut:
                close(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and rest.num_rows:
            close(rest)
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    entries = unique.select(F.posexplode("rare").alias("place", "gram"), "doc_id", F.col("n_shingles").cast("int"))
    shared = entries.repartition("gram").mapInArrow(meet, "gram long, doc_id long")
    return (
        shared.join(unique.select("doc_id", "n_shingles", "parity"), "doc_id")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(compare, "a long, b long")
    )


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all left with all right sets, summed over fragments of the order."""
    total = np.zeros((len(left), len(right)), np.int64)
    a, b = np.concatenate(left), np.concatenate(right)
    row_a, row_b = np.repeat(np.arange(len(left)), [len(x) for x in left]), np.repeat(np.arange(len(right)), [len(x) for x in right])
    shared = np.intersect1d(a, b)
    at_a, at_b = np.searchsorted(shared, a), np.searchsorted(shared, b)
    in_a = (at_a < len(shared)) & (shared[np.minimum(at_a, len(shared) - 1)] == a) if len(shared) else np.zeros(len(a), bool)
    in_b = (at_b < len(shared)) & (shared[np.minimum(at_b, len(shared) - 1)] == b) if len(shared) else np.zeros(len(b), bool)
    at_a, row_a, at_b, row_b = at_a[in_a], row_a[in_a], at_b[in_b], row_b[in_b]
    for start in range(0, len(shared), FRAGMENT_COLUMNS):
        width = min(FRAGMENT_COLUMNS, len(shared) - start)
        parts = []
        for at, row, rows in ((at_a, row_a, len(left)), (at_b, row_b, len(right))):
            mine = (at >= start) & (at < start + width)
            grid = np.zeros((rows, width), np.float32)
            grid[row[mine], at[mine] - start] = 1
            parts.append(grid)
        total += (parts[0] @ parts[1].T).astype(np.int64)
    return total


def _verify(table: pa.Table, up: int, down: int) -> pa.Table:
    """Exact links between the documents of a block (``own``) and all documents given with it."""
    ids = table.column("doc_id").to_numpy()
    sets = [np.asarray(x, np.int64) for x in table.column("grams").to_numpy()]
    part = table.column("part").to_numpy()
    own = np.flatnonzero(table.column("own").to_numpy(zero_copy_only=False))
    if len(own) == 0 or len(ids) < 2:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    sizes = np.array([len(x) for x in sets])
    a = b = np.zeros(0, np.int64)
    step = max(1, SLICE_PAIRS // len(ids))
    for start in range(0, len(own), step):
        some = own[start : start + step]
        shared = _overlaps([sets[k] for k in some], sets)
        linked = (shared * (up + down) >= up * (sizes[some, None] + sizes[None, :])) & (ids[some, None] != ids[None, :])
        linked &= (part[some, None] != part[None, :]) | (part[some, None] < 0)
        x, y = np.nonzero(linked)
        a, b = spanning_links(np.concatenate([a, ids[some[x]]]), np.concatenate([b, ids[y]]))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _block_count() -> Column:
    """Number of blocks for a group of documents, bounded by their shingles and by their number."""
    return F.ceil(F.greatest(F.sum(F.size("grams")) / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCUMENTS)).cast("int")


def _exact_links(docs: DataFrame, groups: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Links that reach the threshold, found within each candidate group of ``(doc_id, group_id)``."""
    up, down = threshold.numerator, threshold.denominator

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found, starts = shingles(words(*text_bytes(batch.column("text"))), size)
            lists = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(found.astype(np.int64))).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("group_id"), lists], ["doc_id", "group_id", "grams"])

    small = F.broadcast(groups) if groups.count() <= BROADCAST_ROWS else groups
    members = stage(
        docs.select("doc_id", "text").join(small, "doc_id").mapInArrow(sets, "doc_id long, group_id long, grams array<long>"),
        "sets",
    )
    blocks = members.groupBy("group_id").agg(_block_count().alias("blocks"))
    placed = stage(members.join(blocks, "group_id").withColumn("block", F.expr("int(pmod(xxhash64(doc_id), blocks))")), "blocks")

    def verified(rows: DataFrame) -> DataFrame:
        return rows.groupBy("group_id", "task").applyInArrow(lambda table: _verify(table, up, down), "a long, b long")

    # Every block meets itself and the first block of its group.
    fields = ["group_id", "task", "doc_id", "grams", "part", "own"]
    none = F.lit(-1).cast("long").alias("part")
    own = placed.select("*", F.col("block").alias("task"), F.lit(True).alias("own"), none).select(fields)
    lead = placed.where("block = 0 and blocks > 1").select("*", F.explode(F.expr("sequence(1, blocks - 1)")).alias("task"), F.lit(False).alias("own"), none)
    first = stage(verified(own.unionByName(lead.select(fields))), "links")

    split = placed.where("blocks > 1")
    if split.isEmpty():
        return first
    # Documents outside the largest part of a group meet all documents of other parts.
    labels = components(first).withColumnsRenamed({"id": "doc_id", "component_id": "part"})
    parted = split.join(labels, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    main = parted.groupBy("group_id", "part").count().groupBy("group_id").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    parted = stage(parted.join(main, "group_id"), "parts")
    outside = parted.where("part <> main")
    away = outside.groupBy("group_id").agg(_block_count().alias("away"))
    theirs = outside.join(away, "group_id").withColumn("row", F.expr("int(pmod(xxhash64(doc_id, 1), away))"))
    own = theirs.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("col"), F.lit(True).alias("own"))
    rest = parted.join(away, "group_id").select("*", F.explode(F.expr("sequence(0, away - 1)")).alias("row"), F.col("block").alias("col"), F.lit(False).alias("own"))
    task = F.expr("row * blocks + col").alias("task")
    again = own.select("group_id", task, "doc_id", "grams", "part", "own").unionByName(rest.select("group_id", task, "doc_id", "grams", "part", "own"))
    return first.unionByName(verified(again))


def similar_documents(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(8, 10)) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns ``doc_id, n_shingles, component_id`` for every input row:
    ``component_id`` is the smallest ``doc_id`` that links reach. Letters A-Z
    count as lower case. A document with fewer than ``size`` words has one
    shingle, its whole word sequence. A document without words, with a null
    text or a null ``doc_id`` links with nothing and is its own component.
    Rows that repeat a ``doc_id`` share one component. Other columns are
    ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession
    order = spark.sparkContext.broadcast(shingle_frequencies(docs, size))
    described = stage(_describe(docs, size, threshold, order), "shingles")
    full = described.where("n_shingles > 0 and doc_id is not null")
    sign = ["n_shingles", "sign_a", "sign_b"]
    lowest = full.groupBy(sign).agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("copies"))
    repeated = stage(lowest.where("copies > 1"), "copies")
    same = full.select("doc_id", *sign).join(repeated, sign).select("a", F.col("doc_id").alias("b"))
    fields = ["doc_id", "n_shingles", "rare", "parity"]
    kept = full.join(repeated, sign).where("doc_id = a").dropDuplicates(sign)
    unique = full.join(repeated, sign, "left_anti").select(fields).unionByName(kept.select(fields))
    near = components(_candidates(unique, threshold)).withColumnsRenamed({"id": "doc_id", "component_id": "group_id"})
    near = stage(near, "groups")
    links = _exact_links(docs, near, size, threshold)
    reached = components(links.unionByName(same)).withColumnRenamed("id", "doc_id")
    return described.select("doc_id", "n_shingles").join(reached, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_similar(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(8, 10)) -> DataFrame:
    """``docs`` with one document of each group of ``similar_documents``: that with the smallest ``doc_id``.

    All columns are kept. Of rows that share a ``doc_id`` one stays; rows with a
    null ``doc_id`` all stay.
    """
    groups = stage(similar_documents(docs, size, threshold).select("doc_id", "component_id"), "similar")
    left = docs.join(stage(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")
    repeated = stage(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left.select(docs.columns)
    one = left.join(repeated, "doc_id").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(one.select(docs.columns))
