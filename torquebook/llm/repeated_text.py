"""Remove passages that repeat earlier text, byte by byte.

All strings of ``WINDOW`` bytes are grouped as by a suffix array that is sorted
no deeper than ``WINDOW``. The sort takes the most significant digit first, and
only groups of several strings go on to the next digit:

1. The first digit of a string is its anchor, the piece of ``ANCHOR`` bytes with
   the lowest hash in it. Equal strings have equal anchors in equal places, and
   neighbouring strings mostly share one, so a run of them travels as one row.
2. The second digit is the text of the whole run. Runs that repeat an earlier
   run are repeats from end to end.
3. Where runs around equal anchors differ, at the edges of a repeated passage,
   their strings are compared one by one. Strings around an anchor that has very
   many are spread over all tasks by a hash of the whole string.

Each digit is a 64-bit hash. Its leading bits pick the shuffle partition, so
equal strings meet in one task. Tasks first settle repeats among their own
documents, so a passage with very many copies arrives once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.llm.words import by_bytes, mix, running_sums, text_bytes
from torquebook.session import stage

WINDOW = 100
ANCHOR = 36  # leaves 65 places for the anchor, which six doublings and one step cover
PLACE_BITS = 28  # place of a byte in a batch; the rest of a key is hash
BUCKET_BYTES = 8 << 20
FLUSH_RUNS = 400_000
MANY_STRINGS = 1 << 20  # around one anchor; more are not compared in one task
FLUSH_STRINGS = 1 << 20
SPREAD = 0  # stands for every anchor with many strings

Runs = dict[str, np.ndarray]
KINDS = {"anchor": np.uint64, "content": np.uint64, "doc": np.int64, "start": np.int64, "length": np.int64}
MARKS = "doc_id long, start long, length long, anchor long"


def find_runs(raw: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> Runs:
    """Runs of strings that share an anchor: hashes of anchor and text, document, start and number of strings."""
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - WINDOW + 1, 0)
    if counts.sum() == 0:
        return {name: np.zeros(0, kind) for name, kind in KINDS.items()}
    total, down = running_sums(raw)
    pieces = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[: len(raw) - ANCHOR + 1])
    lowest = (pieces & ~np.uint64((1 << PLACE_BITS) - 1)) | np.arange(len(pieces), dtype=np.uint64)
    step = 1
    while 2 * step <= WINDOW - ANCHOR + 1:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    lowest = np.minimum(lowest[:-1], lowest[1:])
    row = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(row)) + (offsets[:-1] - np.cumsum(counts) + counts)[row]
    anchor = (lowest[start] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    length = np.diff(np.append(first, len(row)))
    begin, anchor = start[first], anchor[first]
    text = (total[begin + length + WINDOW - 1] - total[begin]) * down[begin]
    content = mix(text + mix(((anchor - begin) * 256 + length).astype(np.uint64)))
    return {"anchor": pieces[anchor], "content": content, "doc": ids[row[first]], "start": begin - offsets[row[first]], "length": length}


def _pick(runs: Runs, which: np.ndarray) -> Runs:
    return {name: values[which] for name, values in runs.items()}


def _join(parts: list[Runs]) -> Runs:
    return {name: np.concatenate([np.zeros(0, kind), *[p[name] for p in parts]]).astype(kind) for name, kind in KINDS.items()}


def _split_repeats(runs: Runs) -> tuple[Runs, Runs]:
    """The first run of each text, sorted by anchor, and all later ones."""
    order = np.lexsort((runs["start"], runs["doc"], runs["content"], runs["anchor"]))
    runs = _pick(runs, order)
    again = np.zeros(len(order), bool)
    again[1:] = (runs["anchor"][1:] == runs["anchor"][:-1]) & (runs["content"][1:] == runs["content"][:-1])
    return _pick(runs, ~again), _pick(runs, again)


def _marks(runs: Runs, anchors: bool) -> pa.RecordBatch:
    """Rows of ``MARKS``; an anchor marks a run whose strings are still to be compared."""
    anchor = pa.array(runs["anchor"].view(np.int64)) if anchors else pa.nulls(len(runs["doc"]), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(runs["doc"]), pa.array(runs["start"]), pa.array(runs["length"]), anchor], ["doc_id", "start", "length", "anchor"]
    )


def _repeated_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """First two digits: runs that repeat an earlier one, and runs to be compared string by string."""
    names = list(KINDS)

    def send(runs: Runs) -> pa.RecordBatch:
        # Runs settled here need no partner elsewhere; they travel in a bucket of their own.
        first, again = _split_repeats(runs)
        place = (first["anchor"] >> np.uint64(32)).astype(np.int64) % buckets
        order = np.argsort(place, kind="stable")
        first, place = _pick(first, order), place[order]
        edges = np.searchsorted(place, np.arange(buckets + 1))
        rows = [(b, False, *[first[n][x:y].tobytes() for n in names]) for b, (x, y) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if y > x]
        cuts = np.arange(0, len(again["doc"]), 100_000)
        rows += [(int(again["doc"][x]) % buckets, True, *[again[n][x : x + 100_000].tobytes() for n in names]) for x in cuts]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * (2 + len(names))
        kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * len(names)]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "settled", *names])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in by_bytes(batches, "text", 1 << 19):
            raw, offsets = text_bytes(batch.column("text"))
            parts.append(find_runs(raw, offsets, batch.column("doc_id").to_numpy()))
            held += len(parts[-1]["doc"])
            if held >= FLUSH_RUNS:
                yield send(_join(parts))
                parts, held = [], 0
        yield send(_join(parts))

    def settle(table: pa.Table) -> pa.Table:
        parts: dict[bool, list[Runs]] = {True: [], False: []}
        for row in table.to_pylist():
            parts[row["settled"]].append({n: np.frombuffer(row[n], k) for n, k in KINDS.items()})
        first, again = _split_repeats(_join(parts[False]))
        same = np.concatenate([[False], first["anchor"][1:] == first["anchor"][:-1], [False]]) if len(first["doc"]) else np.zeros(1, bool)
        unsure = _pick(first, same[1:] | same[:-1])
        _, of = np.unique(unsure["anchor"], return_inverse=True)
        many = np.bincount(of, unsure["length"])[of] > MANY_STRINGS
        unsure["anchor"] = np.where(many, np.uint64(SPREAD), unsure["anchor"])
        return pa.Table.from_batches([_marks(_join(parts[True]), False), _marks(again, False), _marks(unsure, True)])

    schema = "bucket int, settled boolean, " + ", ".join(f"{n} binary" for n in names)
    return docs.mapInArrow(scan, schema).groupBy("bucket").applyInArrow(settle, MARKS)


def _by_document(marks: DataFrame) -> DataFrame:
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("marks"))


def _flat(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start, length and anchor of all marks of a batch; a null list has none."""
    rows = np.repeat(np.arange(len(column)), np.asarray(pa.compute.fill_null(pa.compute.list_value_length(column), 0)))
    flat = column.flatten()
    return rows, *[pa.compute.struct_field(flat, n).fill_null(0).to_numpy(zero_copy_only=False) for n in ("start", "length", "anchor")]


def _ranges(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the given ranges, and the range each belongs to."""
    of = np.repeat(np.arange(len(start)), length)
    return np.arange(len(of)) + (start - np.cumsum(length) + length)[of], of


def _split_strings(string: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, Runs]:
    """Places of the first of each string, and runs of all later ones."""
    order = np.lexsort((start, doc, string))
    again = np.zeros(len(order), bool)
    again[1:] = string[order[1:]] == string[order[:-1]]
    first = order[~again]
    doc, start = doc[order[again]], start[order[again]]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    begin = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(start) != 1)])[: len(doc)])
    return first, {"doc": doc[begin], "start": start[begin], "length": np.diff(np.append(begin, len(doc)))}


def _hash_strings(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    total, down = running_sums(raw)
    return mix((total[at + WINDOW] - total[at]) * down[at])


def _send_strings(docs: DataFrame, unsure: DataFrame, buckets: int) -> DataFrame:
    """``bucket, kind, doc_id, start, piece``: what the tasks of the last digit compare.

    A ``piece`` is the text of a run (``run``), or packed numbers: hash,
    document and start of single strings (``strings``), or document, start and
    length of runs that are known to be repeats (``settled``).
    """
    names = ["bucket", "kind", "doc_id", "start", "piece"]

    def spread(parts: list[np.ndarray]) -> pa.RecordBatch:
        string, doc, start = np.concatenate(parts, axis=1)
        first, again = _split_strings(string, doc, start)
        place = (string[first].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        first, edges = first[order], np.searchsorted(place[order], np.arange(buckets + 1))
        packed = [(b, "strings", np.stack([x[first[i:j]] for x in (string, doc, start)])) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i]
        cuts = range(0, len(again["doc"]), 100_000)
        packed += [(int(again["doc"][i]) % buckets, "settled", np.stack([again[n][i : i + 100_000] for n in ("doc", "start", "length")])) for i in cuts]
        place, kind, numbers = zip(*packed, strict=True)
        none = pa.nulls(len(place), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(kind), none, none, pa.array([x.tobytes() for x in numbers], pa.binary())], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in by_bytes(batches, "text"):
            raw, offsets = text_bytes(batch.column("text"))
            row, start, length, anchor = _flat(batch.column("marks"))
            fits = start + length + WINDOW - 1 <= np.diff(offsets)[row]
            ids = batch.column("doc_id").to_numpy()
            many = fits & (anchor == SPREAD)
            if many.any():
                at, of = _ranges((offsets[row] + start)[many], length[many])
                parts.append(np.stack([_hash_strings(raw, at).view(np.int64), ids[row[many]][of], at - offsets[row[many]][of]]))
                held += len(at)
                if held >= FLUSH_STRINGS:
                    yield spread(parts)
                    parts, held = [], 0
            fits &= ~many
            row, start, length, anchor = row[fits], start[fits], length[fits], anchor[fits]
            at, _ = _ranges(offsets[row] + start, length + WINDOW - 1)
            ends = np.concatenate([[0], np.cumsum(length + WINDOW - 1)])
            pieces = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(raw[at])]).cast(pa.binary())
            place = (anchor.view(np.uint64) >> np.uint64(32)).astype(np.int64) % buckets
            kind = pa.array(["run"] * len(row), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), kind, pa.array(ids[row]), pa.array(start), pieces], names)
        if parts:
            yield spread(parts)

    return docs.join(_by_document(unsure), "doc_id").mapInArrow(cut, "bucket int, kind string, doc_id long, start long, piece binary")


def _repeated_strings(docs: DataFrame, unsure: DataFrame, buckets: int) -> DataFrame:
    """Last digit: compare the strings of runs that share an anchor but not their whole text."""

    def compare(table: pa.Table) -> pa.Table:
        def unpack(kind: str) -> np.ndarray:
            packed = table.filter(pa.compute.equal(table.column("kind"), kind)).column("piece").to_pylist()
            return np.concatenate([np.zeros((3, 0), np.int64), *[np.frombuffer(x, np.int64).reshape(3, -1) for x in packed]], axis=1)

        runs = table.filter(pa.compute.equal(table.column("kind"), "run"))
        raw, offsets = text_bytes(runs.column("piece").combine_chunks())
        at, of = _ranges(offsets[:-1], np.diff(offsets) - WINDOW + 1)
        doc, start = runs.column("doc_id").to_numpy()[of], runs.column("start").to_numpy()[of] + at - offsets[of]
        _, again = _split_strings(_hash_strings(raw, at), doc, start)
        string, doc, start = unpack("strings")
        _, spread = _split_strings(string, doc, start)
        settled = dict(zip(("doc", "start", "length"), unpack("settled"), strict=True))
        return pa.Table.from_batches([_marks(x, False) for x in (again, spread, settled)])

    return _send_strings(docs, unsure, buckets).groupBy("bucket").applyInArrow(compare, MARKS)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that a string of ``WINDOW`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in
    the same one; overlapping strings count. Texts are read as UTF-8 bytes, and
    strings are judged on the input, not on what is left.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (removed ranges, as start and end
    bytes) and ``kept`` (the other bytes) for every row. Null texts are empty.
    Rows that share a ``doc_id`` count as one document and lose the same
    ranges; a null ``doc_id`` comes last. Other columns are ignored.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.select(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(16, -(-total // BUCKET_BYTES))
    runs = stage(_repeated_runs(docs, buckets), "runs")
    strings = stage(_repeated_strings(docs, runs.where("anchor is not null"), buckets), "strings")
    marks = _by_document(runs.where("anchor is null").unionByName(strings))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            raw, offsets = text_bytes(batch.column("text"))
            row, start, length, _ = _flat(batch.column("marks"))
            size = np.diff(offsets)
            begin = offsets[row] + np.minimum(start, size[row])
            end = offsets[row] + np.minimum(start + length + WINDOW - 1, size[row])
            depth = np.bincount(begin, minlength=len(raw) + 1) - np.bincount(end, minlength=len(raw) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            edge = np.zeros(len(raw) + 1, bool)
            edge[offsets] = True
            opens = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])[: len(raw)]))
            closes = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]])[: len(raw)])) + 1
            of = np.searchsorted(offsets, opens, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(opens - offsets[of]), pa.array(closes - offsets[of])], ["start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(size) + 1)), pa.int32()), spans)
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(left), pa.py_buffer(raw[~gone])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), lists, kept], ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return docs.join(marks, "doc_id", "left").mapInArrow(cut, schema).withColumn("doc_id", F.when(F.col("doc_id") < last, F.col("doc_id")))
