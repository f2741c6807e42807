"""Count tokenizer tokens per document without keeping the tokens.

Texts are cut where no token can cross, such as before a single space between
two words. Equal pieces, mostly single words, are
then encoded once per task instead of at each occurrence, in batches of about
equal bytes. Long documents need no special treatment, since they consist of
many small pieces too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from torquebook.llm.words import by_bytes, mix, running_sums, text_bytes

BATCH_BYTES = 1 << 20
KNOWN_PIECES = 1 << 21


def _set(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


LETTER = _set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
STOP = _set(".,;:!?")
SOLID = np.arange(256) > 0x20
SOLID[0x7F:] = False


def piece_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a new piece starts: every row's start and every safe boundary.

    Safe are: before a single space between solid characters, around a single
    line feed between them, and between an ASCII letter and a stop. A solid
    character is printable ASCII or, told by its UTF-8 bytes, a letter that
    cannot be Unicode white space: bytes C2, E1, E2 and E3 start such spaces,
    and before the boundary only Latin-1 letters (lead byte C3) count.
    """
    starts = np.zeros(len(raw) + 1, bool)
    if len(raw) > 2:
        solid_left = SOLID[raw]
        solid_left[1:] |= (raw[1:] >= 0x80) & (raw[:-1] == 0xC3)
        solid_right = SOLID[raw] | ((raw >= 0xC3) & ~np.isin(raw, (0xE1, 0xE2, 0xE3)))
        alone = solid_left[:-2] & solid_right[2:]
        line = np.flatnonzero(alone & (raw[1:-1] == 0x0A)) + 1
        starts[np.flatnonzero(alone & (raw[1:-1] == 0x20)) + 1] = True
        starts[line] = starts[line + 1] = True
        starts[1:-1] |= LETTER[raw[:-1]] & STOP[raw[1:]]
    # White space next to the edge of a row belongs to that row alone.
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row, over whole texts.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver; Spark ships
    it to the executors. No begin or end tokens are added; a special token's
    string inside a text counts as that token. A null or empty text has no
    tokens. Rows may repeat and ``doc_id`` may be null; other columns are
    ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        known, lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in by_bytes(batches, "text", 4 * BATCH_BYTES):
            raw, offsets = text_bytes(batch.column("text"))
            starts = piece_starts(raw, offsets)
            ends = np.append(starts[1:], len(raw)) if len(starts) else starts
            total, down = running_sums(raw)
            key = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
            pieces, first, place = np.unique(key, return_index=True, return_inverse=True)
            at = np.searchsorted(known, pieces)
            new = np.ones(len(pieces), bool)
            new[at < len(known)] = known[at[at < len(known)]] != pieces[at < len(known)]
            if new.any():
                data = raw.tobytes()
                size = (ends - starts)[first[new]]
                begin = starts[first[new]]
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(begin.tolist(), (begin + size).tolist(), strict=True)]
                counts: list[int] = []
                group = np.cumsum(size) // BATCH_BYTES
                cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    counts += [len(x) for x in tokenizer.encode_batch_fast(texts[a:b], add_special_tokens=False)]
                if len(known) > KNOWN_PIECES:  # go on with this batch's pieces only, so that memory stays bounded
                    keep = np.isin(known, pieces)
                    known, lengths = known[keep], lengths[keep]
                    at = np.searchsorted(known, pieces)
                known, lengths = np.insert(known, at[new], pieces[new]), np.insert(lengths, at[new], counts)
            each = lengths[np.searchsorted(known, pieces)][place]
            sums = np.concatenate([[0], np.cumsum(each)])
            n_tokens = np.diff(sums[np.searchsorted(starts, offsets)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(n_tokens, pa.int64()), pa.array(n_tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
