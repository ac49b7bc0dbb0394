"""Quality rules: counts of repetition and symbols, and compression bands.

A text that compresses far better than prose repeats itself; one that hardly
compresses is noise or encoded data. How far prose compresses depends on its
length, so each length has its own band. Chunks that cover the text are judged as
well, which finds a repetitive or noisy half in a text that passes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from carbontally.llm.tables import read
from carbontally.llm.words import BYTE_CODES, NOT_SPACE, Piece, covered, pieces, running, span_hash

#: From so many bytes on, a compressed size between these shares of the text is
#: accepted. Short texts can't show much repetition and carry the frame's bytes.
BANDS = ((0, 0.0, 99.0), (100, 0.3, 1.05), (300, 0.2, 0.85), (1_000, 0.15, 0.75), (3_000, 0.12, 0.7), (10_000, 0.1, 0.65))
CHUNK = 4096
#: Rejected if more than this share of the chunks is outside their band.
BAD_CHUNKS = 0.3
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, ratio double, bad_chunks double"""


def twice(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of spans in rows: which occur again in their row, and which occurred before."""
    order = np.lexsort((np.arange(len(row)), hashes, row))
    same = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
    repeated, later = np.zeros(len(row), bool), np.zeros(len(row), bool)
    later[order[1:]] = same
    repeated[order[:-1]] = same
    return repeated | later, later


def counts(piece: Piece) -> dict[str, np.ndarray]:
    """The counts of each row of a piece."""
    data, bounds = piece.data, piece.offsets
    words, sums = piece.words(NOT_SPACE), running(BYTE_CODES[piece.data])
    per_row = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])
    windows, row = words.windows(8), words.row
    hashes = span_hash(running(span_hash(sums, words.starts, words.ends)), windows, windows + 8)
    repeated, _ = twice(row[windows], hashes)
    in_repeat = covered(windows[repeated], 8, len(words.starts))
    breaks = np.unique(np.concatenate((bounds[:-1], np.flatnonzero(data == 10) + 1)))
    breaks = breaks[breaks < len(data)]
    ends = np.append(breaks[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    filled = np.searchsorted(words.starts, breaks) < np.searchsorted(words.starts, ends)
    breaks, ends = breaks[filled], ends[filled]
    line_row = np.searchsorted(bounds, breaks, "right") - 1
    _, later = twice(line_row, span_hash(sums, breaks, ends))
    return {
        "n_words": np.diff(words.bounds), "word_chars": per_row(NOT_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(SYMBOLS[data]), "n_dup_lines": np.bincount(line_row[later], minlength=len(bounds) - 1),
        "n_repeat_words": np.bincount(row[in_repeat], minlength=len(bounds) - 1)}


def compressed(text: memoryview, packer: zstandard.ZstdCompressor) -> tuple[float, bool]:
    """Compressed size as a share of the text, and whether that is in its band."""
    ratio = len(packer.compress(text)) / len(text) if len(text) else 0.0
    low, high = next((low, high) for least, low, high in reversed(BANDS) if len(text) >= least)
    return ratio, low <= ratio <= high


def chunk_starts(size: int) -> list[int]:
    """Where the chunks of a text of ``size`` bytes start. The last one ends with the
    text and may overlap the one before. Texts under one chunk have none."""
    return [*range(0, size - CHUNK, CHUNK), size - CHUNK] if size >= CHUNK else []


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for piece in pieces(batch.column("text")):
            found = counts(piece)
            n, data = found["n_words"], piece.data.tobytes()
            failed = (n < 20) | (100 * found["n_repeat_words"] > 30 * n)
            ratios, bad, fits = [], [], []
            for a, b in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist()):
                text = memoryview(data)[a:b]
                ratio, fit = compressed(text, packer)
                chunks = [compressed(text[i:i + CHUNK], packer)[1] for i in chunk_starts(len(text))]
                ratios.append(ratio)
                bad.append(1 - sum(chunks) / len(chunks) if chunks else 0.0)
                fits.append(fit and bad[-1] <= BAD_CHUNKS)
            columns = {"doc_id": batch.column("doc_id")[piece.rows]} | {k: v.astype(np.int64) for k, v in found.items()}
            columns |= {"base_failed": failed, "kept": ~failed & np.array(fits, bool), "ratio": ratios, "bad_chunks": bad}
            yield pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, (list, np.ndarray)) else v for k, v in columns.items()})


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict of each document (``doc_id``, ``text``), whole texts.

    ``base_failed``: under 20 words, or over 30 % of the words in 8-word
    windows that the text holds twice or more. ``kept``: not failed, and the
    text and its chunks compress as prose of their length does. Null and empty
    texts count nothing and fail. One row for each input row, whatever its id.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(judge, SCHEMA)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_rules(read(spark, tables_dir, "documents"))
