"""Token ids on disk, packed by a range asymmetric numeral system (rANS).

``write_token_files`` tokenizes documents in ascending order of their id and stores them as
a Parquet table of segments. A segment holds some megabytes of text: the ids and lengths of
its documents, one frequency table, and blocks that share this table but can be decoded
alone. A block is a run of ids dealt over interleaved coder lanes; its checkpoint holds the
lanes' states and the place of its code words, and a CRC-32 checks what comes out.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlex.config import SMALL_PAGES, map_batches
from meterlex.llm.words import ByteBlock, text_blocks

SEGMENT_BYTES = 4 << 20
BLOCK_IDS = 1 << 15
LANES = 64
SCALE_BITS = 18
# Words whose ids a process remembers.
REMEMBERED_WORDS = 2_000_000
# The words met last are found without a search, in a table with a place for each of so many hashes.
_PLACES = 1 << 18

_LOWEST = np.uint64(1 << 31)
_SCALE, _WORD = np.uint64(SCALE_BITS), np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of 2**SCALE_BITS, each 1 at least."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    if len(symbols) > 1 << SCALE_BITS:
        raise ValueError("a segment holds more distinct ids than its table has places")
    shares = np.maximum(1, (counts << SCALE_BITS) // max(1, counts.sum()))
    order = np.argsort(-shares, kind="stable")
    missing = (1 << SCALE_BITS) - int(shares.sum())
    if missing >= 0 and len(shares):
        shares[order[0]] += missing
    elif missing < 0:
        room = np.cumsum(shares[order] - 1)
        taken = np.minimum(room, -missing)
        shares[order] -= np.diff(taken, prepend=0)
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def pack(ids: np.ndarray) -> bytes:
    """Encode ids (whole numbers from 0) as one segment."""
    n_blocks = -(-len(ids) // BLOCK_IDS)
    symbols, shares = frequencies(ids)
    steps = -(-len(ids) // (n_blocks * LANES)) if n_blocks else 0
    head = np.array([len(ids), n_blocks, steps, len(symbols)], np.uint64)
    if not n_blocks:
        return head.tobytes()
    place = np.zeros(int(symbols[-1]) + 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    padded = np.full(n_blocks * steps * LANES, int(shares.argmax()), np.int64)
    padded[: len(ids)] = place[ids]
    padded = padded.reshape(n_blocks, steps, LANES)
    share = shares.astype(np.uint64)
    below = np.cumsum(share) - share
    state = np.full((n_blocks, LANES), _LOWEST, np.uint64)
    words = np.empty((n_blocks, steps, LANES), np.uint32)
    full = np.empty((n_blocks, steps, LANES), bool)
    for step in range(steps - 1, -1, -1):
        symbol = padded[:, step]
        f = share[symbol]
        over = state >= f << np.uint64(63 - SCALE_BITS)
        full[:, step] = over
        words[:, step] = state & _LOW_WORD
        state = np.where(over, state >> _WORD, state)
        high = state // f
        state = (high << _SCALE) + (state - high * f) + below[symbol]
    ends = np.cumsum(full.sum(axis=(1, 2))).astype(np.uint64)
    size = steps * LANES
    sums = [zlib.crc32(ids[k * size : (k + 1) * size].astype("<u4").tobytes()) for k in range(n_blocks)]
    parts = [head, symbols, shares, ends, np.array(sums, np.uint32), state, words[full]]
    return b"".join(p.astype(p.dtype.newbyteorder("<")).tobytes() for p in parts)


def unpack(data: bytes, blocks: slice = slice(None)) -> np.ndarray:
    """The ids of a segment, or of some of its blocks; raises ValueError if one is damaged."""
    n_ids, n_blocks, steps, n_symbols = (int(x) for x in np.frombuffer(data, "<u8", 4))
    if not n_blocks:
        return np.zeros(0, np.uint32)
    at = 32

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, count, at)
        at += part.nbytes
        return part

    symbols, shares = take("<u4", n_symbols), take("<u4", n_symbols)
    ends, sums = take("<u8", n_blocks).astype(np.int64), take("<u4", n_blocks)
    state = take("<u8", n_blocks * LANES).reshape(n_blocks, LANES)[blocks].copy()
    words = take("<u4", int(ends[-1]))
    read = np.concatenate([[0], ends[:-1]])[blocks]
    numbers = np.arange(n_blocks)[blocks]
    slots = np.repeat(np.arange(n_symbols, dtype=np.int32), shares)
    share = shares.astype(np.uint64)
    below = np.cumsum(share) - share
    out = np.empty((len(numbers), steps, LANES), np.int32)
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        symbol = slots[slot.astype(np.int64)]
        out[:, step] = symbol
        state = share[symbol] * (state >> _SCALE) + slot - below[symbol]
        short = state < _LOWEST
        nth = np.cumsum(short, axis=1)
        word = words[np.minimum(read[:, None] + nth - 1, len(words) - 1)]
        state = np.where(short, (state << _WORD) | word, state)
        read = read + nth[:, -1]
    size, found = steps * LANES, []
    for k, block in zip(numbers, out):
        ids = symbols[block.ravel()[: min(size, n_ids - k * size)]]
        if zlib.crc32(ids.astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"block {k} of a token segment is damaged")
        found.append(ids)
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


class WordEncoder:
    """Token ids of whole texts, each distinct word being tokenized once.

    Byte-level tokenizers never join what comes before a space to the space and the word
    behind it, so a text is cut there and its pieces are looked up by hash.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for word, i in vocabulary.items() if word[0] == "Ġ"]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # No hash has the place that its neighbour's number leaves, so these are empty.
        self.recent = np.arange(_PLACES, dtype=np.uint64) ^ np.uint64(1)
        self.recent_ids = np.zeros((2, _PLACES), np.int64)

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Remember the ids of new pieces: where each one's begin, and how many it has.

        Plain words, with one space in front, are tokenized together; only their first ids
        begin with a space.
        """
        plain = np.array([len(p) > 1 and p[0] == " " and not p[1].isspace() and " " not in p[1:] for p in pieces])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        words = [pieces[k] for k in order[: plain.sum()].tolist()]
        texts = ["".join(words[k : k + 2000]) for k in range(0, len(words), 2000)]
        encode = lambda x: [e.ids for e in self.tokenizer.encode_batch_fast(x, add_special_tokens=False)]
        together = np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in encode(texts))])
        bounds = np.append(np.flatnonzero(self.opens[together]), len(together))
        alone = encode([pieces[k] for k in order[len(words) :].tolist()])
        ids = np.concatenate([together, np.array([i for x in alone for i in x], np.uint32)])
        length = np.concatenate([np.diff(bounds), np.array([len(x) for x in alone], np.int64)])
        begin = np.empty(len(pieces), np.int64)
        begin[order] = len(self.ids) + np.cumsum(length) - length
        lengths = np.empty(len(pieces), np.int64)
        lengths[order] = length
        self.ids = np.concatenate([self.ids, ids])
        return begin, lengths

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts of ``column``, and how many each text has; null is empty."""
        block = ByteBlock(column)
        data, offsets = block.data, block.offsets
        space = np.flatnonzero(data[1:-1] == 0x20) + 1
        sure = lambda byte: (byte > 0x20) & (byte < 0x80)
        space = space[sure(data[space + 1]) | sure(data[space - 1])]
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[space] = is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = block.span_hashes(starts, ends)
        place = (hashes % np.uint64(_PLACES)).astype(np.int64)
        other = np.flatnonzero(self.recent[place] != hashes)
        words, index, piece = np.unique(hashes[other], return_index=True, return_inverse=True)
        if len(self.known) and len(self.known) + len(words) > REMEMBERED_WORDS:
            self.forget()
            return self.encode(column)
        begin, length = self.recent_ids[:, place]
        begin[other], length[other] = self._look_up(words, lambda new: self._texts(data, starts, ends, other[index[new]]))[:, piece]
        upto = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(begin - upto[:-1], length)]
        return ids, np.diff(upto[np.searchsorted(cuts, offsets)])

    @staticmethod
    def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> list[str]:
        raw = data.tobytes()
        return [raw[starts[k] : ends[k]].decode() for k in pieces.tolist()]

    def _look_up(self, words: np.ndarray, texts: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Where the ids of each word begin, and how many it has; new words are tokenized."""
        at = np.searchsorted(self.known, words)
        new = np.ones(len(words), bool)
        there = at < len(self.known)
        new[there] = self.known[at[there]] != words[there]
        if new.any():
            begin, length = self._tokenize(texts(new))
            self.known = np.insert(self.known, at[new], words[new])
            self.begin = np.insert(self.begin, at[new], begin)
            self.length = np.insert(self.length, at[new], length)
            at = np.searchsorted(self.known, words)
        found = np.stack([self.begin[at], self.length[at]])
        place = (words % np.uint64(_PLACES)).astype(np.int64)
        self.recent[place], self.recent_ids[:, place] = words, found
        return found


def encode_segment(encoder: WordEncoder, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids and lengths of all texts of a segment, of which a part is encoded at a time."""
    parts = [encoder.encode(block.column("text")) for block in text_blocks([texts])]
    return np.concatenate([ids for ids, _ in parts]), np.concatenate([lengths for _, lengths in parts])


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, with the words that earlier tasks have met."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids in ascending order of the id.

    ``tokenizer_json`` is the content of a byte-level tokenizer's file. A null text has only
    the end id. Rows without an id come first; rows of equal id follow each other.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in text_blocks(batches, block_bytes=SEGMENT_BYTES):
            ids, lengths = encode_segment(encoder, batch)
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            bounds = np.array([0, batch.num_rows], np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                    pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(bounds, batch.column("doc_id")),
                    pa.ListArray.from_arrays(bounds, lengths + 1),
                    pa.array([pack(ids)], pa.binary()),
                ],
                ["part", "before", "n_ids", "doc_ids", "lengths", "data"],
            )
            before += len(ids)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"part int, before long, n_ids long, doc_ids array<{id_type}>, lengths array<long>, data binary"
    map_batches(texts, run, schema).write.options(**SMALL_PAGES, compression="none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` counts the ids of all documents before; the checksum is that of the ids as
    little-endian 32-bit numbers. Without ``with_ids`` the ids are decoded but not returned.
    """
    table = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                ids = unpack(row.column("data")[0].as_py()).astype("<u4")
                lengths = row.column("lengths").flatten().to_numpy()
                ends = np.cumsum(lengths)
                begin, raw = ends - lengths, memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), ends.tolist())]
                columns = [
                    pa.array(np.full(len(ends), row.column("part")[0].as_py(), np.int32)),
                    row.column("doc_ids").flatten(),
                    pa.array(begin + row.column("before")[0].as_py()),
                    pa.array(lengths), pa.array(sums, pa.int64()),
                ]
                if with_ids:
                    offsets = np.concatenate([[0], ends]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = table.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"part int, doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    names = [c.split()[0] for c in schema.split(", ")]
    columns = ["part", "before", "doc_ids", "lengths", "data"]
    out = map_batches(table.select(*columns), run, schema).join(F.broadcast(parts), "part")
    return out.withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")
