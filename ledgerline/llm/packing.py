"""Pack tokenised documents into fixed-length sequences with minimum bin slack.

Documents longer than a sequence fill whole sequences first.  What is left of them, and
all shorter ones, are pieces to combine: for each sequence, subset sums over bits show
which multiset of the remaining lengths comes closest to the capacity, starting with the
longest piece.  The same multiset then fills as many sequences as there are pieces for.
Where no multiset fills a sequence, one more piece is cut to fit.  Each task packs its own
documents, so nothing is shuffled and any number of tasks runs side by side.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length and more is split off beforehand: the pattern would exhaust its stack.
BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")
#: A task packs its documents in blocks of about so many tokens, which bounds its memory.
BLOCK_TOKENS = 4_000_000
#: Sequence numbers of a task start at its partition number times this.
PER_TASK = 1 << 40


@cache
def load_encoding(path: str):
    """A byte-level BPE vocabulary in the JSON format of ``tokenizers``, as a fast encoder.

    Its merges are in the order of the ids, so the ids serve as ranks.  Strings of special
    tokens in a text become their ids, as in the original.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # printable stand-ins for the 256 bytes, as byte-level vocabularies write them
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding, text: str) -> list[int]:
    """Ids of a text.  Of white space before a word, all but the last sign is one piece, as in the pattern."""
    ids, at = [], 0
    for run in BLANKS.finditer(text):
        stop = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():stop])
        at = stop
    return ids + encoding.encode(text[at:], allowed_special="all")


def closest_multiset(counts: dict[int, int], sizes: list[int], room: int) -> dict[int, int]:
    """Multiset of lengths whose sum comes closest to ``room`` from below.

    ``sizes`` lists the lengths on hand in descending order.  Bit s of ``reach`` says that
    sum s is possible.  Lengths join from the longest down until the room is filled, so
    short pieces, which fit anywhere, stay for later.
    """
    full, reach, steps = (1 << (room + 1)) - 1, 1, []
    for size in sizes:
        if size > room:
            continue
        before = reach
        for _ in range(min(counts[size], room // size)):
            wider = reach | (reach << size) & full
            if wider == reach:
                break
            reach = wider
        steps.append((size, before))
        if reach >> room & 1:
            break
    left, chosen = reach.bit_length() - 1, {}
    for size, before in reversed(steps):
        n = 0
        while not before >> left & 1:  # as few of this length as explain the sum
            left -= size
            n += 1
        if n:
            chosen[size] = n
    return chosen


def pack(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset).

    All sequences are full but the last tokens, which fill sequences of lengths that are
    powers of two.
    """
    placed, sequence = [], 0
    pieces: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by length: (document, start)
    for doc, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            placed.append((doc, start, capacity, sequence, 0))
            start += capacity
            sequence += 1
        if length > start:
            pieces[length - start].append((doc, start))
    for own in pieces.values():
        own.reverse()
    counts = {size: len(own) for size, own in pieces.items()}
    left = sum(size * n for size, n in counts.items())
    sizes = sorted(counts, reverse=True)

    def put(size: int, length: int, offset: int) -> None:
        """Place the first ``length`` tokens of a piece; the others become a new piece."""
        nonlocal sizes, left
        doc, start = pieces[size].pop()
        counts[size] -= 1
        left -= length
        placed.append((doc, start, length, sequence, offset))
        if length < size:
            pieces[size - length].append((doc, start + length))
            counts[size - length] = counts.get(size - length, 0) + 1
            sizes = sorted((s for s, n in counts.items() if n), reverse=True)

    while left:
        room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        sizes = [s for s in sizes if counts[s]]
        first = next((s for s in sizes if s <= room), None)
        if first is None:
            put(sizes[-1], room, 0)
            sequence += 1
            continue
        counts[first] -= 1
        chosen = closest_multiset(counts, sizes, room - first)
        counts[first] += 1
        chosen[first] = chosen.get(first, 0) + 1
        slack = room - sum(size * n for size, n in chosen.items())
        times = min(counts[size] // n for size, n in chosen.items()) if not slack else 1
        if left < capacity:
            times = 1
        for _ in range(times):
            offset = 0
            for size, n in chosen.items():
                for _ in range(n):
                    put(size, size, offset)
                    offset += size
            if slack:  # every piece left is longer than the slack
                put(next(s for s in reversed(sizes) if counts[s]), slack, offset)
            sequence += 1
    return placed


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents in sequences of at most ``capacity`` tokens.

    Input: doc_id, text; other columns are ignored.  ``tokenizer`` is the path of a
    byte-level vocabulary that every executor can read.  Each document ends with
    ``end_id``, so a null or empty text is that one token.  Output, one row per piece:
    doc_id, start (tokens of its document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset and ids.  Repeated rows
    are packed as often as they occur.  The same input files give the same result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        sequence = TaskContext.get().partitionId() * PER_TASK
        names: list = []
        tokens: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            placed = pack(np.array([len(t) for t in tokens]), capacity)
            for at in range(0, len(placed), 4096):
                some = placed[at:at + 4096]
                ids = [tokens[doc][start:start + length] for doc, start, length, _, _ in some]
                doc, start, length, seq, offset = zip(*some)
                ends = np.cumsum([0, *length], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([names[d] for d in doc], id_type), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([zlib.crc32(i) for i in ids], pa.int64()), pa.array([len(tokens[d]) for d in doc], pa.int64()),
                    pa.array(np.array(seq, dtype=np.int64) + sequence), pa.array(offset, pa.int64()),
                    pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))], names=columns)
            sequence += max((p[3] for p in placed), default=-1) + 1
            names.clear()
            tokens.clear()
            held = 0

        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encoding, text.as_py() or "")
                ids.append(end_id)
                names.append(name)
                tokens.append(np.array(ids, dtype="<u4"))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from flush()
        if names:
            yield from flush()

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, (
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
        "ids array<int>"))
