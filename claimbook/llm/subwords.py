"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Byte-pair encoding merges the best-ranked pair of neighbouring symbols until
none is left.  With merge-dropout each candidate merge is skipped when a keyed
hash of the seed, the text, the word's place in it and the candidate's place in
the word falls below the dropout rate.  So every occurrence of a word draws its
own segmentation; all decode to the same text, and any rerun repeats them.

Pieces never reach over the start of a word, so words are segmented on their
own.  Each distinct word is segmented once without dropout; an occurrence that
skips none of those merges ends up the same and shares the result, the others
are segmented one by one.  Short words go through the agenda side by side, every
round merging the best candidate of each; a long run without blanks has an
agenda of its own, a heap, so that its time hardly grows faster than its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: The rank of a pair that makes no piece.
NEVER = 2**31 - 1
#: Bytes of text segmented together; words repeat within, so longer slices save work.
SLICE_BYTES = 1_500_000
#: What an Arrow batch of whole texts holds at most; Spark keeps several of them outside its heap for every task.
BATCH_BYTES = "8m"
#: Characters from which on a word gets a heap of its own.
LONG = 64


def default_model() -> str:
    """The merge-type model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary(NamedTuple):
    """Flat tables of a byte-pair model with byte fallback; symbols from `size` on are characters without a piece."""

    size: int
    symbols: np.ndarray  # by code point
    pairs: list[tuple[np.ndarray, np.ndarray]]  # hash tables of left * 2**32 + right, and the piece that each pair makes
    merges: dict[int, int]  # the same as one dictionary, for lookups one at a time
    ranks: np.ndarray  # by piece, lower merges first
    byte_ids: np.ndarray
    texts: np.ndarray  # UTF-8 bytes of all pieces, one after another
    starts: np.ndarray
    breaks: bool  # whether a line feed stands in no longer piece


#: An odd factor whose product's top bits spread the pairs.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _tables(pairs: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash tables without chains: pairs that find their slot taken go to the next, smaller table."""
    keys, pieces, tables = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64), []
    while len(keys):
        bits = max(16, len(keys).bit_length() + 2)
        slot = (keys.view(np.uint64) * SPREAD >> np.uint64(64 - bits)).astype(np.int64)
        _, first = np.unique(slot, return_index=True)
        table = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int64)
        table[0][slot[first]], table[1][slot[first]] = keys[first], pieces[first]
        tables.append(table)
        keys, pieces = np.delete(keys, first), np.delete(pieces, first)
    return tables


def _merged(pair: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The piece that each pair makes, or -1."""
    spread, found = pair.view(np.uint64) * SPREAD, np.full(len(pair), -1, np.int64)
    for keys, pieces in tables:
        slot = (spread >> np.uint64(65 - len(keys).bit_length())).view(np.int64)
        hit = keys[slot] == pair
        np.copyto(found, pieces[slot], where=hit)
    return found


def load_vocabulary(model_file: str) -> Vocabulary:
    """Reads the pieces and scores of a SentencePiece model of the merge type."""
    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    byte_ids, texts, ids = np.full(256, -1, np.int64), [], {}
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif special[i]:
            texts.append(b"")
        else:
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} reaches over the start of a word")
            ids[piece] = i
            texts.append(piece.replace(SPACE, " ").encode())
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte fallback, so it can't decode every text")
    symbols = np.arange(size, size + 0x110000, dtype=np.int64)
    for piece, i in ids.items():
        if len(piece) == 1:
            symbols[ord(piece)] = i
    symbols[ord(" ")], literal = symbols[ord(SPACE)], size + ord(SPACE)
    pairs = {}
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            sides = [ids.get(s, int(symbols[ord(s)]) if len(s) == 1 else None) for s in (piece[:cut], piece[cut:])]
            if None not in sides:
                pairs[sides[0] << 32 | sides[1]] = i
    symbols[ord(SPACE)] = literal  # a text's own U+2581 is no blank and goes by its bytes
    order = np.argsort(np.array([-model.get_score(i) for i in range(size)]), kind="stable")
    ranks = np.empty(size, np.int64)
    ranks[order] = np.arange(size)
    return Vocabulary(
        size, symbols, _tables(pairs), pairs, ranks, byte_ids,
        np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))),
        not any("\n" in piece and len(piece) > 1 for piece in ids),
    )


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _gather(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The runs `values[start : start + length]`, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def _kept(keys: np.ndarray, left: np.ndarray, right: np.ndarray, piece: np.ndarray, dropout: float) -> np.ndarray:
    """Which candidate merges are not skipped; `left` and `right` are where their two symbols begin in the word."""
    place = left << 40 ^ right << 20 ^ piece
    chance = (keys ^ place.view(np.uint64) * SPREAD) * np.uint64(0xD6E8FEB86659FD93)
    return (chance ^ chance >> np.uint64(32)) * SPREAD >= np.uint64(min(dropout, 1.0) * (2**64 - 2**12))


class Segments(NamedTuple):
    """Symbols left in each word, and the merges that made them, both ordered by word."""

    symbols: np.ndarray
    owner: np.ndarray
    merged: np.ndarray  # rows of word, begin of the left and of the right symbol, piece


def segment(points: np.ndarray, sizes: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary, dropout: float) -> Segments:
    """Segments words given by their code points and lengths; `keys` seeds the dropout of each word."""
    long = sizes >= LONG
    if not long.any():
        return _segment_together(points, sizes, keys, vocabulary, dropout)
    starts = np.cumsum(sizes) - sizes
    short = np.flatnonzero(~long)
    part = _segment_together(_gather(starts[short], sizes[short], points), sizes[short], keys[short], vocabulary, dropout)
    parts = [Segments(part.symbols, short[part.owner], np.concatenate((short[part.merged[:1]], part.merged[1:])))]
    for w in np.flatnonzero(long).tolist():
        symbols, merged = _segment_alone(points[starts[w] : starts[w] + sizes[w]], keys[w : w + 1], vocabulary, dropout)
        parts.append(Segments(symbols, np.full(len(symbols), w), np.concatenate((np.full((1, merged.shape[1]), w), merged))))
    symbols, owner = np.concatenate([p.symbols for p in parts]), np.concatenate([p.owner for p in parts])
    merged = np.concatenate([p.merged for p in parts], axis=1)
    order = np.argsort(owner, kind="stable")
    return Segments(symbols[order], owner[order], merged[:, np.argsort(merged[0], kind="stable")])


def _segment_alone(points: np.ndarray, key: np.ndarray, v: Vocabulary, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """One word by an agenda of its own: a heap of candidates by rank, leftmost among equals."""
    symbols, n = v.symbols[points].tolist(), len(points)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    seed, limit, mask, spread = int(key[0]), int(min(dropout, 1.0) * (2**64 - 2**12)), 2**64 - 1, int(SPREAD)
    ranks, merges, agenda, merged = v.ranks, v.merges, [], []

    def skipped(left: int, right: int, piece: int) -> bool:
        chance = (seed ^ (left << 40 ^ right << 20 ^ piece) * spread & mask) * 0xD6E8FEB86659FD93 & mask
        return (chance ^ chance >> 32) * spread & mask < limit

    def propose(left: int) -> None:
        right = after[left]
        piece = merges.get(symbols[left] << 32 | symbols[right]) if right < n else None
        if piece is not None and not (dropout > 0 and skipped(left, right, piece)):
            heappush(agenda, (int(ranks[piece]), left, right, piece))

    for at in range(n - 1):
        propose(at)
    while agenda:
        _, left, right, piece = heappop(agenda)
        if symbols[left] is None or after[left] != right or merges.get(symbols[left] << 32 | symbols[right]) != piece:
            continue  # one of the two has been merged since
        merged.append((left, right, piece))
        symbols[left], symbols[right] = piece, None
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        propose(left)
        if before[left] >= 0:
            propose(before[left])
    return np.array([x for x in symbols if x is not None], np.int64), np.array(merged, np.int64).reshape(-1, 3).T


def _segment_together(points: np.ndarray, sizes: np.ndarray, keys: np.ndarray, v: Vocabulary, dropout: float) -> Segments:
    """All words take one step of the agenda per round: their best candidate by rank, leftmost among equals."""
    sym, owner = v.symbols[points], np.repeat(np.arange(len(sizes)), sizes)
    begin = np.arange(len(sym)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    done_sym, done_owner, merged = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((4, 0), np.int64)]

    def rate(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the candidates at `at`, each with its right neighbour."""
        right = np.minimum(at + 1, len(sym) - 1)
        piece = _merged(sym[at] << 32 | sym[right], v.pairs)
        able = (piece >= 0) & (owner[at] == owner[right]) & (right > at)
        if dropout > 0:
            able &= _kept(keys[owner[at]], begin[at], begin[right], piece, dropout)
        return np.where(able, v.ranks[piece], NEVER), piece

    rank, piece = rate(np.arange(len(sym)))
    while len(sym):
        heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        best = np.minimum.reduceat(rank << 32 | np.arange(len(sym)), heads)
        open_word = (best >> 32) < NEVER
        at = best[open_word] & 0xFFFFFFFF
        counts = np.diff(np.append(heads, len(sym)))
        stay = np.repeat(open_word, counts)
        done_sym.append(sym[~stay])
        done_owner.append(owner[~stay])
        if len(at):
            merged.append(np.stack((owner[at], begin[at], begin[at + 1], piece[at])))
        sym[at] = piece[at]
        stay[at + 1] = False
        moved = (np.cumsum(stay) - 1)[at]
        sym, owner, begin, rank, piece = (x[stay] for x in (sym, owner, begin, rank, piece))
        if len(sym):
            again = np.concatenate((moved, moved[moved > 0] - 1))
            rank[again], piece[again] = rate(again)
    found, owner, merged = np.concatenate(done_sym), np.concatenate(done_owner), np.concatenate(merged, axis=1)
    order = np.argsort(owner, kind="stable")
    return Segments(found[order], owner[order], merged[:, np.argsort(merged[0], kind="stable")])


def _bytes_for_unknown(found: np.ndarray, owner: np.ndarray, n: int, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Writes characters without a piece as the pieces of their UTF-8 bytes."""
    unknown, which = np.unique(found[found >= v.size], return_inverse=True)
    if len(unknown):
        raw = [chr(c).encode() for c in (unknown - v.size).tolist()]
        sizes = np.array([len(r) for r in raw])
        values = np.concatenate((v.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], found))
        starts, lengths = np.arange(len(found)) + sizes.sum(), np.ones(len(found), np.int64)
        at = np.flatnonzero(found >= v.size)
        starts[at], lengths[at] = (np.cumsum(sizes) - sizes)[which], sizes[which]
        found, owner = _gather(starts, lengths, values), np.repeat(owner, lengths)
    return found, np.bincount(owner, minlength=n)


def _units(raw: np.ndarray, breaks: bool) -> np.ndarray:
    """Where words start: at a blank after another character, and around line feeds if those never merge."""
    blank = raw == 32
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    if breaks:
        feed = raw == 10
        starts |= feed
        starts[1:] |= feed[:-1]
    return np.flatnonzero(starts)


def _varied(merged: np.ndarray, code: np.ndarray, keys: np.ndarray, n_words: int, dropout: float) -> np.ndarray:
    """Occurrences (words `code` under `keys`) that skip one of their word's merges, looked at in runs that bound the memory."""
    per_word = np.bincount(merged[0], minlength=n_words)
    first, found = np.cumsum(per_word) - per_word, [np.zeros(0, np.int64)]
    runs = np.cumsum(per_word[code]) // (1 << 20)
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(code)]
    for a, b in zip(cuts, cuts[1:]):
        some = per_word[code[a:b]]
        of = _gather(first[code[a:b]], some, np.arange(merged.shape[1]))
        at = np.repeat(np.arange(a, b), some)
        found.append(np.unique(at[~_kept(keys[at], *merged[1:, of], dropout)]))
    return np.concatenate(found)


def encode_texts(
    texts: list[bytes], vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0, keys: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all UTF-8 texts, one after another, and each text's number of pieces.

    `keys` seeds the dropout of each text; by default the text and `seed` do.
    """
    joined = b"".join([b" " + t for t in texts if t])
    if not joined:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
    text_ends = np.cumsum(sizes)
    raw = np.frombuffer(joined, np.uint8)
    is_start = np.zeros(len(raw), bool)
    is_start[_units(raw, vocabulary.breaks)] = True
    is_start[(text_ends - sizes)[sizes > 0]] = True
    starts = np.flatnonzero(is_start)
    offsets = pa.py_buffer(np.append(starts, len(raw)).astype(np.int32))
    units = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(joined)]).dictionary_encode()
    code, words = units.indices.to_numpy().astype(np.int64), units.dictionary
    spelled = b"".join(words.to_pylist())
    points = np.frombuffer(spelled.decode().encode("utf-32-le"), np.uint32)
    ends = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)[1:]
    leads = np.cumsum((np.frombuffer(spelled, np.uint8) & 0xC0) != 0x80)[ends - 1]
    lengths = np.diff(np.concatenate(([0], leads)))
    first_unit = np.searchsorted(starts, text_ends - sizes)
    plain = segment(points, lengths, np.zeros(len(words), np.uint64), vocabulary, 0)
    found, owner, n = plain.symbols, plain.owner, len(words)
    if dropout > 0:
        if keys is None:
            keys = np.array([xxhash.xxh3_64_intdigest(t, seed % 2**64) for t in texts], np.uint64)
        counts = np.diff(np.append(first_unit, len(starts)))
        place = np.arange(len(starts)) - np.repeat(first_unit, counts)
        own = _mix(np.repeat(keys, counts) + place.astype(np.uint64) * SPREAD)
        varied = _varied(plain.merged, code, own, len(words), dropout)
        again = segment(_gather((leads - lengths)[code[varied]], lengths[code[varied]], points), lengths[code[varied]], own[varied], vocabulary, dropout)
        found, owner, n = np.concatenate((found, again.symbols)), np.concatenate((owner, again.owner + n)), n + len(varied)
        code[varied] = np.arange(len(words), n)
    pieces, counts = _bytes_for_unknown(found, owner, n, vocabulary)
    runs = counts[code]
    ends = np.concatenate(([0], np.cumsum(runs)))
    by_text = np.diff(ends[np.append(first_unit, len(starts))])
    return _gather((np.cumsum(counts) - counts)[code], runs, pieces.astype(np.int32)), by_text


def decode_pieces(pieces: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    """UTF-8 texts of `counts[i]` pieces each; the blank put before every text goes."""
    lengths = np.diff(vocabulary.starts)[pieces]
    raw = _gather(vocabulary.starts[pieces], lengths, vocabulary.texts).tobytes()
    ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))].tolist()
    return [raw[a + 1 : b] for a, b in zip(ends, ends[1:])]


def _slices(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, repetition: Column | None = None) -> DataFrame:
    """(doc_id, n_pieces, pieces, lossless) of every row; each encoding is decoded again and compared.

    A null or empty text has no pieces.  Equal texts get equal pieces under one
    seed, unless `repetition`, a number, tells apart the passes over a text.
    The vocabulary is broadcast; its size is the model's, not the data's.  The
    session's Arrow batches are held to `BATCH_BYTES` from here on.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(load_vocabulary(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*shared.value)
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            passes = batch.column("repetition").to_pylist()
            for texts in _slices(t.as_py() or b"" for t in batch.column("text").cast(pa.binary())):
                seeds = [(seed + (nth or 0)) % 2**64 for nth in passes[at : at + len(texts)]]
                keys = np.array([xxhash.xxh3_64_intdigest(t, s) for t, s in zip(texts, seeds)], np.uint64)
                pieces, counts = encode_texts(texts, vocabulary, dropout, keys=keys)
                same = [d == t for d, t in zip(decode_pieces(pieces, counts, vocabulary), texts)]
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(texts)), pa.array(counts), pa.ListArray.from_arrays(offsets, pa.array(pieces)), pa.array(same)],
                    ["doc_id", "n_pieces", "pieces", "lossless"],
                )
                at += len(texts)

    nth = F.lit(0) if repetition is None else repetition
    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), nth.cast("bigint").alias("repetition"))
    return narrow.mapInArrow(run, "doc_id bigint, n_pieces bigint, pieces array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces)."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(load_vocabulary(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*shared.value)
        for batch in batches:
            lists = [np.array(p or [], np.int64) for p in batch.column("pieces").to_pylist()]
            texts = decode_pieces(np.concatenate([*lists, np.zeros(0, np.int64)]), np.array([len(p) for p in lists], np.int64), vocabulary)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id bigint, text string")
