"""Toxicity by compression distance.

Two zstandard dictionaries are made, one of ordinary text and one of the wording
of toxic text.  A window of text that holds toxic wording compresses better once
the toxic dictionary is at hand, ordinary wording does not.  A document is
scored by how many bytes its windows save; the thresholds on these savings are
calibrated on labelled documents that the dictionaries have not seen.

Toxic documents are mostly ordinary text, so the toxic dictionary holds how
their toxic words begin: stems that stand in many different contexts in toxic
documents and hardly ever in ordinary ones.  Counting contexts rather than
documents keeps passages that were merely copied out.  The same syllables may be
harmless inside another word, so texts are compressed with the start of every
word marked, and capitals make no difference.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import column_bytes, map_batches

WINDOW = 64
#: Bytes at the start of a word that are marked, and by which toxic words are told apart.
STEM = 5
ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096
#: Windows that train the ordinary dictionary at most, spread evenly over all.
DICTIONARY_WINDOWS = 5000
#: Parts of the examples; each is rated with dictionaries made from the others to calibrate the thresholds.
FOLDS = 3
#: The labelled rows that training reads at most, of each class, and the bytes of the longest text among them.
SAMPLE_ROWS, LONGEST_EXAMPLE = 4000, 64_000

#: Known to both dictionaries and put before each window, so that every window is worth compressing
#: and even one toxic word can show in its length.
_PRIMER = bytes(range(0xE0, 0x100)) + b" "
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class ToxicityModel(NamedTuple):
    """Dictionaries and the calibrated weights of the savings; `weights` of None scores everything `base`."""

    ordinary: bytes
    toxic: bytes
    weights: list[float] | None
    centre: list[float]
    spread: list[float]
    base: float


def marked(text: bytes) -> bytes:
    """The text in small letters, with another code for the letters that start a word."""
    codes = np.frombuffer(text.translate(_LOWER), np.uint8).copy()
    starts = np.concatenate(([True], codes[:-1] <= 32)) if len(codes) else np.zeros(0, bool)
    near = starts.copy()
    for i in range(1, STEM):
        near[i:] |= starts[: max(0, len(starts) - i)]
    codes[near & (codes >= 64)] ^= 32
    return codes.tobytes()


def windows(text: bytes) -> list[bytes]:
    """Cuts a text into pieces of at most WINDOW bytes, at blanks where there are any."""
    found, at, n = [], 0, len(text)
    while at < n:
        end = at + WINDOW
        if end < n and (blank := text.rfind(b" ", at + 1, end)) > 0:
            end = blank
        found.append(text[at:end])
        at = end
    return found


def _compressors(model: ToxicityModel) -> list[zstd.ZstdCompressor]:
    """One without and one with the toxic wording in front; ordinary matches cost the same in both."""
    params = zstd.ZstdCompressionParameters(
        strategy=zstd.STRATEGY_LAZY, min_match=5, window_log=15, hash_log=14, chain_log=14, search_log=4, target_length=16,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    made = []
    for content in (model.ordinary, model.toxic + model.ordinary):
        known = zstd.ZstdCompressionDict(content + _PRIMER, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=params)
        made.append(zstd.ZstdCompressor(dict_data=known, compression_params=params))
    return made


def _features(text: bytes, plain: zstd.ZstdCompressor, toxic: zstd.ZstdCompressor) -> tuple[float, ...]:
    saved = [len(plain.compress(_PRIMER + w)) - len(toxic.compress(_PRIMER + w)) for w in windows(text)] or [0]
    top = sorted(saved, reverse=True)[:3]
    n = len(saved)
    return (sum(saved) / n, top[0], sum(top) / 3, sum(s >= 2 for s in saved) / n, *(math.log1p(sum(s >= k for s in saved)) for k in (1, 2, 4)))


def _contexts(texts: list[bytes]) -> np.ndarray:
    """Each stem with the word before it, once, as two 32-bit hashes in one number."""
    found = [np.zeros(0, np.uint64)]
    for text in texts:
        words = text.split()
        stems = np.fromiter((crc32(w[:STEM]) for w in words), np.uint64, len(words))
        before = np.fromiter(map(crc32, [b"", *words[:-1]][: len(words)]), np.uint64, len(words))
        found.append(np.unique(stems << np.uint64(32) | before))
    return np.unique(np.concatenate(found))


class _Part:
    """Some of the examples, ordinary ones first, with the contexts of their stems and the toxic texts' words."""

    def __init__(self, ordinary: list[bytes], toxic: list[bytes]) -> None:
        self.texts = (ordinary, toxic)
        self.contexts = (_contexts(ordinary), _contexts(toxic))
        self.words = Counter(w for t in toxic for w in t.split())


def _stem_counts(parts: list[_Part], label: int) -> dict[int, int]:
    """In how many contexts each stem stands, by the stem's hash."""
    pairs = np.unique(np.concatenate([p.contexts[label] for p in parts]))
    stems, counts = np.unique(pairs >> np.uint64(32), return_counts=True)
    return dict(zip(stems.tolist(), counts.tolist()))


def _beginning(words: Counter) -> bytes:
    """The longest beginning that a quarter of the words share."""
    found, least = b"", words.total() / 4
    while True:
        longer: Counter = Counter()
        for word, n in words.items():
            if word.startswith(found) and len(word) > len(found):
                longer[word[: len(found) + 1]] += n
        if not longer or max(longer.values()) < least:
            return found
        found = longer.most_common(1)[0][0]


def _toxic_wording(parts: list[_Part]) -> list[bytes]:
    """How toxic words begin, frequent ones first: stems at least ten times as frequent in toxic texts, in distinct contexts."""
    ordinary, toxic = (_stem_counts(parts, y) for y in (0, 1))
    n_ordinary, n_toxic = (sum(len(p.texts[y]) for p in parts) for y in (0, 1))
    least = max(5, n_toxic // 100)
    chosen = {s for s, n in toxic.items() if n >= least and n * n_ordinary > 10 * (ordinary.get(s, 0) + 1) * n_toxic}
    forms: dict[bytes, Counter] = {}
    for part in parts:
        for word, n in part.words.items():
            stem = word[:STEM]
            if len(stem) >= STEM - 1 and crc32(stem) in chosen:
                forms.setdefault(stem, Counter())[word] += n
    return [b" " + _beginning(words) for _, words in sorted(forms.items(), key=lambda x: (-x[1].total(), x[0]))]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary's content; samples that fit are all kept, the first nearest to the text."""
    if sum(map(len, samples)) <= size:
        return b"".join(reversed(samples))
    try:
        return zstd.train_dictionary(size, samples).as_bytes()[-size:]
    except zstd.ZstdError:  # too few or too odd to train on
        return b"".join(samples)[:size]


def _dictionaries(parts: list[_Part], base: float) -> ToxicityModel:
    """Both dictionaries; ordinary windows with toxic wording stay out, or it would cost the same in both."""
    wording = _toxic_wording(parts)
    pieces = [w for p in parts for t in p.texts[0] for w in windows(t)]
    pieces = [w for w in pieces[:: -(-len(pieces) // DICTIONARY_WINDOWS) or 1] if not any(x in w for x in wording)]
    return ToxicityModel(_dictionary(pieces, ORDINARY_BYTES), _dictionary(wording, TOXIC_BYTES), None, [], [], base)


def _calibrate(rows: np.ndarray, labels: np.ndarray) -> tuple[list[float], list[float], list[float]]:
    """Logistic regression by Newton's method with a light penalty."""
    centre, spread = rows.mean(0), rows.std(0) + 1e-6
    x = np.hstack([(rows - centre) / spread, np.ones((len(rows), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-2 * len(rows) ** 0.5] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - labels) + penalty @ w)
    return w.tolist(), centre.tolist(), spread.tolist()


def fit(examples: Iterable[tuple[bytes, int]], stands_for: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Trains on (text, 0 or 1) examples: all of them make the dictionaries, and each helps to set the thresholds.

    For the thresholds, an example is rated with dictionaries that were made
    without it.  `stands_for` is how many labelled documents each ordinary and
    each toxic example stands for, so that scores follow the true mix of a
    sampled table.  Without toxic wording every text scores the toxic share.
    """
    texts: tuple[list[bytes], list[bytes]] = ([], [])
    for text, label in examples:
        texts[label].append(marked(text))
    true = [len(t) * n for t, n in zip(texts, stands_for)]
    base = true[1] / (sum(true) or 1)
    parts = [_Part(*(t[k::FOLDS] for t in texts)) for k in range(FOLDS)]
    model = _dictionaries(parts, base)
    if not model.toxic or min(map(len, texts)) < FOLDS:
        return ToxicityModel(b"", b"", None, [], [], base)
    rows, labels = [], []
    for part in parts:
        pair = _compressors(_dictionaries([p for p in parts if p is not part], base))
        for label, own in enumerate(part.texts):
            rows += [_features(t, *pair) for t in own]
            labels += [label] * len(own)
    weights, centre, spread = _calibrate(np.array(rows, float), np.array(labels, float))
    weights[-1] += math.log(stands_for[1] / stands_for[0])
    return model._replace(weights=weights, centre=centre, spread=spread)


class Scorer:
    """Scores texts with a model; compressors are made once per task."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.pair = _compressors(model) if model.weights else None

    def __call__(self, text: bytes) -> float:
        if not self.pair:
            return self.model.base
        x = [(v - c) / s for v, c, s in zip(_features(marked(text), *self.pair), self.model.centre, self.model.spread)]
        z = sum(w * v for w, v in zip(self.model.weights, [*x, 1.0]))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits on at most `sample_rows` labelled documents of each class, taken by hash of their id.

    Ids are chosen before texts are read, so that only the sample's texts move.
    Unlabelled, held-out and id-less rows take no part, nor do texts of more than
    LONGEST_EXAMPLE bytes, so that the sample always fits into memory.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id")))
    usable = usable.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("label"))
    total = dict(usable.groupBy("label").count().collect())
    by_hash = (F.xxhash64("labelled_id"), "labelled_id", "label")
    chosen = usable.where("label = 0").orderBy(*by_hash).limit(sample_rows)
    chosen = chosen.union(usable.where("label = 1").orderBy(*by_hash).limit(sample_rows))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("content")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    rows = rows.where(F.coalesce(F.octet_length("content"), F.lit(0)) <= LONGEST_EXAMPLE)
    rows = rows.select("content", "label", F.xxhash64("labelled_id").alias("place")).orderBy("place", "label", "content")
    return fit(((bytes(r.content or b""), r.label) for r in rows.toLocalIterator()), tuple(max(1.0, total.get(y, 0) / sample_rows) for y in (0, 1)))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row, from its text alone.

    A null text scores like an empty one, repeated rows give repeated results,
    and a row without an id is not held out.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        scorer = scorers[0] if scorers else scorers.append(Scorer(model)) or scorers[0]
        scores = [scorer(t) for t in column_bytes(batch, "text")]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scorers: list[Scorer] = []
    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(narrow, convert, "doc_id bigint, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxic_score(text: Column, model: ToxicityModel) -> Column:
    """The score as a column expression, for filters that keep whole rows."""
    scorers: list[Scorer] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scorer = scorers[0] if scorers else scorers.append(Scorer(model)) or scorers[0]
        return pa.array([scorer(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return score(text)
