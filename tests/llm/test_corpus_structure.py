"""Repeated bytes, the conversation trie and source divergence against brute-force versions, odd rows included."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from claimbook.llm import divergence, prefixes, suffixes

WORD = re.compile("[^\x20\x09-\x0D]+")


def without_repeats(texts, length):
    """(bytes, removed, runs, kept) of each text, by counting every string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        yield len(d), sum(gone), runs, bytes(b for b, out in zip(d, gone) if not out)


def test_shard_larger_than_its_blocks_on_disk(monkeypatch):
    monkeypatch.setattr(suffixes, "FILE_ROWS", 4)
    shard = suffixes.Shard(4)
    for row in range(10):  # the anchor "bc" of each, with a letter of its own in front and a common one behind
        shard.add(1, row, 7, 1, 1, bytes([65 + row]) + b"bcde")
    row, start, end = shard.repeated()
    assert sorted(zip(row, start, end)) == [(r, 8, 12) for r in range(10)]


def talks(spark, rows):
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string, words int").repartition(3)


def test_conversation_trie(spark):
    # Turns below are made up for the test.
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} {'x ' * (c % 3)}", "p", 1) for c in range(45) for t in range(c % 6)]
    rows += [(50, t, "user", "same", "p", 1) for t in range(40)] + [(c, t, "user", "same", "p", 1) for c in (51, 52) for t in range(38)]
    rows += [(61, 0, None, None, None, None), (62, None, "user", "before 0", None, None), (62, 0, "user", "", None, None), (62, 0, "user", "", None, None)]
    rows += [(None, 0, "user", "lost", None, None)]
    own = defaultdict(list)
    for c, t, role, text, *_ in rows:
        if c is not None:
            own[c].append((t is not None, t or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    heads = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    built = {c: tuple(own.get(c - c % 20, [])[: heads[c]] + own[c][heads[c] :]) for c in own}
    members = defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, saved, leaves = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * len(WORD.findall(node[-1][1])) if node else 0
            leaves[node[:d]] += not children[node]
    want = Counter(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if built[c] == n).encode()).hexdigest())
        for n, m in members.items()
    )
    assert Counter(map(tuple, prefixes.prefix_trie(talks(spark, rows)).collect())) == want
    assert prefixes.prefix_trie(talks(spark, rows).limit(0)).count() == 0


def test_trie_finds_every_exit():
    paths = [[b"", *(bytes(t[: i + 1], "ascii") for i in range(len(t)))] for t in ("abcdefghij", "abcdefgh", "abcx", "b", "abcdefghijklmnop", "", "abcx")]
    trie, held = prefixes.ZFastTrie(), set()
    for i, path in enumerate(paths):
        assert trie.exit_node(path)[1] == max((d for d in range(len(path)) if path[d] in held), default=0)
        trie.insert(path, i)
        held |= set(path)
    nodes = {p: (n, e, c) for p, _, _, n, e, c in trie.expanded()}
    assert set(nodes) == held
    assert all(nodes[p] == (sum(p in q for q in paths), sum(q[-1] == p for q in paths), min(i for i, q in enumerate(paths) if p in q)) for p in held)
