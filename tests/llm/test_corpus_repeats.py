"""Near duplicates, repeated passages, packing and token matrices against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from feira.llm import packing, repeats, simhash, token_output
from feira.llm.components import components
from feira.llm.tokens import encode, read_ranks


def test_components_of_paths_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(203, 201), (201, 202), (202, 203), (300, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {k: 201 for k in (201, 202, 203)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_matches_its_definition():
    for text in ["", " \n", "one", "One two", "a b c", "A  b\tc d e a b c d e", "é É ß " * 9]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part", [4096, 20])
def test_similar_links_connect_what_all_pairs_connect(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(part)
    centres = [rng.getrandbits(64) for _ in range(60)]
    prints = {c for c in centres} | {centres[k % 4] ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randint(1, 5)))) for k in range(400)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.similar_links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long"))
    got = {r.node % (1 << 64): r.root for r in components(links).collect()}
    groups, left = [], set(prints)
    while left:
        group = front = {left.pop()}
        while front:
            front = {p for p in left if any((p ^ q).bit_count() <= 3 for q in front)}
            left -= front
            group = group | front
        groups.append(group)
    for group in groups:
        assert len({got.get(p, signed(p)) for p in group}) == 1
    assert len({got.get(p, signed(p)) for p in prints}) == len(groups)


def test_one_of_each_group_of_near_duplicates_stays(spark):
    words = [f"w{k}" for k in range(400)]
    near = words[:399] + ["other"]
    rows = [(5, " ".join(words)), (3, " ".join(near)), (9, " ".join(words)), (4, None), (6, ""), (7, "alone here now"), (7, "alone here now"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, component_id int")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or -1) for r in kept.collect())) == [-1, -1, 3, 4, 7]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def plain_removal(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        runs = sum(1 for k in range(len(gone)) if gone[k] and not (k and gone[k - 1]))
        out[doc] = (len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    return out


def test_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdefgh é", k=rng.choice((90, 99, 100, 101, 300, 900)))) for _ in range(15)]
    rows = [(k, "".join(rng.choice(base)[rng.randrange(50) :] for _ in range(rng.randrange(5)))) for k in range(120)]
    long = "".join(rng.choices("abcdefghijklmnop ", k=1_100_000))
    rows += [(200, "a" * 1000), (201, "ab" * 300), (202, "a" * 150), (203, None), (204, ""), (-5, "é" * 99), (300, long), (301, long[1_040_000:1_060_000] + "x" + long[:300])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.without_repeats(docs).collect()}
    assert got == plain_removal(rows)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_buckets_of_passages_follow_the_size_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 4096)
    sizes, settle = [], repeats._collect
    monkeypatch.setattr(repeats, "_collect", lambda docs, columns_of, keys, table: (sizes.append(len(table.cuts) + 1), settle(docs, columns_of, keys, table)))
    rng = random.Random(3)
    # Made-up indented lines: most suffixes begin with the same eight bytes.
    lines = [" " * 30 + "".join(rng.choices("abcdef", k=12)) for _ in range(400)]
    rows = [(k, "\n".join(rng.choices(lines, k=5) + lines[k : k + 4])) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.without_repeats(docs).collect()}
    assert got == plain_removal(rows)
    assert sizes == [-(-sum(len(text) for _, text in rows) // 4096)] * 2


def test_leading_bytes_that_fill_several_buckets_are_dealt_out():
    cuts = np.array([5, 9, 9, 9, 12], np.uint64)
    lead = np.array([1, 5, 8, 9, 9, 9, 9, 10, 12, 99], np.uint64)
    key = np.array([7, 7, 7, 0, 1, 2, 3, 7, 7, 7], np.uint64)
    assert repeats.shard_of(cuts, lead, key).tolist() == [0, 1, 1, 4, 3, 2, 4, 4, 5, 5]


def test_local_search_reaches_the_fewest_bins():
    assert len(packing.pack([6, 5, 5, 4, 4, 3, 3], 10)) == 3
    rng = random.Random(1)
    for _ in range(20):
        sizes = [rng.randint(1, 60) for _ in range(rng.randint(0, 200))]
        packed = packing.pack(sizes, 100)
        assert sorted(k for own in packed for k in own) == list(range(len(sizes)))
        assert all(0 < sum(sizes[k] for k in own) <= 100 for own in packed)
        assert len(packed) <= -(-sum(sizes) // 100) + 1 or sum(s > 50 for s in sizes) >= len(packed) - 1
    bins = packing.Bins([6, 4, 5, 5, 3, 7], 10)
    bins.items, bins.free = [[0], [2, 1], [3, 4], [5]], [4, 1, 2, 3]
    bins.local_search()
    assert sorted(map(sorted, filter(None, bins.items))) == [[0, 1], [2, 3], [4, 5]]


ROWS = [(1, "some words " * 300), (2, None), (3, ""), (4, "A short one."), (4, "A short one."), (5, "é漢 " * 900), (6, "<|endoftext|> x")]


def test_packed_pieces_hold_every_token(spark):
    ranks = read_ranks()
    docs = spark.createDataFrame([(a, b, 0) for a, b in ROWS], "doc_id long, text string, length int")
    got, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(docs, ranks, 64).collect():
        got[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in ROWS:
        ids = np.append(encode(ranks, text or ""), 0).astype("<u4")
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want = [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
        assert sorted(got[doc]) == sorted(want * sum(d == doc for d, _ in ROWS))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) <= 64
    assert packing.packed_documents(docs.limit(0), ranks, 64).count() == 0


def test_token_matrices_give_the_documents_back(spark):
    ranks, found = read_ranks(), defaultdict(list)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    for r in token_output.packed_matrices(docs, ranks, length=64).collect():
        ids = np.frombuffer(r.ids, r.dtype).reshape(r.n_sequences, 64)
        positions = np.frombuffer(r.positions, "<u2").reshape(r.n_sequences, 64)
        for k, (ends, own, starts) in enumerate(zip(r.segment_ends, r.doc_ids, r.starts, strict=True)):
            for a, b, doc, start in zip(ends[:-1], ends[1:], own, starts, strict=True):
                found[doc].append((start, ids[k, a:b].tolist()))
                assert positions[k, a:b].tolist() == list(range(b - a))
    for doc, text in ROWS:
        times = sum(d == doc for d, _ in ROWS)
        assert sum((part for _, part in sorted(found[doc])), []) == [*encode(ranks, text or "").tolist(), 0] * times
