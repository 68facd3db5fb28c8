"""Every corpus query over the test tables, against plain Python over the same rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from profilekit.llm import queries as Q
from profilekit.llm.tokens import tokenizer_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf_mid", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def documents(spark, folder) -> list:
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_exact_duplicates(spark, folder, documents):
    groups = defaultdict(list)
    for d in documents:
        groups[lower(d.text)].append(d.doc_id)
    want = Counter(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    assert Counter(map(tuple, Q.exact_duplicates(spark, folder).collect())) == want


def test_near_duplicates(spark, folder, documents):
    prints = []
    for d in documents:
        words = WORDS.findall(lower(d.text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    bits = np.array(prints, np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2
    label = np.array([d.doc_id for d in documents])
    while True:
        after = np.where(near, label[None, :], label.max()).min(1)
        if (after == label).all():
            break
        label = after
    want = Counter((d.doc_id, f"{p:016x}", c) for d, p, c in zip(documents, prints, label.tolist()))
    got = Q.simhash_near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, got)) == want


def test_token_counts(spark, folder, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    counts = [len(tokenizer.encode(d.text or "", add_special_tokens=False).ids) for d in documents]
    want = Counter((d.doc_id, len((d.text or "").encode()), n, n > 512) for d, n in zip(documents, counts))
    assert Counter(map(tuple, Q.document_token_counts(spark, folder).collect())) == want


def test_packing_holds_every_id_once(spark, folder, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {d.doc_id: [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0] for d in documents}
    rows = Q.packed_sequences(spark, folder).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(own) == r.length > 0 and r.doc_tokens == len(ids[r.doc_id])
        assert zlib.crc32(own.tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    def gapless(spans: list[tuple[int, int]]) -> int:
        ends = [0]
        for start, length in sorted(spans):
            assert start == ends[-1]
            ends.append(start + length)
        return ends[-1]

    assert all(gapless(p) == len(ids[i]) for i, p in pieces.items())
    assert all(gapless(s) <= 1024 for s in sequences.values())
    assert set(pieces) == set(ids)
    total = sum(map(len, ids.values()))
    assert len(sequences) * 1024 - total < 1024  # no more padding than one sequence


def test_source_mix(spark, folder, documents):
    sizes = {d.doc_id: len(WORDS.findall(d.text or "")) for d in documents}
    sources = Counter()
    for d in documents:
        sources[d.source] += sizes[d.doc_id]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sources.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sources[s]}
        target |= {s: 3 * sources[s] for s in over} or share
        left -= sum(3 * sources[s] for s in over)
        free = free - over if over else set()
    rows = Q.source_mix(spark, folder).collect()
    source = {d.doc_id: d.source for d in documents}
    taken = Counter()
    assert sorted(r.doc_id for r in rows) == sorted(d.doc_id for d in documents)
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and r.source_size == sources[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0)
        taken[source[r.doc_id]] += r.taken
    longest = max(sizes.values())
    assert all(abs(taken[s] - target[s]) <= longest for s in order)
    assert sorted(rows) == sorted(Q.source_mix(spark, folder).collect())


def test_archives(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    first = {}
    for p in pages:
        first[p.html or ""] = min(p.page_id, first.get(p.html or "", p.page_id))
    want = Counter()
    for p in pages:
        body, kept = (p.html or "").encode(), first[p.html or ""]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        kind = ("response", None) if kept == p.page_id else ("revisit", kept)
        want[p.page_id, len(body), digest, *kind] += 1
    assert Counter(map(tuple, Q.page_archives(spark, folder).collect())) == want


def test_exact_top_k(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    sound = [(r.vec_id, [int(np.floor(256 * x)) for x in r.embedding]) for r in rows
             if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    want = []
    for q, a in sound:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sound if i != q)[:5]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, Q.exact_top_k(spark, folder).collect())) == sorted(want)


def test_toxicity_on_held_out_documents(spark, sf_mid):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    rows = Q.document_toxicity(spark, sf_mid).collect()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == labels[r.doc_id] for r in held) / len(held) > 0.95


def test_license_notices(spark, folder, documents):
    got = {r.doc_id: r for r in Q.license_scan(spark, folder).collect()}
    assert set(got) == {d.doc_id for d in documents}
    for d in documents:
        lines = (d.text or "").split("\n")
        assert ("MIT" in got[d.doc_id].notice_licenses) == ("Released under the MIT License." in lines)
        assert ("CC-BY-NC-4.0" in got[d.doc_id].notice_licenses) == ("Licensed under CC BY-NC 4.0." in lines)
