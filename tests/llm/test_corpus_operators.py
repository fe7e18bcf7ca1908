"""The corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from tokenizers import Tokenizer

from maskscope.llm import chunks, language_id, licenses, mixing, neighbours, packing, quality, repeats, simhash, url_filter
from maskscope.llm.suffixes import repeats_previous, suffix_order, words_at

DOC = "doc_id long, text string, lang string, source string, n_chars int, size long, copies int, fingerprint string"


def prose(rng: random.Random, n: int, letters: str = "aeinorst") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, two languages, and every odd case."""
    rng = random.Random(5)
    passage = prose(rng, 60)
    texts = [prose(rng, rng.randint(12, 200)) for _ in range(30)]
    texts += [prose(rng, 80, "bdgkpuvz") for _ in range(30)]
    texts += [texts[3], texts[3], texts[4] + " end", prose(rng, 20) + " " + passage, passage + " " + prose(rng, 30)]
    texts += [None, "", " \n\t", "word", "Two words", "é" * 40, "THE WORD " * 40, prose(rng, 9000), "a" * 500]
    out = [(i, t, "xx" if i < 30 else "yy", f"s{i % 3}", len(t or ""), 1, 1, "f") for i, t in enumerate(texts)]
    out.append(out[0])  # a repeated row
    out.append((1, "another text under a known id " + passage, None, None, None, None, None, None))
    out.append((None, passage, None, None, None, None, None, None))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def test_suffix_order_matches_sorting():
    rng = np.random.default_rng(1)
    for _ in range(300):
        data = np.tile(rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 50)).astype(np.uint8), rng.integers(1, 4))
        text, depth = data.tobytes(), int(rng.integers(8, 14))
        order = suffix_order(data, depth)
        assert sorted(order) == list(range(len(text)))
        starts = [text[i : i + depth] for i in order]
        assert starts == sorted(starts)
        same = repeats_previous(order, words_at(data), depth)
        for i in range(1, len(order)):
            assert same[order[i]] == (len(starts[i]) == depth and starts[i] == starts[i - 1])


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1, 0])
def test_exact_deduplication_matches_brute_force(docs, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1 << 14)  # several blocks and shards
    first: dict[bytes, int] = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc_id is not None:
                first[data[i : i + 50]] = min(doc_id, first.get(data[i : i + 50], doc_id))
    expected = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if doc_id is not None and first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((-1 if doc_id is None else doc_id, len(data), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeated_strings(docs, crowd).collect()
    assert sorted((-1 if r[0] is None else r[0], r[1], r[2], r[4]) for r in found) == sorted(expected)
    assert sum(e[2] for e in expected) > 500


def test_a_common_phrase_is_spread_over_the_shards():
    rng = random.Random(8)
    byline = " Reported by our own correspondents abroad "  # shorter than a repeated string
    texts = [(prose(rng, 12) + byline + prose(rng, 12)).encode() for _ in range(400)]
    parts = [(b, range(b, len(texts), 4)) for b in range(4)]
    blocks = [pa.table({"block": [b] * len(ids), "doc_id": list(ids), "text": [texts[i] for i in ids]}) for b, ids in parts]
    listed = pa.concat_tables([repeats.list_anchors(block, 8) for block in blocks])

    def largest_share(crowd: int) -> float:
        by_shard = [listed.filter(pc.equal(listed["shard"], shard)) for shard in range(8)]
        told = pa.concat_tables([repeats.find_shared(part, crowd) for part in by_shard if part.num_rows])
        sent = [repeats.send_passages(block, told.filter(pc.equal(told["block"], b)), 8) for b, block in enumerate(blocks)]
        n_bytes = Counter()
        for row in pa.concat_tables(sent).to_pylist():
            n_bytes[row["shard"]] += sum(map(len, row["passages"]))
        return max(n_bytes.values()) / n_bytes.total()

    assert largest_share(repeats.CROWD) > 0.4
    assert largest_share(100) < 0.2


def test_fingerprints_and_components_match_brute_force(docs, rows):
    def plain(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = [(r[0], plain(r[1])) for r in rows]
    group = {f: f for _, f in known}
    for _ in known:  # spread the smallest fingerprint until nothing changes
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 2)
    smallest: dict[int, int] = {}
    for doc_id, f in known:
        if doc_id is not None:
            smallest[group[f]] = min(doc_id, smallest.get(group[f], doc_id))
    found = simhash.near_duplicates(docs).collect()
    got = sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in found)
    assert got == sorted((str(i), f, smallest.get(group[f])) for i, f in known)


def test_one_near_duplicate_stays(docs):
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert kept.count(0) == 1 and 3 in kept and 60 not in kept and 61 not in kept


def test_chunks_resist_shifts_and_shared_passages_go(docs, rows):
    text = rows[0][1].encode() * 3
    inside = {text[a:b] for a, b in zip(chunks.cuts(text)[1:], chunks.cuts(text)[2:])}
    shifted = b"some words before " + text
    moved = {shifted[a:b] for a, b in zip(chunks.cuts(shifted), chunks.cuts(shifted)[1:])}
    assert len(inside - moved) <= 2
    found = chunks.remove_repeats(docs).select("doc.doc_id", "text", "spans").collect()
    before = {(r[0], r[1]) for r in rows}
    assert len(found) == len(rows) and all(r.spans or (r.doc_id, r.text) in before for r in found)
    texts = {r.doc_id: r.text for r in found}
    # The passage stays where its smallest id is, the second row with id 1.
    assert rows[-2][1] in {r.text for r in found if r.doc_id == 1}
    assert len(texts[63]) < len(rows[63][1]) - 150 and len(texts[64]) < len(rows[64][1]) - 150 and texts[65] is None


def test_shared_passages_without_spaces_go(spark):
    rng = random.Random(8)

    def dense(first: int, n: int) -> str:
        return "".join(chr(first + rng.randrange(50)) for _ in range(n))

    # Made-up strings of Chinese, Japanese and Thai letters.
    for first in (0x4E00, 0x3041, 0x0E01):
        passage = dense(first, 300)
        texts = [dense(first, 200) + passage, dense(first, 100) + passage + dense(first, 100), passage, dense(first, 200)]
        found = chunks.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        left = {r.doc_id: r.text for r in found.select("doc.doc_id", "text").collect()}
        assert left[0] == texts[0] and left[3] == texts[3]
        assert len(left[1]) < 300 and len(left[2]) < 100
    assert not chunks.holds_words(("\ud55c\uad6d\uc5b4\ub97c " * 15).encode(), 20)  # Korean has spaces, so words count


def test_quality_measures():
    text = "one two # three\none two # three\n\n \nfour|five x x x x x x x"
    assert quality.measures(text.encode()) == (16, 40, 3, 1, 7)
    assert quality.repeated_words("a b c d e f a b c d e".split()) == 10
    assert quality.measures("é è".encode())[:2] == (2, 2)


def test_quality_rules_keep_prose(docs, rows):
    found = {r.doc_id: r for r in quality.score_documents(docs).collect() if r.doc_id is not None}
    assert all(found[i].kept for i in range(2, 60))
    assert not any(found[i].kept for i in (65, 66, 67, 68, 71))
    assert quality.drop_rejected(docs).columns == docs.columns


def test_language_of_held_out_documents(docs, rows):
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect() if r.doc_id is not None}
    held = [i for i in range(60) if found[i].held_out]
    assert held == [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].lang_pred == rows[i][2] for i in held)
    assert found[65].lang_pred == found[66].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())


def test_packing_loses_no_token(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    expected: list[tuple[str, int]] = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected += [(str(doc_id), i, zlib.crc32(ids[i : i + 4096].tobytes())) for i in range(0, len(ids), 4096)]
    found = packing.pack_documents(docs).collect()
    assert sorted((str(r.doc_id), r.start, r.ids_crc32) for r in found) == sorted(expected)
    used: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 4096 and len(used) <= math.ceil(sum(used.values()) / 4096) + 1


def test_plan_places_every_piece_with_little_padding():
    histogram = np.zeros(4097, np.int64)
    for length in np.random.default_rng(3).gamma(2, 400, 50_000).astype(int):
        histogram[min(length + 1, 4096)] += 1
    plan = packing.plan_sequences(histogram)
    placed = np.bincount(plan[:, 0], plan[:, 2], 4097)
    assert (placed == histogram).all()
    sequences = (plan[:, 2] + plan[:, 3]).max()
    assert sequences * 4096 < 1.01 * (histogram * np.arange(4097)).sum()


def test_mixture_meets_targets(docs, rows):
    assert mixing.target_words([100, 100, 100]) == [200.0, 500 / 3, 250 / 3]
    found = mixing.mixed_copies(docs, ["doc_id"]).collect()
    assert len(found) == len(rows)
    taken: dict[float, int] = {}
    longest: dict[float, int] = {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.target] = taken.get(r.target, 0) + r["size"] * r.copies
        longest[r.target] = max(longest.get(r.target, 0), r["size"])
    # Documents are taken whole, so one very long document can be half its length off.
    assert all(abs(taken[t] - t) <= max(0.02 * t, longest[t] / 2) for t in taken)
    again = mixing.mixed_copies(docs, ["doc_id"]).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert mixing.mix_documents(docs).columns == docs.columns


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.com/de/", "http://x.org/fr/?q", "http://net", "http://b.net/x#y", "b.net/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("example.com", "/de/", "example.com/de/", "block")
    assert found[2] == ("x.org", "/fr/", "org/fr/", "allow")
    assert found[3] == ("net", "", None, "allow") and found[4] == ("b.net", "/x", "net/", "block")
    assert found[5] == found[6] == ("", "", None, "allow")


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"key{i}" for i in range(5000)]
    frame = spark.createDataFrame([(k,) for k in keys], "key string")
    cascade = url_filter.Cascade.build(frame.where("crc32(key) % 9 = 0"), frame)
    assert cascade.contains(keys).tolist() == [zlib.crc32(k.encode()) % 9 == 0 for k in keys]
    assert len(cascade.filters) > 1


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 16))
    vectors[100:160] = vectors[100] + 0.05 * rng.standard_normal((60, 16))
    vectors[200:300] = vectors[:100] + 0.2 * rng.standard_normal((100, 16))
    vectors[300] = vectors[301]
    labels = [i % 2 if i < 100 or i >= 200 else 0 for i in range(400)]
    rows = [(i, [float(np.float32(x)) for x in v], k) for i, (v, k) in enumerate(zip(vectors, labels))]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, rows[0][1], None), (404, [None] * 16, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = np.array([r[1] for r in rows[:400]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    group = np.arange(400)
    for _ in range(20):
        group = np.array([group[row].min() for row in linked])
    found = {r.vec_id: r for r in neighbours.link_vectors(frame).collect()}
    assert [found[i].n_links for i in range(400)] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(400)] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(400, 405))


def test_licences_are_stated_or_inherited(spark):
    rows = [
        (1, "a/LICENSE", "Some project\nReleased under the MIT License."),
        (2, "a/b/c/x.txt", "plain text without a notice"),
        (3, "a/b/y.txt", "intro\nLicensed under the Apache License, Version 2.0.\nmore"),
        (4, "z/w.txt", "nothing"),
        (5, None, "Released under the MIT License."),
        (6, "a/v.txt", None),
    ]
    found = {r.doc_id: (r.licence, r.licence_file) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", None), 2: ("MIT", "a/LICENSE"), 3: ("Apache-2.0", None), 4: (None, None), 5: (None, None), 6: ("MIT", "a/LICENSE")}


def test_wrapped_notices_and_full_licence_texts(spark):
    headers = dict(licenses.NOTICES).items()  # the last wording of each licence
    rows, expected = [], {}
    for width in range(50, 81, 5):
        for name, text in headers:
            lines = ["Copyright 2020 Some Author", "", *textwrap.wrap(text, width)]
            path = f"{width}/{name}.py"
            rows.append((path, "\n".join(f"# {line}" for line in lines) + "\nimport os\n\nprint(os.getcwd())\n"))
            expected[path] = name
    for name, text in licenses.full_texts():
        for path in (f"{name}/COPYING", f"{name}/terms.txt"):
            rows.append((path, "Copyright 2020 Some Author\n\n" + text))
            expected[path] = name
    rng = random.Random(3)
    rows += [(f"prose/{i}", prose(rng, 100) + " of the software and the license") for i in range(100)]
    files = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, path string, text string")
    found = {r.path: r.licence for r in licenses.scan_licenses(files).collect() if r.licence}
    assert found == expected


def test_empty_tables(spark, empty):
    for run in (
        repeats.remove_repeated_strings,
        simhash.drop_near_duplicates,
        chunks.drop_repeats,
        quality.drop_rejected,
        language_id.identify_languages,
        packing.pack_documents,
        mixing.mix_documents,
    ):
        assert run(empty).count() == 0, run
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert neighbours.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0
