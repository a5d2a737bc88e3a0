"""SimHash classes and fuzzy line classes against all-pairs comparisons."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from reelindex.llm import common, line_dedup, simhash

from .rows import documents, odd_texts, sentence


def classes(nodes, linked) -> dict:
    """Each node's smallest connected node, by repeated relabelling."""
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def plain_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in common.components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_trie_links_reach_the_last_bit():
    assert simhash.trie_links([4, 5], 1) == [(4, 5)]
    assert len(simhash.trie_links([0, 1, 2, 3, 2**63, 2**63 + 1], 2)) == 5


def test_trie_links_connect_what_all_pairs_connect():
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (2**64 - 1)
                     for b in base for _ in range(8)})
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    found = simhash.trie_links(values, 2)
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert classes(values, found) == classes(values, near)


def test_near_documents_match_all_pairs(spark):
    rng = random.Random(2)
    texts = odd_texts(rng)
    for _ in range(25):
        words = sentence(rng, 250).split()
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(250)] = "edited"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = classes(range(len(texts)), near)
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in rows} == dict(enumerate(prints))
    assert len(set(expected.values())) < len(texts) - 20


def test_no_documents(spark):
    empty = documents(spark, [])
    assert simhash.near_duplicates(empty).count() == 0
    assert line_dedup.dedup_lines(empty).count() == 0


def shingle_set(line: str) -> set[str]:
    return {line[i:i + line_dedup.SHINGLE] for i in range(max(1, len(line) - line_dedup.SHINGLE + 1))}


def test_lines_match_all_pairs(spark):
    rng = random.Random(3)
    lines = [sentence(rng, rng.randint(1, 60)) for _ in range(60)]
    lines += [line[:-3] + "end" for line in lines[:30]] + lines[:10] + ["", " "]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 6]) for i in range(0, len(lines), 6)] + [None, ""]
    place = [(d, n) for d, t in enumerate(texts) if t for n, line in enumerate(t.split("\n")) if line.strip()]
    sets = {p: shingle_set(texts[p[0]].split("\n")[p[1]]) for p in place}
    near = [(a, b) for a in place for b in place if a < b
            and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    expected = {p: kept for p, kept in classes(place, near).items() if p != kept}
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    found = {(r["doc"]["doc_id"], r["line_no"]): tuple(r["kept"]) for r in rows}
    # Banding finds a pair at the threshold with a chance of 99 in 100; all found must be right.
    assert found.items() <= expected.items() and len(found) >= 0.97 * len(expected) > 20

    left = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert left == {d: t and "\n".join(line for n, line in enumerate(t.split("\n")) if (d, n) not in found)
                    for d, t in enumerate(texts)}


def test_variants_of_one_line_make_no_pairs_with_each_other(spark):
    rng = random.Random(4)
    line = sentence(rng, 80)
    texts = [line] * 30 + [f"{line[:i]}#{line[i:]}" for i in range(0, 200)]
    found = line_dedup.repeated_lines(documents(spark, texts)).select(F.col("kept.doc_id").alias("kept")).collect()
    assert len(found) == len(texts) - 1 and {r["kept"] for r in found} == {0}


def test_odd_lines_and_rows(spark):
    docs = documents(spark, odd_texts(random.Random(5)))
    twice = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = line_dedup.dedup_lines(twice)
    assert rows.columns == [*docs.columns, "removed"] and rows.count() == 3 * docs.count()
    assert simhash.near_duplicates(twice).count() == 3 * docs.count()


def test_similar_lines_of_a_large_band_are_found_among_others(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 50)
    rng = random.Random(6)
    passage = sentence(rng, 60)
    lines = [f"{passage} {sentence(rng, 30)}" for _ in range(300)]
    lines += [line[:-3] + "end" for line in lines[:100]]
    # All lines share one band, as with a common passage.
    given = line_dedup.with_band_keys(spark.createDataFrame(
        [(i, line, 1) for i, line in enumerate(lines)], "id long, line string, copies long")).withColumn(
        "keys", F.array(F.lit(7).cast("long")))
    found = {r["node"]: r["component"] for r in line_dedup.line_components(
        given.drop("line"), given.select("id", "line")).collect()}
    assert found == {i: i % 300 for i in range(400) if i < 100 or i >= 300}


def test_one_other_character_in_a_short_line(spark):
    rng = random.Random(7)
    lines = [sentence(rng, 30)[:70] for _ in range(40)]
    texts = lines + [f"{line[:35]}#{line[36:]}" for line in lines]
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    found = {(r["doc"]["doc_id"], r["kept"]["doc_id"]) for r in rows}
    assert found <= {(i + 40, i) for i in range(40)} and len(found) >= 38


def test_one_text_of_very_many_lines(spark):
    text = "\n".join(f"line {i} {i * 7919 % 100003}" for i in range(100_000)) + "\nthe same long line\nthe same long line"
    found = line_dedup.repeated_lines(documents(spark, [text, None, "the same long line"])).select(
        "doc.doc_id", "line_no", "kept").collect()
    assert {(r["doc_id"], r["line_no"]) for r in found} >= {(0, 100_001), (2, 0)}
    assert all(tuple(r["kept"]) < (r["doc_id"], r["line_no"]) for r in found)
