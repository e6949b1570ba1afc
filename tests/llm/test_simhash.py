import random
from collections import defaultdict

import numpy as np
import xxhash

from strata.llm import simhash
from strata.llm.components import connected_components


def by_definition(text, shingle=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(keys, prints, distance=4):
    """Brute force over all pairs."""
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                parent[root(i)] = root(j)
    members = defaultdict(list)
    for i in range(len(prints)):
        members[root(i)].append(keys[i])
    return [min(members[root(i)]) for i in range(len(prints))]


def test_fingerprint_follows_its_definition():
    # Made up for the test.
    for text in (None, "", " \n", "One", "A b C d", "Ünï Ä b c d e", "x\x0by z " * 40, "a b c d e f g h i j k l"):
        assert simhash.fingerprint(text, 4) == by_definition(text)


def test_radii_cover_the_distance():
    for distance in range(1, 9):
        for segments in range(1, distance + 2):
            plan = simhash.segment_plan(distance, segments)
            assert sum(width for _, width, _ in plan) == 64
            assert sum(radius + 1 for *_, radius in plan) > distance


def test_links_equal_brute_force(spark):
    rng = random.Random(3)
    # Made up for the test: a dense cloud, chains of steps of four bits, and strangers.
    prints = {0, 2 ** 64 - 1}
    centre, chain = rng.getrandbits(64), rng.getrandbits(64)
    for _ in range(150):
        prints.add(centre ^ sum(1 << rng.randrange(64) for _ in range(3)))
        prints.add(rng.getrandbits(64))
    for i in range(0, 60, 4):
        chain ^= 0b1111 << i
        prints.add(chain)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in signed], "fp bigint")
    found = {r.node: r.component for r in simhash.link_fingerprints(rows).collect()}
    expected = groups_of(signed, [p & (2 ** 64 - 1) for p in signed])
    assert [found.get(p, p) for p in signed] == expected


def test_odd_rows_and_one_survivor_per_group(spark):
    text = " ".join(f"w{i}" for i in range(80))
    # Made up for the test: copies, near copies, NULLs, a repeated row, and a column named like an internal one.
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (7, text + " end", "c"), (None, None, None), (9, "", "e"),
            (8, "something else entirely", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == sorted([
        ("5", 3), ("3", 3), ("3", 3), ("7", 3), ("None", 9), ("9", 9), ("8", 8)])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 8, 9]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301), (301, 300), (5, 5), (None, 1)],
                                  "x bigint, y bigint")
    found = {r.node: r.component for r in connected_components(edges, "x", "y").collect()}
    assert found == {**{i: 0 for i in range(201)}, 300: 300, 301: 300}
