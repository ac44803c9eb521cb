import random

import pytest
from xxhash import xxh64_intdigest

from retailkit.llm.components import connected_components
from retailkit.llm.simhash import close_pairs, drop_near_copies, fingerprint, near_copies


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split() if w]
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def joined(nodes, links):
    """Smallest node reachable from each node, by following every link."""
    parent = {n: n for n in nodes}
    for a, b in links:
        a, b = sorted((find(parent, a), find(parent, b)))
        parent[b] = a
    return {n: find(parent, n) for n in nodes}


@pytest.mark.parametrize("text", [
    None, "", " \n", "One", "one two", "One two\tTHREE", "a b c d a b c d a b c", "ÀÉ à é\x0bß x\x1cy",
    " ".join(str(n * n) for n in range(70_000)),
])
def test_fingerprint_equals_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_close_pairs_equal_brute_force(spark):
    draw = random.Random(1)
    prints = {0, (1 << 64) - 1}
    while len(prints) < 150:
        fp = draw.getrandbits(64)
        for _ in range(5):
            prints.add(fp)
            for _ in range(draw.randint(1, 4)):
                fp ^= 1 << draw.randrange(64)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), 3).collect()
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert len(found) == len(close) > 100
    assert {(r.a, r.b) for r in found} == close


def test_components_of_paths_stars_and_rings(spark):
    draw = random.Random(2)
    links = [(k, k + 1) for k in range(100, 160)]
    links += [(200, k) for k in range(201, 240)] + [(300 + k, 300 + (k + 1) % 9) for k in range(9)]
    links += [(-5, 7), (7, 7), (7, -5)] + [(draw.randrange(400, 460), draw.randrange(400, 460)) for _ in range(45)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in rows} == joined(nodes, [p for p in links if p[0] != p[1]])
    assert len(rows) == len(nodes)


def near_rows():
    draw = random.Random(3)
    words = [f"w{draw.randrange(500)}" for _ in range(400)]
    rows = [(n, " ".join(words[:-1] + [f"end{n % 5}"])) for n in range(20, 30)]
    rows += [(n, " ".join(f"v{draw.randrange(500)}" for _ in range(60))) for n in range(5)]
    return rows + [(40, None), (41, ""), (42, " "), (20, rows[0][1]), (None, rows[1][1]), (4, "short")]


def test_groups_equal_brute_force(documents):
    rows = near_rows()
    prints = {fingerprint(t) for _, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    group = joined(prints, links)
    smallest = {}
    for doc_id, text in rows:
        if doc_id is not None:
            key = group[fingerprint(text)]
            smallest[key] = min(smallest.get(key, doc_id), doc_id)
    found = near_copies(documents(rows)).collect()
    expected = [(i or -1, smallest[group[fingerprint(t)]]) for i, t in rows]
    assert sorted((r.id or -1 if r.id != 0 else -1, r.component_id) for r in found) == sorted(expected)

    kept = drop_near_copies(documents(rows))
    assert kept.columns == documents(rows).columns
    assert kept.count() == len(smallest)
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(smallest.values())


def test_empty_table(documents):
    docs = documents(near_rows()).limit(0)
    assert near_copies(docs).count() == 0
    assert drop_near_copies(docs).count() == 0
