import itertools
import random

import xxhash

from tests.llm.conftest import ODD_TEXTS
from wattlake.llm import simhash
from wattlake.llm.components import connected_components


def slow_fingerprint(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    """Smallest id reachable over links, by brute force over all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_fingerprints_match_the_definition():
    for text in [t for t in ODD_TEXTS if len(t or "") < 2000] + ["One two THREE four five one two three four"]:
        assert simhash.fingerprint(text, 4) == slow_fingerprint(text, 4)


def test_groups_equal_brute_force(spark, documents):
    draw = random.Random(5)
    words = ["w%d" % i for i in range(500)]
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=120)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(0, 12)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", texts[0], texts[0], "short", "SHORT"]
    rows = simhash.near_duplicates(documents(texts)).collect()
    prints = {i: slow_fingerprint(t, 4) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == slow_groups(prints, 4)


def test_large_buckets_are_dealt_out_without_losing_links(spark):
    draw = random.Random(3)
    prints = {}
    for i in range(300):
        value = draw.getrandbits(22) | 0x5555 << 40
        prints[i] = value if i % 2 else prints.get(i - 1, value) ^ (1 << draw.randrange(64))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints.values()}
    values = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.link_fingerprints(values, max_bits=4, bucket_rows=20)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    unsigned = {p: p % (1 << 64) for p in signed}
    expected = slow_groups(dict(sorted(unsigned.items())), 4)
    groups = {}
    for p, label in expected.items():
        groups.setdefault(label, set()).add(p)
    mine = {}
    for p in signed:
        mine.setdefault(found.get(p, p), set()).add(p)
    assert sorted(map(sorted, mine.values())) == sorted(map(sorted, groups.values()))


def test_odd_rows_and_an_empty_table(spark, documents):
    docs = documents(ODD_TEXTS).selectExpr("*", "1 AS component_id", "'x' AS fingerprint")
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs.union(docs)).collect()}
    assert len(groups) == len(ODD_TEXTS) and groups[1] == groups[2] == groups[3] == 0 and groups[5] == 4
    assert simhash.near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1200)]
    rows = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == (
        {i: 100 for i in range(101, 161)} | {i: 7 for i in range(1000, 1200)})
