import random

import xxhash

from eventide.llm.components import connected_components
from eventide.llm.simhash import near_duplicate_groups, near_fingerprints, simhash


def plain_fingerprint(text):
    words = []
    for word in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").split(" "):
        words += [w for w in word.split("\n") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, f in prints:
            for j, g in prints:
                if (f ^ g).bit_count() <= 3 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return sorted((i, f"{f:016x}", group[i]) for i, f in prints)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(60)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "ONE two"), (7, "É x y z")]
    for i in range(10, 60, 5):
        text = [rng.choice(words) for _ in range(300)]
        for j in range(5):
            rows.append((i + j, " ".join(text)))
            text[rng.randrange(300)] = "changed"
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS bits", "0 AS component_id")
    assert sorted(map(tuple, near_duplicate_groups(df.repartition(7)).collect())) == plain_groups(rows)


def test_no_pair_within_three_bits_is_missed(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    prints = set(base)
    for f in base:
        for _ in range(12):
            g = f
            for b in rng.sample(range(64), rng.randint(1, 5)):
                g ^= 1 << b
            prints.add(g)
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, f - 2**64 if f >> 63 else f) for i, f in enumerate(prints)], "node long, bits long")
    got = {(min(r.a, r.b), max(r.a, r.b)) for r in near_fingerprints(nodes).collect()}
    assert got == {
        (i, j) for i, f in enumerate(prints) for j, g in enumerate(prints) if i < j and (f ^ g).bit_count() <= 3
    }


def test_components_of_chains_and_empty_tables(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(5, 7), (7, 5), (7, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 5: 5, 7: 5, 9: 5}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0


def test_long_text_is_read_to_its_end():
    text = "a b c d " * 40000
    assert simhash(text) == plain_fingerprint(text)
    assert simhash(text + " x y z" * 200000) == plain_fingerprint("x y z " * 9)
