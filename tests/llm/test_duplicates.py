"""Near-duplicates, repeated passages and contained items against brute force."""

import hashlib
import random
import re

import numpy as np
import xxhash

from tarmac.llm import containment, repeats, simhash
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in (None, "", " \n", "One", "One TWO", "É É É x", prose(300), "a b c a b c a b c"):
        assert simhash.fingerprint(text, 3) % (1 << 64) == slow_fingerprint(text)


def test_every_link_between_fingerprints_is_found(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values)[:40]:  # crowds around some of them
        values |= {value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(12)}
    values |= {0, 1, 3, 7, (1 << 64) - 1}
    values = sorted(values)
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "simhash long, node long")
    apart = {(j, i): (values[i] ^ values[j]).bit_count() for i in range(len(values)) for j in range(i + 1, len(values))}
    for bits, crowd in ((2, 1024), (2, 3), (3, 4)):  # small crowds are split
        links = simhash.similar_fingerprints(frame, bits, crowd).collect()
        assert {tuple(r) for r in links} == {pair for pair, n in apart.items() if n <= bits}


def test_groups_of_odd_documents(spark, odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_documents.count()
    assert group[1] == group[2] == group[3] == 1 and group[5] == 4 and group[7] == 6 and group[None] is None
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 6, 8, 9, 10]
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_rows_that_share_or_lack_a_key_are_told_apart(spark):
    one, other, third = prose(300, 1), prose(300, 2), prose(300, 3)
    rows = [(3, one), (5, one.upper()), (5, other), (None, third), (None, third.upper()), (None, other)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    groups = simhash.near_duplicates(frame).collect()
    assert sorted(str(r.component_id) for r in groups) == ["3", "3", "5", "5", "None", "None"]
    kept = [(r.doc_id, r.text.lower()) for r in simhash.drop_near_duplicates(frame).collect()]
    assert sorted(kept, key=str) == [(3, one), (5, other), (None, third)]


def test_a_chain_of_links_is_one_component(spark):
    from tarmac.llm.components import component_labels

    links = [(i + 1, i) for i in range(100, 140)] + [(7, 3), (9, 3)]
    labels = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert labels == {i: 100 for i in range(101, 141)} | {7: 3, 9: 3}


def slow_repeats(documents, window):
    """Kept words of each document, comparing every window with all earlier ones."""
    seen, kept = set(), {}
    for key, text in sorted(documents):
        words, covered = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1):
            content = tuple(words[i:i + window])
            if content in seen:
                covered.update(range(i, i + window))
            seen.add(content)
        kept[key] = [w for i, w in enumerate(words) if i not in covered]
    return kept


def test_repeats_equal_brute_force(spark):
    rng, shared = random.Random(4), [prose(n, n) for n in (20, 21, 35, 80)]
    documents = []
    for key in range(120):
        parts = [prose(rng.randrange(60), 1000 + key)]
        parts += [x for _ in range(rng.randrange(4)) for x in (rng.choice(shared), prose(rng.randrange(30), rng.random()))]
        documents.append((key, "\n".join(parts)))
    documents += [(200, "la " * 100), (201, None), (202, ""), (203, documents[5][1]), (204, "la " * 19), (205, "É " * 40)]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    for window in (20, 5):
        found = repeats.remove_repeats(frame, window=window).collect()
        want = slow_repeats(documents, window)
        assert {r.doc_id: r.kept_text for r in found} == {k: " ".join(w) for k, w in want.items()}
        assert all(r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest() for r in found)


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    documents = [(i, " ".join([prose(60, i), prose(30, i % 7)])) for i in range(80)]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    assert repeats.sketch_bits(frame, "text") == repeats.FEWEST_BITS
    for name, value in {"_PAGE_BITS": 5, "FEWEST_BITS": 6, "MOST_BITS": 6}.items():
        monkeypatch.setattr(repeats, name, value)
    assert np.unpackbits(repeats.repeated_cells(frame, "text", 20, 6)).all()
    found = {r.doc_id: r.kept_text for r in repeats.remove_repeats(frame).collect()}
    assert found == {k: " ".join(w) for k, w in slow_repeats(documents, 20).items()}


def test_repeats_of_odd_documents(spark, odd_documents):
    rows = repeats.remove_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.n_removed == 60 * (r.doc_id == 5) for r in rows if r.doc_id in (1, 2, 3, 4, 5, 6, 8, 9))
    assert [r.kept_text for r in rows if r.doc_id == 7] == ["end"]
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(6)
    items = [(i, prose(rng.choice([5, 8, 13, 20, 40, 90, 300]), 500 + i)) for i in range(60)]
    documents = []
    for i, item in items:
        words = prose(rng.choice([0, 10, 5000]), 900 + i).split()
        at = rng.randint(0, len(words))
        documents.append((i, " ".join([*words[:at], item.upper() + ",", *words[at:]])))
    documents += [(100 + i, prose(400, 7000 + i)) for i in range(30)] + [(200, None), (201, "")]
    items += [(90, None), (91, "not there"), (92, "...")]
    found = containment.find_items(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(60)}


def test_partly_contained_items_and_dropping(spark, odd_documents):
    words = prose(54, 77).split()  # fifty shingles, of which a changed word breaks five
    near, far = words.copy(), words.copy()
    near[20] = "changed"
    far[10] = far[20] = far[30] = "changed"
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    documents = spark.createDataFrame([(1, " ".join(near)), (2, " ".join(far)), (3, None)], "doc_id long, text string")
    pairs = containment.find_items(documents, items).collect()
    assert [(r.doc_id, r.item_id) for r in pairs] == [(1, "a")] and np.isclose(pairs[0].containment, 0.9)
    assert [r.doc_id for r in containment.drop_containing(documents, items).collect()] == [2, 3]
    assert containment.drop_containing(odd_documents, items.limit(0)).count() == odd_documents.count()
    assert containment.find_items(odd_documents.limit(0), items).count() == 0


def slow_contained(documents, items):
    unspaced = lambda c: "\u4e00" <= c <= "\u9fff" or "\u3040" <= c <= "\u30ff" or "\u0e01" <= c <= "\u0e5b"
    def words(text):
        spaced = "".join(f" {c} " if unspaced(c) else c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower())
        return spaced.split()
    found = set()
    for doc, text in documents:
        held = words(text)
        for item, wanted in items:
            wanted = words(wanted)
            size = min(5, len(wanted))
            parts = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            there = {tuple(held[i:i + size]) for i in range(len(held) - size + 1)}
            if parts and len(parts & there) >= 0.8 * len(parts):
                found.add((doc, item))
    return found


def test_items_of_any_length_and_script_equal_a_slow_search(spark):
    rng = random.Random(6)
    chinese = lambda n: "".join(chr(0x4e00 + rng.randrange(3000)) for _ in range(n))
    texts = [prose(rng.randrange(1, 60), i) for i in range(25)] + [chinese(41), chinese(3), "東京 tower", "ไทย", "Yes!", "yes", "a b c d"]
    items = list(enumerate(texts)) + [(99, "")]
    documents = [(i, prose(rng.randrange(500), 900 + i)) for i in range(40)] + [(200, None), (201, "")]
    for i, text in enumerate(texts):
        around = [prose(rng.randrange(40), 3000 + i), chinese(30)]
        documents += [(300 + i, f"{around[0]} {text}. {around[1]}"), (400 + i, f"{around[1]}{text.upper()}{around[1]}")]
    found = containment.find_items(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == slow_contained(documents, items)
