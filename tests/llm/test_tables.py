"""Shards, archives, quality votes and credentials."""

import base64
import collections
import glob
import hashlib
import random
import re

from tarmac.llm import credentials, quality, sharding, warc
from tests.llm.conftest import prose


def test_shards_are_even_although_one_text_is_a_third_of_all(spark):
    texts = [prose(100, 1)] * 1000 + [prose(random.Random(i).randrange(300), i) for i in range(2000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(documents, 24).collect()
    total, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(total) == list(range(24)) and max(total.values()) - min(total.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_odd_documents(spark, odd_documents):
    rows = sharding.shard_documents(odd_documents, 24).collect()
    assert len(rows) == odd_documents.count() and {r.size for r in rows if r.doc_id in (1, 2)} == {8}
    assert {r.text_crc32 for r in rows if r.doc_id in (1, 2)} == {0}
    assert sharding.shard_documents(odd_documents.limit(0), 24).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    bodies = [None, "", "same", "same", "é" * 10, "<p>" + prose(5000) + "</p>"] + [prose(200, i % 20) for i in range(60)]
    pages = [(i, None if i == 3 else f"https://site.example/{i}\n", b) for i, b in enumerate(bodies)] + [(None, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{tmp_path}/all")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/all").collect()}
    last = {b or "": i for i, b in enumerate(bodies)}
    assert len(rows) == len(pages) and rows[None].refers_to == 3 and rows[4].url == "https://site.example/4"
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        keeper = last[body or ""]
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(raw), digest)
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if keeper == i else ("revisit", keeper))
        assert rows[i].payload == (raw if keeper == i else None)
    warc.write_archives(frame, f"{tmp_path}/large", least_revisit=100)
    assert warc.read_archives(spark, f"{tmp_path}/large").where("record_type = 'revisit' and payload_bytes < 100").count() == 0
    warc.write_archives(frame.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_archives_begin_with_their_dictionary(spark, tmp_path):
    frame = spark.createDataFrame([(i, "u", prose(300, i)) for i in range(200)], "page_id long, url string, html string")
    warc.write_archives(frame.coalesce(1), str(tmp_path / "one"))
    (path,) = glob.glob(f"{tmp_path}/one/part-*")
    with open(path, "rb") as f:
        content = f.read()
    assert content[:4] == b"\x5d\x2a\x4d\x18" and content[8:12] == b"\x37\xa4\x30\xec"


def test_a_large_partition_is_cut_into_archives(spark, tmp_path):
    pages = {i: prose(300, i) for i in range(400)}
    frame = spark.createDataFrame([(i, "u", body) for i, body in pages.items()], "page_id long, url string, html string")
    warc.write_archives(frame.coalesce(1), str(tmp_path / "cut"), block_bytes=1000)
    paths = glob.glob(f"{tmp_path}/cut/part-*")
    found = {}
    for path in paths:
        with open(path, "rb") as f:
            found |= {fields["WARC-Record-ID"]: body.decode() for fields, _, body in warc.read_records(f.read())}
    assert len(paths) > 2 and found == {f"<urn:page:{i}>": body for i, body in pages.items()}
    assert warc.read_archives(spark, str(tmp_path / "cut")).count() == len(pages)


def slow_counts(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, covered, seen, repeated = collections.Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 5))
    for line in (text or "").split("\n"):
        repeated += bool(word.search(line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_text_counts_equal_brute_force(spark, odd_documents):
    texts = ["a b c d e a b c d e", "x " * 7, "l1 a\nl1 a\n\n\n \nl1 a", "## $ a|b <p>", prose(100) + " " + prose(12), "\x0b\x0ca\x85b c"]
    frame = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").unionByName(
        odd_documents.select("doc_id", "text"))
    got = sorted(tuple(r)[:6] for r in quality.text_counts(frame.where("doc_id is not null")).collect())
    assert got == sorted((r.doc_id, *slow_counts(r.text)) for r in frame.collect() if r.doc_id is not None)


def test_rules_outvote_each_other(spark, odd_documents):
    good = [prose(80, i).capitalize() + "." for i in range(90)]
    bad = [" ".join(w + "***" for w in prose(80, i).split()) for i in range(20)] + [prose(80, i).upper() for i in range(20)]
    frame = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    rows = {r.doc_id: r.good for r in quality.judge_quality(frame).collect()}
    assert [rows[i] for i in range(len(rows))] == [True] * 90 + [False] * 40
    assert quality.judge_quality(odd_documents).count() == odd_documents.count()
    assert quality.judge_quality(odd_documents.limit(0)).count() == 0


def test_accuracies_are_recovered():
    rng, votes = random.Random(5), collections.Counter()
    for _ in range(20_000):
        truth = rng.choice((-1, 1))
        votes[tuple(0 if rng.random() < 0.3 else truth if rng.random() < a else -truth for a in (0.9, 0.8, 0.7, 0.6))] += 1
    found = quality.estimate_accuracies(list(votes.items()))
    assert all(abs(a - b) < 0.03 for a, b in zip(found, (0.9, 0.8, 0.7, 0.6)))


def test_credentials_are_told_from_look_alikes(spark, odd_documents):
    # All credentials here are made up for the test.
    rng = random.Random(7)
    random_hex = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows, secret = [], {}
    for i in range(120):
        secret[i] = "7" + random_hex(39)
        rows.append((i, f'{prose(8, i)} token = "{secret[i]}" {prose(5, i)} write to person.{i}@mail.example.com or 12345678901234{i:04}'))
    rows += [(500, "commit 5" + random_hex(39)), (501, 'api_key: "5' + random_hex(31) + '"')]
    frame = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    findings = credentials.scan_credentials(frame)
    found = findings.where("is_credential").collect()
    assert {(r.doc_id, r.value) for r in found if r.doc_id != 501} == set(secret.items())
    assert 501 in {r.doc_id for r in found} and findings.count() > 3 * 120
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start:r.start + len(r.value)] == r.value for r in found)
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(frame, findings).collect()}
    assert masked[3] == texts[3].replace(secret[3], credentials.MASK) and masked[500] == texts[500]


def test_assigned_credentials_of_any_form_are_masked(spark):
    # All credentials here are made up for the test.
    forms = [
        ('password = "{}" then', "Tr0ub4dor3x"), ('pwd="{}"', "aB3$kL9!xQ2#mN7&"), ("pwd={} then", "aB3$kL9!xQ2#mN7&z"),
        ("db_password: '{}',", "correcthorsebattery"), ('{{"api_key": "{}"}}', "qWxZvBnMkL"), ("DB_PASSWORD={}", "horsebatterystaple"),
        ("/login?token={}&user=bob", "k3yK3y"), ('password: str = "{}"', "x9!"), ("Authorization: Basic {}", "dXNlcjpwYXNzd29yZA=="),
        (r'\"secret\": \"{}\"', "Zq7$w"),
    ]
    rows = [(i, f"{prose(9, i)} {form.format(value)}") for i, (form, value) in enumerate(forms)]
    harmless = ["author: Smith", "tokens: 512 in all", "the secret: patience", "password = get_password(user)", 'token = "${TOKEN}"']
    rows += [(100 + i, f"{text} and more 12345678901234567{i}") for i, text in enumerate(harmless)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    findings = credentials.scan_credentials(frame)
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(frame, findings).collect()}
    for i, (form, value) in enumerate(forms):
        assert masked[i] == rows[i][1].replace(value, credentials.MASK)
    assert all(masked[i] == text for i, text in rows if i >= 100)


def test_credentials_assigned_without_quotes_are_masked_without_their_name(spark):
    # All credentials here are made up for the test.
    rng = random.Random(8)
    secrets = ["5f" + "".join(rng.choice("0123456789abcdef") for _ in range(18)) for _ in range(40)]
    forms = ["API_KEY={}", "export DB1_PASSWORD={}", "https://site1.example/a?token={}", "//host1/long/path/token={}"]
    for form in forms:
        rows = [(i, f"{prose(5, i)} {form.format(s)} end") for i, s in enumerate(secrets)]
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        findings = credentials.scan_credentials(frame)
        assert {r.value for r in findings.where("is_credential").collect()} == set(secrets)
        masked = {r.doc_id: r.text for r in credentials.mask_credentials(frame, findings).collect()}
        assert masked == {i: text.replace(secrets[i], credentials.MASK) for i, text in rows}
    frame = spark.createDataFrame([(1, "SESSION=5f3a9c0e7b1d4a6f8c2e 5f3a9c0e7b1d4a6f8c2e=prod")], "doc_id long, text string")
    found = [(r.value, r.before) for r in credentials.find_candidates(frame).orderBy("ordinal").collect()]
    assert found == [("5f3a9c0e7b1d4a6f8c2e", "SESSION="), ("5f3a9c0e7b1d4a6f8c2e=prod", " ")]


def test_a_word_used_as_password_stays_elsewhere(spark):
    # The password is made up for the test.
    frame = spark.createDataFrame([(1, 'The river is wide. password = "river" The river is deep.')], "doc_id long, text string")
    (row,) = credentials.mask_credentials(frame, credentials.scan_credentials(frame)).collect()
    assert row.text == f'The river is wide. password = "{credentials.MASK}" The river is deep.'


def test_credentials_of_odd_documents(spark, odd_documents):
    findings = credentials.scan_credentials(odd_documents)
    masked = credentials.mask_credentials(odd_documents, findings)
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd_documents.collect()))
    assert credentials.scan_credentials(odd_documents.limit(0)).count() == 0
