"""Collocations against a slow count of every phrase."""

import collections
import random
import re

from tarmac.llm import phrases


def slow_collocations(rows, longest, least, best):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and often[p[i:j]] <= a}
        ranked = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:best])]
    return sorted(found)


def sentences(n, seed):
    rng = random.Random(seed)
    words = ["North", "sea", "wind", "blows", "over", "old", "stone", "É", "quay", "x"]
    fixed = ["the quick brown fox jumps over", "once upon a time", "a a a a", "New York"]
    return [" ".join(rng.choice(words) if rng.random() < 0.8 else rng.choice(fixed) for _ in range(rng.randrange(40)))
            + rng.choice([".", ", ", "\n", "  \t"]) + rng.choice(fixed) for _ in range(n)]


def test_collocations_equal_a_slow_count(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in sentences(600, 1)] + [("en", None), ("en", ""), ("fr", ".,;")]
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(12)
    for least, shards, best in ((5, 4, 2000), (20, 2, 15)):
        got = phrases.find_collocations(frame, least=least, shards=shards, best=best).collect()
        assert sorted(map(tuple, got)) == slow_collocations(rows, 5, least, best)


def test_phrases_that_turn_frequent_late_are_counted_in_full(spark):
    # In every shard scan but the last, each phrase is still rare.
    rows = [("en", f"alpha beta gamma delta epsilon {i % 7}") for i in range(40)]
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(20)
    got = phrases.find_collocations(frame, least=37, shards=5).collect()
    assert [tuple(r) for r in got] == [("en", 1, "alpha beta gamma delta epsilon", 40, 40, 40, 240, 6000)]


def test_collocations_of_odd_documents(spark, odd_documents):
    from pyspark.sql import functions as F

    frame = odd_documents.withColumn("lang", F.lit(None).cast("string")).withColumn("a", F.lit(1)).withColumn("phrase", F.lit("x"))
    rows = [(r.lang, r.text) for r in frame.collect()]
    got = phrases.find_collocations(frame, least=50, best=100).collect()
    assert sorted(map(tuple, got)) == slow_collocations(rows, 5, 50, 100) and got
    assert phrases.find_collocations(frame.limit(0)).count() == 0
