import random

import pytest

WORDS = "the river runs past old stone houses while quiet boats carry grain toward distant northern towns each spring".split()


def prose(n: int, seed: int = 0) -> str:
    """n random words; the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) * (rng.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, a null id, and columns named like those that jobs add."""
    long = prose(30_000, 5)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, prose(60, 1)), (5, prose(60, 1)), (5, prose(60, 1)), (6, long),
            (7, long + " end"), (None, prose(40, 2)), (8, "Ünï çödé 漢字 😀  x"), (9, "one"), (10, "a " * 300)]
    return spark.createDataFrame(
        [(i, t, 0.5, "x", 7) for i, t in rows], "doc_id long, text string, score double, found string, n_tokens int")
