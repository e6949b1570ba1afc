import random
from collections import Counter

import pytest

from strata.llm import substrings


def expected(texts, window):
    """Brute force: every window of every text, compared as a whole."""
    words = [(t or "").encode().split() for t in texts]
    found = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if found[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def corpus(seed):
    """Made up for the test: random words with copied, nested, overlapping and self-repeating passages."""
    rng = random.Random(seed)
    say = lambda n, kinds=5000: " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))
    passages = [say(n) for n in (11, 12, 13, 20, 60, 200)]
    texts = [None, "", " \t", say(11), say(12), "a " * 100, "a b " * 30 + "c", say(300, 2), passages[4], passages[4]]
    for _ in range(60):
        parts = [say(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages).split()
            cut = rng.randrange(len(passage) // 2)
            parts += [" ".join(passage[cut:]), say(rng.randrange(30))]
        texts.append("\n".join(parts))
    return texts


@pytest.mark.parametrize("crowd", [1000, 2])
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    texts = corpus(crowd)
    docs = spark.createDataFrame([(i // 2 if i else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, doc string")
    rows = substrings.drop_repeated_passages(docs, window=12).collect()
    keyed = [(i // 2 if i else None, *e) for i, e in enumerate(expected(texts, 12))]
    assert sorted(map(str, keyed)) == sorted(str(tuple(r)) for r in rows)
    assert any(r.n_removed for r in rows) and any(r.n_words > r.n_removed > 0 for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert substrings.drop_repeated_passages(docs).count() == 0
