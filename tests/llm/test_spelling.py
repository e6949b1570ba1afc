import random
from collections import Counter

from strata.llm import spelling


def _variants(words: dict[str, int]) -> dict[str, tuple]:
    """The definition, tried out for every word and edit."""
    letters = {c for w in words for c in w}
    best = {}
    for w, n in words.items():
        edits = {w[:i] + w[i + 1:] for i in range(len(w))}
        edits |= {w[:i] + c + w[i + k:] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near = [x for x in edits - {w} if x in words]
        top = min(near, key=lambda x: (-words[x], x), default=None)
        best[w] = (top if top and words[top] >= 2 * n else None, n, len(near))

    def root(w: str) -> str:
        return root(best[w][0]) if best[w][0] else w
    return {w: (form, root(w), n, near, words.get(form)) for w, (form, n, near) in best.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    # Made up for the test: short words over few letters have many neighbours, ties and repeated letters.
    words = {"".join(rng.choice("aabé") for _ in range(rng.randrange(1, 7))): 2 ** rng.randrange(9) for _ in range(400)}
    words |= {"a" * 40: 3, "a" * 41: 9, "b": 1, "": 5}
    found = spelling.group_variants(spark.createDataFrame(
        [(w, n, "x", 0) for w, n in words.items()], "word string, n bigint, prefix string, near int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == _variants(words)


def test_words_of_documents(spark):
    texts = ["The ÉTÉ-été the\nthe2the", None, "", "... 12", "straße×naïve", "x" * 100_000]
    docs = spark.createDataFrame([(i // 2, t, "w") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    counts = Counter(r.word for r in spelling.document_words(docs).collect())
    # × lies between À and ÿ, so it counts as a letter.
    assert counts == {"the": 4, "ÉtÉ": 1, "été": 1, "straße×naïve": 1, "x" * 100_000: 1}
    frequent = spelling.frequent_words(spelling.document_words(docs), min_length=3, min_count=2)
    assert [tuple(r) for r in frequent.collect()] == [("the", 4)]


def test_nothing_gives_nothing(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert spelling.group_variants(spelling.frequent_words(spelling.document_words(empty))).count() == 0
