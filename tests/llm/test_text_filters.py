import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from strata.llm import decontamination, quality, toxicity


def windows(words, size):
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def test_contamination_equals_brute_force(spark):
    passage = "Alpha beta GAMMA delta-epsilon zeta, eta Été iota kappa lambda mu nu xi omicron pi rho sigma"
    # Made up for the test: whole, partial, repeated and short items; documents with and without them.
    items = [(1, passage, "x"), (2, "short item", "x"), (3, None, "x"), (10, passage.upper().replace("É", "É"), "x"), (4, "...", "x")]
    docs = [(1, f"some words {passage} and more", "a"), (2, passage[10:], "a"), (3, "a Short item! " + "filler " * 60, "a"),
            (4, None, "a"), (5, "", "a"), (6, " ".join(passage.split()[:12]), "a"), (7, f"{passage} {passage}", "a"),
            (7, "same key other text", "a"), (7, f"{passage} {passage}", "a"), (None, passage, "a"), (8, "ÉTÉ été", "a")]
    word, low = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    wanted = defaultdict(set)
    for key, text, _ in items:
        for w in windows(word.findall(low(text)), 13):
            wanted[w].add(str(key))
    expected = []
    for key, text, _ in docs:
        words, hit, found = word.findall(low(text)), set(), set()
        for phrase, keys in wanted.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= keys
        expected.append((key, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, doc string")
    tests = spark.createDataFrame(items, "item_id int, text string, doc string")
    got = decontamination.contamination(frame, tests)
    assert sorted(map(str, expected)) == sorted(
        str((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated)) for r in got.collect())
    kept = decontamination.drop_contaminated(frame, tests)
    assert kept.columns == frame.columns
    assert kept.count() == sum(not e[4] for e in expected)
    assert decontamination.contamination(frame.limit(0), tests).count() == 0
    assert decontamination.drop_contaminated(frame, tests.limit(0)).count() == len(docs)


def test_near_places_are_marked(spark):
    docs = spark.createDataFrame([(1, 0, "one two three"), (2, 0, "one x two three")], "doc bigint, text_hash bigint, text string")
    phrases = spark.createDataFrame([("one two three",)], "phrase string")
    terms = spark.createDataFrame([("one", 1), ("two", 2), ("three", 3)], "term string, term_id int")
    index = decontamination.build_index(docs, terms)
    anchors = decontamination._anchors(phrases, terms, index)
    found = {(r.doc, r.exact) for r in decontamination.find_phrases(docs, index, anchors, slack=1).collect()}
    assert (1, True) in found and (2, False) in found and (2, True) not in found


def test_quality_measures_equal_brute_force(spark):
    # Made up for the test: repeats, symbols, blank lines, and texts at the edges of the rules.
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "x x x x", "l 1\nl 1\n\n \nl 1 ", "#a $b\x0bc|d <e>",
             "the cat and the dog of a house is in " * 3 + " ".join(f"w{i}" for i in range(60)),
             " ".join(f"the w{i}" for i in range(30)), " ".join(f"#w{i}" for i in range(60)), "é è ê " * 5]
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        triples = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        times = Counter(triples)
        covered = {j + k for j, t in enumerate(triples) if times[t] > 1 for k in range(3)}
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(covered), len(words) < 50 or 2 * len(covered) > len(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = quality.judged(docs).collect()
    assert expected == sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                               r.base_failed) for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {8, 9}


def test_similar_hashes_are_no_repeats_in_long_texts(spark):
    # Made up for the test: the hashes of "w2516185 y z" and "w26845445 y z" differ in their last 17 bits only.
    text = "a " * 70_000 + "w2516185 y z b w26845445 y z"
    row = quality.measured(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_words, row.n_repeat_words) == (70_007, 70_000)


# Made up for the test: neutral words, and stand-ins for the words of toxic texts.
NEUTRAL, BAD = [f"word{i}" for i in range(400)], ["grumbleknot", "vexwort", "snarlbag"]


def labelled(n, seed):
    rng = np.random.default_rng(seed)
    texts, toxic = [], []
    for i in range(n):
        words = list(rng.choice(NEUTRAL, rng.integers(1, 80)))
        if i % 3 == 0:
            words.insert(rng.integers(len(words) + 1), str(rng.choice(BAD)).capitalize() + "!")
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    return texts, np.array(toxic)


def test_classifier_learns_held_out_texts():
    texts, toxic = labelled(900, 1)
    model = toxicity.train(pa.array(texts), toxic, toxic.mean(), steps=400)
    held_out, truth = labelled(300, 2)
    scores = model.score(pa.array(held_out + [None, "", "word1 " * 30_000 + "vexwort"]))
    assert ((scores[:300] >= 0.3) == truth).mean() > 0.98
    assert scores[300] == scores[301] < 0.3 < scores[302]


def test_score_depends_on_the_own_text_only():
    texts, toxic = labelled(900, 1)
    model = toxicity.train(pa.array(texts), toxic, toxic.mean(), steps=400)
    clean = ["word1 word2 word3", "", "word4"]
    followed = [t for text in clean for t in (text, " ".join(BAD))]
    alone = [model.score(pa.array([text]))[0] for text in clean]
    np.testing.assert_allclose(model.score(pa.array(followed))[::2], alone, rtol=1e-5)


def test_toxic_rows_go_and_columns_stay(spark):
    texts, toxic = labelled(600, 3)
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)] + [(None, None, None, None)],
                                 "doc_id bigint, text string, lang string, score string")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic)] + [(1, None), (None, 1)],
                                   "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    found = {r.doc_id for r in kept.collect()}
    right = sum((i not in found) == bool(y) for i, y in enumerate(toxic))
    assert None in found and right > 0.98 * len(toxic)
    untrained = toxicity.fit(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, untrained).count() == docs.count()
