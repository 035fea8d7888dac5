"""Groups of similar texts against a brute-force comparison of shingle sets."""

import random
import re

from peerwatch.llm.ngram_join import first_of_groups, group_similar_texts

SCHEMA = "doc_id long, text string, lang string, set_key string"


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for k, b in sets.items():
            if k < i and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(k)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_texts():
    """Random words, altered copies that form chains, shared passages and odd rows; all made up for the test."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(words, k=60))
    texts = [" ".join(draw.choices(words, k=draw.choice([7, 30, 90]))) for _ in range(40)]
    for i in range(25):
        copy = texts[i].split()
        for _ in range(draw.choice([0, 1, 2, 3])):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(draw.choices(words, k=draw.choice([5, 40]))) for _ in range(25)]
    texts += [None, "", " \n\t", "one two", "ONE\ttwo ", "one two three four", "É a b c d e", "é a b c d e", "x y", "x y"]
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = made_texts()
    found = group_similar_texts(spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_partitions_with_the_same_texts(spark):
    a, b = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = list(enumerate([a, b, b, a]))
    parts = spark.sparkContext.parallelize([(i, t, None, "x") for i, t in rows], 2)
    found = group_similar_texts(spark.createDataFrame(parts, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_no_rows(spark):
    assert group_similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "en", ""), (1, "A b c d e f", "en", ""), (1, "A b c d e f", "en", ""), (2, None, None, ""), (None, "a b c d e f", "", "")]
    kept = first_of_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in kept) == [(False, 1), (False, 2), (True, None)]
