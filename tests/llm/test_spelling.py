"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fanread.llm import spelling


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` from ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    base = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(6, 11))) for _ in range(60)] + ["aaaaaaaa", "x" * 45]
    words = []
    for word in base:
        words += [word] * rng.choice([1, 3, 40, 900])
        for _ in range(6):
            at, letter = rng.randrange(len(word)), rng.choice("abcÀé")
            words += [rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])] * rng.randrange(1, 5)
    words += ["chained"] * 200 + ["chainede"] * 20 + ["chainedef"] * 2
    rng.shuffle(words)
    lines = [" ".join(words[i : i + 50]).upper() if i % 100 else ",".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    return [*lines, lines[1], None, "", "short ones only", "ÉCOLIERS écoliers ÉCOLIERS", "abcdefgh1abcdefgh"]


def test_forms_match_a_comparison_of_all_words(spark, texts):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in " | ".join(t or "" for t in texts))
    counts = {w: n for w, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", lowered)).items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in counts if is_near(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in best.items() if counts[o] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = spelling.group_spellings(documents).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
    assert root("chainedef") == "chained" and max(map(len, want)) > spelling.LONGEST


def test_filters_in_several_passes_find_the_same_pairs(spark, texts):
    words = sorted({w for t in texts for w in re.findall("[a-zÀ-ÿ]{7,}", t or "")})
    frame = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    found = [sorted(map(tuple, spelling.near_pairs(frame, most).select("word", "other").collect())) for most in (3, spelling.BLOCKS)]
    assert found[0] == found[1] and len(found[0]) == sum(is_near(a, b) for i, a in enumerate(words) for b in words[:i])


def test_no_words(spark):
    for rows in ([], [("",), (None,)]):
        assert spelling.group_spellings(spark.createDataFrame(rows, "text string")).collect() == []


def test_filters_let_few_strangers_through():
    rng = np.random.default_rng(22)
    filters = spelling.Filters({9: 20_000}, {9: ["a"]})
    bitmap = np.zeros((filters.blocks, spelling.BLOCK), np.uint64)
    words, others = rng.integers(97, 123, (2, 20_000, 9)).astype(np.uint64) @ spelling.factors(9)
    block, second = filters.find(words, 9)
    for k in range(spelling.BLOCK):
        np.bitwise_or.at(bitmap[:, k], block, np.uint64(1) << spelling.bit(second, k))

    def passed(sums):
        block, second = filters.find(sums, 9)
        return np.all([(bitmap[block, k] >> spelling.bit(second, k)) & np.uint64(1) for k in range(spelling.BLOCK)], 0).sum()

    assert passed(words) == 20_000 and passed(others) < 20
