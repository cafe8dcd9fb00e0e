import random
from collections import Counter

import numpy as np

from tillroll.llm import spellings
from tillroll.llm.word_index import WordIndex


def one_slip(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) > len(a) + 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def forms_by_hand(words):
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_slip(w, v)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


def test_index_finds_exactly_the_words_one_slip_away():
    rnd = random.Random(5)
    for letters in ("ab", "abc", "abé\U0001F600"):
        for _ in range(30):
            words = sorted({"".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(40)})
            index = WordIndex(words)
            half = (index.lengths + 1) // 2
            found = list(zip(*(x.tolist() for x in index.near(np.arange(len(words)), half))))
            expected = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words)
                        if one_slip(a, b) and b.endswith(a[len(a) // 2:])]
            assert found == sorted(expected)


def test_forms_equal_a_comparison_of_all_words(spark):
    rnd = random.Random(3)
    common = ["".join(rnd.choices("aeilnrst", k=rnd.randint(5, 9))) for _ in range(60)]
    words = []
    for w in common:
        words += [w] * rnd.choice([3, 7, 40])
        for _ in range(6):  # made-up slips, some of them of words that are slips themselves
            i = rnd.randrange(len(w))
            w = rnd.choice([w[:i] + w[i + 1:], w[:i] + "e" + w[i:], w[:i] + "é" + w[i + 1:]])
            words += [w] * rnd.choice([1, 3, 4, 9])
    long = "ab" * 700
    words += [long] * 8 + [long[:900] + "x" + long[900:]] * 3 + ["tie" * 2] * 3 + ["tietia"] * 6 + ["tietib"] * 6
    rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 1)] * 5, "word string, n int")
    found = spellings.spelling_forms(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(forms_by_hand(words), key=str)


def test_no_words_give_no_forms(spark):
    assert spellings.spelling_forms(spark.createDataFrame([], "word string")).collect() == []


def test_runs_of_letters_fold_only_a_to_z(spark):
    docs = spark.createDataFrame([(1, "Éa-B2cD×e", "x"), (2, None, "x"), (None, "", "x"), (3, "Üb Üb", "x")],
                                 "doc_id long, text string, word string")
    found = [tuple(r) for r in spellings.letter_runs(docs).collect()]
    assert found == [(1, "Éa"), (1, "b"), (1, "cd×e"), (3, "Üb"), (3, "Üb")]
