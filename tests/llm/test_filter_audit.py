import random
import re
from itertools import permutations

from tillroll.llm import filter_audit
from tillroll.llm.text_trie import TextTrie


def fails_by_hand(docs):
    out = []
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        out.append((part or "", "".join(letter for letter, failed in [
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
            ("E", any(other < doc_id and (body or "") == text for other, body, _ in docs))] if failed)))
    return out


def audit_by_hand(docs, labels):
    """Run the filters one after the other, in every order."""
    rows = [(part, fails, *labels.get(doc[0], (0, 0))) for doc, (part, fails) in zip(docs, fails_by_hand(docs))]
    found = {}
    for part in {r[0] for r in rows}:
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                every = [r for r in rows if r[0] == part and letter in r[1]]
                total[letter] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(every) - len(gone), sum(r[1] == letter for r in every),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
        for key in found:
            if key[0] == part:
                found[key].append(total[key[1][key[2] - 1]])
    return found


def made_up_documents():
    rnd = random.Random(2)
    long = [" ".join(rnd.choice(["tea", "Oak", "rain", "é", "x$"][:n]) + str(rnd.randrange(most)) for _ in range(250))
            for n in (1, 2, 4, 5) for most in (20, 900)]
    texts = [None, "", "", "a", "ab", "abc", "abd", "a", *long, *long[:4], long[0] + "!", "A b\vc", "\U0001F600", "  "]
    return [(i * 3 % 41, text, rnd.choice(["web", "books", None, ""])) for i, text in enumerate(texts)]


def test_audit_equals_running_every_order(spark):
    docs = made_up_documents()
    labels = {doc[0]: (i % 2, i % 3 == 0) for i, doc in enumerate(docs) if i % 4}
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, fails int")
    judged = spark.createDataFrame([(k, int(q), int(t)) for k, (q, t) in labels.items()] + [(999, None, 1)],
                                   "doc_id long, quality int, toxic int")
    found = filter_audit.audit_documents(frame.repartition(5), judged)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                             "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == audit_by_hand(docs, labels)
    assert filter_audit.audit_documents(frame.limit(0), judged).collect() == []


def test_repeated_rows_and_rows_without_id_are_no_copies_of_themselves(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (2, "same"), (None, "same"), (None, "other")],
                                 "doc_id long, text string").selectExpr("*", "'s' AS source")
    found = filter_audit.failures(docs).collect()
    assert sorted((r.doc_id or 0, r.fails) for r in found) == [(0, "A"), (0, "A"), (1, "A"), (1, "A"), (2, "AE")]


def test_trie_keeps_the_smallest_value_of_each_text():
    rnd = random.Random(4)
    trie, expected = TextTrie(), {}
    for value in rnd.sample(range(3000), 3000):
        text = bytes(rnd.choices(b"ab", k=rnd.randint(0, 12))) * rnd.choice([1, 40])
        trie.add(text, value)
        expected[text] = min(value, expected.get(text, value))
    assert dict(trie.items()) == expected
    assert sorted(trie.values()) == sorted(expected.values())
