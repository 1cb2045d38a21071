"""Removal of repeated bytes and of later word passages, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from odd_texts import SCHEMA, invented_rows

from starforge.llm.automata import SuffixAutomaton
from starforge.llm.passages_once import keep_first_passages
from starforge.llm.phrases import remove_repeats


def test_bytes(spark):
    rows = invented_rows()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + 60] for t in texts.values() for i in range(len(t) - 59))
    got = {r.id: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), 60).collect()}
    assert set(got) == set(texts)
    removed = 0
    for name, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - 59):
            if seen[text[i : i + 60]] > 1:
                gone[i : i + 60] = [True] * 60
        removed += sum(gone)
        assert bytes(got[name].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(s.end - s.start for s in got[name].spans) == sum(gone)
        assert got[name].n_bytes == len(text)
    assert removed > 1000


def test_words(spark):
    rows = invented_rows()
    seen, removed = set(), 0
    got = {r.id: r for r in keep_first_passages(spark.createDataFrame(rows, SCHEMA), 8).collect()}
    assert len(got) == len(rows)
    for name, text, *_ in sorted(rows):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(found)
        for i in range(len(found) - 7):
            if (window := tuple(found[i : i + 8])) in seen:
                gone[i : i + 8] = [True] * 8
            seen.add(window)
        removed += sum(gone)
        assert (got[name].n_words, got[name].n_removed) == (len(found), sum(gone))
        assert got[name].kept == " ".join(w for w, g in zip(found, gone) if not g)
    assert removed > 500


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in keep_first_passages(docs).collect()) == [0, 0, 30, 30]
    assert sorted(len(r.kept) for r in remove_repeats(docs, 50).collect()) == [0, 0, 0, 0]
    assert keep_first_passages(docs.limit(0)).count() == remove_repeats(docs.limit(0)).count() == 0


def test_matching_statistics():
    rng = random.Random(3)
    for _ in range(200):
        automaton, runs = SuffixAutomaton(), set()
        for _ in range(4):
            words = rng.choices(range(3), k=rng.randint(0, 10))
            want = [max([n for n in range(1, k + 2) if tuple(words[k + 1 - n : k + 1]) in runs], default=0) for k in range(len(words))]
            assert automaton.matches(words) == want
            automaton.add(words)
            runs |= {tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
