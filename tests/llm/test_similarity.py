"""Components of similar documents against comparing all pairs."""

from __future__ import annotations

import re

from odd_texts import SCHEMA, invented_rows

from starforge.llm.similarity import near_duplicates


def ngrams(text: str | None, n: int) -> frozenset:
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(found[i : i + n]) for i in range(max(len(found) - n + 1, 1))) if found else frozenset()


def test_components(spark):
    rows = invented_rows()
    sets = {r[0]: ngrams(r[1], 3) for r in rows}
    component = {name: name for name in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and component[a] < component[b] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    got = {r.id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 70).collect()}
    assert {name: (r.size, r.component) for name, r in got.items()} == {name: (len(sets[name]), component[name]) for name in sets}
    assert sum(component[name] != name for name in sets) >= 10


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None), (2, "")], "doc_id long, text string")
    assert sorted((r.size, r.component or -1) for r in near_duplicates(docs).collect()) == [(0, -1), (0, 2), (2, 4), (2, 4), (2, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sets_reached_through_a_group(spark):
    """Made-up chains: each text differs from the next by a word, so ends of a chain do not link themselves."""
    rows, name = [], 0
    for chain in range(6):
        words = [f"w{chain}x{i}" for i in range(40)]
        for step in range(12):
            words[(step * 7) % 40] = f"c{chain}s{step}"
            rows.append((name, " ".join(words)))
            name += 1
    rows += [(None, f"unnamed text number {i} of its own kind" ) for i in range(30)]
    sets = [(r[0], ngrams(r[1], 1)) for r in rows if r[0] is not None]
    component = {name: name for name, _ in sets}
    for _ in sets:
        for a, one in sets:
            for b, other in sets:
                if component[a] < component[b] and 100 * len(one & other) >= 90 * len(one | other):
                    component[b] = component[a]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: r.component for r in near_duplicates(docs, 1, 90).where("id is not null").collect()}
    assert got == component
    assert len(set(component.values())) == 6
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("ngram_sets_")]
