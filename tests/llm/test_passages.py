"""Benchmark passages found through the index, against plain search."""

from __future__ import annotations

import re

from odd_texts import SCHEMA, invented_rows

from starforge.llm import passages


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def expected(rows, items, size=10):
    windows = {}
    for name, text in items:
        found = words(text)
        n = min(size, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[i : i + n]), set()).add(str(name or ""))
    out = {}
    for name, text, *_ in rows:
        found, hit, names = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if tuple(found[i : i + n]) in windows:
                    names |= windows[tuple(found[i : i + n])]
                    hit |= set(range(i, i + n))
        out[name] = (len(found), len(hit), sorted(names))
    return out


def test_find(spark, monkeypatch):
    rows = invented_rows()
    items = [("i1", rows[2][1][:200]), ("i2", rows[50][1]), ("i2", rows[7][1][30:160]), ("i3", "one"), (None, "A b, C"), ("i4", None), ("i5", "?!"), ("i6", "not there at all")]
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id string, text string")
    want = expected(rows, items)
    for size in (passages.PART_CHARS, 300):  # in one part, and in several
        monkeypatch.setattr(passages, "PART_CHARS", size)
        got = passages.find_passages(docs, benchmark).collect()
        assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
        assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)
    assert passages.find_passages(docs.limit(0), benchmark).count() == 0
    assert passages.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
