"""Language, toxicity, licence and page operators: held-out accuracy and odd rows."""

from __future__ import annotations

import random
from re import _parser as regex

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import languages, licences, pages, toxicity
from starforge.llm.licence_rules import rules
from starforge.llm.page_samples import labelled_pages


def test_languages(spark):
    rng = random.Random(1)
    # Made-up languages that share an alphabet and differ in their syllables.
    syllables = {"aa": ["ba", "nu", "ti", "ro"], "bb": ["ab", "un", "it", "or"], "cc": ["éb", "nü", "ti", "or"]}
    rows = []
    for k in range(300):
        lang = rng.choice(list(syllables))
        rows.append((k, " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(2, 30))), lang, "s"))
    docs = spark.createDataFrame([*rows, (900, None, "aa", "s"), (901, "12 !?", "bb", "s"), (None, "banuti", None, "s")], "doc_id long, text string, lang string, score string")
    trees = languages.train(docs.where("doc_id % 2 = 0"))
    got = {r.id: r for r in languages.identify(docs, trees).collect()}
    held = [r for r in rows if r[0] % 2]
    assert sum(got[r[0]].lang_pred == r[2] for r in held) >= 0.95 * len(held)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())
    untrained = languages.identify(docs, languages.train(docs.limit(0)))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_toxicity(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(300)]
    rows = []
    for k in range(600):
        label = int(k % 5 == 0)
        text = rng.choices(words, k=rng.randint(5, 40)) + ["zz" + rng.choice(["orin", "orum", "orax"]) + rng.choice("abcdefgh")] * label
        rng.shuffle(text)
        rows.append((k, " ".join(text), label, "s"))
    docs = spark.createDataFrame([*rows, (900, None, None, "s"), (901, "", 0, "s"), (None, "zzorinq zzorum", None, "s")], "doc_id long, text string, toxic int, score string")
    index = toxicity.fit(docs.where("doc_id % 2 = 0"), "toxic")
    got = {r.id: r for r in toxicity.score_toxicity(docs, index).collect()}
    held = [r for r in rows if r[0] % 2]
    assert sum((got[r[0]].score >= 0.5) == (r[2] == 1) for r in held) >= 0.97 * len(held)
    assert got[None].score >= 0.5 and got[None].evidence and got[900].score == got[901].score < 0.5
    nothing = toxicity.score_toxicity(docs, toxicity.fit(docs.limit(0), "toxic"))
    assert {r.score for r in nothing.collect()} == {0.0}


def test_nearest_equals_all_cosines():
    rng = np.random.default_rng(3)
    examples = []
    for k in range(500):
        numbers = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        examples.append((k, int(rng.integers(2)), numbers.tolist(), rng.integers(1, 9, len(numbers)).tolist()))
    index = toxicity.Neighbours(np.arange(1, 40, dtype=np.uint64), rng.uniform(1, 5, 40), examples, 0.5)
    vectors = np.zeros((500, 40))
    for k, (_, _, numbers, counts) in enumerate(examples):
        vectors[k, numbers] = index.weights(np.array(numbers), np.array(counts))
    for k in range(60):
        numbers = np.flatnonzero(vectors[k])
        found, cosines = index.nearest(numbers, vectors[k][numbers])
        every = np.sort(np.round(vectors @ vectors[k], 9))[::-1]
        near = every[every >= every[toxicity.NEIGHBOURS - 1]]
        assert np.allclose(np.repeat(cosines, index.sizes[found].astype(int)), near)


def test_rare_toxic_words(spark):
    """Made-up texts: 200 words mark toxic ones, each in a handful of examples."""
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(2000)]
    marks = ["".join(rng.choices("klmnopqrstuvwxyz", k=8)) for _ in range(200)]
    rows = []
    for k in range(12_000):
        text, toxic = rng.choices(common, [1 / (i + 1) for i in range(2000)], k=rng.randint(10, 60)), int(k % 10 == 0)
        if toxic:
            text[rng.randrange(len(text))] = marks[k // 10 % 200]
        rows.append((k, " ".join(text), toxic, k // 2000 == 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, apart boolean").repartition(4)
    index = toxicity.fit(docs.where("NOT apart"), "toxic")
    got = {r.id: r.score >= 0.5 for r in toxicity.score_toxicity(docs.where("apart"), index).collect()}
    toxic = [got[k] for k, _, label, apart in rows if apart and label]
    clean = [got[k] for k, _, label, apart in rows if apart and not label]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_tied_examples_share_the_open_votes():
    # Two close toxic examples, and 100 others that are all as far away.
    examples = [(k, 1, [0, 1], [1, 8]) for k in range(2)] + [(9 + k, 0, [0, 2 + k % 2], [1, 1]) for k in range(100)]
    index = toxicity.Neighbours(np.arange(1, 5, dtype=np.uint64), np.array([0.2, 9, 1, 1, 1.0]), examples, 0.02)
    found, cosines = index.nearest(np.array([0, 1]), index.weights(np.array([0, 1]), np.array([1, 8])))
    shares = index.shares(found, cosines)
    assert np.isclose(shares @ index.sizes[found], toxicity.NEIGHBOURS) and shares[0] == 1 > shares[-1]
    assert index.score(np.array([0, 1]), np.array([1, 8]))[0] > 0.9


def test_licences(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": (0, "", "apache-2.0"),
        "Licensed under CC BY-NC 4.0.": (1, "cc-by", "cc-by,cc-by-nc"),
        "GNU Lesser General Public License v3; all rights, reserved. General   public\nLICENSE": (3, "gpl,reserved", "gpl,lgpl-3.0,reserved"),
        "SPDX-License-Identifier: MIT": (0, "", "mit"),
        "mitigate the licensee": (0, "", ""), "": (0, "", ""), None: (0, "", ""),
    }
    rows = [(k, text, "x") for k, text in enumerate(cases)]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, labels string")).orderBy("id").collect()
    assert [(r.n_base, r.base_labels, r.labels) for r in got] == list(cases.values())
    assert (got[2].first_word, got[2].last_word, got[2].n_words) == (2, 9, 12)
    assert got[5].first_word is None and all(0 <= r.score <= 1 for r in got)


def samples(parsed) -> list[str]:
    """Texts a pattern matches, with each of its alternatives in one of them at least."""
    parts = []
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts.append([chr(value)])
        elif kind == "IN":
            kinds = {"CATEGORY_DIGIT": "1", "CATEGORY_WORD": "x", "CATEGORY_SPACE": " "}
            parts.append([chr(v) if str(k) == "LITERAL" else kinds[str(v)] for k, v in value])
        elif kind == "BRANCH":
            parts.append([text for branch in value[1] for text in samples(branch)])
        elif kind == "SUBPATTERN":
            parts.append(samples(value[3]))
        elif kind == "MAX_REPEAT":
            parts.append([*samples(value[2]), *[""] * (value[0] == 0)])
        else:
            assert kind == "ASSERT_NOT"
    first = [options[0] for options in parts]
    return ["".join(first), *("".join([*first[:k], option, *first[k + 1 :]]) for k, options in enumerate(parts) for option in options[1:])]


def test_every_licence_alternative(spark):
    rows = []
    for rule in rules():
        for text in samples(regex.parse(rule.pattern)):
            rows += [(rule.label, text), (rule.label, text.upper().replace(" ", "\n  "))]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string").repartition(8)).select("id", "labels")
    missed = got.where(~F.array_contains(F.split("labels", ","), F.col("id"))).collect()
    assert not missed


def test_pages(spark):
    model = pages.ChainModel(labelled_pages(200))
    right = total = 0
    for html in labelled_pages(150, seed=77):
        blocks = pages.Blocks(html).found
        kept = set(model.main_blocks(blocks))
        right += sum((text in kept) == main for text, _, _, main in blocks)
        total += len(blocks)
    assert right >= 0.93 * total
    html = "<nav><a href=/>Home</a></nav><article><h1>A &amp; b</h1><p>One<br>two&nbsp; <b>three</b>.<p>Four.<script>x='</p>'</script></article><footer>&copy; me</footer>"
    docs = spark.createDataFrame([(1, "u", html), (2, None, None), (None, "u", ""), (4, "u", "<p"), (1, "u", html)], "page_id long, url string, html string")
    got = pages.extract_main_text(docs, model).orderBy(F.col("id").asc_nulls_last()).collect()
    assert [r.text for r in got] == ["A & b\nOne two three.\nFour."] * 2 + ["", "", ""]
    assert got[0].n_chars == len(got[0].text)


def test_text_after_open_head_or_closed_drawing():
    def texts(html: str) -> list[str]:
        return [text for text, *_ in pages.Blocks(html).found]

    for start in ("<body><p>", "<p>", "<a href=/>", ""):
        assert texts(f"<html><head><title>No</title><meta charset=utf-8>{start}One.<p>Two.") == ["One.", "Two."]
    assert texts("<head><noscript><img src=x>No</noscript><title>No</title></head><body>One.") == ["One."]
    for drawing in ("<svg class=icon />", "<math/>", "<svg><path d=M0/><text>No</text></svg>"):
        assert texts(f"<div>{drawing}<p>One.</p></div>") == ["One."]
