"""Made-up documents with copies, near-copies, shared passages, odd rows and clashing columns."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, size string, score string, items string"


def invented_rows(seed: int = 4, words: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgéñ", k=rng.randint(1, 7))) for _ in range(words)]
    base = [rng.choices(vocabulary, k=rng.randint(30, 160)) for _ in range(40)]
    passage = rng.choices(vocabulary, k=60)
    texts = [" ".join(b) for b in base]
    for k in range(12):  # near-copies of one text
        copy = list(base[0])
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    for k in range(10):  # one passage in different texts
        at = rng.randint(0, len(base[k + 5]))
        texts.append(" ".join(base[k + 5][:at] + passage + rng.choices(vocabulary, k=30)))
    texts += [texts[3]] * 4 + ["", " \n\t ", "one", "a b c", "a" * 1500, "ab " * 700, "x y " * 300 + "z", "Ünïcödé 漢字 " * 60]
    rows = [(k, text, "s", "s", "s") for k, text in enumerate(texts)]
    return [*rows, (900, None, None, None, None), (901, texts[3].upper(), "s", "s", "s")]
