"""Small invented documents with the oddities that the corpus operators must handle."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, score string, n_words string, kept string"


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words)]


def documents() -> list[tuple]:
    """Exact and near copies, shared passages, a long text, texts without words, nulls; extra columns are named like results."""
    rng = random.Random(4)
    base = sentence(rng, 120)
    passage = sentence(rng, 60)
    texts = [" ".join(base), "  ".join(base), "\n".join(base)]
    for changed in (1, 3, 8, 40):
        copy = list(base)
        for at in rng.sample(range(len(copy)), changed):
            copy[at] = "changed" + str(at)
        texts.append(" ".join(copy))
    texts += [" ".join(sentence(rng, 30) + passage + sentence(rng, 9)) for _ in range(4)]
    texts += [" ".join(passage[:25] * 3), " ".join(sentence(rng, 6000)), "word " * 50, "two words", "Two  words", "one", "", "   \n\t", None, None,
              "é ü \u00a0 x\u2003y <|endoftext|> ß\r\n中文。 " * 8, " ".join(base).upper()]
    return [(i * 3 + 1, text, f"s{i % 2}", "x", "y", None) for i, text in enumerate(texts)]
