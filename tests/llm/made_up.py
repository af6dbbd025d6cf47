"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "size string, set_id string, Score string, removed_words string")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("aeiou") + pick.choice("bdklmnrst") for _ in range(1 + w % 3)) + str(w % 7)
            for w in (pick.randrange(vocabulary) for _ in range(n))]


def prose(n: int, seed: int) -> str:
    """Sentences of 4 to 12 words."""
    pick, rest, out = random.Random(seed), words(n, seed, 5000), []
    while rest:
        k = pick.randint(4, 12)
        out.append(" ".join(rest[:k]).capitalize() + ".")
        rest = rest[k:]
    return " ".join(out)


def row(doc_id, text, lang="en", source="a"):
    """The last columns bear names that the jobs use themselves."""
    return (doc_id, text, lang, source, None if text is None else len(text), "x", "y", "z", "w")


def odd_rows() -> list[tuple]:
    base = words(120, 1)
    near = base[:60] + ["changed"] + base[61:]
    return [
        row(0, " ".join(base)), row(1, " ".join(base).upper(), source=None),
        row(2, " ".join(near), lang=None), row(3, " ".join(words(120, 2)), source="b"),
        row(4, None), row(5, ""), row(6, " \n\t "), row(7, "one two three"),
        row(8, "ONE  two three", source="ü"), row(9, "one two"), row(10, prose(9000, 3), source="c"),
        row(11, "ein    wort\x1c été \U0001f600"), row(3, " ".join(words(120, 2)), source="b"),
        row(None, " ".join(base)), row(None, None, None, None), row(-5, "one two three four five six"),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
