"""Small made-up documents with the odd cases that the text operators must handle."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, n_tokens string, row string, node string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, n: int) -> str:
    """Invented words with capitals, punctuation, line breaks and repeated spaces."""
    parts = ["th", "er", "on", "an", "re", "ing", "é", "ñ", "ß", "tion", "7"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(rng.choice(["", "The "]) + w.capitalize() * (i % 9 == 0) + w + rng.choice([" ", " ", " ", ", ", ".\n", "  "])
                   for i, w in enumerate(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    long = [prose(rng, rng.randint(3, 400)) for _ in range(40)]
    odd = [None, "", "   ", "\n\t ", "a", "one two", "don't  stop 's", "<|endoftext|> x <|im_end|> <\\| <s>", "a\x1cb\x00c",
           "日本語 テスト", "été É", "+++ --- !!!", "12 34", "▁a▁▁b ", prose(rng, 30_000)]
    near = []
    for text in long[:6]:  # edited copies, from similar to different
        words = text.split(" ")
        for step in (200, 60, 12):
            near.append(" ".join("edited" if i % step == 5 else w for i, w in enumerate(words)))
    copies = [long[0], long[0] + "\n", long[1].replace(" ", "  "), long[2], long[2]]
    rows = list(enumerate(long + odd + near + copies))
    return rows + [(3, long[3]), (None, "no id"), (None, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents, with columns that the operators use as names."""
    rows = [(i, t, ["en", "fr", None][n % 3], "x", "y", "z") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
