"""Token ids and counts against the tokenizer libraries on source code and strings of odd characters."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import larder
from larder.llm.encoding import definition, encoder
from larder.llm.token_counts import counter, single_tokens
from tests.llm.conftest import tokenizer

CHARACTERS = "aZKé_ 9.,'\"-$<>\n\t  \x1cßñ日İıſ²Ⅷ́‍▁"


@pytest.fixture(scope="module")
def strings() -> list[str]:
    rng = random.Random(2)
    code = [path.read_text() for path in Path(larder.__file__).parent.rglob("*.py")]
    return code + ["__init__.py", "foo_, bar", "$_.id", "a ▁ b", "name_.value <_>"] + [
        "".join(rng.choices(CHARACTERS, k=rng.randint(1, 30))) for _ in range(40_000)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_match_the_library(strings, name):
    own, library = encoder(definition(tokenizer(name))), Tokenizer.from_file(tokenizer(name))
    ids = lambda text: np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert [text for text in strings if own.encode(text) != ids(text)] == []


def test_counts_match_the_library(strings):
    model = Path(tokenizer("piece_bpe_32k.model")).read_bytes()
    own, library = counter(model, single_tokens(model)), sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [text for text in strings if own.count(text.encode()) != len(library.encode(text))] == []
