"""Texts that are awkward to tokenize, made up for the tests."""

import os

import pytest
from tokenizers import Tokenizer

from docmirror.llm.packing import token_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 200_000 + "b", "x" * 200_000, "one <|endoftext|> two", "<|endoftext|>", ""],
                         ids=["spaces", "line ends", "letters", "special token inside", "special token", "empty"])
def test_ids_equal_the_library(text):
    assert token_ids(text, PATH) == Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
