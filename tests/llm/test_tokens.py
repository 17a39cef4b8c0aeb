import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.tokens import WordEncoder
from tests.llm.rows import ODD_TEXTS, prose

PARTS = ["a", "The", " ", "  ", "\n", "\t", "'s", "'", "don't", ",", "...", "!?", "7", "42", "é", "ß", "Σ", "ñ", " ", "　",
         "<|endoftext|>", "<|", "|>", "😀", "́", "_", "x.y", "İ", "\x1c", "\x85", "-"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_tokenizer_on_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    draw = random.Random(3)
    texts = ODD_TEXTS + [prose(1, 500)] + ["".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(3000)]
    library = Tokenizer.from_file(path)
    for most_pieces in (600_000, 50):
        with open(path, encoding="utf-8") as f:
            encoder = WordEncoder(f.read(), most_pieces)
        ids, first = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[first[i] : first[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)
        assert encoder.encode(pa.array([], pa.string()))[0].tolist() == []
