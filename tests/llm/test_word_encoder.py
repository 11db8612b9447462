"""The word-by-word encoder gives the tokenizer's own ids, whatever the letters."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from postlens.llm import packing


def test_random_words_get_the_ids_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encoder, whole = packing.WordEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    draw = random.Random(8)
    letters = "abcXYZéÉßİıΣσςŐőÅÅññढ़ढ़क़गजЯёЁ한글中文ǅﬁ٣९½²_'-@ "
    for _ in range(4000):
        text = "".join(draw.choice(letters) + draw.choice(["", "", "", ".", ",", "! ", " "]) for _ in range(draw.randrange(1, 12)))
        ids, _ = encoder.encode(text)
        assert np.frombuffer(ids, np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
    for text in ("İ,", "ALİ.", "ढ़!"):
        assert np.frombuffer(encoder.encode(text)[0], np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids
