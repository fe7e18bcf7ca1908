"""Markers in texts to pack, typography in other scripts, licence cosines. All texts are made up for these tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from maskscope.llm import licenses, packing, quality


def test_marker_names_are_encoded_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    plain, words = Tokenizer.from_file(path), packing.WordEncoder(open(path).read())
    texts = ["a <|endoftext|> b", "x<|startoftext|>y", "A <|EndOfText|> b", "no marker", "", "É don't<|endoftext|>\n\n's 中文"]
    found = [np.frombuffer(x, "<u4").tolist() for x in words.encode([t.encode() for t in texts])]
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize(
    "text, ordinary",
    [("Союз вступил в NATO вместе с другими странами и этим доволен", True), ("Η χώρα είναι μέλος του NATO όπως και οι άλλες", True), ("BUY NOW, ALL MUST GO", False), ("### $$$ *** one", False)],
)
def test_abbreviations_in_another_script_are_ordinary(text, ordinary):
    assert quality.is_ordinary(text.encode()) is ordinary


def test_verdict_follows_the_measures(spark):
    docs = spark.createDataFrame([(1, "one two", "en")], "doc_id long, text string, lang string")
    names = quality.score_documents(docs).drop("text_key").columns
    assert names[-4:] == ["base_failed", "kept", "language", "perplexity"]


def test_licence_cosines_equal_plain_tf_idf(spark):
    texts = dict(licenses.full_texts())
    files = [("a", texts["MPL-2.0"] + " and some more words of our own"), ("b", texts["GPL-2.0"][1000:]), ("c", "nothing to see"), ("d", texts["CC0-1.0"])]
    counts = [Counter(re.findall(r"[^\W_]+", text.lower())) for _, text in files]

    def weigh(words: Counter) -> dict[str, float]:
        return {w: n * (math.log((1 + len(files)) / (1 + sum(w in c for c in counts))) + 1) for w, n in words.items()}

    def cosine(a: dict[str, float], b: dict[str, float]) -> float:
        length = math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
        return sum(v * b.get(w, 0.0) for w, v in a.items()) / length

    models = {name: weigh(Counter(re.findall(r"[a-z0-9]+", text.lower()))) for name, text in texts.items()}
    want = {}
    for (path, _), words in zip(files, counts):
        best = max((cosine(weigh(words), model), name) for name, model in models.items())
        if best[0] >= licenses.MIN_COSINE:
            want[path] = best
    table = spark.createDataFrame(files * 2, "path string, text string").repartition(3)
    found = {r["path"]: (r["cosine"], r["licence"]) for r in licenses.stated_licenses(table.dropDuplicates()).collect()}
    assert want.keys() == found.keys() == {"a", "b", "d"}
    assert all(found[p][1] == name and found[p][0] == pytest.approx(c, abs=1e-6) for p, (c, name) in want.items())
