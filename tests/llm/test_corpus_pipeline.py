"""The whole corpus pipeline on a small table. All texts are made up for this test."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline


def test_clean_documents_are_packed_whole_and_the_rest_goes(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(3000)]
    clean = {i: " ".join(rng.choices(words, k=rng.randint(60, 200))) for i in range(30)}
    others = {100: clean[3], 101: clean[3], 102: None, 103: "", 104: "word " * 60, 105: "too short"}
    rows = [(i, t, "xx", "web", len(t or "")) for i, t in (clean | others).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(clean)
    for found in pieces.values():
        # Mixing takes a document once or twice, and each copy is packed from its first token to its last.
        copies, rest = divmod(sum(r.length for r in found), found[0].doc_tokens)
        assert copies in (1, 2) and not rest


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
