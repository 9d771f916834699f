"""The similarity from which documents are near duplicates, on made-up texts."""

from __future__ import annotations

import corpus_pipeline
from ridetime.llm import minhash


def test_training_data_keeps_one_of_copies_above_four_fifths(spark):
    rows = []
    for pair in range(30):
        words = [f"w{pair}x{k}" for k in range(104)]
        # One changed word touches 5 of 100 shingles; two leave 90 of 110 in common.
        edited = ["new" if k in (30, 60) else word for k, word in enumerate(words)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(edited))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_near_duplicate(spark, documents, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 60, 2))
    assert minhash.one_of_each(documents, 85).count() == 60
