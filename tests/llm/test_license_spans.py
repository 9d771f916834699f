"""License notices must be found at different places of their template."""

from __future__ import annotations

from ridetime.llm import licenses


def test_repeated_words_do_not_fill_a_notice(spark):
    rows = [(1, "general public license " * 12), (2, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].labels, found[1].n_base) == ("gpl", 12)
    assert (found[2].labels, found[2].score) == ("mpl", 1.0)
