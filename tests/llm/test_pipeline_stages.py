"""What the pipeline's stages keep. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def _words(name: str, size: int) -> list[str]:
    return [f"{name}{k}" for k in range(size)]


def test_near_copies_leave_no_scraps_behind(spark):
    story, other = _words("a", 300), _words("b", 200)
    copy = list(story)
    for place in (60, 150, 240):
        copy[place] = f"new{place}"
    # The last one quotes a passage but is mostly its own text.
    texts = [story, copy, other, [*_words("c", 120), *story[:80]]]
    docs = spark.createDataFrame([(k, " ".join(t), "en", "web", 0, k) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, removed_lines int")
    got = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert set(got) == {0, 2, 3}
    assert got[0].text.split() == story and got[2].text.split() == other
    assert got[3].text.split() == _words("c", 120)
