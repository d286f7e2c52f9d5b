"""Terms learned on a sample must hold over all labelled documents. The words are made up for the test."""

from __future__ import annotations

from ledgerlens.llm.toxicity import keep_civil, train


def test_words_common_in_the_sample_only_by_chance_are_no_terms(spark):
    texts = [(i, "grobbel " + ("harbour " if i < 20 else "") + f"word{i}", 1) for i in range(60)]
    texts += [(i, ("harbour " if i < 75 else "meadow ") + f"word{i}", 0) for i in range(60, 660)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    documents = table.drop("toxic")
    model = train(documents, table.drop("text"), sample_rows=60)
    assert any(b"grobbel".startswith(term.text) for term in model.terms)
    assert not any(b"harbour".startswith(term.text) for term in model.terms)
    assert {row.doc_id for row in keep_civil(documents, model).collect()} == set(range(60, 660))
