"""Stages from documents to training tokens, on small rows made up for the tests."""

import corpus_pipeline


def test_near_copies_with_an_added_part_are_dropped(spark):
    words = [f"w{i}" for i in range(1000)]
    # Of five-word shingles, the second text shares 87 % with the first and the third 77 %.
    texts = [" ".join(words), " ".join(words + [f"n{i}" for i in range(150)]), " ".join(words + [f"m{i}" for i in range(300)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]
