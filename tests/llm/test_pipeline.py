"""Every stage of the corpus pipeline takes effect and leaves clean documents alone."""

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_stages(spark, tmp_path):
    clean = [prose(i, 120) for i in range(200)]
    bad = [prose(300 + i).upper().replace(" ", "!! ") for i in range(60)]
    item = prose(900, 30)
    texts = [*clean, *bad, clean[3], clean[3].replace(" ", "  "), f"{prose(901)} {item} {prose(902)}"]
    docs = documents(spark, texts)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(260)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(200))
    assert all(r.text == texts[r.doc_id] and r.ids for r in rows)
