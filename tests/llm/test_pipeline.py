"""End-to-end pipeline test on a corpus with one injected defect per stage. The insult is fictional."""

import corpus_pipeline
from tests.llm.texts import TextGenerator, as_multiset, make_documents_df
from trackbed.llm import queries


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    generator = TextGenerator()
    clean_docs = {doc_id: generator.text(6, "\n") for doc_id in range(200)}
    toxic_docs = {
        doc_id: f"{generator.text(3)} Grobnik! {generator.text(3)} Grobnik!"
        for doc_id in range(200, 240)
    }
    benchmark_item = generator.sentence(25)
    unique_line = generator.sentence()
    paragraph = generator.text(40)
    injected_docs = {
        300: f"{clean_docs[0]}\n{unique_line}",
        301: paragraph,
        302: paragraph.upper(),
        303: f"{generator.text()} {benchmark_item}",
    }
    labels = [(doc_id, 1, int(doc_id in toxic_docs)) for doc_id in range(230)]
    tables = {
        "documents": make_documents_df(
            spark, (clean_docs | toxic_docs | injected_docs).items()
        ),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_item)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    expected_df = queries.round_trip(
        make_documents_df(
            spark, (clean_docs | {300: unique_line, 301: paragraph}).items()
        )
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert as_multiset(
        result_df.select("doc_id", "token_ids").collect()
    ) == as_multiset(expected_df.select("doc_id", "token_ids").collect())
