import pyarrow.parquet as pq
from made_up_texts import EDGE_CASE_DOCUMENTS
from pyspark.sql.functions import lit

import corpus_pipeline
from skyledger.llm.decontamination import find_overlaps
from skyledger.llm.tables import read_text_table
from skyledger.workspace import materialize


def test_each_stage_removes_injected_bad_data(spark, small_dir):
    docs, labels, benchmark = (
        read_text_table(spark, small_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_docs = find_overlaps(
        docs.join(labels.filter("quality = 1"), "doc_id", "semi"), benchmark
    )
    original = (
        high_quality_docs.filter("n_hit = 0 AND n_words > 400")
        .orderBy("doc_id")
        .first()
    )
    benchmark_text = benchmark.first().text
    first_half = original.text[: len(original.text) // 2]
    injected_rows = [
        (8001, "$$$ WIN!! $$$ NOW!! " * 40),
        (8002, original.text),
        (8003, original.text + " and more"),
        (8004, f"{first_half}\n{benchmark_text}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    injected_docs = spark.createDataFrame(
        [(*row, None, None, None) for row in injected_rows], docs.schema
    )
    docs = docs.union(injected_docs).withColumn("score", lit("mine"))
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_dir))
        assert (
            docs.dtypes[: len(input_dtypes)] if name == "source_mixing" else docs.dtypes
        ) == input_dtypes
        stage_outputs[name] = dict(docs.select("doc_id", "text").collect())

    assert not {9001, 9002, 9003, 9004} & stage_outputs["language_id"].keys()
    assert 8001 not in stage_outputs["quality_classifier"]
    high_quality_ids = {row.doc_id for row in high_quality_docs.collect()}
    assert high_quality_ids | {8002, 8003} <= stage_outputs["quality_classifier"].keys()
    assert stage_outputs["near_dedup"].keys() & {8002, 8003, 8004} == {8004}
    assert stage_outputs["decontamination"][8004].rstrip("\n.") == first_half.rstrip(
        "\n."
    )
    assert (
        set()
        < stage_outputs["source_mixing"].keys()
        < stage_outputs["decontamination"].keys()
    )
    assert find_overlaps(docs, benchmark).filter("n_hit > 0").isEmpty()


def test_empty_input_tables_produce_empty_output(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
