import corpus_pipeline
from scanledger.llm import decontaminate, quality_rules, simhash_dedup


def test_stages_take_effect(spark, odd):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    seen = {None: docs}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, odd).collect(), docs.schema)
        assert docs.columns == columns
        seen[name] = docs
    counts = {name: d.count() for name, d in seen.items()}
    assert counts[None] > counts["quality_rules"] > counts["near_duplicates"] > counts["benchmark_text"] > 0
    labels, benchmark = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("labels", "benchmark"))
    assert quality_rules.judge_documents(seen["quality_rules"], labels).where("base_failed").count() == 0
    groups = simhash_dedup.near_duplicate_groups(seen["near_duplicates"].where("doc_id IS NOT NULL"))
    assert groups.where("doc_id <> component_id").count() == 0
    assert decontaminate.contamination_report(seen["benchmark_text"], benchmark).where("contaminated").count() == 0
    tokens = corpus_pipeline.STAGES[4][1](spark, docs, odd)
    assert tokens.count() == counts["source_mix"]
