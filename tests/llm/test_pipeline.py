import glob
import os

import corpus_pipeline
from churnlens.llm import exact_copies, leaks, quality, simhash
from churnlens.sources.workspace import checkpoint_root


def test_pipeline_packs_what_every_stage_keeps(spark, small_dir):
    tables = os.path.join(checkpoint_root(spark).removeprefix("file:"), "churnlens", "corpus-*")
    before = set(glob.glob(tables))
    packed = corpus_pipeline.run(spark, small_dir)
    assert len(set(glob.glob(tables)) - before) == 1  # the tables between the stages are gone

    docs, labels, benchmark = (
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")) for name in ("documents", "labels", "benchmark")
    )
    kept = leaks.drop_leaks(simhash.drop_similar(exact_copies.drop_copies(quality.drop_poor(docs, labels))), benchmark)
    found = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert found and found == {r["doc_id"] for r in kept.where("text rlike '[^ \\t-\\r]'").select("doc_id").collect()}
    assert len(found) < docs.count()
    assert packed.where("size(tokens) = n_tokens").count() == packed.count()
