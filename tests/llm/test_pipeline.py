"""Pipeline stages on made-up rows whose extra columns bear the names that the stages use themselves."""

import corpus_pipeline
import numpy as np
import pytest
from corpus_rows import PROSE

CLASHING = ["bad", "kept", "score", "predicted", "bits", "group", "component_id", "n_words", "_text", "doc", "item_id"]
ITEM = "which planet has the shortest year of all those that circle our sun and how many days does it last"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: 40 clean ones, a near copy of the first, junk, a leak, a toxic one, a null and a repeated row."""
    rng = np.random.default_rng(5)
    prose = lambda: " ".join(f"{w}{n}" for w, n in zip(rng.choice(PROSE.split(), 150), rng.integers(0, 40, 150)))
    texts = [prose() for _ in range(40)]
    texts += [texts[0], " | ".join(PROSE.split() * 2), f"{prose()} {ITEM} {prose()}", prose() + " vileword" * 3, None]
    rows = [(i, t, *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    schema = ", ".join(["doc_id long", "text string", *[f"{c} string" for c in CLASHING]])
    spark.createDataFrame([*rows, rows[1]], schema).write.parquet(f"{folder}/documents.parquet")
    toxic = [(i, int(i >= 100)) for i in range(200)]
    spark.createDataFrame(toxic, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


GONE = {"quality": {41, 44}, "toxicity": set(), "near duplicates": {40}, "decontamination": {42}}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_drop_their_rows_and_leave_the_others_unchanged(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in docs.collect()}
    got = kept.collect()
    assert set(rows) - {r.doc_id for r in got} == GONE[name]
    assert all(r == rows[r.doc_id] for r in got)
    assert len(got) == len(rows) - len(GONE[name]) + (name != "near duplicates")
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_the_whole_run_encodes_what_every_stage_keeps(spark, tables):
    got = [r.doc_id for r in corpus_pipeline.run(spark, tables).collect()]
    assert sorted(got) == [i for i in range(44) if i not in {40, 41, 42}]
