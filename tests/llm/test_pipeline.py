import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardrisk.llm.pieces import Vocabulary, decode_ids, read_model

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with the vocabulary")
def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: rng.choice(["the", "of", "a", "is", "in"]) if rng.random() < 0.4 else "".join(rng.choice("aeioubdfgt") for _ in range(6))
    prose = lambda n: " ".join(word() for _ in range(n))
    clean, item, shared = [prose(150) for _ in range(6)], prose(30), prose(60)
    texts = {0: clean[0], 1: clean[1], 2: "junk", 3: clean[0], 4: f"{clean[2]} {item} {clean[3]}",
             5: f"{clean[4]} {shared}", 6: f"{shared} {clean[5]}", 7: None}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()] + [(1, clean[1], "en", "made up", len(clean[1]))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    vocabulary = Vocabulary.read(read_model(PATH))
    got = [(r.doc_id, decode_ids(r.piece_ids, vocabulary)) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(i for i, _ in got) == [0, 1, 5, 6]
    assert dict(got)[5] == texts[5]
    assert shared[:100] not in dict(got)[6] and clean[5] in dict(got)[6]


def test_only_the_leaking_text_goes(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {item} after"), (None, "clean"), (None, None), (7, item), (7, "clean too")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (None, None), (7, "clean too")}


def test_columns_and_characters_survive(spark, tmp_path):
    spark.createDataFrame([(1, "one two")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    shared = "é" * 60
    rows = [(1, "aa" + shared, "x"), (2, f"\ufffd\x00b\x001 b{shared[1:]}\ufffd2\x002", "y")]
    names = ["text_hash", "row_hash", "first_id", "document", "id", "tag", "kept"]
    docs = spark.createDataFrame([(i, t, *[v] * len(names), 0) for i, t, v in rows],
                                 f"doc_id long, text string, {' string, '.join(names)} string, n_chars long")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages,
                  corpus_pipeline.drop_benchmark_leaks):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {(r.doc_id, *[r[n] for n in names]) for r in kept.collect()} == {(i, *[v] * len(names)) for i, _, v in rows}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert cut[2] == "\ufffd\x00b\x001 b\ufffd2\x002"


def test_broken_characters_go_alone(spark):
    broken = b"\xef\xbf\xbd\x001\xa9a\xc3 \xef\xbf\xbd"
    text = spark.createDataFrame([(broken,)], "b binary").select(
        corpus_pipeline._whole_characters(F.col("b").cast("string"))).first()[0]
    assert text == "\ufffd\x001a \ufffd"
