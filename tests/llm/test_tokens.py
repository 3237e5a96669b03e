import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardrisk.llm.grammar import compress
from cardrisk.llm.tokens import read_tokens, token_ids, word_ids, write_tokens
from cardrisk.llm.words import WordIds, split_words
from cardrisk.session import scratch_path

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with the vocabulary")


@pytest.mark.parametrize("values", [
    np.zeros(0), np.zeros(1001), np.tile([1, 2], 500), np.tile([1, 1, 2], 700), np.arange(3000) % 7,
    np.random.default_rng(1).zipf(1.3, 50_000) % 900, np.tile(np.random.default_rng(2).integers(0, 999, 400), 60)])
def test_grammar_gives_the_sequence_back(values):
    values = values.astype(np.int32)
    g = compress(values, 1000)
    assert (g.expand(g.sequence) == values).all()
    assert g.lengths(g.sequence).sum() == len(values)
    for start in range(0, len(values) - 50, 1 + len(values) // 9):
        assert (g.read(start, 50) == values[start:start + 50]).all()
    if len(values) > 2000:
        assert len(g.sequence) < len(values)


def test_compression_needs_little_memory():
    values = (np.random.default_rng(3).zipf(1.3, 2_000_000) % 900).astype(np.int32)
    tracemalloc.start()
    try:
        compress(values, 1000)
        assert tracemalloc.get_traced_memory()[1] < 60 * len(values)
    finally:
        tracemalloc.stop()


def lengths(words):
    return [len(word) for word in words], [1] * len(words)


def test_few_words_need_no_table_of_all_kept_words():
    known = WordIds(lengths)
    known.of(split_words(pa.array([" ".join(map(str, range(500_000)))])))
    default = pa.default_memory_pool()
    pool = pa.proxy_memory_pool(default)
    pa.set_memory_pool(pool)
    try:
        ids, bounds = known.of(split_words(pa.array(["7 499999 new 77", None, "7"])))
    finally:
        pa.set_memory_pool(default)
    assert ids.tolist() == [1, 6, 3, 2, 1] and bounds.tolist() == [0, 4, 4, 5]
    assert pool.max_memory() < 32 * 500_000


def test_forgotten_words_are_encoded_again():
    known, rng = WordIds(lengths, most=60), random.Random(4)
    for _ in range(40):
        words = ["x" * rng.randint(1, 90) for _ in range(50)]
        assert known.of(split_words(pa.array([" ".join(words)])))[0].tolist() == [len(word) for word in words]


def made_up_texts():
    rng = random.Random(1)
    texts = ["", " ", "It's <|endoftext|> a<|startoftext|>b", "nb\xa0sp em \x1cfs", "É ́x İ Σς ſ", "日本 3,5% don't!!", "\x00 \x85"]
    parts = ["The", "ing", "é", "É", "'s", "...", "5", " ", "\n", "\t ", "<", "ß", "̀", "Ω", "tion"]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 80))) for _ in range(300)]


@needs_vocabulary
def test_equals_the_library():
    tokenizer = Tokenizer.from_file(PATH)
    texts = made_up_texts()
    ids, bounds = token_ids(pa.array([*texts, None]), word_ids(tokenizer))
    for k, text in enumerate(texts):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert bounds[-1] == bounds[-2]


@needs_vocabulary
def test_corpus_reads_back_in_order(spark):
    tokenizer = Tokenizer.from_file(PATH)
    rows = [(3 * i - 100, t) for i, t in enumerate(made_up_texts())] + [(7, "same")] * 40 + [(None, None), (5000, None)]
    random.Random(2).shuffle(rows)
    path = scratch_path(spark, "tokens-test")
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_tokens(df, path, tokenizer.to_str(), end_id=1, ranges=6)
    got = sorted((r.start, r.id, np.frombuffer(r.tokens, "<i4").tolist()) for r in read_tokens(spark, path).collect())
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    assert [g[1] for g in got] == [w[0] for w in want]
    at = 0
    for (start, doc, ids), (_, text) in zip(got, want):
        assert start == at
        assert ids[-1] == 1 and (doc == 7 or ids[:-1] == tokenizer.encode(text or "", add_special_tokens=False).ids)
        at += len(ids)
    empty = scratch_path(spark, "tokens-test")
    write_tokens(df.limit(0), empty, tokenizer.to_str(), end_id=1)
    assert read_tokens(spark, empty).count() == 0
