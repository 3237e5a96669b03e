import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from cardrisk.llm.pieces import Vocabulary, decode, decode_ids, encode, encode_texts, read_model

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with the vocabulary")

# Appended to a model file, this sets its kind to unigram: the same pieces, another segmentation.
UNIGRAM = b"\x12\x02\x18\x01"


def made_up_texts():
    rng = random.Random(1)
    texts = ["", " ", "  two  spaces ", "tab\tand\nline\r\n", "日本語 한국어 🙂 ñandú", "▁ mark▁", "<s> </s> <0x41>", "x" * 300,
             "\x00\x01", "aaaaaaaabaaaa", "internationalization", "....!!!??", "é", "▁▁ a"]
    parts = ["th", "er", "ing", "tion", "ou", "é", "schaft", "a", "b", "s", "ness", "un", "THE", "1", "09", ".", ",", " ", "  ", "\n"]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 200))) for _ in range(400)]


@pytest.mark.parametrize("suffix", [b"", UNIGRAM])
def test_equals_the_library(suffix):
    model = read_model(PATH) + suffix
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = Vocabulary.read(model)
    texts = made_up_texts()
    got = encode_texts(pa.array([*texts, None]), vocabulary).to_pylist()
    assert got.pop() == []
    for text, ids in zip(texts, got):
        if suffix:  # segmentations of equal score differ, and the library rounds
            score = lambda x: sum(vocabulary.scores[i] for i in x)
            assert score(ids) == pytest.approx(score(library.encode(text)), rel=1e-6), text
        else:
            assert ids == library.encode(text), text
        assert decode_ids(ids, vocabulary) == library.decode(ids)


def test_round_trip_of_rows(spark):
    texts = [t for t in made_up_texts() if "▁" not in t]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, None)], "doc_id long, text string")
    model = read_model(PATH)
    rows = decode(encode(df, model), model).collect()
    assert len(rows) == len(texts) + 2
    assert all(r.decoded == (r.text or "") for r in rows)
    assert encode(df.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        encode(df.withColumnRenamed("doc_id", "piece_ids"), model)
