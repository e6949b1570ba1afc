import os
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.pieces import PieceEncoder, decoded, encoded

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up for the test: texts that could break an encoder.
ODD = ["", None, " ", "     ", "a", "The the  THE.\n\n\tend ", "▁▁ a▁b ▁", "été ́a ﬁ ½", "日本語。テキスト", "\U0001f600\U0001f600x",
       "<s> </s> <unk> <0x41>", "a\x00b\r\n", "=" * 500, "aaaa" * 300, "1234567890 3,14"]


def test_texts_encode_as_in_the_library():
    library, encoder = SentencePieceProcessor(model_file=MODEL), PieceEncoder(MODEL)
    rng = random.Random(3)
    made = ["".join(rng.choice("abehinrst  .,▁é日\n\U0001f600X1") for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text in [t or "" for t in ODD] + made:
        assert encoder.encode(text).tolist() == library.encode(text), text


def test_very_long_texts(monkeypatch):
    monkeypatch.setattr("strata.llm.pieces._CHUNK", 1000)
    library, encoder = SentencePieceProcessor(model_file=MODEL), PieceEncoder(MODEL)
    for text in ["some words,  and more \n" * 2000, "x" * 20_000, " " * 3001]:
        assert encoder.encode(text).tolist() == library.encode(text)


def test_columns(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = [(k // 2, t, "x") for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").select(
        "*", encoded("text", MODEL).alias("found")).select("*", decoded("found", MODEL).alias("back"))
    for row in docs.collect():
        ids = library.encode(row.text or "") + [library.eos_id()]
        assert row.found == ids and row.back == library.decode(ids)
    assert docs.limit(0).count() == 0
    assert spark.range(1).select(decoded(F.lit(None).cast("array<int>"), MODEL).alias("t")).first().t == ""
