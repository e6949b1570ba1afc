import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.token_files import WordEncoder, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: texts that could break word-wise encoding.
ODD = ["", None, "  ", "a", "The the THE, the. the,. ...", "x!., y?!", "it's IT'S. don't", "<|endoftext|> <|ENDOFTEXT|>, a<|endoftext|>b.",
       "İstanbul İ. ŞİŞLİ", "été ́a", "　wide space line", "12.5, 7. 3,4 a1b2.", "日本語。テキスト, ok",
       "Ωσς ΣΑΣ ΣΑΣ.", "\x0b\x0c\x1c\x85 ctrl", "ﬁne ﬁ, ½. ²", "word " * 5000]


def test_word_encoder_equals_encoding_whole_texts():
    plain, encoder = Tokenizer.from_file(TOKENIZER), WordEncoder(TOKENIZER)
    expected = [e.ids for e in plain.encode_batch([t or "" for t in ODD], add_special_tokens=False)]
    ids, counts = encoder.encode(pa.array(ODD))
    assert [len(e) for e in expected] == counts.tolist()
    assert [i for e in expected for i in e] == ids.tolist()


def test_files_hold_every_document_in_key_order(spark):
    rows = [(k, t, "x") for k, t in zip([7, 3, None, 3, 5, 1, 9, 9, 0, 2, 4, 6, 8, 10, 11, 12, 13], ODD)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    found = read_token_files(*write_token_files(docs, TOKENIZER, 1)).collect()
    assert len(found) == len(rows)
    plain, at = Tokenizer.from_file(TOKENIZER), 0
    by_key = {}
    for k, t, _ in rows:
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        by_key.setdefault(k, set()).add((len(ids), zlib.crc32(ids.tobytes())))
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == at and (row.n_tokens, row.ids_crc32) in by_key[row.key]
        at += row.n_tokens
    keys = [r.key for r in sorted(found, key=lambda r: r.start)]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    assert read_token_files(*write_token_files(docs.limit(0), TOKENIZER, 1)).count() == 0
