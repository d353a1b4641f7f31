import corpus_pipeline
from tessera.llm import packing, tokens


def test_packed_sequences_hold_the_token_ids(spark):
    texts = ["one two three", "word " * 1500 + "end", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    coder = tokens.TextCoder()
    for i, text in enumerate(texts):
        pieces = sorted((r.piece, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert b"".join(ids for _, ids in pieces) == coder.encode(text) + packing.END_OF_TEXT.to_bytes(4, "little")
