import os
from collections import Counter

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeline.llm import byte_bpe, merge_counts


def encoding(content):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe._ranks(content), special_tokens={})


def test_encoding_in_overlapping_chunks_equals_the_library(spark, odd_documents, tokenizers):
    content = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    library = encoding(content)
    expected = Counter((r.doc_id, tuple(library.encode_ordinary(r.text or ""))) for r in odd_documents.collect())
    for chunk_chars, overlap in ((1 << 16, 256), (64, 16), (10, 8)):
        encoded = byte_bpe.encode(odd_documents, content, chunk_chars=chunk_chars, overlap=overlap)
        ids = lambda x: tuple(int.from_bytes(x[i: i + 4], "little") for i in range(0, len(x), 4))
        assert Counter((r.doc_id, ids(bytes(r.token_ids))) for r in encoded.collect()) == expected
    decoded = encoded.select("doc_id", byte_bpe.decoder(spark, content)("token_ids").cast("string").alias("text"))
    texts = odd_documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert Counter(decoded.collect()) == Counter(texts.collect())
    assert byte_bpe.encode(odd_documents.limit(0), content).count() == 0


def test_merge_counts_equal_the_library(spark, odd_documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        count = merge_counts.token_counter(spark, file.read())
    library = Tokenizer.from_file(path)
    for row in odd_documents.select("text", count("text").alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)
