import hashlib
import json
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from storeline.llm import alignment
from storeline.llm.merge_counts import byte_symbols


@pytest.fixture(scope="module")
def files(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        return vocabulary, file.read()


def plain_links(texts, vocabulary, model):
    """Groups by the libraries' own tokens and a walk over both lists; counts over all texts."""
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    byte = {c: i for i, c in enumerate(byte_symbols())}
    name = {i: token for token, i in json.loads(vocabulary)["model"]["vocab"].items()}
    rows, links, held = [], [], Counter()
    for text in texts:
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        size_a = [len(bytes(byte[c] for c in name[i])) for i in a]
        size_b = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        if pieces.decode(b) != (text or "") or sum(size_b) != len((text or "").encode()) + 1:
            a, b = [], []
        groups, x, y = [], ([], 0), ([], 0)
        a, b, size_a, size_b = map(list, (a, b, size_a, size_b))
        while a or b:
            if x[1] <= y[1]:
                x = (x[0] + [a.pop(0)], x[1] + size_a.pop(0))
            else:
                y = (y[0] + [b.pop(0)], y[1] + size_b.pop(0))
            if x[1] == y[1]:
                groups.append((x[0], y[0]))
                x, y = ([], x[1]), ([], y[1])
        own = Counter((i, j) for u, v in groups for i in u for j in v)
        held.update(own.keys())
        links.append(own)
        text = ";".join(",".join(map(str, u)) + "|" + ",".join(map(str, v)) for u, v in groups)
        rows.append((sum(len(u) for u, _ in groups), sum(len(v) for _, v in groups), len(groups), own.total(),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return Counter((*row[:4], sum(n for pair, n in own.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in own.items()), row[4])
                   for row, own in zip(rows, links))


def test_links_equal_a_plain_walk_over_both_token_lists(spark, odd_documents, files, monkeypatch):
    more = [(50 + i, t) for i, t in enumerate(["hello world, hello", "a▁b", "  two  spaces ", "unbelievable-word 3.14159", "x" * 5000, "</s> <s> <0x41>"])]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    found = alignment.token_links(docs, *files)
    assert Counter(tuple(r)[1:] for r in found.collect()) == plain_links([r.text for r in docs.collect()], *files)


def test_no_documents_and_clashing_names(spark, odd_documents, files):
    assert alignment.token_links(odd_documents.limit(0), *files).count() == 0
    clash = odd_documents.withColumnRenamed("part", "pairs").withColumnRenamed("key", "block").withColumnRenamed("score", "row")
    assert alignment.token_links(clash, *files).count() == odd_documents.count()


def test_ids_out_of_merge_order_are_refused(files):
    spec = json.loads(files[0])
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError):
        alignment.byte_level_tokens(json.dumps(spec))
