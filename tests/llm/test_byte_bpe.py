import random

import numpy as np
import tiktoken

from strata.llm import byte_bpe


def library(codec):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_ids_equal_those_of_the_tokenizer_library():
    codec = byte_bpe.Codec(byte_bpe.read_ranks())
    reference = library(codec)
    pick = random.Random(5)
    parts = ["a", "b", "ing", "th", "é", "ß", "中", "😀", " ", "  ", "\n", "1", "=", "'s", "<|endoftext|>", "AA"]
    texts = ["", " ", "a" * 5000, "ab" * 3000, *("".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(3000))]
    packed = codec.encode(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [reference.encode_ordinary(t) for t in texts]
    assert codec.decode(packed) == [t.encode() for t in texts]


def test_queue_hands_out_ranks_in_order():
    queue, pick, out = byte_bpe.RankQueue(50_000), random.Random(1), []
    pushed = [(pick.randrange(50_000), at) for at in range(2000)]
    for rank, at in pushed:
        queue.push(rank, at)
    while queue.top:
        rank, places = queue.pop()
        out += [(rank, at) for at in places]
    assert out == sorted(pushed)


def test_columns_nulls_and_empty_tables(spark):
    ranks = byte_bpe.read_ranks()
    rows = [(1, None, "x"), (None, "", "y"), (2, "two words", None), (2, "two words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert out.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(bytes(r.decoded) for r in out.collect()) == [b"", b"", b"two words", b"two words"]
    assert byte_bpe.encode(docs.where("false"), ranks).count() == 0
