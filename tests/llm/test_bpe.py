import os
import random

import tiktoken

from delayscope.llm.bpe import RelationalBpe, encode_documents
from delayscope.llm.pieces import SPLIT_PATTERN

ODD = ["", None, " ", "  a", "a  b   c \n d\n\n e ", "x" * 300, "don't 12 it's\x1c\x1d a\x85b", "<|endoftext|> é漢字🙂", "\t a\t\tb "]


def test_ids_equal_the_reference_encoder(spark):
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ODD + ["".join(rng.choice(" \n\tab'sé1.\x1c\xa0　漢") for _ in range(40)) for _ in range(500)]
    texts += [" ".join(rng.choice(["the", "nation", "Orly,", "12.5", "unglich"]) for _ in range(60)) for _ in range(50)]
    # Words far longer than a chunk: random, repeating, and of letters with several bytes.
    texts += ["".join(rng.choices(letters, k=n)) for letters, n in (("etaoinshrdlu", 30_000), ("é漢字ab", 4_000), ("=-", 9_000))]
    texts += ["a" * 20_000, "station" * 3_000, "the " + "-" * 10_001 + " end"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    with open(path, "rb") as file:
        ranks = RelationalBpe(file.read()).ranks
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in encode_documents(docs, path, decode=True).collect()}
    for k, text in enumerate(texts):
        assert got[k].token_ids == reference.encode_ordinary(text or "")
        assert bytes(got[k].decoded) == (text or "").encode()


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_known_words_stay_bounded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        bpe = RelationalBpe(file.read())
    for k in range(100_000, 450_000, 50_000):
        bpe.encode([" ".join(map(str, range(k, k + 50_000)))])
    assert len(bpe._words) <= 300_000
