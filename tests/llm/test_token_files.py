import os
import random

import numpy as np
from tokenizers import Tokenizer

from delayscope.llm.token_files import compress, expansion_lengths, read_documents, read_ids, write_token_files


def test_grammar_expands_from_any_position():
    rng = np.random.default_rng(0)
    for ids in (rng.integers(0, 20, 5000), np.zeros(999, int), np.tile(rng.integers(0, 90, 60), 80), np.array([3]), np.array([], int)):
        symbols, rules = compress(ids, 100)
        lengths = expansion_lengths(rules, 100)
        assert lengths[symbols].sum() == len(ids) and len(symbols) + 2 * len(rules) <= len(ids)
        for start in (0, len(ids) // 3, max(0, len(ids) - 1)):
            for count in (0, min(1, len(ids)), len(ids) - start):
                assert read_ids(symbols, rules, lengths, 100, start, count).tolist() == ids[start : start + count].tolist()


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    rng = random.Random(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["", None, "  a  b \n c", "<|endoftext|> é漢字", "a\n b", " ", "x" * 3000]
    rows = [(k * 3, "".join(rng.choice([" ", "  ", "\n", "word", "Ünd", "12", ".", "'s"]) for _ in range(200))) for k in range(60)]
    rows += [(1000 + k, t) for k, t in enumerate(odd)] + [(5, "twice"), (5, "twice")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "tokens"), path)
    got = sorted((tuple(r) for r in read_documents(spark, str(tmp_path / "tokens")).collect()), key=lambda r: r[1])
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for (doc_id, at, ids), (want, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (doc_id, at) == (want, start) and np.frombuffer(ids, "<u4").tolist() == expected
        start += len(expected)


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "tokens"), path)
    assert read_documents(spark, str(tmp_path / "tokens")).collect() == []
