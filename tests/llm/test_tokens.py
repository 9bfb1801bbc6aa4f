"""Encoding, counting and packing against the public tokenizer libraries."""

import base64
import os
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netframe.llm import best_fit, byte_pairs, queries, token_counts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up strings with odd spaces, scripts and special tokens, and some long ones."""
    draw = random.Random(4)
    letters = "ab C'Sd  \n\t\x1c\x85\xa0 éßñ漢字🙂123½²ʼ́<|endoftext|>-_…İΣς\r\n"
    rows = [None, "", " ", "it's 's 'LL", "<|endoftext|> x<|endoftext|>", "<|ENDOFTEXT|>", "x" * 3000, "abcdefghij" * 400, "ab " * 9000]
    rows += ["".join(draw.choice(letters) for _ in range(draw.randint(1, 60))) for _ in range(800)]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)


def test_codec_agrees_with_the_library(texts):
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    encoded = texts.withColumn("ids", byte_pairs.encode(F.col("text"), ranks))
    for row in encoded.withColumn("back", byte_pairs.decode(F.col("ids"), ranks)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_counts_agree_with_the_library(texts):
    counted = texts.select("text", token_counts.count_tokens(F.col("text"), queries.tokenizer_file("byte_bpe_50k.json")).alias("c"))
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for row in counted.collect():
        assert row.c.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert row.c.n_bytes == len((row.text or "").encode())


@pytest.mark.parametrize("capacity", [7, 64])
def test_plan_equals_placing_singly(capacity):
    draw = random.Random(capacity)
    for _ in range(40):
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(0, 300))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fitting = [i for i, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=lambda i: rooms[i])] -= length
            else:
                rooms.append(capacity - length)
        used = {}
        for length, start, end, first, each, offset in best_fit.plan({n: lengths.count(n) for n in lengths}, capacity):
            for rank in range(end - start):
                used.setdefault(first + rank // each, []).append((offset + rank % each * length, length))
        assert sum(map(len, used.values())) == len(lengths)
        assert len(used) == len(rooms)
        for places in used.values():
            ends = [0] + [at + length for at, length in sorted(places)]
            assert ends[:-1] == [at for at, _ in sorted(places)] and ends[-1] <= capacity


def test_packed_tokens_are_the_documents(texts):
    tokenizer = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [1] for r in texts.collect()}
    packed = best_fit.pack(texts, tokenizer, capacity=512, keep_ids=True, share=100)
    rows = packed.collect()
    full = {r.sequence_id: r.ids for r in best_fit.sequences(packed).collect()}
    assert sum(map(len, full.values())) == sum(map(len, want.values()))
    assert all(len(ids) <= 512 for ids in full.values())
    for r in rows:
        ids = want[r.doc_id][r.start:r.start + r.length]
        assert full[r.sequence_id][r.offset:r.offset + r.length] == ids == r.ids
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    assert best_fit.pack(texts.limit(0), tokenizer).count() == 0


def test_packing_ranks_documents_without_their_tokens(texts, capsys):
    best_fit.pack(texts, queries.tokenizer_file("word_bpe_49k.json"), capacity=512, keep_ids=True).explain("formatted")
    windows = re.findall(r"\) Window\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert windows and not any("ids#" in columns for columns in windows)
