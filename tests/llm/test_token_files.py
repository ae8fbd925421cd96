"""Token files: exact round trips, and searches against plain lists."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sirenspark.llm import token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.mark.parametrize("remembered", [800_000, 5])
def test_ids_equal_the_library(path, remembered):
    draw = random.Random(1)
    encoder, library = token_files.TokenEncoder(path, remembered), Tokenizer.from_file(path)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "\x85", "'s", "'", "the", "Running", "1234", "“quoted”", "'still", "ünï", "ⅷ", "²", "Привет", "́", "\u180e", "\u200b", "é", "中文", "🙂", "<|endoftext|>", "--", "x" * 90]
    texts = ["", " ", *("".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(5_000))]
    for text, ids in zip(texts, [x for i in range(0, len(texts), 9) for x in encoder.encode(texts[i:i + 9])], strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("n, top", [(0, 5), (1, 1), (64, 2), (1000, 1), (1000, 7), (5000, 50257), (300, 70_000)])
def test_searches_equal_plain_lists(n, top):
    ids = np.random.default_rng(n).integers(0, top, n)
    file = token_files.TokenFile(np.array([-7]), np.array([n]), token_files.WaveletMatrix.of(ids))
    read = token_files.TokenFile.from_bytes(file.to_bytes())
    assert (read.documents.tolist(), read.sizes.tolist(), read.tokens.ids().tolist()) == ([-7], [n], ids.tolist())
    at = np.random.default_rng(1).integers(0, max(n, 1), 50 if n else 0)
    assert read.tokens.access(at).tolist() == ids[at].tolist()
    for token in [*ids[:5].tolist(), 0, top, 1 << 20]:
        for a, b in ((0, n), (n // 3, n // 2)):
            places = (np.flatnonzero(ids[a:b] == token) + a).tolist()
            assert read.tokens.count(token, a, b) == len(places) and read.tokens.find(token, a, b).tolist() == places


@pytest.mark.parametrize("file_tokens", [1 << 23, 40])
def test_documents_round_trip_in_order(spark, tmp_path, path, file_tokens):
    draw = random.Random(2)
    texts = [None, "", " \n\t ", "é 中 🙂", "word " * 5_000, "!!!", *(" ".join(draw.choices("abcdefg", k=draw.randint(1, 40))) for _ in range(60))]
    rows = [(i * 3 - 50, t, i, "x") for i, t in enumerate(texts)]
    draw.shuffle(rows)
    docs = spark.createDataFrame([*rows, (None, "no id", 0, "x")], "doc_id bigint, text string, n_tokens int, file string").repartition(4)
    folder, library = str(tmp_path), Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, folder, path, file_tokens=file_tokens)
    got = {r.doc_id: r for r in token_files.read_token_files(files, folder).collect()}
    start = 0
    for i, text, *_ in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert len(got) == len(rows) and (files.count() == 1) == (file_tokens > 10_000)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), folder, path), folder).count() == 0
