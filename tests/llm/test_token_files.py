import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodwire.llm.range_coder import decode_block, encode_block
from moodwire.llm.token_files import byte_pairs, pack_section, read_token_files, unpack_section, write_token_files
from tests.llm.helpers import ODD, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blocks_give_back_their_ids():
    rng = np.random.default_rng(3)
    cases = [np.array([0]), np.array([131071]), np.zeros(70_000, int), np.tile(rng.integers(0, 50_000, 700), 90), rng.zipf(1.3, 40_000) % 50_000]
    cases += [rng.integers(0, 1 << int(rng.integers(1, 17)), int(rng.integers(1, 2000))) for _ in range(30)]
    for ids in cases:
        assert np.array_equal(decode_block(encode_block(ids)), ids)
    assert len(encode_block(cases[3])) < 0.5 * len(cases[3])  # repeated passages cost little
    for ids in ([], [-1], [131072]):
        with pytest.raises(ValueError):
            encode_block(np.array(ids, int))


def test_damage_is_noticed():
    data = bytearray(pack_section([7, None], [3, 1], np.array([5, 6, 2, 2])))
    doc_ids, counts, ids = unpack_section(bytes(data))
    assert (doc_ids, counts.tolist(), ids.tolist()) == ([7, None], [3, 1], [5, 6, 2, 2])
    for at in (14, len(data) - 1):
        bad = data.copy()
        bad[at] ^= 1
        with pytest.raises(ValueError):
            unpack_section(bytes(bad))


def test_same_ids_as_the_tokenizers_library():
    with open(FILE, encoding="utf-8") as source:
        ours = byte_pairs(source.read())
    theirs, rng = Tokenizer.from_file(FILE), random.Random(5)
    pieces = ["'s", "'LL", " ", "  ", "\n", "\t ", " ", "　", "\x1c", "\x85", "a", "Ünï", "12", "½", "٣", "漢字", "👍🏽", "<|endoftext|>", "<|endof", "#", "\x00", "é"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)] + [x for x in ODD if isinstance(x, str)]
    for text, want in zip(texts, theirs.encode_batch(texts, add_special_tokens=False)):
        assert ours.encode(text, allowed_special="all") == want.ids


def test_round_trip_of_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("moodwire.llm.token_files.PART_BYTES", 40_000)  # several files
    rng = random.Random(6)
    docs = documents(spark, [(i * 7 % 100, prose(rng, rng.randint(1, 300))) for i in range(100)] + ODD, clashing=True)
    sections = write_token_files(docs, FILE, 2, str(tmp_path))
    assert sections.select("path").distinct().count() > 3
    found = sorted(read_token_files(sections).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r["doc_id"] for r in docs.collect()), key=lambda d: (d is not None, d or 0))
    tokenizer, at = Tokenizer.from_file(FILE), 0
    want = sorted((r["doc_id"] or -1, crc32(np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for r in docs.collect())
    assert sorted((r["doc_id"] or -1, crc32(r["ids"])) for r in found) == want
    for row in found:
        assert row["start"] == at
        at += len(row["ids"]) // 4
    assert read_token_files(write_token_files(docs.limit(0), FILE, 2, str(tmp_path))).count() == 0
