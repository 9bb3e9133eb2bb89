import random
from collections import Counter
from itertools import combinations
from zlib import crc32

from moodwire.llm.shards import assign_shards, cuts, smallest_capacity
from tests.llm.helpers import ODD, documents, prose


def test_capacity_and_cuts_against_all_partitions():
    rng = random.Random(6)
    for _ in range(200):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        least = min(max(sum(sizes[a:b]) for a, b in zip((0, *at), (*at, len(sizes))))
                    for n in range(shards) for at in combinations(range(1, len(sizes)), n))
        assert smallest_capacity(sizes, shards) == least
        at = cuts(sizes, shards)
        assert len(at) == shards - 1 and at == sorted(at)
        assert max(sum(sizes[a:b]) for a, b in zip((0, *at), (*at, len(sizes)))) == least


def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr("moodwire.llm.shards.BLOCK_ROWS", 50)  # several blocks to number
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(5, 60)) for _ in range(400)] + ["the same"] * 60 + ODD
    rows = assign_shards(documents(spark, texts, clashing=True), 5).collect()
    docs = [x[1] if isinstance(x, tuple) else x for x in texts]
    assert Counter((r["size"], r["text_crc32"]) for r in rows) == Counter((len((t or "").encode()) + 16, crc32((t or "").encode())) for t in docs)
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in rows if r["text_crc32"] == crc32(b"the same")}) == 1


def test_empty_table(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    assert [r["slot"] for r in assign_shards(documents(spark, ["one"])).collect()] == [0]
