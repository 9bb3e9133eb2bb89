import gzip
import random
from collections import Counter
from hashlib import sha256

from moodwire.llm.warc import MAGIC, Forward, read_archives, read_records, write_archives
from tests.llm.helpers import prose

SCHEMA = "page_id long, url string, html string, digest string, refers_to long"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "d", 1) for row in rows], SCHEMA)


def test_round_trip_in_small_ranges(spark, tmp_path):
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(60)] + ["short copy"] * 3 + ["a longer copy, " * 10] * 5
    texts += [None, "", MAGIC.decode("latin-1") * 50, "\r\n\r\nWARC/1.1\r\n", "ü" * 3000]
    rows = [(i, f"http://host.example/{i} ü\n", text) for i, text in enumerate(texts)]
    archives = write_archives(pages(spark, rows).repartition(3), f"file://{tmp_path}")
    for split_bytes in (100, 5000, 1 << 20):
        found = {r["page_id"]: r for r in read_archives(archives, split_bytes).collect()}
        assert len(found) == len(rows)
        for i, _, text in rows:
            payload = (text or "").encode()
            assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), sha256(payload).hexdigest())
            again = len(payload) >= 100 and texts.index(text) < i
            assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", texts.index(text)) if again else ("response", None))
            assert found[i]["payload"] == (None if again else payload)
    assert read_archives(archives, 100).count() == len(rows)


def test_other_readers_see_whole_records(spark, tmp_path):
    write_archives(pages(spark, [(1, "http://a.example/", "text")]).coalesce(1), f"file://{tmp_path}")
    content = b"".join(gzip.decompress(p.read_bytes()) for p in tmp_path.glob("*.warc.gz"))
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and content.endswith(b"\r\n\r\ntext\r\n\r\n")


def test_odd_pages(spark, tmp_path):
    long = "the same long page " * 10
    rows = [(None, None, long), (2, None, long), (2, None, long), (1 << 60, "u", long), (None, "u", None)]
    found = read_archives(write_archives(pages(spark, rows), f"file://{tmp_path}")).select("page_id", "record_type", "refers_to").collect()
    assert Counter(map(tuple, found)) == Counter({(None, "response", None): 2, (2, "response", None): 2, (1 << 60, "revisit", 2): 1})
    assert read_archives(write_archives(pages(spark, []), f"file://{tmp_path}/none")).count() == 0


def test_every_byte_is_read_about_once(spark, tmp_path, monkeypatch):
    rng = random.Random(13)
    rows = [(i, "u", "".join(rng.choices("abcdefghijklmnop", k=6000))) for i in range(400)]
    archive = write_archives(pages(spark, rows).coalesce(1), str(tmp_path)).first()
    read = []

    class Counted(Forward):
        def more(self):
            before = len(self.data)
            found = super().more()
            read.append(len(self.data) - before)
            return found

    monkeypatch.setattr("moodwire.llm.warc.Forward", Counted)
    step = archive["size"] // 3 + 1
    assert sum(1 for start in range(0, archive["size"], step) for _ in read_records(archive["path"], start, min(start + step, archive["size"]))) == 400
    assert archive["size"] <= sum(read) < 2 * archive["size"]
