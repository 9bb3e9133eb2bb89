import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodwire.llm.runs import tokenizer_file
from tests.llm.helpers import ODD, documents, prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: 300 clean documents and, from id 1000, one of each kind that a stage acts on."""
    rng, path = random.Random(21), str(tmp_path_factory.mktemp("corpus"))
    clean = [(i, prose(rng, rng.randint(60, 200))) for i in range(300)]
    item = prose(rng, 40)
    planted = [(1000, " ".join(w + rng.choice(["###", "$$$"]) for w in prose(rng, 200).split())),
               (1001, clean[0][1]),
               (1002, f"{prose(rng, 90)}\n{clean[1][1]}\n{prose(rng, 90)}"),
               (1003, f"{prose(rng, 60)} {item} {prose(rng, 60)}")]
    docs = documents(spark, [*clean, *planted, *((i if i is None else i + 2000, t) for i, t in (x if isinstance(x, tuple) else (9, x) for x in ODD))],
                     clashing=True)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs.limit(0).write.parquet(f"{path}/empty/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/empty/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_clean_documents_stay(spark, folder):
    before = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 2000").collect()}
    rows = corpus_pipeline.run(spark, folder).where("doc_id < 2000").collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(found)
    assert not {1000, 1001, 1003} & set(found)
    assert sum(found[i]["text"] == before[i] for i in range(300) if i in found) >= 297
    first, _, last = before[1002].split("\n")
    assert found[1002]["text"].split() == f"{first} {last}".split()
    assert found[1002]["n_chars"] == len(found[1002]["text"])
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert all(found[i]["token_ids"] == tokenizer.encode(found[i]["text"], add_special_tokens=False).ids for i in (0, 1, 1002))


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
