import random

from moodwire.llm.passages import drop_repeated_passages, runs, sentences
from tests.llm.helpers import ODD, documents, prose


def test_repeated_passages_are_cut_where_they_come_again(spark):
    rng = random.Random(4)
    passage = prose(rng, 60)
    own = [prose(rng, 80) for _ in range(6)]
    texts = [f"{own[0]} {passage}", f"{own[1]} {passage} {own[2]}", f"{passage}\n{own[3]}\n{passage}", own[4], own[5]]
    found = {r["doc_id"]: r for r in drop_repeated_passages(documents(spark, texts, clashing=True)).collect()}
    assert found[0]["text"] == texts[0] and found[0]["removed_chars"] == 0
    assert found[1]["text"] == f"{own[1]} {own[2]}"
    assert found[2]["text"].strip() == own[3]
    assert [found[i]["text"] for i in (3, 4)] == own[4:]


def test_short_repeats_stay(spark):
    texts = ["A common line. All agree.\n" + prose(random.Random(i), 40) for i in range(5)]
    assert [r["text"] for r in drop_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()] == texts


def test_passages_without_sentence_ends(spark):
    rng = random.Random(5)
    passage, *own = (prose(rng, n).replace(".", "") for n in (120, 90, 90, 90, 90))
    found = drop_repeated_passages(documents(spark, [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}"])).orderBy("doc_id").collect()
    left = found[1]["text"].split()
    assert set(own[2].split()) <= set(left) and set(own[3].split()) <= set(left)
    assert len(left) < 180 + 40


def test_passages_inside_running_sentences_are_found():
    rng = random.Random(6)
    for n in [*range(51, 61)] * 30:
        passage, *own = (prose(rng, k) for k in (n, 40, 40, 40, 40))
        glued = " ".join([own[0].rstrip("."), passage.rstrip("."), own[1]])
        wrapped = " ".join([own[2].replace(".", ""), passage.replace(" ", "\n", 2), own[3]])
        assert {r[0] for r in runs(glued, 20)} & {r[0] for r in runs(wrapped, 20)}


def test_a_paragraph_comes_again_in_text_without_sentence_ends(spark):
    rng = random.Random(7)
    first, second, *own = (prose(rng, n).replace(".", "") for n in (25, 27, 90, 90, 90))
    passage = f"{first}. {second}."
    found = drop_repeated_passages(documents(spark, [f"{own[0]}.\n\n{passage}", f"{own[1]} {passage[:-1]} {own[2]}"])).orderBy("doc_id").collect()
    assert found[0]["removed_chars"] == 0
    left = found[1]["text"].split()
    assert set(own[1].split()) | set(own[2].split()) <= set(left) and len(left) <= 180 + 30


def test_sentences_cover_the_text():
    text = "  One. Two two!\n\nThree " + "many words " * 50 + "\n"
    parts = sentences(text)
    assert [w for _, _, words in parts for w in words] == text.split()
    assert all(a[1] <= b[0] for a, b in zip(parts, parts[1:]))


def test_odd_rows(spark):
    docs = documents(spark, ODD, clashing=True)
    cut = drop_repeated_passages(docs)
    assert cut.columns == [*docs.columns, "removed_chars"]
    assert cut.count() == len(ODD)
    assert {r["text"] for r in cut.where("doc_id = 4").collect()} == {"an id that is there twice", "but not with this text", ODD[4]}
    assert cut.where("text is null").count() == 1
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_removes_what_comparing_all_words_finds(spark):
    """No word is removed outside a run of 20 words that an earlier document has. Of every run of over 50
    such words, all are removed but those before the first and after the last possible cut."""
    rng = random.Random(15)
    names = iter(rng.sample(range(10 ** 5, 10 ** 6), 20_000))

    def fresh(n):
        return [f"w{next(names)}" + ("." if rng.random() < rng.choice([0, 0.1]) else "") for _ in range(n)]

    shared = [fresh(rng.randint(10, 90)) for _ in range(12)]
    texts = []
    for _ in range(40):
        parts = [fresh(rng.randint(0, 60)) for _ in range(3)]
        for passage in rng.sample(shared, 2):
            low = rng.randint(0, len(passage) // 3)
            parts.insert(rng.randint(0, len(parts)), passage[low:])
        texts.append([word for part in parts for word in part])
    docs = documents(spark, ["".join(w + rng.choice([" "] * 15 + ["\n"]) for w in words) for words in texts])
    left = {r["doc_id"]: set(r["text"].split()) for r in drop_repeated_passages(docs).collect()}
    seen, checked = set(), 0
    for number, words in enumerate(texts):
        windows = [tuple(words[i:i + 20]) for i in range(len(words) - 19)]
        covered = {i + k for i, window in enumerate(windows) if window in seen for k in range(20)}
        seen.update(windows)
        removed = {i for i, word in enumerate(words) if word not in left[number]}
        assert removed <= covered
        for start in (i for i in covered if i - 1 not in covered):
            end = next(i for i in range(start, len(words) + 1) if i not in covered)
            # Two passages may touch, so a run counts only if one earlier document has it as a whole.
            whole = any(" ".join(words[start:end]) in " ".join(other) for other in texts[:number])
            if whole and end - start > 50:
                assert set(range(start + 16, end - 16)) <= removed
                checked += 1
    assert checked >= 5
