import math
import random
import re
import tracemalloc

import pyarrow as pa

from tests.llm.conftest import ODD_TEXTS
from wattlake.llm import language

# Made-up prose: each language draws its words from its own syllables.
SYLLABLES = {"aa": ["the", "ing", "ha", "er", "th"], "bb": ["sch", "ung", "ver", "ein", "ü"],
             "cc": ["que", "ción", "ado", "ll", "ñ"]}


def prose(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


def labelled(draw, count, words=60):
    return [(prose(draw, lang, words), lang, None) for lang in SYLLABLES for _ in range(count)]


def test_held_out_texts_are_recognised(spark, documents):
    draw = random.Random(1)
    profiles = language.learn_profiles(documents(labelled(draw, 30)))
    unseen = labelled(draw, 30, words=20)
    rows = language.identify_languages(documents([t for t, _, _ in unseen]), profiles).collect()
    right = sum(r["lang_pred"] == unseen[r["doc_id"]][1] for r in rows)
    assert right >= 0.97 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_shares_of_mixed_documents(spark, documents):
    draw = random.Random(2)
    profiles = language.learn_profiles(documents(labelled(draw, 30)))
    mixed = prose(draw, "aa", 150) + "\n" + prose(draw, "bb", 50)
    pure = prose(draw, "cc", 100)
    first, second = language.identify_languages(documents([mixed, pure]), profiles).orderBy("doc_id").collect()
    assert first["languages"] == ["aa", "bb"] and abs(first["shares"][0] - 0.75) < 0.08
    assert second["languages"] == ["cc"] and second["score"] == 1


def test_odd_rows_do_not_depend_on_their_neighbours(spark, documents):
    profiles = language.learn_profiles(documents(labelled(random.Random(3), 10) + [(None, "aa", None), ("x", None, None)]))
    docs = documents(ODD_TEXTS).selectExpr("*", "'x' AS lang_pred", "1 AS score")
    rows = {r["doc_id"]: r for r in language.identify_languages(docs.union(docs), profiles).collect()}
    assert [rows[i]["lang_pred"] for i in (0, 1, 2, 3, 6, 7)] == ["und"] * 6
    assert rows[4]["lang_pred"] != "und" and len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        alone = language.identify_languages(documents([text], first_id=i), profiles).first()
        assert alone["lang_pred"] == rows[i]["lang_pred"] and abs(alone["score"] - rows[i]["score"]) < 1e-6


def test_only_letters_count(spark, documents):
    profiles = language.learn_profiles(documents(labelled(random.Random(5), 10)))
    signs = ["— … “ ”", "€ 100", "😀👍🏽", "\u00a0\u3000", "١٢٣ ½", "\u0301", "12:30 + 4"]
    rows = language.identify_languages(documents(signs + ["“verschung” — 😀", "verschung"]), profiles).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:-2]] == ["und"] * len(signs)
    assert rows[-1]["lang_pred"] == "bb" and rows[-2]["shares"] == rows[-1]["shares"]


def slow_shares(text, profiles, chosen, steps):
    """Proportions of the chosen languages, one word and one step at a time."""
    def bucket(a, b, c):
        return max((((a << 16 | b << 8 | c) * 2654435761) % 2 ** 32) >> 16, 1)

    words = []
    data = text.encode() + b"  "
    for found in re.finditer(rb"[^ ]+", data):
        spots = range(found.start(), found.end() + 1)
        words.append([sum(float(profiles.log_probs[bucket(*data[i:i + 3]), k]) for i in spots if i + 2 < len(text.encode()))
                      for k in chosen])
    shares = [1 / len(chosen)] * len(chosen)
    for _ in range(steps):
        sums = [0.0] * len(chosen)
        for scores in words:
            joint = [s * math.exp(x - max(scores)) for s, x in zip(shares, scores)]
            sums = [a + j / sum(joint) for a, j in zip(sums, joint)]
        shares = [x / len(words) for x in sums]
    return shares


def test_shares_equal_a_slow_calculation(spark, documents):
    draw = random.Random(6)
    profiles = language.learn_profiles(documents(labelled(draw, 20)))
    text = prose(draw, "aa", 40) + " " + prose(draw, "cc", 25)
    row = language.identify_languages(documents([text]), profiles).first()
    expected = slow_shares(text, profiles, [profiles.languages.index(x) for x in row["languages"]], language.EM_STEPS)
    assert row["languages"] == ["aa", "cc"]
    assert all(abs(a - b) < 1e-3 for a, b in zip(row["shares"], expected))


def test_without_labels_or_documents(spark, documents):
    nothing = language.learn_profiles(documents([]))
    assert nothing.languages == []
    assert language.identify_languages(documents(["text"]), nothing).first()["lang_pred"] == "und"
    assert language.identify_languages(documents([]), nothing).count() == 0


def test_memory_does_not_grow_with_the_batch():
    text = prose(random.Random(7), "aa", 300)
    batch = pa.RecordBatch.from_pydict({"text": [text] * 4_000, "lang": ["aa"] * 4_000})
    tracemalloc.start()
    counted = list(language._count_trigrams(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 4 << 20 and peak < 50 << 20
    assert sum(counted[0].column("n").to_pylist()) == 4_000 * len(text.encode())
