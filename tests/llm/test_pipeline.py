"""The stages of the corpus pipeline, one after the other, over a few documents made up for the test."""

import numpy as np

from fleetscope.llm import bpe, lines, mixing, near_duplicates, quality
from tests.llm.test_vocabularies import FOLDER

NOUNS = [a + b for a in ("river", "stone", "cloud", "garden", "letter", "window", "candle") for b in ("", "s", "side", "work", "like")]


def prose(seed: int, n: int) -> str:
    pick = np.random.default_rng(seed)
    return " ".join(f"the {pick.choice(NOUNS)} of {pick.choice(NOUNS)} and {pick.choice(NOUNS)}." for _ in range(n))


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    copied = prose(1, 30)
    texts = {
        0: copied, 1: copied, 2: copied.replace("river", "brook", 2), 3: prose(2, 30), 4: prose(3, 30),
        5: f"{prose(4, 30)}\n{prose(3, 30)}", 6: "too short", 7: "same words again and " * 40, 8: None}
    docs = spark.createDataFrame([(i, t, "web") for i, t in texts.items()], "doc_id long, text string, source string")
    ids = lambda df: sorted(r["doc_id"] for r in df.collect())
    good = quality.keep_good(docs)
    assert ids(good) == [0, 1, 2, 3, 4, 5]
    one = near_duplicates.keep_one_of_each(spark, good)
    assert ids(one) == [0, 3, 4, 5]
    fresh = lines.drop_repeats(one)
    left = {r["doc_id"]: r["text"] for r in fresh.collect()}
    assert all(left[i] == texts[i] for i in (0, 3, 4))
    assert len(prose(4, 30)) <= len(left[5]) < len(prose(4, 30)) + 20
    mixed = mixing.training_order(spark, fresh)
    assert set(ids(mixed)) <= {0, 3, 4, 5} and mixed.columns == docs.columns
    ranks = bpe.rank_file(spark, f"{FOLDER}/byte_bpe_50k.tiktoken")
    for row in bpe.encode_documents(mixed, ranks, "text").collect():
        assert bytes(row["decoded"]).decode() == row["text"] and len(row["token_ids"]) % 4 == 0
