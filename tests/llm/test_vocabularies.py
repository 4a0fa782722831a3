"""Token operators against the libraries' own encoders and plain loops, on rows made up for the tests."""

import hashlib
import os
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetscope.llm import alignment, bpe, pair_tree
from fleetscope.llm.slices import SPACE

FOLDER = os.environ["TOKENIZER_DIR"]
COPIED = "The same words, copied: naïve 日本語 text 😀."
TEXTS = [
    None, "", " ", "one", "two  spaces\n\n\tand more ", "don't we'll '", COPIED, COPIED, COPIED, "x" * 3000,
    "<|endoftext|>a<|endoftext|><|endo", "<s> </s> <unk> <0x41>", "▁under▁scores", "é é ﬁ 　 \xa0x\x00",
    "12 345,6 §§ ##\r\n" * 40, "the cat and the dog " * 20, "the cat",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns bear names that the operators use themselves; one row is repeated.
    rows = [(i, text, "x", b"k") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, groups string, text_key binary")


def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def test_merging_by_tree_equals_the_library(spark, docs):
    tokenizer = pair_tree.share_tokenizer(spark, f"{FOLDER}/byte_bpe_50k.json")
    rows = pair_tree.encode_and_decode(docs, tokenizer).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        ids = library().encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library().decode(ids, skip_special_tokens=False)
    assert pair_tree.encode_and_decode(docs.filter("doc_id < 0"), tokenizer).count() == 0


def test_the_leftmost_merge_of_lowest_rank_comes_first(monkeypatch):
    random = np.random.default_rng(3)
    for long_word in (5, 10_000):
        monkeypatch.setattr(pair_tree, "LONG_WORD", long_word)
        for _ in range(300):
            pairs = {(int(a), int(b)) for a, b in random.integers(0, 9, (12, 2))}
            merges = {pair: (rank, rank + 4) for rank, pair in enumerate(sorted(pairs, key=lambda p: (p[1], p[0])))}
            word = random.integers(0, 4, random.integers(0, 30)).tolist()
            plain = list(word)
            while found := [(merges[p][0], i) for i, p in enumerate(zip(plain, plain[1:])) if p in merges]:
                i = min(found)[1]
                plain[i:i + 2] = [merges[plain[i], plain[i + 1]][1]]
            assert pair_tree.merge_word(word, merges) == plain


def test_a_million_characters_of_any_white_space_are_encoded():
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as file:
        encoding = bpe._encoding(file.read())
    kinds = [c for c in map(chr, range(0x3001)) if bpe.re.fullmatch(f"[{SPACE}]", c)]
    assert len(kinds) == 25
    for kind in kinds:
        for text in (f"a{kind * 1_000_000}b", f"{kind * 1_000_000} b", f"\xa0{kind * 1_000_000}"):
            ids = np.frombuffer(bpe.encode_text(encoding, text), "<u4").tolist()
            assert encoding.decode_bytes(ids) == text.encode()
    mixed = "".join(kinds)
    for text in (f"a{mixed * 1000} b", f"{mixed * 1000}1", f"é{mixed * 1000}"):
        assert np.frombuffer(bpe.encode_text(encoding, text), "<u4").tolist() == library().encode(text).ids


def test_digests_are_those_of_the_ids_and_the_text(spark, docs):
    ranks = bpe.rank_file(spark, f"{FOLDER}/byte_bpe_50k.tiktoken")
    plain = library()
    plain.encode_special_tokens = True
    for row in bpe.token_digests(docs, ranks).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = np.array(plain.encode(text).ids, "<u4")
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def plain_alignment(text, first, second):
    """Tokens with their byte ranges, linked by comparing each of A with each of B."""
    if not text:
        return [], [], [], ""
    offsets = lambda tokens: [(i, sum(map(len, tokens[:k])), sum(map(len, tokens[:k + 1]))) for k, i in enumerate(ids)]
    ids = first.encode_ordinary(" " + text)
    a_bytes = [first.decode_single_token_bytes(i) for i in ids]
    a = offsets(a_bytes)
    ids = second.encode(text)
    b_bytes = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(ids, second.id_to_piece(ids))]
    b = offsets(b_bytes)
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], ""
    links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
    groups, start = [], 0
    for end in sorted({x[2] for x in a} & {y[2] for y in b}):
        groups.append("|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in (a, b)))
        start = end
    return a, b, links, ";".join(groups)


@pytest.mark.parametrize("common_pairs", [1_000_000, 5, 0])
def test_alignment_equals_a_plain_one(spark, docs, monkeypatch, common_pairs):
    import sentencepiece

    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    monkeypatch.setattr(alignment, "MOST_COPIED", 1)
    paths = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
    tokenizers = alignment.share_tokenizers(spark, *paths)
    with open(paths[0], "rb") as file:
        first = bpe._encoding(file.read())
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    plain = [plain_alignment(text, first, second) for text in TEXTS]
    held = Counter(pair for i, p in enumerate(plain) for pair in set(p[2]) for _ in range(1 + (i == 3)))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    rows = alignment.align_documents(spark, docs, tokenizers).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        a, b, links, groups = plain[row["doc_id"]]
        assert tuple(row)[1:] == (
            len(a), len(b), groups.count(";") + 1 if groups else 0, len(links),
            sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), groups), TEXTS[row["doc_id"]]
    assert plain[12][2] == [] and plain[11][2]
    assert alignment.alignment_digests(spark, docs.filter("doc_id < 0"), tokenizers).count() == 0


def test_a_merge_in_a_short_word_takes_few_steps():
    steps = 0

    def count(frame, event, arg):
        nonlocal steps
        steps += event == "line"
        return count

    # 32 equal bytes become one token in 31 merges.
    merges = {(i, i): (i, i + 1) for i in range(5)}
    tracer = sys.gettrace()
    sys.settrace(count)
    try:
        ids = pair_tree.merge_word([0] * 32, merges)
    finally:
        sys.settrace(tracer)
    assert ids == [5]
    # The first keys are made one by one.
    assert steps < 31 * 20 + 64
