"""Token alignment against a plain version that looks at every pair of tokens; texts are made up for the test."""

import hashlib
import os
from collections import Counter

from tokenizers import Tokenizer

from tidemark.llm import token_alignment as T

TEXTS = ["The quick brown fox jumps over the lazy dog.", "Unübersichtlichkeit, überall; ça va?\n\n  Two  spaces\tand tabs ", None, "", " ", "a",
         "<|endoftext|> and <s> are plain text, <0x41> too", "emoji 👩‍👩‍👧 and 漢字かな", "antidisestablishmentarianism " * 40,
         "\x00 nul", "The quick brown fox jumps over the lazy dog.", "x" * 5000, "ﬁ ligature ½   no-break ▁ mark", "1234567890" * 30]


def brute(texts):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, T.BYTE_LEVEL), encoding="utf-8") as one, open(os.path.join(folder, T.PIECES), "rb") as two:
        pair = T.Pair(one.read(), two.read())
    found = []
    for text in texts:
        ranges = []
        if text:
            for spelling, (_, ids) in zip((pair.first_bytes, pair.second_bytes), pair.encode([text])):
                own, at = [], 0
                for i in ids.tolist():
                    own.append((at, at + int(spelling.sizes[i]), i))
                    at = own[-1][1]
                assert spelling.joined(ids).tobytes() == b" " + text.encode() or spelling is pair.second_bytes
                ranges.append(own if spelling.joined(ids).tobytes() == b" " + text.encode() else None)
        found.append(ranges if all(ranges) and ranges else ([], []))
    links = [[(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]] for a, b in found]
    count = Counter(p for own in links for p in own)
    highest = {}
    for (_, y), n in count.items():
        highest[y] = max(n, highest.get(y, 0))
    out = []
    for (a, b), own in zip(found, links):
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[",".join(str(x[2]) for x in side if p < x[1] <= q) for side in (a, b)] for p, q in zip([0, *cuts], cuts)]
        text = ";".join("|".join(g) for g in groups)
        out.append((len(a), len(b), len(groups), len(own), sum(count[p] == highest[p[1]] for p in own), sum(count[p] for p in own),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_equals_a_look_at_all_pairs(spark):
    docs = spark.createDataFrame([(i, t, "b") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string").repartition(3)
    rows = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in T.align(docs).collect()}
    assert [rows[i] for i in range(len(TEXTS))] == brute(TEXTS)
    assert rows[2] == rows[3] == (0, 0, 0, 0, 0, 0, "")


def test_first_ids_are_those_of_the_vocabulary_file():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, T.PIECES), "rb") as pieces, open(os.path.join(folder, T.BYTE_LEVEL), encoding="utf-8") as byte_level:
        pair = T.Pair(byte_level.read(), pieces.read())
    plain = Tokenizer.from_file(os.path.join(folder, T.BYTE_LEVEL))
    plain.encode_special_tokens = True
    texts = [t for t in TEXTS if t] + ["it's we'll DON'T", " \u3000 \x85 x", "٣٤ ⅷ ² a\u0301"]
    assert pair.encode(texts)[0][1].tolist() == [i for t in texts for i in plain.encode(" " + t, add_special_tokens=False).ids]


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert T.align(empty).collect() == []
    twice = T.align(spark.createDataFrame([(7, "same words"), (7, "same words"), (None, None)], empty.schema)).collect()
    once = T.align(spark.createDataFrame([(7, "same words")], empty.schema)).first()
    assert [r.count_sum for r in twice if r.doc_id == 7] == [2 * once.count_sum] * 2
    assert [r.n_a for r in twice if r.doc_id is None] == [0]


def test_runs_and_irregular_groups_cover_every_token():
    a, b = [1, 2, 3, 5, 9, 10, 11, 12, 20], [1, 2, 4, 5, 7, 9, 10, 11, 12, 13, 20]
    assert T.irregular_links(a, b) == ([2, 3, 3, 4, 4, 8, 8], [2, 2, 3, 4, 5, 9, 10], [0, 3, 5])
