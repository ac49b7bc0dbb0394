"""Token files, collocations and the filter audit against plain versions, on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from carbontally.config import run_dir
from carbontally.llm import collocations, filter_audit, token_files

KIND = "doc_id long, text string, lang string, n long, a string, word string, mask int, part string"
RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdé", k=RANDOM.randint(1, 4))) for _ in range(25)]


def prose(n):
    return "".join(RANDOM.choice(WORDS) + RANDOM.choice([" "] * 9 + [". ", "\n", ", B", "\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, null and repeated ids, null and empty texts, one very long text; extra columns with clashing names."""
    texts = [prose(RANDOM.randint(1, 400)) for _ in range(60)]
    texts += texts[:8] + [None, None, "", " \n", "!", "#1 It's <|endoftext|> J̌ ΣΣ ÉTÉ", prose(60_000), "long" * 300_000]
    out = [(i, t, RANDOM.choice(["en", "de", None])) for i, t in enumerate(texts)]
    out += [out[3], out[3], (None, texts[5], "en"), (None, texts[5], "de"), (7, texts[9], "en"), (None, None, None)]
    return [(*r, 1, "x", None, 2, "y") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, KIND).repartition(4)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files(spark, rows, docs, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "PART_BYTES", 100_000)
    path = run_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer)
    texts = [r[1] or "" for r in rows]
    ids = [x.ids + [1] for x in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]
    found = token_files.documents_in(spark, path).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (r[0], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for r, x in zip(rows, ids))
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is None, i))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    by_id = {r.doc_id: r.start for r in found}
    at = by_id[74]  # of the very long text
    assert rows[74][0] == 74 and token_files.ids_between(spark, path, at + 90_000, at + 90_500).tolist() == ids[74][90_000:90_500]
    everything = token_files.ids_between(spark, path, 0, 10**9)
    assert len(everything) == sum(map(len, ids)) and everything[by_id[0]:by_id[1]].tolist() == ids[0]


def test_grammar():
    for size, kinds in ((0, 1), (1, 1), (2, 1), (9, 1), (500, 2), (5000, 9), (70_000, 40_000)):
        ids = np.random.default_rng(size).integers(0, kinds, size).astype(np.uint32)
        segment = token_files.compress(ids)
        assert (token_files.expand(segment) == ids).all()
        for a, b in ((0, 1), (size // 3, size // 2), (size // 2, size), (size, size)):
            assert token_files.expand(segment, a, b).tolist() == ids[a:b].tolist()
    assert len(token_files.compress(np.tile(np.arange(50, dtype=np.uint32), 400))["symbols"]) < 3 * 2000


def test_other_tokenizers_are_refused(tokenizer):
    with open(os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        token_files.WordEncoder(f.read())


@pytest.mark.parametrize("size", [collocations.GROUP_SUFFIXES, 200])
def test_collocations(docs, rows, monkeypatch, size):
    """Also with prefixes that must be spread over several groups."""
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", size)
    count, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for part in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", part)
            n[lang] += len(words)
            for k in range(1, 5):
                count[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, f in count.items():
        longest = Counter()
        for p, a in f.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longest[p[i:i + k]] = max(longest[p[i:i + k]], a)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= 30 and 100 * longest[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:100])]
    assert len(want) > 100
    assert Counter(map(tuple, collocations.collocations(docs, most=100).collect())) == Counter(want)


def test_rare_phrases_stay_in_their_group(docs, monkeypatch):
    """Phrases that are too rare are dropped where they are counted, not sent on to be added up."""
    sent, grow = docs.sparkSession.sparkContext.accumulator(0), collocations.grow_subtrees

    def watched(*args):
        run = grow(*args)

        def counted(key, table):
            found = run(key, table)
            sent.add(found.num_rows)
            return found
        return counted

    monkeypatch.setattr(collocations, "grow_subtrees", watched)
    words = docs.sparkSession.createDataFrame([(" ".join(f"a b {i}{x}" for x in "cdefg") + " a b", "en") for i in range(10)], "text string, lang string")
    found = collocations.collocations(words).collect()
    assert [tuple(r) for r in found] == [("en", 1, "a b", 60, 60, 60, 170, 1_000_000)]
    assert sent.value == 1


@pytest.mark.parametrize("size", [filter_audit.RANGE_BYTES, 3000])
def test_filter_audit(spark, docs, rows, monkeypatch, size):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", size)
    first = defaultdict(lambda: (True, 0))
    for i, text, *_ in rows:
        first[text or ""] = min(first[text or ""], (i is None, i or 0))
    labels = [(i, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1, None])) for i in range(0, 70, 2)] + [(None, 1, 1), (4, 1, 0), (4, 1, 0)]
    good, toxic = ({x[0] for x in labels if x[k] == 1 and x[0] is not None} for k in (1, 2))
    failed = defaultdict(list)
    for i, text, lang, *_ in rows:
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        rules = (len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 bool(re.search(r"[#$%&*|]", t)), first[t] < (i is None, i or 0))
        failed[lang or ""].append(({x for x, bad in zip("ABCDE", rules) if bad}, i in good, i in toxic))
    want, shapley = {}, Counter()
    for part, found in failed.items():
        for order in map("".join, permutations("ABCDE")):
            left = found
            for k, x in enumerate(order):
                gone, early = [d for d in left if x in d[0]], [d for d in found if x in d[0] and d[0] & set(order[:k])]
                left = [d for d in left if x not in d[0]]
                shapley[part, x] += len(gone)
                want[part, order, k + 1] = (len(left), len(gone), len(early), sum(d[0] == {x} for d in found), sum(d[1] for d in gone), sum(d[2] for d in gone))
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert len(found) == len(want)


def test_trie():
    trie, texts = filter_audit.TextTrie(), ["".join(RANDOM.choices("ab", k=RANDOM.randint(0, 6))).encode() for _ in range(500)]
    terminals = [trie.insert(t, 1000 - i) for i, t in enumerate(texts)]
    for i, t in enumerate(texts):
        assert trie.least[terminals[i]] == min(1000 - k for k, x in enumerate(texts) if x == t)


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    path = run_dir(spark, "test-no-tokens")
    token_files.write_token_files(none, path, tokenizer)
    assert token_files.documents_in(spark, path).count() == 0 and len(token_files.ids_between(spark, path, 0, 9)) == 0
    assert collocations.collocations(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(none, labels).count() == 0
    assert filter_audit.audit_filters(docs, labels).where("good_lost + toxic_lost > 0").count() == 0
