"""Each corpus operator against a plain version of itself, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carbontally.llm import (
    decontamination, html_text, language, lines, mixing, near_duplicates, quality, repeated_bytes,
    substrings, suffix_order, tables, url_filter)

KIND = "doc_id long, text string, lang string, source string, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdeéf", k=RANDOM.randint(1, 7))) for _ in range(300)]


def prose(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, and odd rows: nulls,
    empty, repeated and very long texts, repeated and null ids."""
    passage, base = prose(90), [prose(30) for _ in range(8)]
    texts = ["\n".join(RANDOM.sample(base, 2) + [prose(25)]) for _ in range(20)]
    texts += [t.replace(" a", " b", 1) for t in texts[:6]] + texts[:3] + [f"{prose(9)} {passage} {prose(9)}" for _ in range(5)]
    texts += [None, "", "   \n\t", "!!!", "x", "a b c", "ab " * 400, prose(40_000), passage * 2]
    found = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, "k") for i, t in enumerate(texts)]
    return found + [found[0], found[0], (3, prose(50), None, None, None), (None, texts[1], None, "s1", None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, KIND).repartition(5)


def same(found, want):
    assert Counter(map(tuple, found.collect())) == Counter(want)


def order(i):
    return (i is None, i or 0)


def test_passages(rows, docs):
    first, want = {}, []
    words = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    for i, w in words:
        for s in range(len(w) - 12):
            first[tuple(w[s:s + 13])] = min(first.get(tuple(w[s:s + 13]), (True, 1)), order(i))
    for i, w in words:
        gone = {k for s in range(len(w) - 12) if first[tuple(w[s:s + 13])] < order(i) for k in range(s, s + 13)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    same(substrings.remove_repeated_passages(docs), want)


@pytest.mark.parametrize("crowd", [repeated_bytes.CROWD, 1])
def test_bytes(rows, docs, monkeypatch, crowd):
    """Also with all runs of shared anchors compared by hashes, as those of very common passages are."""
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 50_000)
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    count = Counter(t[s:s + 400] for _, t in texts for s in range(len(t) - 399))
    want = []
    for i, t in texts:
        steps = np.zeros(len(t) + 1, int)
        for s in range(len(t) - 399):
            if count[t[s:s + 400]] > 1:
                steps[s] += 1
                steps[s + 400] -= 1
        gone = np.cumsum(steps[:-1]) > 0
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want.append((i, len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone])))
    found = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in found) == Counter(want)


def test_near_duplicates(rows, docs):
    sets = []
    for i, t, *_ in rows:
        w = WORD.findall((t or "").lower())
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(lambda: None)
    for g, (i, _) in zip(group, sets):
        least[g] = i if least[g] is None else least[g] if i is None else min(i, least[g])
    same(near_duplicates.near_duplicates(docs), [(i, len(s), least[g]) for g, (i, s) in zip(group, sets)])
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 20").count() == 0 and kept.where("doc_id = 0").count() == 1


def test_near_duplicates_with_one_id(spark):
    """A text stays when another one with its id is a near duplicate."""
    text, other = prose(60), prose(60)
    docs = spark.createDataFrame([(1, text), (2, f"{text} end"), (2, other)], "doc_id int, text string")
    same(near_duplicates.one_of_each(docs), [(1, text), (2, other)])


def test_lines(spark, rows, docs):
    listed = sorted({(order(i), n, hash(t), frozenset(w)) for i, t, *_ in rows for n, line in enumerate((t or "").split("\n"))
                     if (w := re.findall(r"[^ \t\r]+", line))})
    gone = defaultdict(set)
    for k, (i, n, t, w) in enumerate(listed):
        if any(10 * len(w & v) >= 9 * len(w | v) for *_, v in listed[:k]):
            gone[i, t].add(n)
    want = []
    for i, t, *_ in rows:
        cut = gone.get((order(i), hash(t)))
        text = t if cut is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in cut)
        want += [(i, text)] if cut is None or text else []
    same(lines.remove_repeated_lines(docs).select("doc_id", "text"), want)


def test_short_lines(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nOne"), (2, "Two\n\nRead more"), (3, "Read more"), (4, "Read")], "doc_id long, text string")
    same(lines.remove_repeated_lines(docs), [(1, "Read more\n\nOne"), (2, "Two\n"), (4, "Read")])


def test_benchmark(spark, rows, docs):
    items = [(1, rows[5][1][:200]), (2, "x"), (3, None), (4, ""), (2, "x"), (5, prose(12)), (None, rows[7][1])]
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for i, t in items:
        w = word.findall((t or "").lower())
        for s in range(len(w) - min(10, len(w)) + 1) if w else []:
            windows[tuple(w[s:s + 10])].add(i)
    want = []
    for i, t, *_ in rows:
        w, hit, found = word.findall((t or "").lower()), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s:s + n]) in windows:
                    hit |= set(range(s, s + n))
                    found |= {str(x) for x in windows[tuple(w[s:s + n])] if x is not None}
        want.append((i, len(w), len(hit), ",".join(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_matches(docs, benchmark)
    same(found.select("doc_id", "n_words", "n_hit", F.array_join("items", ",")), want)
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not x[2] for x in want)


def test_benchmark_in_blocks(spark, docs, rows, monkeypatch):
    benchmark = spark.createDataFrame([(k, rows[k][1]) for k in range(6)], "item_id long, text string")
    columns = ("doc_id", "n_words", "n_hit", F.array_join("items", ","), "longest_match")
    want = [tuple(r) for r in decontamination.find_matches(docs, benchmark).select(*columns).collect()]
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    same(decontamination.find_matches(docs, benchmark).select(*columns), want)


def test_mix(docs, rows):
    found = mixing.mix_sources(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert len(found) == len(rows) and sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] + 1e-6 for s in size)
    words = F.sum(F.regexp_count("text", F.lit(mixing.WORD)))
    mixed = {r[0]: r[1] for r in mixing.mixed_documents(docs).groupBy("source").agg(words).collect()}
    assert all(abs(mixed[s] - taken[s]) <= 5 for s in mixed)


def test_quality(rows, docs):
    want = []
    for i, t, *_ in rows:
        t = t or ""
        w, seen, repeated = WORD.findall(t), set(), 0
        count = Counter(tuple(w[s:s + 8]) for s in range(len(w) - 7))
        hit = {k for s in range(len(w) - 7) if count[tuple(w[s:s + 8])] > 1 for k in range(s, s + 8)}
        for line in t.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), repeated, len(hit),
                     len(w) < 20 or 100 * len(hit) > 30 * len(w)))
    found = quality.quality_rules(docs)
    same(found.select(found.columns[:7]), want)
    assert found.where("kept and base_failed").count() == 0 and found.where("doc_id < 20 and not kept").count() == 0


def test_quality_bands_reject_noise_and_repetition():
    packer = quality.zstandard.ZstdCompressor(level=3)
    noise = np.random.default_rng(1).bytes(5000)
    assert not quality.compressed(memoryview(noise), packer)[1]
    assert not quality.compressed(memoryview(b"again " * 900), packer)[1]
    assert quality.compressed(memoryview(prose(900).encode()), packer)[1]


def test_quality_judges_the_end(spark):
    """Made-up prose with noise at its end or start is rejected, prose alone is kept."""
    text, noise = prose(2000).encode()[:4096].decode(errors="ignore"), "".join(map(chr, np.random.default_rng(1).integers(48, 123, 4000)))
    docs = spark.createDataFrame([(1, f"{text} {noise}"), (2, f"{noise} {text}"), (3, f"{text} {prose(700)}")], "doc_id long, text string")
    same(quality.quality_rules(docs).select("doc_id", "base_failed", "kept"), [(1, False, False), (2, False, False), (3, False, True)])
    assert [quality.chunk_starts(n) for n in (4095, 4096, 4097, 8192)] == [[], [0], [0, 1], [0, 4096]]


def test_language(spark):
    """Held-out accuracy on two made-up languages."""
    speak = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "er", "lo"]}
    make = lambda x: " ".join("".join(RANDOM.choices(speak[x], k=3)) for _ in range(40))
    kind = "text string, lang string, score int"
    known = spark.createDataFrame([(make(x), x, 1) for x in speak for _ in range(50)] + [(None, "aa", 1), ("x", None, 1)], kind)
    new = spark.createDataFrame([(make(x), x, 1) for x in speak for _ in range(50)], kind)
    assert language.identify(new, known).where("lang <> lang_pred or score not between 0 and 1").count() == 0
    odd = spark.createDataFrame([(None, "a", 1), ("", "b", 1), ("12 !", "c", 1)], kind)
    same(language.identify(odd, known).select("lang_pred", "score"), [("und", 0.0)] * 3)
    same(language.identify(odd, known.limit(0)).select("lang_pred"), [("und",)] * 3)


def test_language_with_many_copies(spark):
    """All different texts of a language are in its sample, however often one is repeated."""
    known = spark.range(60_000).selectExpr("if(id < 20, concat('text ', id), 'copy') as text", "'aa' as lang")
    sample = language.labelled_sample(known)["aa"].split(" ")
    assert Counter(sample) == Counter(["copy"] + ["text"] * 20 + [str(i) for i in range(20)])


def test_language_with_many_letters(spark):
    """Made-up languages of 300 letters each, beside one whose 60 letters are more common."""
    letters = {"aa": range(0x4E00, 0x4F2C), "bb": range(0x6000, 0x612C), "cc": range(0x430, 0x46C)}
    make = lambda x: " ".join("".join(map(chr, RANDOM.choices(letters[x], k=4))) for _ in range(40))
    known, new = (spark.createDataFrame([(make(x), x) for x in letters for _ in range(50)], "text string, lang string") for _ in range(2))
    assert language.identify(new, known).where("lang <> lang_pred").count() == 0


def test_language_model_is_small():
    """Every Python worker holds the model: it may take 30 bytes for each byte of its sample."""
    sample = prose(8000)
    model = language.Model({"aa": sample, "bb": sample[::-1]})
    held = sum(x.nbytes for x in vars(model).values() if isinstance(x, np.ndarray)) - model.letters.nbytes
    assert held < 30 * 2 * len(model.data(sample))


def test_small_batches(spark):
    """Long rows reach Python a few at a time, and the session's own bound is back afterwards."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    long_rows = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) as text")
    sizes = long_rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    with tables.small_batches(spark):
        counts = [r.n for r in sizes.collect()]
    assert sum(counts) == 40 and max(counts) <= tables.BATCH_BYTES // 1_000_000 + 1
    assert spark.conf.get(name) == before


def test_page_text(spark):
    html = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
        <div class="ad">Buy this today and save a lot of money.</div><article><h1>Caf&eacute; &amp; more</h1><p>One  two<br>three
        <p>No.</article><div id="comments"><p>I like this text a lot, thank you for it.</p></div><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, html, "old"), (2, None, None), (3, "", None), (None, "<p", None)], "page_id long, html string, text string")
    same(html_text.extract_text(pages), [(1, "Café & more One two three No.", 29), (2, "", 0), (3, "", 0), (None, "", 0)])


ARTICLE = """<h1>The river</h1><p>The river left its bed twice this spring, and both times the lower fields stood under water for a week.</p>
    <p>Nobody was hurt.</p><p>The council now wants to build a wall, which would cost more than all of the fields are worth.</p>"""
ARTICLE_TEXT = " ".join(re.sub("<[^>]*>", " ", ARTICLE).split())


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><article>%s</article>", "<html><head><meta charset=utf-8><div><article>%s</article></div>",
    '<body><div class="content-sidebar-wrap"><main class="content">%s</main><aside class="sidebar"><p>Most read</p></aside></div>',
    '<body><div class="page has-sidebar"><div class="entry-content">%s</div><div class="sidebar"><p>Most read</p></div></div>',
    '<body><form action="/"><div class="header"><a href="/">Home</a></div><article>%s</article></form>',
    '<body><main>%s</main><form><p>Get one letter from us each week.</p></form>',
    """<main>%s<ul><li><a href="/1">What the last flood did to the old mill and to its owner</a></li><li><a href="/2">Walls of the world</a></li>
    <li><a href="/3">How the dikes of the north were built by hand in a single winter</a></li></ul></main>"""])
def test_layouts_of_pages(spark, page):
    pages = spark.createDataFrame([(page % ARTICLE,)], "html string")
    assert html_text.extract_text(pages).first().text == ARTICLE_TEXT


def test_link_density_decides(spark):
    """Of two pages that differ in links alone, the linked blocks are menus."""
    rows = ["The harbour opens at six in the morning and closes when the last boat is back from the sea.",
            "Boats from other towns pay two coins a night, and they may stay for up to a week."]
    pages = spark.createDataFrame([("".join(f"<div>{x}</div>" for x in rows),), ("".join(f'<div><a href="/">{x}</a></div>' for x in rows),)], "html string")
    assert [r.text for r in html_text.extract_text(pages).collect()] == [" ".join(rows), ""]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_host_reputation_is_careful(spark):
    """Half of the made-up domains are mostly bad. Bounds hold for hosts whose true share is known."""
    pick, pages, truth = random.Random(5), [], {}
    for d in range(300):
        for h in range(pick.choice([1, 2, 5])):
            host = f"h{h}.d{d}.net"
            truth[host] = pick.betavariate(9, 1) if d % 2 else pick.betavariate(1, 9)
            pages += [(f"http://{host}/", pick.random() < truth[host]) for _ in range(pick.choice([1, 2, 6, 30]))]
    pages += [("http://one.lone.net/", True), ("http://two.lone.net/", None), ("http://new.net/", None), ("http://one.new.org/", True)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, bad boolean")
    found = {r.host: r for r in url_filter.host_reputation(rows, rows).collect()}
    assert all(found[h].bad_bound < url_filter.BAD_SHARE for h in ("one.lone.net", "two.lone.net", "new.net", "one.new.org"))
    assert sum(found[h].bad_bound <= share for h, share in truth.items()) > 0.93 * len(truth)
    blocked = [h for h, share in truth.items() if share > 0.8 and found[h].n == 30]
    assert blocked and all(found[h].bad_bound > url_filter.BAD_SHARE for h in blocked)
    assert url_filter.filter_urls(rows.limit(0), rows.limit(0)).count() == 0


def test_url_filter(spark):
    urls = ["https://A.example.org/es/1", "http://x.example.org/en/12?q", "http://x.org/a", "http://shop.fr.com/fr/", "http://u.com/de/1",
            "http://bad.net/1", "http://good.net/1", None, "no url", "http://new.net"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://{'bad' if i % 2 else 'good'}.net/{i}") for i in range(400)],
                                  "page_id long, url string")
    labels = spark.createDataFrame([(100 + i, bool(i % 2)) for i in range(400)] + [(None, True), (1, None)], "page_id long, bad boolean")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, labels).where("page_id < 100").collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(10)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block"),
        (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (found[0].host, found[1].path, found[8].host) == ("a.example.org", "/en/12", "")
    assert url_filter.filter_urls(pages, labels.limit(0)).where("rule is null and verdict = 'block'").count() == 0


def test_suffix_order():
    for _ in range(300):
        text = [RANDOM.randint(0, 2) for _ in range(RANDOM.randint(0, 30))]
        assert suffix_order.suffix_order(np.array(text, int)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], KIND)
    for made in (substrings.remove_repeated_passages(none), repeated_bytes.remove_repeated_bytes(none), near_duplicates.near_duplicates(none),
                 lines.remove_repeated_lines(none), decontamination.decontaminate(none, none.withColumn("item_id", F.lit(1))),
                 mixing.mix_sources(none), mixing.mixed_documents(none), quality.quality_rules(none)):
        assert made.count() == 0
    assert decontamination.decontaminate(docs, none.withColumn("item_id", F.lit(1))).count() == docs.count()


def test_many_rows_without_id(spark):
    """Thousands of null ids are as many documents; each text of its own stays whole."""
    passage = " ".join(f"w{i}" for i in range(100))
    rows = [(None, f"own {i} text {i * 7}") for i in range(6000)] + [(1, passage), (None, f"a {passage}"), (None, f"b {passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert substrings.remove_repeated_passages(docs).groupBy("n_removed").count().orderBy("n_removed").collect() == [(0, 6001), (100, 2)]
    repeated = repeated_bytes.remove_repeated_bytes(spark.createDataFrame([(i, t * (40 if len(t) < 99 else 9)) for i, t in rows], docs.schema))
    assert repeated.count() == len(rows) and repeated.where("n_removed > 0").count() == len(rows)


def test_near_duplicates_through_rows_without_id(spark):
    """A text without an id ties together two others that are less alike."""
    words = prose(60).split()
    docs = spark.createDataFrame([(i, " ".join(words[:60 - cut])) for i, cut in ((1, 0), (None, 10), (2, 20))], "doc_id long, text string")
    same(near_duplicates.near_duplicates(docs).select("doc_id", "component_id"), [(1, 1), (None, 1), (2, 1)])
