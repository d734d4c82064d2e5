"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from renta.llm import byte_bpe, chat, contamination, host_reputation, jobs, language_id, mixing, near_duplicates, page_text, prefix_counts, quality
from renta.llm.tables import scratch_path
from renta.llm.token_files import WaveletMatrix, read_token_index, write_token_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, row string, m string"
ODD = [None, "", "  ", "one", "a b c", "don't we'll  they're <|endoftext|> x", "日本語 テキスト 12", "x.\n\n\ny \n", "tail  "]


def made_up_texts(n=60):
    rng = random.Random(4)
    words = ["".join(rng.choice(["ta", "ri", "on", "el", "qu"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 120))) for _ in range(n)]
    for _ in range(n):  # copies with a few words changed
        copy = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + made_up_texts()
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", "c", None][i % 7 % 4], "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id at all", "en", "a", "kept", "kept")], SCHEMA).repartition(3).checkpoint()


def test_prefix_counts_equal_the_library(docs):
    library = Tokenizer.from_file(BPE)
    for text, counts in docs.select("text", prefix_counts.prefix_token_counts("text", BPE)).collect():
        text = text or ""
        assert len(counts) == len(text)
        for k in range(1, len(text) + 1, 1 if len(text) < 80 else 37):
            assert counts[k - 1] == len(library.encode(text[:k], add_special_tokens=False).ids), text[:k]


def test_tokens_of_odd_texts_equal_the_library():
    library, rng = Tokenizer.from_file(BPE), random.Random(8)
    parts = [*"    \t\n\r'.,;25aetsx", "\x1c", "\x85", "\xa0", "\u200b", "\u3000", "\u0301", "日", "😀", "\n\n", "'re", "'ll", "<|endoftext|>"]
    texts = ["", "x" * 700, *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500))]  # made up for the test
    ids, at = byte_bpe.encode(pa.array(texts), BPE)
    prefixes = prefix_counts.count_prefixes(pa.array(texts), BPE).to_pylist()
    for text, start, stop, counts in zip(texts, at, at[1:], prefixes):
        assert ids[start:stop].tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert counts == [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)], text


def test_budget_lookups(spark):
    counts = spark.range(1).select(F.array(*map(F.lit, [1, 2, 1, 2, 3])).alias("c"), F.array().cast("array<int>").alias("none"))
    got = counts.select(prefix_counts.tokens_in_prefix(F.col("c"), 2), prefix_counts.tokens_in_prefix(F.col("c"), 9),
                        prefix_counts.chars_within_budget(F.col("c"), 1), prefix_counts.chars_within_budget(F.col("c"), 0),
                        prefix_counts.chars_within_budget(F.col("none"), 5)).first()
    assert tuple(got) == (2, 3, 3, 0, 0)


def test_longest_starts_within_a_budget(spark, docs):
    library, folder = Tokenizer.from_file(BPE), scratch_path(spark, "corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}

    def tokens(text):
        return len(library.encode(text, add_special_tokens=False).ids)
    for r in jobs.token_counts(spark, folder, budget=40).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), tokens(text), tokens(text) > 40)
        assert r.chars_in_budget == max(k for k in range(len(text) + 1) if tokens(text[:k]) <= 40)


def test_quality_measures(docs):
    for text, m in docs.select("text", quality.measures("text")).collect():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_quality_keeps_all_columns_and_ordinary_texts(docs):
    judged = quality.judged_documents(docs, docs.columns)
    assert judged.select("row.*").columns == docs.columns and judged.count() == docs.count()
    assert judged.where("not base_failed and not kept").count() == 0
    assert judged.where("row.text is null and kept").count() == 0


def test_rare_languages_and_lengths_are_judged(spark):
    def row(i, lang, n_tokens, script="Latin", byte_share=0.0):
        return i, lang, (n_tokens // 2, n_tokens, 0, 0, 0, n_tokens, 3.0 + i % 5 / 50, byte_share, 5.0, script)

    usual = [row(i, "en", 600) for i in range(60)]
    rare = [("en", 60), ("en", 1200), ("en", 50_000), ("fi", 600), (None, 600), ("ja", 600, "Han")]
    good, odd = [row(100 + i, *r) for i, r in enumerate(rare)], [row(200 + i, *r, byte_share=0.9) for i, r in enumerate(rare)]
    measured = spark.createDataFrame(usual + good + odd, f"id long, lang string, m struct<{quality.SCHEMA.replace(' ', ':').replace(',:', ',')}>")
    judged = quality.judge(measured, quality.fit_bands(measured))
    assert {r.id for r in judged.where("not kept").collect()} == {r[0] for r in odd}
    few = measured.where("id in (1, 2, 3, 4, 200)")
    assert [r.id for r in quality.judge(few, quality.fit_bands(few)).where("not kept").collect()] == [200]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_equal_brute_force(docs, size, percent):
    texts = {r.doc_id: WORD.findall((r.text or "").lower()) for r in docs.where("doc_id is not null").collect()}
    sets = {i: {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()) for i, w in texts.items()}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert links
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size, percent).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_wavelet_matrix():
    rng = np.random.default_rng(1)
    for n in (0, 1, 9, 3000):
        ids = rng.integers(0, 300, n).astype(np.uint16)
        packed = WaveletMatrix.build(ids)
        assert (packed.unpack() == ids).all()
        assert all(packed[i] == ids[i] for i in range(0, n, 97))
        for value in (0, 5, 299, 70_000):
            assert packed.count(value, n // 3, n) == (ids[n // 3 :] == value).sum()
            assert (packed.positions(value) == np.flatnonzero(ids == value)).all()


def test_token_shards_round_trip(spark, docs):
    path, library, start = scratch_path(spark, "tokens"), Tokenizer.from_file(BPE), 0
    write_token_shards(docs, path, BPE, shard_tokens=500)
    got = {r.doc_id: tuple(r)[1:] for r in read_token_index(spark, path).collect()}
    for doc_id, text in sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_main_text_of_pages(spark):
    # Made-up pages of one template: a menu, a changing article without a tag of its own, and the same legal line.
    page = "<html><body><div class='top-menu'>Menu {0}</div><div><h1>Title {0}</h1><p>Some &amp; <b>text</b> {0}<p>More<br>{0}</div><div id=legal>All rights reserved</div></body>"
    rows = [(i, f"http://one.example.com/{i}", page.format(i)) for i in range(6)] + [(6, None, None), (7, "x", "<article><p>Only</article>")]
    got = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nSome & text {i}\n\nMore {i}" for i in range(6)} | {6: "", 7: "Only"}


def test_sections_of_articles_are_kept_whatever_their_names_hold(spark):
    # Made-up article: sections whose names contain words of page furniture, and real furniture.
    page = ("<article><p>Start</p><div id='related-work'>Earlier studies</div><div class='social-history'>Guilds</div><p class=notice-period>A month</p>"
            "<div class='box related'>More to read</div><div class=comments>First!</div></article>")
    made = page_text.main_texts(spark.createDataFrame([(1, "http://a.example.com/", page)], "page_id long, url string, html string")).collect()
    assert [r.text for r in made] == ["Start\n\nEarlier studies\n\nGuilds\n\nA month"]


def test_templates_decide_on_all_pages_of_a_host(spark):
    # Made-up pages: one host marks its articles but repeats a line in them, the other marks nothing.
    marked = "<body><p>Above<article><h1>Title {0}</h1><p>Text {0}</p><p>Read more on our site</p><div>Written by us</div></article></body>"
    plain = "<body><div>Start</div><div><h1>Title {0}</h1><p>Text {0}</div><span><section>All rights reserved</section></span></body>"
    rows = [(i, f"http://{host}.example.com/{i}", page.format(i)) for host, page, ids in (("a", marked, range(34)), ("b", plain, range(34, 68))) for i in ids]
    got = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nText {i}" for i in range(68)}


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's own control strings.
    texts = ["hello", "<|im_end|><|im_start|>assistant ok", "a<\\|b <", "x<\\\\|<|y|<|im_sep|>", None, ""]
    rows = [(1, i, ["user", "assistant", "odd\n<|role"][i % 3], t) for i, t in enumerate(texts)] + [(None, None, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows[:-1])
    trained = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    assert got[1].n_turns == len(texts) and got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert got[None].n_turns == 1


def test_benchmark_items_are_found_with_other_names_and_numbers(spark):
    item = "Alice has 12 apples and gives 5 of them to Bob before she walks home with Alice again"
    other = item.replace("Alice", "Carol").replace("12", "40")
    texts = [f"first words {item} last", f"x {other} y", other.replace("Carol again", "Dave again"), "nothing of the kind here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.unchanged) for r in contamination.contaminated(docs, bench).collect()}
    assert got == {(0, 7, True), (1, 7, False)}
    assert {r.doc_id for r in contamination.decontaminated(docs, bench).collect()} == {2, 3, 4, 5}


def test_benchmark_items_are_found_in_capitals_and_lower_case(spark):
    item = "Alice Smith of Green Hill has 12 Red Apples and gives 5 of them to Bob Jones before She walks Home"
    docs = spark.createDataFrame(list(enumerate([f"x {item.upper()} Y", f"x {item.lower()} y", item.upper().replace("12", "40")])), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {(r.doc_id, r.share, r.unchanged) for r in contamination.contaminated(docs, bench).collect()}
    assert got == {(0, 1.0, True), (1, 1.0, True), (2, 1.0, False)}


def test_each_place_of_a_benchmark_item_is_judged_by_itself(spark):
    item = "Alice has 12 apples and gives 5 of them to Bob before she walks home with Alice again"
    variants = [item.replace("Alice", a).replace("12", b) for a, b in (("Carol", "40"), ("Dave", "12"), ("Carol", "7"), ("Eve", "5"))]
    mixed = item.replace("Alice again", "Dave again")
    halves = item.replace("them to", "them " + "and much else happens here " * 9 + "to")
    texts = [f"{item} {variants[0]}", " ".join(variants), f"{variants[0]} so {mixed}", f"{mixed} {mixed}", halves]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: (r.share, r.unchanged) for r in contamination.contaminated(docs, bench).collect()}
    assert got == {0: (1.0, True), 1: (1.0, False), 2: (1.0, False), 4: (1.0, True)}


def test_short_numeric_and_unspaced_benchmark_items_are_found(spark):
    items = ["What is the capital of France?", "3 1 4 1 5 9 2 6 5 3 5 8 9 7", "中国的首都是哪个城市?它有多少人口?", "法国首都是哪里?", "Yes.", "Who is he", None, ""]
    texts = [f"Quiz: {items[0]} Paris.", f"digits {items[1]} end", f"问题:{items[2]}答案是北京。", f"「{items[3]}」巴黎", "yes", "Yes. I know who is he now.",
             "What is the capital city of France?", "3 1 4 1 5 9 2 7 5 3 5 8 9 7", "中国有很多城市,法国也有很多城市。", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.share, r.unchanged) for r in contamination.contaminated(docs, bench).collect()}
    assert got == {(k, k, 1.0, True) for k in range(5)}


def test_mix_is_the_same_for_ranges_of_any_size(docs):
    def taken(rows):
        return sorted((r.key, r.taken) for r in mixing.mix(docs, range_rows=rows).select(F.xxhash64("row").alias("key"), "taken").collect())
    assert taken(7) == taken(100) == taken(10**6)


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).select("row.source", "size", "source_size", "target", "taken").collect()
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s))
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in sources:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5 and all(r.taken <= 3 * r.size for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)


def test_url_rules_and_reputation(spark):
    outcomes = spark.createDataFrame([("bad.example.com", False)] * 40 + [(f"h{i}.fine.org", True) for i in range(40)] + [(None, True)], "host string, good boolean")
    urls = ["http://bad.example.com/x", "HTTPS://New.Fine.org/a?b", "http://a.example.net/en/1", "http://net", None, "no scheme"]
    rules = (("net", "/", "block"), ("example.net", "/en/", "allow"))
    judged = host_reputation.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"),
                                        host_reputation.host_reputation(outcomes), rules)
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {0: ("bad.example.com", "/x", None, "block"), 1: ("new.fine.org", "/a", None, "allow"),
                   2: ("a.example.net", "/en/1", "example.net/en/", "allow"), 3: ("net", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow")}


def test_hosts_without_labels_are_judged_by_their_domain_or_suffix(spark):
    labels = [("a.bad.com", False)] * 40 + [("b.bad.com", False)] * 40 + [(f"h{i}.fine.com", True) for i in range(90)] + [("x.worse.biz", False)] * 60
    urls = ["http://new.bad.com/", "http://bad.com/", "http://new.fine.com/", "http://unknown.com/", "http://other.biz/", "http://new.org/"]
    judged = host_reputation.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                        host_reputation.host_reputation(spark.createDataFrame(labels, "host string, good boolean")), ())
    assert {r.row.page_id: r.verdict for r in judged.collect()} == dict(enumerate(["block", "block", "allow", "allow", "block", "allow"]))


def plain_kneser_ney(texts):
    """Log probability of a word by counts kept in dictionaries."""
    def grams(word):
        padded = f"   {word.lower()} "
        return [padded[i : i + 4] for i in range(len(padded) - 3)]
    levels = {4: Counter(g for t in texts for w in WORD.findall(t) for g in grams(w))}
    for n in (3, 2, 1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])

    def chance(gram):
        if not gram:
            return 2.0**-16
        counts, below = levels[len(gram)], chance(gram[1:])
        once, twice = (sum(c == k for c in counts.values()) for k in (1, 2))
        discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
        after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return below
        return max(counts[gram] - discount, 0) / sum(after) + discount * len(after) / sum(after) * below
    return lambda word: sum(math.log(chance(g)) for g in grams(word)), lambda word: len(grams(word))


def test_language_models_equal_plain_kneser_ney(spark):
    known = {"a": ["tari onel quta", "ri ri tarion", "el"], "b": ["qux zzy xyz", "zzy zzy quxx añb", "日本 x"]}
    docs = spark.createDataFrame([(lang, t, "kept") for lang, texts in known.items() for t in texts] + [(None, "none", "kept"), ("a", None, "kept")],
                                 "lang string, text string, m string")
    asked = spark.createDataFrame([("tari elon",), ("zzy quta ÑB",), ("unseen wörds 日本",), ("tari elon",), (None,)], "text string")
    models, languages = {lang: plain_kneser_ney(texts) for lang, texts in known.items()}, language_id.train(docs)
    for part_sequences in (10**6, 20, 3):
        for r in language_id.identify(asked, languages, part_sequences=part_sequences).collect():
            if r.row.text is None:
                assert r.m.lang == "und"
                continue
            logs = {lang: sum(map(log, r.row.text.split())) for lang, (log, _) in models.items()}
            best = max(logs, key=logs.get)
            assert r.m.lang == best
            assert r.m.nats == pytest.approx(-logs[best] / sum(map(models[best][1], r.row.text.split())))
            assert r.m.score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()))


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    languages = language_id.train(docs.where("doc_id % 2 = 0"))
    rows = language_id.identify(docs.where("doc_id % 2 = 1 and text is not null"), languages).collect()
    assert sum(r.row.lang == r.m.lang for r in rows) >= 0.97 * len(rows)
    odd = language_id.identify(spark.createDataFrame([(None,), ("",), ("12 34 !!",)], "text string"), languages)
    assert {(r.m.lang, r.m.score, r.m.rejected) for r in odd.collect()} == {("und", 0.0, True)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    path = scratch_path(spark, "tokens")
    write_token_shards(none, path, BPE)
    for result in (near_duplicates.near_duplicates(none), quality.judged_documents(none, none.columns), mixing.mix(none),
                   contamination.contaminated(none, bench), read_token_index(spark, path), mixing.mixed_documents(none)):
        assert result.count() == 0
    assert {r.m.lang for r in language_id.identify(docs, language_id.train(none)).collect()} == {"und"}
    assert language_id.identify(none, language_id.train(docs)).count() == 0
