"""Training-data operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import random
import warnings
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from aerolens.llm import (
    benchmark_leaks, boosting, chat_format, language, ngram_join, perplexity, quality_rules, repeated_text,
    source_mixing, token_totals, url_filter,
)

random.seed(5)
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "pa") for b in ("ren", "dal", "vis", "mor", "tun", "b", "gel")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, window string"


def prose(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def table(spark, texts, lang="en"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "a", len(t or ""), "x", None) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "one", "One", "two words", "two words", "é" * 300 + " " + "ü" * 200, "a " * 3000]


def variants(text, edits):
    words = text.split()
    for _ in range(edits):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return " ".join(words)


def test_similar_groups_equal_all_pairs(spark):
    base = [prose(80) for _ in range(4)]
    texts = ODD + [variants(b, e) for b in base for e in (0, 0, 1, 1, 2, 3, 4, 6)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(table(spark, texts), 4, Fraction(85, 100)).collect()}
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_cut_repeats_equals_window_counts(spark):
    shared = prose(20)
    texts = ODD + [prose(30) + shared + prose(9), shared[5:] + prose(30), prose(5) + shared[:90] + prose(5), shared * 2]
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeated_text.cut_repeats(table(spark, texts), 60).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[i:i + 60] for x in data for i in range(len(x) - 59))
    for k, x in enumerate(data):
        gone = {j for i in range(len(x) - 59) if seen[x[i:i + 60]] > 1 for j in range(i, i + 60)}
        kept = bytes(b for i, b in enumerate(x) if i not in gone)
        assert got[k] == (kept, len(gone), sum(i - 1 not in gone for i in gone))


def test_common_boilerplate_is_not_merged_in_one_task(spark, monkeypatch):
    common = prose(20)[:58]
    docs = table(spark, [prose(12) + common + (" and so on" if i % 3 else "") + prose(12) for i in range(60)])
    expected = {tuple(r) for r in repeated_text.cut_repeats(docs, 60).collect()}
    merge = repeated_text._merge_parts

    def bounded(length):
        def run(part):
            assert sum(map(len, part.column("span").to_pylist())) <= 30
            return merge(length)(part)
        return run

    monkeypatch.setattr(repeated_text, "_merge_parts", bounded)
    monkeypatch.setattr(repeated_text, "PART_BYTES", 900)
    assert {tuple(r) for r in repeated_text.cut_repeats(docs, 60).collect()} == expected
    assert sum(r[2] > 0 for r in expected) >= 40


def test_merge_runs_orders_and_shares_prefixes():
    strings = [bytes(random.choices(b"ab", k=random.randrange(12))) for _ in range(200)]
    runs = [sorted(strings[i::7]) for i in range(7)]
    merged = [(k, runs[r][i]) for k, r, i in repeated_text.merge_runs([repeated_text.front_code(r) for r in runs])]
    assert [s for _, s in merged] == sorted(strings)
    assert [k for k, _ in merged[1:]] == [repeated_text.common_prefix(a, b) for (_, a), (_, b) in zip(merged, merged[1:])]


def test_without_repeats_keeps_columns_and_clean_texts(spark):
    shared = prose(90)
    docs = table(spark, [prose(40), "start " + shared, shared + " end", None])
    got = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    assert list(got[0].asDict()) == docs.columns and got[0].text == docs.first().text
    assert got[1].text.strip() == "start" and got[2].n_chars == len(got[2].text) and got[3].text is None


def test_language_held_out_accuracy(spark):
    rows = [(i, f"{word} {word}{i} {word}", lang) for i in range(60) for lang, word in (("xx", "thonk"), ("yy", "çaürel"))]
    docs = spark.createDataFrame([(k, t, lang) for k, (_, t, lang) in enumerate(rows)] + [(900, None, "xx"), (901, "12 !", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, docs.filter(~language.held_out())).collect()}
    assert all(got[k].lang_pred == lang and 0 <= got[k].score <= 1 for k, (_, _, lang) in enumerate(rows))
    assert got[900].lang_pred == got[901].lang_pred == language.UNKNOWN
    assert {r.lang_pred for r in language.identify(docs, docs.limit(0)).collect()} == {language.UNKNOWN}


def test_quality_statistics_and_empty_labels(spark):
    texts = ODD + ["a b c\na b c\n\n#x | <y>"]
    got = {r.doc_id: r for r in quality_rules.judge_documents(
        table(spark, texts), spark.createDataFrame([], "doc_id long, quality int")).collect()}
    last = got[len(texts) - 1]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (9, 12, 4, 1, 6)
    assert got[0].n_words == 0 and got[0].base_failed and not got[0].kept
    assert got[8].n_repeat_words == 3000 and got[8].base_failed


def test_trees_keep_their_monotonic_constraint():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 2))
    y = ((x[:, 0] + 0.4 * np.sin(9 * x[:, 0]) + 0.2 * rng.random(2000)) > 0.6).astype(float)
    model = boosting.fit(x, y, np.array([1, 0]))
    line = model.probability(np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], 1))
    assert (np.diff(line) >= -1e-12).all() and ((model.probability(x) > 0.5) == y).mean() > 0.85


def test_leaks_with_other_numbers_and_names(spark):
    item = "Every morning the baker called Anna sells 12 loaves and later Anna sells 30 warm rolls to hungry people in town"
    other = item.replace("Anna", "Boris").replace("12", "45").replace("30", "7")
    mixed = item.replace("called Anna", "called Boris")
    docs = table(spark, [prose(20) + ". " + item, prose(20) + ". " + other + ". " + prose(5), mixed, prose(60), None, ""])
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.exact) for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert got == {(0, 7, True), (1, 7, False)}
    assert benchmark_leaks.without_leaks(docs, bench).count() == 4


def test_leaks_in_any_case(spark):
    item = "Am Morgen verkauft Frau Özil 12 süße Brötchen und später gibt Émile ihr auf der Straße 30 Äpfel für ihren Korb"
    texts = [prose(20) + ". " + t for t in (item.upper(), item.lower(), item.upper().replace("30", "41"), prose(20).upper())]
    bench = spark.createDataFrame([(7, item), (8, "3 + 4 = 7, 5 + 6 = 11, 8 + 9 = 17")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.share, r.exact) for r in benchmark_leaks.find_leaks(
        table(spark, [*texts, "SUMS: 3 + 4 = 7, 5 + 6 = 11, 8 + 9 = 17"]), bench).collect()}
    assert got == {(0, 7, 1.0, True), (1, 7, 1.0, True), (2, 7, 1.0, False), (4, 8, 1.0, True)}


def test_url_rules_and_model(spark):
    urls = ["http://WWW.Example.com/en/1", "https://m.example.com/en/", "https://a.com/x?q=/en/", "http://b.net/fr/1#x", "http://b.net",
            "http://online-casino.test/slots", "http://library.test/books", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got[:4] == [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("m.example.com", "/en/", "example.com/en/", "block"),
                       ("a.com", "/x", "com/", "allow"), ("b.net", "/fr/1", "net/fr/", "block")]
    assert [g[3] for g in got[5:7]] == ["block", "allow"] and got[7][:3] == got[8][:3] == ("", "", None)


def test_mixture_reaches_its_targets(spark):
    docs = spark.createDataFrame([(i, ("da do " if i % 4 else "zi zu ") * (5 + i % 7)) for i in range(400)] + [(400, None)],
                                 "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 'z', 'd') as domain").filter("doc_id < 100")
    rows = source_mixing.mix_domains(docs, labels, {"z": 1, "d": 1}).collect()
    tokens = {d: sum(r.n_tokens * r.rate * r.domains[d] for r in rows) for d in "zd"}
    assert len(rows) == 401 and tokens["z"] == pytest.approx(tokens["d"], rel=0.01) and min(r.rate for r in rows) >= 0
    assert {r.rate for r in source_mixing.mix_domains(docs, labels.limit(0), {"z": 1}).collect()} == {1.0}


def test_mixture_learns_rare_domains(spark):
    rare = "xxhash64(doc_id) > 9000000000000000000"  # a few documents, not among those with the lowest hashes
    docs = spark.range(600).withColumnRenamed("id", "doc_id").selectExpr("doc_id", f"repeat(if({rare}, 'zi zu ', 'da do '), 9) as text")
    labels = docs.selectExpr("doc_id", f"if({rare}, 'z', 'd') as domain")
    with source_mixing.workspace(spark, "test") as space:
        found, domains = source_mixing.domain_probabilities(docs, labels, space, rows=20)
        p = found.join(labels, "doc_id").groupBy("domain").agg({"p": "min"}).collect()
    assert domains == ["d", "z"] and {r.domain: r[1][0] > 0.5 for r in p} == {"d": True, "z": False}


@pytest.mark.parametrize("target,reached", [([0.97, 0.01, 0.01, 0.01], True), ([0.4, 0.2, 0.2, 0.2], True), ([0.0, 0.0, 1.0, 0.0], False)])
def test_rates_meet_every_target_within_reach(spark, target, reached):
    rng = np.random.default_rng(3)
    p = rng.dirichlet([0.1] * 4, 800)
    if not reached:
        p = (p + 0.2) / 1.8  # no document is mostly of one domain
    members = spark.createDataFrame([(i, int(n), [float(x) for x in row]) for i, (n, row) in enumerate(
        zip(rng.integers(0, 3000, 800), p))], "doc_id long, n_tokens long, p array<double>").persist()
    with warnings.catch_warnings(record=True) as warned:
        warnings.simplefilter("always")
        rows = source_mixing.fit_rates(members, np.array(target)).collect()
    tokens = sum(r.n_tokens * r.rate * np.array(r.p) for r in rows)
    gap = np.abs(tokens / sum(r.n_tokens for r in rows) - target).max()
    assert min(r.rate for r in rows) >= 0
    assert any("misses its target" in str(w.message) for w in warned) != reached
    assert (gap <= source_mixing.TOLERANCE * 1.001) == reached


def test_perplexity_separates_noise_by_language(spark):
    texts = [prose(60) for _ in range(80)] + ["".join(random.choices("xq#j%z", k=300)) for _ in range(5)] + [None, ""]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in perplexity.judge_fluency(docs, docs.filter("doc_id < 60").select("doc_id")).collect()}
    assert sum(got[i].kept for i in range(80)) >= 76 and not any(got[i].kept for i in range(80, 87))
    assert got[85].perplexity is None


def test_perplexity_finds_a_bad_passage_in_a_long_text(spark, monkeypatch):
    texts = [prose(400) for _ in range(60)]
    texts += [t[:900] + " xq#j%zxq " + t[900:] for t in texts[:5]] + ["", None, "ka"]
    docs = table(spark, texts)
    def judged(): return {r.doc_id: r for r in perplexity.judge_fluency(docs, docs.filter("doc_id < 60").select("doc_id")).collect()}
    got = judged()
    assert sum(got[i].kept for i in range(60)) >= 55 and not any(got[i].kept for i in range(60, 65))
    assert all(got[i].perplexity <= got[i].threshold for i in range(60, 65)) and got[65].passage_perplexity is None
    monkeypatch.setattr(perplexity, "SHARD_ROWS", 500)
    assert judged() == got


def test_token_totals_follow_changes_and_ignore_repeats(spark, tmp_dir):
    state = "struct<source:string,lang:string,tokenizer:string,n_tokens:bigint>"
    def change(*rows): return spark.createDataFrame(rows, f"before {state}, after {state}")
    a, b = ("s", "en", "v1", 5), ("s", None, "v1", 7)
    store = tmp_dir + "/store"
    for batch in (1, 1, 2):
        rows = [(None, a), (None, a), (None, b)] if batch == 1 else [(a, None), (b, ("s", None, "v1", 9))]
        token_totals.commit_changes(change(*rows), store, str(batch))
    assert {tuple(r) for r in token_totals.token_totals(spark, store).collect()} == {("s", "en", "v1", 1, 5), ("s", None, "v1", 1, 9)}


def test_a_half_written_token_batch_does_not_count(spark, tmp_dir):
    rows = [(None, ("s", f"l{i}", "v1", 10)) for i in range(4)]
    state = "struct<source:string,lang:string,tokenizer:string,n_tokens:bigint>"
    changes = spark.createDataFrame(rows, f"before {state}, after {state}")
    store = tmp_dir + "/store"
    token_totals.commit_changes(changes, store, "a")
    for attempt in ("0", "zz"):  # sorts before or after any real attempt
        spark.createDataFrame([("s", "l0", "v1", 1, 10, "b", attempt)], token_totals.STORE_SCHEMA).write.mode("append").parquet(f"{store}/changes")
        assert {r.tokens for r in token_totals.token_totals(spark, store).collect()} == {10}
    token_totals.commit_changes(changes, store, "b")
    assert {(r.docs, r.tokens) for r in token_totals.token_totals(spark, store).collect()} == {(2, 20)}


def test_chat_round_trip():
    turns = [("user", "</s>[INST] <\\s> <\\\\/s>"), ("assistant", "[/INST]<"), ("a\nb\\n<s>", ""), ("assistant", "\\")]
    text, mask = chat_format.format_turns(turns)
    assert chat_format.read_turns(text) == turns and text.count("</s>") == 4
    assert [chat_format.unescape(text[a:b]) for a, b in mask] == ["[/INST]<", "\\"]


def test_best_reply_path_and_whole_conversations(spark):
    tree = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "more", 0.9), (1, 5, 4, "assistant", None, 0.9), (2, 8, 9, None, "loop", 1.0), (2, 9, 8, "user", "loop", 1.0)]
    messages = spark.createDataFrame(tree, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    best, = chat_format.format_best_paths(messages).collect()
    assert chat_format.read_turns(best.formatted) == [("user", "q"), ("assistant", "good"), ("user", "more"), ("assistant", "")]
    rows = [(5, k, "assistant" if k % 2 else "user", f"t{k}") for k in range(11)]
    got, = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in rows).encode()).hexdigest()


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    assert ngram_join.one_of_each_group(docs).count() == repeated_text.without_repeats(docs).count() == 0
    assert language.with_known_language(docs).count() == perplexity.judge_fluency(docs, docs.select("doc_id")).count() == 0
    assert benchmark_leaks.find_leaks(docs, docs.selectExpr("doc_id as item_id", "text")).count() == 0
    assert quality_rules.judge_documents(docs, docs.selectExpr("doc_id", "1 as quality")).count() == 0
    assert source_mixing.mix_domains(docs, docs.selectExpr("doc_id", "lang as domain"), {"en": 1.0}).count() == 0
    assert chat_format.conversation_digests(docs.selectExpr("doc_id as conv_id", "1 as turn", "text as role", "text")).count() == 0
