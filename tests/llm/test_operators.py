"""Each operator against a plain version of itself, on small invented texts."""

import collections
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, jaccard, language, lines, mixing, passages, quality, secrets, tokens, urls
from ledgerlens.llm.words import word_hashes
from ledgerlens.session import work_dir

from .conftest import prose

SPACES = " \t\n\r\x0b\x0c"


def words_of(text):
    return [w for w in re.split(f"[{SPACES}]+", text or "") if w]


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_words_are_found_and_equal_words_hash_alike():
    texts = ["Ab cd  ef\tab", None, "", "  ", "x", "AB CD EF AB\x0b", "a\x1cb ü", "y" * 300_000 + " Ab"]
    found = word_hashes(pa.array(texts))
    assert [len(h) for h in found.each()] == [len(words_of(t)) for t in texts]
    assert found.hashes[0] == found.hashes[3] == found.hashes[-1] and (found.hashes[:4] == found.hashes[5:9]).all()


def test_tasks_and_queries_agree_on_the_members_left_out(spark):
    got = spark.range(500).select("id", jaccard.unseen_members(F.col("id"), 80).alias("unseen")).collect()
    assert {r.id: r.unseen for r in got} == {n: jaccard.unseen_members(n, 80) for n in range(500)}


def test_texts_that_share_a_key_keep_their_own_sets(spark):
    text = prose(1, 60)
    near = text.rsplit(" ", 1)[0] + " end"
    rows = spark.createDataFrame([(1, text), (1, prose(2, 60)), (2, near), (3, prose(3, 60))], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in jaccard.similar_documents(rows).collect()) == [(1, 1), (1, 1), (2, 1), (3, 3)]


@pytest.mark.parametrize("crowd", [256, 2])
def test_similar_documents_are_grouped_exactly(docs, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    monkeypatch.setattr(jaccard, "BLOCK", crowd)
    sets = {}
    for i, t in texts_of(docs).items():
        w = words_of("".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    rows = jaccard.similar_documents(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_links_grow_with_a_group_of_near_copies_not_with_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 20)
    base, count = list(range(1000)), {}
    for n in (100, 200):
        sets = spark.createDataFrame([(1, k, [*base[:k], 2000 + k, *base[k + 1:]]) for k in range(n)], "group long, class long, members array<long>")
        links = [(r.a, r.b) for r in jaccard.multiplied(sets, 80).collect()]
        reached, count[n] = {0}, len(links)
        for _ in range(n):
            reached |= {x for pair in links if reached & set(pair) for x in pair}
        assert reached == set(range(n))
    assert count[200] < 2.5 * count[100] and count[200] < 300


def test_secrets_have_their_places(spark):
    # Made-up credentials for this test.
    key, mixed = "AKIA" + "Q7" * 8, "aB3" * 9
    texts = [f"ü password: hunter2hunter2 {key} {'0af' * 12}", "token=short secret = 'longenough'", None, "token=secret: abcdefghij",
             f"user: bob and {mixed}", f"nothing here but {mixed}", f"{mixed} {'word ' * 200} user: bob", f"https://db.example.com/x user: bob {mixed}"]
    found = {r.doc_id: r.t for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
             .select("doc_id", secrets.spans_text(F.col("spans")).alias("t")).collect()}
    assert found[0] == "assign:2:26,access:27:47,hex:48:84"
    assert found[1] == "assign:12:32" and found[2] == found[3] == found[5] == found[6] == ""
    assert found[4] == "account:0:9,mixed:14:41" and found[7].startswith("endpoint:0:24,account:25:34,mixed:")


def test_parts_of_a_credential_are_linked_by_their_distance(spark):
    # Made-up credentials for this test.
    account, mixed = "user: bob", "aB3" * 9
    cases = [(at, gap) for at in (0, 10, 150, 399, 400, 777) for gap in (10, 260, 380, 400, 401, 700)]
    texts = [f"{'.' * at}{account}{'.' * (gap - len(account) - 1)} {mixed}" for at, gap in cases]
    found = {r.doc_id: len(r.spans) for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: 2 if gap <= secrets.SCOPE else 0 for i, (_, gap) in enumerate(cases)}


def test_quality_counts(docs):
    text = "a b c d e f g h i\n" * 3 + "#x & y\n \n \n"
    row = docs.limit(1).select(quality.quality(F.lit(text), None).alias("q")).first().q
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (30, 31, 2, 2, 27, True)
    verdicts = {r.doc_id: r.q for r in docs.select("doc_id", quality.quality(F.col("text"), None).alias("q")).collect()}
    assert verdicts[0].kept and not verdicts[16].kept and verdicts[16].n_words == 0 and verdicts[22].n_words == 30_000


def test_quality_counts_equal_plain_ones(spark, docs):
    odd = ["A b c d e f g h i a b c d e f g h i", "a b c d e f g h " * 3, "Same line\nsame line\nSame line\n\n\n", "<a|b> & $1 *#%", "ü\x0bü\tü " * 9]
    texts = texts_of(docs) | {1000 + i: t for i, t in enumerate(odd)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").select("doc_id", quality.quality(F.col("text"), None).alias("q"))
    for i, q in rows.collect():
        text, words = texts[i] or "", words_of(texts[i])
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert tuple(q)[:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
                                len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_model_tells_held_out_texts_apart(spark):
    rows = [(i, prose(i, 60, "abcdef" if i % 2 else "mnopqr")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    rows = docs.where("doc_id >= 200").select("doc_id", quality.quality(F.col("text"), model)["kept"].alias("kept")).collect()
    assert np.mean([r.kept == bool(r.doc_id % 2) for r in rows]) > 0.95


def test_language_of_held_out_texts(spark):
    rows = [(i, prose(i, 30, "abcdef" if i % 2 else "defghi"), "xx" if i % 2 else "yy") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", "yy"), (902, "abba", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200 or doc_id >= 900"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.predict_language(F.col("text"), model).alias("p")).collect()}
    assert np.mean([got[i].lang_pred == ("xx" if i % 2 else "yy") for i in range(200, 300)]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= p.score <= 1 for p in got.values())


def test_only_letters_have_a_language(spark):
    model = language.train(spark.createDataFrame([(i, "one two", "xx") for i in range(9)], "doc_id long, text string, lang string"))
    texts = ["½ ²", "Ⅷ 12", "½ one²", "寿司", None, "_ 7 !"]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", language.predict_language(F.col("t"), model)["lang_pred"]).collect()
    assert dict(got) == {0: "und", 1: "und", 2: "xx", 3: "xx", 4: "und", 5: "und"}
    assert language.word_counts("Aa½bb aa²") == {"aa": 2, "bb": 1}


def test_url_rules_and_terms(spark):
    cases = {"http://a.NET/x?y=http://b.org/fr/": ("a.net", "/x", "net/", "block"), "https://m.example.net/en/7#t": ("m.example.net", "/en/7", "example.net/en/", "allow"),
             "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"), "http://x.net?q": ("x.net", "", None, "allow"), "no url": ("", "", None, "allow"),
             None: ("", "", None, "allow"), "http://casino-win.org/": ("casino-win.org", "/", None, "block"), "http://freedom.org/free": ("freedom.org", "/free", None, "allow"),
             "http://free-bets.org/": ("free-bets.org", "/", None, "block"), "http://free-free.org/": ("free-free.org", "/", None, "allow")}
    url = F.col("url")
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select(url, urls.url_host(url).alias("h"), urls.url_path(url).alias("p"), urls.url_terms(url).alias("t"))
    rule = urls.rule_for(F.col("h"), F.col("p"))
    got = {r[0]: tuple(r[1:]) for r in rows.select("url", "h", "p", rule["rule"], F.coalesce(rule["verdict"], urls.vocabulary_verdict(F.col("t")))).collect()}
    assert got == cases


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    content = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    odd = [(100, "It's a.b, 'S Don't <|endoftext|> x"), (101, "ΑΣ ΟΔΟΣ. é K İ"), (102, "a\x1cb\x85c d\u3000e...\r\nz."), (None, "no id")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    files = tokens.write_token_files(rows, work_dir(spark, "tokens"), content, files=4, end=2)
    want = collections.Counter((r.doc_id, tuple(Tokenizer.from_str(content).encode(r.text or "", add_special_tokens=False).ids + [2])) for r in rows.collect())
    got = tokens.read_token_files(files).collect()
    assert collections.Counter((r.doc_id, tuple(r.ids)) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at and r.n_tokens == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += r.n_tokens
    order = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert order == sorted(order, key=lambda d: -1 if d is None else d)
    assert sorted(r.doc_id for r in tokens.read_token_files(files, wanted=[4, 101]).collect()) == [4, 101]


def test_damaged_token_file_is_noticed(spark, tmp_path):
    content = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    path = tokens.write_token_files(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), str(tmp_path), content, files=1).first().path
    data = bytearray(Path(path).read_bytes())
    data[9] ^= 1
    Path(path).write_bytes(data)
    with pytest.raises(ValueError):
        tokens.TokenFile(path).tokens(0)


def test_mix_meets_its_targets(spark):
    assert mixing.targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.0, 2.0) == {"a": 20.0, "b": pytest.approx(190 / 3), None: pytest.approx(380 / 3)}
    rows = spark.createDataFrame([(i, prose(i, 5 + i % 40), None if i % 9 == 0 else f"s{i % 3}") for i in range(900)], "doc_id long, text string, source string")
    mix = mixing.plan_mix(rows, (3, 1, 2), share=1.5, shards=5)
    taken = mix.taken.join(mix.sizes.select("key", "size", "target"), "key").collect()
    by_source = collections.defaultdict(float)
    for r in taken:
        by_source[r.source, r.target] += r.size
    assert len(by_source) == 4 and all(abs(n - goal) <= 10 for (_, goal), n in by_source.items())
    assert max(collections.Counter(r.key for r in taken).values()) <= 2
    sizes = collections.Counter(r.shard for r in taken)
    assert len(sizes) == 5 and max(sizes.values()) < 2 * min(sizes.values())
    again = mixing.plan_mix(rows, (3, 1, 2), share=1.5, shards=5).taken.collect()
    assert sorted((r.key, r.copy, r.shard) for r in again) == sorted((r.key, r.copy, r.shard) for r in taken)
    assert mixing.mix_documents(rows, (3, 1, 2), share=1.5).count() == len(taken)


def test_a_long_document_does_not_leave_the_mix_short(spark):
    rows = spark.createDataFrame([(i, "word " * (3000 if i == 640 else 10), "s") for i in range(641)], "doc_id long, text string, source string")
    for seed in range(3):
        mix = mixing.plan_mix(rows, (1,), share=0.3, seed=seed)
        assert mix.taken.join(mix.sizes, "key").agg(F.sum("size")).first()[0] == 2820


def test_lines_that_repeat_a_sign_are_similar(spark):
    rows = spark.createDataFrame([(1, "-" * 30), (2, "-" * 50), (3, "ha " * 13), (4, "ha " * 20)], "doc_id long, text string")
    assert {r.doc_id for r in lines.similar_lines(rows).collect() if r.kept} == {1, 3}


def test_columns_of_several_classes_move_each_row_once(spark):
    rows = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (3, 8), (3, 8), (4, 9)], "class long, band long")
    found = jaccard.columns_of_several(rows, "band")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in found.select("class", "band", "many").collect()) == [(2, 8, 3), (3, 8, 3), (3, 8, 3)]


def test_similar_lines_keep_one(spark):
    line = "the quick brown fox jumps over the lazy dog again and again and again"
    rows = spark.createDataFrame([(2, line + "\nshort\n\nabc"), (1, "other words entirely in this line\n" + line.replace("lazy", "hazy")), (3, "abc\nabd"), (4, None)], "doc_id long, text string")
    got = {(r.doc_id, r.line_no): r.kept for r in lines.similar_lines(rows).collect()}
    assert got == {(1, 0): True, (1, 1): True, (2, 0): False, (2, 1): True, (2, 3): True, (3, 0): False, (3, 1): True}


@pytest.mark.parametrize("crowd", [256, 4])
def test_similar_lines_equal_a_comparison_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    rng, texts = random.Random(1), [prose(k, 3 + k) for k in range(20)] + ["=" * 9, "", " ", "abcd"]
    for k in range(150):  # near copies, each with a few letters changed
        line = list(texts[k % 20])
        for at in rng.sample(range(len(line)), k % 5):
            line[at] = "x"
        texts.append("".join(line))
    texts.append("\n".join(texts[:5]))
    rows = [(i, n, line) for i, t in enumerate(texts) for n, line in enumerate(t.split("\n")) if words_of(line)]
    sets = [{line.lower()[k:k + 5] for k in range(len(line) - 4)} or {line} for _, _, line in rows]
    group = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b in range(a):
            if 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    kept = {min(r[:2] for r, g in zip(rows, group, strict=True) if g == own) for own in set(group)}
    got = lines.similar_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(rows) and {(r.doc_id, r.line_no) for r in got if r.kept} == kept


def test_passages_store_and_move_less_than_the_texts(spark):
    texts = spark.createDataFrame([(i, " ".join(f"{w}-{i}-of-a-long-word" for w in range(2000))) for i in range(50)], "doc_id long, text string")
    batch = texts.toArrow().combine_chunks().to_batches()[0]
    moved = next(passages.word_codes(iter([batch])))
    assert [len(c.as_py()) for c in moved["codes"]] == [2 * 2000] * 50
    before = set(Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).rglob("*"))
    assert not passages.repeated_passages(texts).count()
    stored = set(Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).rglob("*")) - before
    assert 0 < sum(f.stat().st_size for f in stored if f.is_file()) < 20 * 50 * 2000 * 2 / 43 + 50_000


def test_repeated_passages_are_found_whole(spark):
    shared = prose(1, 70)
    texts = [f"{prose(2, 30)} {shared} {prose(3, 90)}", f"{shared.upper()} {prose(4, 60)}", f"{prose(5, 200)} {' '.join(shared.split()[:45])}", None, ""]
    got = {(r.doc_id, r.start, r.end) for r in passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {(0, 30, 100), (1, 0, 70)}


def test_repeated_passages_are_found_whatever_sorts_between(spark):
    line = prose(1, 20)
    texts = [f"{prose(10 + i, 40)} {line} {prose(200 + i, 40)}" for i in range(100)]
    for k in range(0, 100, 10):  # ten pairs share 30 more words before the line
        own = prose(500 + k, 30)
        texts[k], texts[k + 5] = (f"{prose(600 + i, 10)} {own} {line} {prose(700 + i, 40)}" for i in (k, k + 5))
    got = {(r.doc_id, r.start, r.end) for r in passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {(k, 10, 60) for k in range(0, 100, 5)}


def test_benchmark_copies_survive_edits(spark):
    items = [(1, prose(1, 40)), (2, prose(2, 30)), (3, None), (4, ""), (5, "tiny item")]
    edited = " ".join("new" if i % 8 == 7 else w for i, w in enumerate(items[0][1].split()))
    texts = [f"{prose(10, 50)} {edited} {prose(11, 50)}", items[1][1], prose(12, 500), None, "", "a tiny item here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_copies(docs, benchmark).collect()}
    assert set(got) == {(0, 1), (1, 2)} and got[1, 2].score == 1 and 50 <= got[0, 1].start <= 52
    assert {r.doc_id for r in decontamination.without_benchmark_copies(docs, benchmark).collect()} == {2, 3, 4, 5}


def test_many_copies_of_a_benchmark_item_do_not_hide_each_other(spark):
    item = prose(1, 20)
    edited = " ".join("new" if i % 4 == 3 else w for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(i, f"{prose(10 + i, 30)} {edited} {prose(40 + i, 30)}") for i in range(12)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_benchmark_copies(docs, benchmark).collect()} == set(range(12))


def test_three_words_in_a_row_are_enough_to_align_a_benchmark_item(spark):
    words = prose(1, 16).split()
    edited = " ".join("new" if i + 1 in (3, 6, 9, 12, 16) else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(0, f"{prose(10, 30)} {edited} {prose(11, 30)}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    got = {r.doc_id: r.score for r in decontamination.find_benchmark_copies(docs, benchmark).collect()}
    assert got == {0: 9 / 16}


def test_texts_may_repeat_what_a_benchmark_item_repeats(monkeypatch):
    monkeypatch.setattr(decontamination, "MATCHES", 500)
    items = decontamination.index_items([1], ["0 " * 60])
    (copy,) = decontamination.copies(next(word_hashes(pa.array([f"{prose(1, 40)} {'0 ' * 900}"])).each()), items, 0.5)
    assert copy[:2] == (0, 1.0) and copy[2] >= 40
