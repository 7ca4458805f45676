"""The text operators on small rows, against plain brute-force versions.

All texts, addresses, numbers and chat turns are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
import xxhash

from storepulse.llm import (
    chat,
    fuzzy_groups,
    leaks,
    mixing,
    ngram_scores,
    personal_data,
    quality_model,
    queries,
    text_rules,
    tokens,
    url_rules,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(n))


def _docs(spark, texts, sources=None, extra=""):
    rows = [(i, t, "en", (sources or ["a"])[i % len(sources or ["a"])], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [_sentence(rng, rng.randrange(1, 120)) for _ in range(150)]
    return [*made, made[0], made[0], None, "", " \n\t", "one", "é\u00a0ü x\x1cy\x85z", _sentence(rng, 9000)]


# Mixing


def _targets(sizes: dict, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, capped = share * sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        heft = sum(weight[s] for s in free)
        rest = budget - sum(most * sizes[s] for s in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / heft for s in order}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_meets_every_budget(spark, texts):
    sources = ["b", "a", None, "é", "Z", "a", "a", "a"]
    docs = _docs(spark, texts, sources)
    rows = mixing.mixed_sizes(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or ""))
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    for source, target in _targets(sizes, (5, 2, 1), 1.5, 2).items():
        row = next(r for r in rows if r.source == source)
        assert row.target == pytest.approx(target) and row.source_size == sizes[source]
        assert taken[source] == pytest.approx(target, abs=0.51)
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(mixing.mixed_sizes(docs.repartition(5)).collect(), key=lambda r: r.doc_id)


def test_mixed_documents_hold_the_words_taken(spark, texts):
    docs = _docs(spark, texts, ["a", "b", "c"]).selectExpr("*", "'x' AS size", "'y' AS epoch", "'z' AS `cut_key`")
    rows = mixing.mix_documents(docs).collect()
    words = collections.Counter()
    for r in rows:
        words[r.doc_id] += len(WORD.findall(r.text or ""))
        assert r["size"] == "x" and r["cut_key"] == "z" and (texts[r.doc_id] or "").startswith(r.text or "")
        assert r.text is None or r.n_chars == len(r.text)
    assert words == collections.Counter({r.doc_id: r.taken for r in mixing.mixed_sizes(docs).collect() if r.taken or r.doc_id in words})


def test_repeated_rows_share_the_cut(spark):
    docs = spark.createDataFrame([(None, "a b c d", "en", "s", 7)] * 9 + [(1, "a b", "en", "t", 3)], DOCS)
    rows = mixing.mixed_sizes(docs, weights=(1,), share=0.5).collect()
    assert sum(r.taken for r in rows if r.source == "s") == pytest.approx(rows[0].target if rows[0].source == "s" else rows[-1].target, abs=9)


# URL rules


def _verdict(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h, p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[1] + best[2], best[3] if best else "allow"


def test_url_rules_match_brute_force(spark):
    rng = random.Random(1)
    hosts = ["net", "a.net", "b.a.net", "xa.net", "org", "É.org", "a-b.net", ""]
    paths = ["", "/", "/a", "/a/", "/a/b", "/a/b/c", "/ab", "/a\u00ff"]
    rules = list({(rng.choice(hosts[:-1]), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(25)}.items())
    rules = [(h, p, v) for (h, p), v in rules]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'A.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/a', '#x://y'])}" for _ in range(400)]
    urls += [None, "", "net/a", "://", "x://net/a\n/b", urls[0], urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").selectExpr("*", "'x' AS host", "'x' AS rule")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == _verdict(urls[r.page_id], rules), urls[r.page_id]


# Chats


def test_only_the_fullest_snapshots_are_rendered(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 3)
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"t{i}") for i in range(8)]
    logs = {
        1: turns[:2], 2: turns, 3: turns[:5], 4: turns, 5: [*turns[:2], (2, "user", "other")],
        6: [(0, None, None)], 7: [(0, None, None), (1, "user", "<|im_end|>")], 8: [(1, "assistant", "t1")], 9: [(None, "user", "x")],
    }
    rows = [(c, *t) for c, ts in logs.items() for t in ts]
    rows += rows[:4]  # repeated rows
    found = chat.render_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    whole = collections.defaultdict(str)
    for r in sorted(found, key=lambda r: (r.conv_id, r.part)):
        whole[r.conv_id] += r.text
    assert set(whole) == {2, 5, 7, 8, 9}
    assert whole[2] == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in turns)
    assert {r.conv_id: r.n_equal for r in found}[2] == 2
    assert whole[7] == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n<im_end><|im_end|>\n"


# Token counts


def test_token_counts_equal_whole_encodings(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    made = ["".join(rng.choice("ab 1'\n\t é,!\u00a0\u3000漢\x1c\x85<|>") for _ in range(rng.randrange(300))) for _ in range(60)]
    made += [None, "", "x <|endoftext|> y<|endoftext|>", "it's  don't ", "word " * 900, "q" * 3000]
    plain = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        model = f.read()
    expected = [len(plain.encode(t or "", add_special_tokens=False)) for t in made]
    monkeypatch.setattr(tokens, "BATCH_CHARS", 100)
    monkeypatch.setattr(tokens, "pieces", lambda text, limit, cut=tokens.pieces: cut(text, 20))
    assert tokens.count_batch(made, ".json", model) == expected
    monkeypatch.undo()
    rows = tokens.count_tokens(_docs(spark, made), path, limit=800).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == expected
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in made]
    assert [r.over_limit for r in rows] == [n > 800 for n in expected]


# Text rules


def _plain_stats(text):
    text = text or ""
    words = WORD.findall(text)
    windows = collections.defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_and_outliers(spark, texts):
    rng = random.Random(9)
    junk = " | ".join(_sentence(rng, 1) + "###" for _ in range(60))
    loop = " ".join(["again and again we say the very same thing"] * 6)
    odd = [*texts, junk, loop, "a b\na b\n \n \nc", "a a a a a a a a a", "x # $ % & | < > *"]
    rows = text_rules.judge_texts(_docs(spark, odd)).collect()
    assert len(rows) == len(odd)
    by_id = {r.doc_id: r for r in rows}
    for i, text in enumerate(odd):
        r = by_id[i]
        stats = _plain_stats(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == stats
        assert r.base_failed == (stats[0] < 20 or 100 * stats[4] > 30 * stats[0])
        assert not (r.base_failed and r.kept)
    assert not by_id[len(texts)].kept and not by_id[len(texts) + 1].kept
    clean = [by_id[i].kept for i in range(150) if not by_id[i].base_failed]
    assert sum(clean) == len(clean)


def test_a_third_of_junk_copies_is_rejected(spark):
    rng = random.Random(5)
    clean = [_sentence(rng, rng.randrange(40, 120)) for _ in range(200)]
    junk = " | ".join(_sentence(rng, 1) + "###" for _ in range(60))  # made up for the test
    rows = text_rules.judge_texts(_docs(spark, [*clean, *[junk] * 100])).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(200))


# Personal data


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _valid(kind, found):
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def test_fixed_patterns_are_found_around_anchors():
    rng = random.Random(2)
    parts = ["a@b.co", "@", ".", "x", "1", "23", "255", "300", "0.0.0.0", "+", " ", "-", "(", "4111 1111 1111 1111", "+49 30 123456", "é", "@c-d.e.f", "1.2.3.4.5.6.7.8", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        expected = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])]
        assert [s for s in personal_data.find_personal_data(text) if s[0] in PATTERNS] == expected, text


def test_address_parts_may_have_any_number_of_leading_zeros():
    text = "0" * 5000 + "1.2.3.0"
    assert personal_data.find_personal_data(text)[0] == ("ip", 0, len(text))


def test_secrets_are_masked_to_their_end():
    # All credentials here are made up for the test.
    signed, long = "eyJ0.a1-_" * 222 + "Zz", "p4" * 400
    cases = {
        f"token: {signed} end": ("secret", signed),
        "password: hunter2ab, then": ("secret", "hunter2ab"),
        '{"password":"a1!b&c."}': ("secret", "a1!b&c."),
        f"see https://joe:{long}@ex.org/x": ("login", f"joe:{long}"),
    }
    for text, (kind, value) in cases.items():
        start = text.index(value)
        assert (kind, start, start + len(value)) in personal_data.find_personal_data(text), text[:40]
    assert personal_data.find_personal_data("password: nothing to see here") == []


def test_cues_add_identifiers_and_masks_cover_them(spark):
    text = 'é mail me@ex.org or https://joe:pw1@ex.org/x\ntoken = "ab12cd34ef56ab78" IBAN DE89 3704 0044 0532 0130 00. secret: nothing to see here'
    found = {(k, text[s:e]) for k, s, e in personal_data.find_personal_data(text)}
    assert {("email", "me@ex.org"), ("login", "joe:pw1"), ("secret", "ab12cd34ef56ab78"), ("account", "DE89 3704 0044 0532 0130 00")} <= found
    docs = _docs(spark, [text, None, "", "plain"])
    masked = [r.text for r in personal_data.masked_documents(docs).orderBy("doc_id").collect()]
    assert masked[1:] == [None, "", "plain"]
    assert not any(value in masked[0] for _, value in found) and "secret: nothing to see here" in masked[0]
    spans = personal_data.personal_spans(docs).orderBy("doc_id").select(personal_data.span_text(personal_data.F.col("spans"))).collect()
    assert spans[1][0] == "" and spans[0][0].startswith("email:7:16,")


# Quality model


def test_quality_is_learned_and_held_out_rows_agree(spark):
    rng = random.Random(4)
    good = [_sentence(rng, 60) for _ in range(300)]
    bad = [" ".join(w + "%%" for w in _sentence(rng, 60).split()) for _ in range(150)]
    docs = _docs(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(450)] + [(451, None, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    rows = quality_model.score_documents(docs, labels).collect()
    assert len(rows) == 452 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 450]
    assert 50 < len(held) < 130 and all(r.predicted == (r.doc_id < 300) for r in held)
    kept = {r.doc_id for r in quality_model.good_documents(docs, labels).collect()}
    assert kept == {r.doc_id for r in rows if r.predicted}


def test_scores_without_labels_are_even(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.score for r in quality_model.score_documents(_docs(spark, ["a", None]), labels).collect()] == [0.5, 0.5]


# SimHash


def _plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_golay_keys_lose_no_link():
    rng = np.random.default_rng(0)
    for _ in range(2000):
        a = rng.integers(0, 1 << 63, dtype=np.uint64) * np.uint64(2)
        b = a
        for bit in rng.integers(0, 64, rng.integers(1, 3)):
            b ^= np.uint64(1) << np.uint64(bit)
        pairs = zip(fuzzy_groups.segment_keys(np.array([a])), fuzzy_groups.segment_keys(np.array([b])))
        assert any(x[0, 0] in y[0, : n[0]] for (x, _), (y, n) in pairs)


def test_near_duplicate_groups_match_brute_force(spark, texts):
    rng = random.Random(8)
    base = _sentence(rng, 400)
    near = [base.replace(f" w{k} ", f" V{k} ", 1) for k in range(60)]
    odd = [*near, *texts, "One TWO", "one two"]
    prints = [_plain_fingerprint(t) for t in odd]
    root = list(range(len(odd)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    rows = fuzzy_groups.near_duplicate_groups(_docs(spark, odd)).collect()
    assert len(rows) == len(odd)
    for r in rows:
        assert r.fingerprint % (1 << 64) == prints[r.doc_id] and r.component_id == root[r.doc_id]
    docs = _docs(spark, odd)
    kept = fuzzy_groups.one_per_group(docs.union(docs.limit(3))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root))


def test_long_chains_connect(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 800)], "a bigint, b bigint")
    assert {tuple(r) for r in fuzzy_groups.connected(links).collect()} == {(i, 0) for i in range(301)} | {(800, 800), (900, 800)}


# Benchmark leaks


def test_copied_and_paraphrased_passages_are_found(spark):
    rng = random.Random(6)
    items = [_sentence(rng, n, 5000) for n in (15, 25, 40, 58, 30, 20)]
    texts = [_sentence(rng, 200, 5000) for _ in range(80)]
    paraphrase = items[2].split()
    for k in range(0, 40, 7):
        paraphrase[k] = "changed"
    texts[3] += " " + items[0]
    texts[4] = f"{items[1].upper()}!! {texts[4]}"
    texts[5] = f"{texts[5]} {' '.join(paraphrase)} {texts[6]}"
    texts[7] = f"{texts[7]} {items[3]}***, {items[3]} {texts[8]}"
    texts[9] = " ".join(items[4].split()[:12])  # too little of it, and no answer
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, ""), (8, " . ")], "item_id bigint, text string")
    docs = _docs(spark, [*texts, None, ""])
    found = leaks.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 0), (4, 1), (5, 2), (7, 3)}
    clean = {r.doc_id for r in leaks.clean_documents(docs, benchmark).collect()}
    assert clean == set(range(82)) - {3, 4, 5, 7}
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_long_passages_are_found(spark):
    rng = random.Random(8)
    items = [_sentence(rng, n, 5000) for n in (100, 200, 400) * 4]
    texts = [_sentence(rng, 300, 5000) for _ in range(40)]
    for i, item in enumerate(items):
        texts[i] = f"{texts[i]} {item} {texts[i + 20]}"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = leaks.find_leaks(_docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.common) for r in found} == {(i, i, 1.0) for i in range(len(items))}


def test_only_a_given_answer_is_required(spark):
    rng = random.Random(4)
    body = _sentence(rng, 40, 5000)
    docs = _docs(spark, [f"{_sentence(rng, 90, 5000)} {body} {_sentence(rng, 90, 5000)}", _sentence(rng, 200, 5000)])
    rows = [(0, f"{body}. Seventeen.", None), (1, body, "seventeen"), (2, body, body[-20:])]
    benchmark = spark.createDataFrame(rows, "item_id bigint, text string, answer string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()} == {(0, 0), (0, 2)}
    found = leaks.find_leaks(docs, benchmark.drop("answer")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (0, 1), (0, 2)}


def test_common_subsequence_length():
    rng = random.Random(0)
    for _ in range(200):
        a, b = ([rng.choice([b"x", b"y", b"z"]) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert leaks.common_length(a, b) == best[-1][-1]


# Language model


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_match_brute_force(spark, texts, order, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BATCH_BYTES", 4000)
    split = [tuple(WORD.findall(t or "")) for t in texts]
    counts = collections.Counter(w[i : i + n] for w in split for n in range(1, order + 1) for i in range(len(w) - n + 1))
    corpus = sum(map(len, split))

    def value(gram):
        if len(gram) == 1:
            return counts[gram] / corpus
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= 2 else 0.4 * value(gram[1:])

    rows = ngram_scores.score_documents(_docs(spark, texts), order=order).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = split[r.doc_id]
        logs = [math.log(value(words[max(0, i + 1 - order) : i + 1])) for i in range(len(words))]
        assert r.n_words == len(words)
        assert r.score is None if not words else r.score == pytest.approx(sum(logs) / len(logs))


# Empty tables


def test_scrambled_common_pairs_score_below_fluent_text(spark, tmp_path):
    _docs(spark, ["a b y", *["a b x", "c b y"] * 30]).write.parquet(f"{tmp_path}/documents.parquet")
    scores = {r.doc_id: r.score for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert scores[0] < min(scores[1], scores[2])


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        mixing.mixed_sizes(docs), mixing.mix_documents(docs), text_rules.judge_texts(docs), personal_data.personal_spans(docs),
        personal_data.masked_documents(docs), quality_model.score_documents(docs, labels), fuzzy_groups.near_duplicate_groups(docs),
        fuzzy_groups.one_per_group(docs), leaks.find_leaks(docs, benchmark), leaks.clean_documents(docs, benchmark),
        ngram_scores.score_documents(docs), tokens.count_tokens(docs, path),
        chat.render_chats(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")),
        url_rules.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), spark.createDataFrame([("a", "/", "block")], "host string, path string, verdict string")),
    ):
        assert result.count() == 0


def test_stages_run_on_odd_tables(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    mixed = corpus_pipeline.run(spark, odd)
    assert set(docs.columns) < set(mixed.columns)
    ids = {r.doc_id for r in mixed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < docs.count()



def test_rows_without_a_clear_id_are_kept_by_their_text(spark):
    # Made-up texts: null and repeated ids that copy each other or a document with an id.
    a, b, c, d = ("one two three four", "red blue green pink", "sun moon star sky", "left right up down")
    rows = [(5, a), (None, a), (None, b), (None, b), (7, c), (7, c), (7, a), (8, d), (8, c)]
    kept = fuzzy_groups.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in kept)) == sorted([(5, a), (0, b), (7, c), (8, d)])


def test_training_rows_stay_bounded_when_ids_repeat(spark, monkeypatch):
    # Made-up documents: one id names many texts.
    seen = []
    monkeypatch.setattr(quality_model, "train", lambda rows: seen.extend(rows))
    wanted = next(i for i in range(9) if crc32(str(i).encode()) % 5)
    docs = spark.createDataFrame([(wanted, f"text {i % 4}") for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(wanted, 1)] * 3, "doc_id bigint, quality int")
    quality_model.fit(docs, labels, sample_rows=1)
    assert len(seen) == 1
    quality_model.fit(docs, labels, sample_rows=10)
    assert len(seen) == 5


def test_a_long_conversation_can_be_one_row(spark):
    # Made-up chat of 600 turns.
    turns = spark.createDataFrame([(1, t, "user", f"t{t}") for t in range(600)], "conv_id bigint, turn bigint, role string, text string")
    assert chat.render_chats(turns).count() == 2
    assert [r.text.count("<|im_start|>") for r in chat.render_chats(turns, part_turns=1000).collect()] == [600]
