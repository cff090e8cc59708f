"""The corpus operators against brute force and exact round trips, on small rows made up for the tests.

Every operator also meets null and empty texts, a very long one, repeated rows, an empty table and columns named like its own.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import (
    components,
    decontamination,
    fingerprints,
    katz,
    language_id,
    mixing,
    near_duplicates,
    pseudonyms,
    secret_scan,
    token_counts,
    url_filter,
)

SCHEMA = "doc_id long, text string, source string, size string, secrets string, n string"
ODD_TEXTS = [None, "", " \t\n", "a", "word " * 60_000, "x" * 300_000, "ß İ 日本語 🎉", "!!! 123"]


def frame(spark, texts, sources=None):
    """Documents with columns named like those that operators add."""
    sources = sources or ["web"] * len(texts)
    rows = [(i if i != 5 else None, t, s, "own", "own", "own") for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_rows(spark):
    docs = frame(spark, ODD_TEXTS)
    return docs.unionByName(docs.where("doc_id = 3"))


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    sources = [rng.choice(["a", "a", "a", "a", "b", None]) for _ in range(400)]
    docs = frame(spark, [" ".join("w" * rng.randint(0, 90)) for _ in sources], sources)
    rows = mixing.mix(docs, shard_words=2000).collect()
    assert len(rows) == 400 and sum(r["size"] for r in rows) > 10_000
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in ("a", "b", None)}
    level = {s: total * w / 6 for s, w in (("a", 1), ("b", 2), (None, 3))}
    full = {s for s in level if level[s] > 3 * sizes[s]}
    while full:
        left = total - sum(3 * sizes[s] for s in full)
        weights = {s: w for s, w in (("a", 1), ("b", 2), (None, 3)) if s not in full}
        level = {s: 3 * sizes[s] if s in full else left * weights[s] / sum(weights.values()) for s in level}
        if not (more := {s for s in level if level[s] > 3 * sizes[s] + 1e-6}):
            break
        full |= more
    for s, target in level.items():
        assert {round(r.target, 6) for r in rows if r.source == s} == {round(target, 6)}
        assert abs(sum(r.taken for r in rows if r.source == s) - target) <= 100


def test_mixed_texts_hold_the_words_taken(spark, odd_rows, no_rows):
    docs = frame(spark, [f"{i} b\nc  d" for i in range(90)], ["a"] * 60 + ["b"] * 30)
    mixed = mixing.mix(docs)
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    copies = mixing.mixed_texts(mixed).groupBy("doc_id").agg(F.collect_list("text").alias("texts")).collect()
    assert {r.doc_id: sum(len(t.split()) for t in r.texts) for r in copies} == {k: v for k, v in taken.items() if v}
    assert mixing.mix(odd_rows).count() == odd_rows.count() and mixing.mix(no_rows).count() == 0


def brute_spans(text, rules):
    found = []
    for i, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), i, m.end()))
    return sorted(found)


def test_secrets_match_a_full_scan(spark, odd_rows, no_rows):
    """All credentials here are made up."""
    texts = ["é🎉 Token = 'abcdef1' token: x token: token: abcdefg", "API_KEY=12345", "apikey : 1234567 " + "AKIA" + "B7" * 9,
             "ab12" * 7 + " " + "AB12" * 7, "AKIA1234", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 20, "passwd=secret=password=a"]
    got = secret_scan.find_secrets(frame(spark, texts)).orderBy("doc_id").collect()
    by_id = {r.doc_id: [(s.start, s.order, s.end) for s in r.secrets] for r in got}
    for i, text in enumerate(texts):
        assert by_id[i if i != 5 else None] == brute_spans(text, secret_scan.RULES)
    odd = secret_scan.find_secrets(odd_rows).collect()
    assert len(odd) == 9 and not any(r.secrets for r in odd) and secret_scan.find_secrets(no_rows).count() == 0


def test_trigram_queries_follow_the_expression():
    assert secret_scan.trigram_query("abcd") == ("and", ("abc", "bcd"))
    assert secret_scan.trigram_query("[0-9a-f]{24,}") is True
    assert secret_scan.trigrams_of(secret_scan.trigram_query("(?i)(tok|api_?key)x")) == {
        "tok", "okx", "api", "pi_", "i_k", "_ke", "key", "eyx", "pik", "ike"}


def test_search_finds_all_within_radius(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in values]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "fingerprint long")
    got = {(r.query, r.found) for r in fingerprints.search(df, df, 3).collect()}
    assert got == {(a, b) for a, x in zip(signed, values, strict=True) for b, y in zip(signed, values, strict=True) if (x ^ y).bit_count() <= 3}


def test_fingerprints_of_odd_texts(odd_rows, no_rows):
    keyed = odd_rows.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text")
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(keyed, ["key", "doc_id"]).collect()}
    assert len(got) == 8 and got[0] == got[1] == got[2] != got[3]
    assert fingerprints.fingerprints(no_rows, ["doc_id"]).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_sliced_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, k, False)) for k in rng.integers(0, 9, 130)], np.uint64)
    values = base[rng.integers(0, 40, 130)] ^ flips
    i, j = near_duplicates.near_pairs(values, radius)
    want = {(a, b) for a, b in combinations(range(130), 2) if int(values[a] ^ values[b]).bit_count() <= radius}
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == want


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    rng = random.Random(4)
    values = [1 << 62 | sum(1 << b for b in rng.sample(range(12), rng.randint(0, 12))) << rng.choice([0, 20]) for _ in range(120)]
    values = sorted(set(values))
    group = {v: v for v in values}
    for _ in values:
        group = {v: min(group[w] for w in values if (v ^ w).bit_count() <= 1) for v in values}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.component for r in near_duplicates.fingerprint_groups(df, 1).collect()}
    assert {v: got.get(v, v) for v in values} == group


def test_near_duplicates_of_odd_texts(spark, odd_rows, no_rows):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(odd_rows).collect()}
    assert got[0].component_id == got[1].component_id == got[2].component_id == 0 and got[0].fingerprint == 0
    kept = near_duplicates.deduplicate(odd_rows)
    assert kept.columns == odd_rows.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["0", "3", "4", "6", "7", "None"]
    assert near_duplicates.deduplicate(no_rows).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 0")
    member = url_filter.cascade(listed, universe)
    assert {r.key for r in universe.where(member(F.col("key"))).collect()} == {r.key for r in listed.collect()}
    nothing = url_filter.cascade(listed.limit(0), universe)
    assert universe.where(nothing(F.col("key"))).count() == 0
    with pytest.raises(ValueError):
        url_filter.cascade(listed, universe, most_bytes=64)


def test_longest_rule_decides(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/x/")]
    urls = ["http://A.org/x/1?q", "http://b.a.org/y", "http://ba.org/x/", "http://casino-win.com/", "http://a.org", None, "none", "http://"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, host string")
    listed = url_filter.unwanted_hosts(pages)
    got = [(r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, listed).orderBy("page_id").collect()]
    assert got == [("a.org", "a.org/x/", "block"), ("b.a.org", "org/", "allow"), ("ba.org", "org/", "allow"),
                   ("casino-win.com", None, "block"), ("a.org", None, "allow"), *[("", None, "allow")] * 3]
    assert url_filter.judge_urls(pages.limit(0), rules, listed).count() == 0


def test_listed_hosts_block_their_subdomains(spark):
    hosts = [*(f"h{i}.net" for i in range(2000)), "a.h1.net", "b.a.h2001.net", "h20010.net", "net", "", "a." * 3000 + "h7.net"]
    pages = spark.createDataFrame([(f"http://{h}/",) for h in hosts], "url string")
    listed = spark.createDataFrame([(f"h{i}.net",) for i in range(0, 2000) if i % 3 == 1] + [("a.h2001.net",), ("elsewhere.org",), (None,)], "host string")
    known = {r.host for r in listed.collect()}
    got = {r.host: r.verdict for r in url_filter.judge_urls(pages, [], listed).collect()}
    assert got == {h: "block" if any(h == k or h.endswith(f".{k}") for k in known if k) else "allow" for h in hosts}


def test_languages_of_held_out_texts(spark, odd_rows, no_rows):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"]}
    texts = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang)
             for i, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs.where("doc_id < 40"))
    rows = docs.where("doc_id >= 40").withColumn("p", language_id.predict_language("text", profiles)).collect()
    assert all(r.p.lang_pred == r.lang and 0 < r.p.score <= 1 for r in rows)
    odd = {r.doc_id: r.p for r in odd_rows.withColumn("p", language_id.predict_language("text", profiles)).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 7)] == ["und"] * 4 and odd[3].lang_pred == "aa"
    assert language_id.learn_profiles(no_rows.withColumn("lang", F.lit("x"))) == {}
    assert odd_rows.select(language_id.predict_language("text", {}).alias("p")).where("p.lang_pred = 'und'").count() == 9


def test_pseudonyms_keep_format_and_can_be_undone(spark, odd_rows):
    """All personal data here is made up."""
    text = ("Jo.55@mail.example.com, 4417744280351547?, +1 (017) 555-7713; 129.38.82.176 on 2001-02-28 and 31.12.1999; "
            "GB82 WEST 1234 5698 7654 32")
    new, replaced = pseudonyms.pseudonymize_text(text, b"key")
    assert replaced == 7 and not any(v in new for v in re.findall(r"[^\s,;?]*\d[^\s,;?]*", text) if len(v) > 5)
    assert pseudonyms.pseudonymize_text(new, b"key", restore=True)[0] == text
    assert pseudonyms.pseudonymize_text(text, b"key")[0] == new != pseudonyms.pseudonymize_text(text, b"other")[0]
    day = re.search(r"\d{4}-\d\d-\d\d", new)[0]
    assert 1900 <= dt.date.fromisoformat(day).year < 2100
    for clean in ("4417744280351548", "2001-02-30", "999.1.1.1", "version 3.11.2", "3.14159265358979", "a@b"):
        assert pseudonyms.pseudonymize_text(clean, b"key") == (clean, 0)
    got = odd_rows.withColumn("p", pseudonyms.pseudonymize("text", b"key")).collect()
    assert len(got) == 9 and all(r.p.text == r.text and r.p.replaced == 0 for r in got)


def test_values_end_before_the_next_value():
    """All personal data here is made up."""
    values = ["+1 (826) 555-4081", "+33 1 23 45 67 89", "+49 30 1234567", "(826) 555-4081", "190.137.223.204", "2001-02-28", "31.12.1999",
              "4417744280351547", "4111 1111 1111 1111", "jo.55@example.com", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    alone = {v: pseudonyms.pseudonymize_text(v, b"key")[0] for v in values}
    for first in values:
        for second in values:
            both = f"{first} {second}"
            assert pseudonyms.pseudonymize_text(both, b"key") == (f"{alone[first]} {alone[second]}", 2), both
            assert pseudonyms.pseudonymize_text(f"{alone[first]} {alone[second]}", b"key", restore=True)[0] == both


def test_cards_and_accounts_end_where_they_are_valid():
    """All personal data here is made up."""
    for value in ("4111 1111 1111 1111", "4111-1111-1111-1111", "4417744280351547", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"):
        alone = pseudonyms.pseudonymize_text(value, b"key")[0]
        for tail in (" 12/27", " 123", " 7", " BIC COBADEFF", " 2024 EUR"):
            assert pseudonyms.pseudonymize_text(value + tail, b"key") == (alone + tail, 1), value + tail
    rng = random.Random(3)
    for _ in range(300):  # some are valid at two endings
        payload = "".join(rng.choices("0123456789", k=18))
        digits = payload + pseudonyms._luhn_digit(payload)
        text = f"{digits[:4]} {digits[4:8]} {digits[8:12]} {digits[12:16]} {digits[16:]}"
        new, replaced = pseudonyms.pseudonymize_text(text, b"key")
        assert replaced == 1 and pseudonyms.pseudonymize_text(new, b"key", restore=True)[0] == text


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation(size):
    values = [pseudonyms.permute(i, size, b"k") for i in range(size)]
    assert sorted(values) == list(range(size)) and [pseudonyms.permute(v, size, b"k", True) for v in values] == list(range(size))


def test_benchmark_passages_with_edits(spark, odd_rows):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=25)) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (3, items[3]), (None, "x"), (77, None), (78, "short")], "item_id long, text string")
    index = decontamination.build_index(benchmark)
    texts, truth = [], []
    for i, item in enumerate(items):
        changed = list(item.upper() if i % 3 == 0 else item)
        for _ in range(i % 5):
            changed[rng.randrange(len(changed))] = rng.choice(["", "zz"[:1]])
        before = " ".join(rng.choices(words, k=40))
        texts.append(f"{before}. {''.join(changed)}, {' '.join(rng.choices(words, k=30))}")
        truth.append((i, len(before) + 2))
    for (item, start), found in zip(truth, decontamination.find_passages(texts, index), strict=True):
        assert [p[0] for p in found] == [item] and abs(found[0][1] - start) <= 4 and found[0][3] <= 5
    assert decontamination.find_passages([" ".join(rng.choices(words, k=4000)), None, ""], index) == [[], [], []]
    docs = spark.createDataFrame([*enumerate(texts), (100, words[0]), (101, None)], "doc_id long, text string")
    whole = decontamination.find_benchmark(docs, "doc_id", [index])
    blocks = list(decontamination.index_blocks(benchmark, block_characters=1500))
    assert len(blocks) > 2 and max(len(b.items) for b in blocks) < 20
    assert sorted(decontamination.find_benchmark(docs, "doc_id", blocks).collect()) == sorted(whole.collect()) and whole.count() == 20
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, blocks).collect()) == [100, 101]
    got = odd_rows.select(decontamination.passages("text", index).alias("p")).collect()
    assert len(got) == 9 and not any(r.p for r in got)
    assert decontamination.find_passages(texts, decontamination.build_index(benchmark.limit(0))) == [[]] * 20


def test_section_tokens_add_up(odd_rows):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        ranks = file.read()
    text = "Über den  \n\n Wolken\r\n日本語 🎉\nend"
    found = token_counts.section_tokens(text, ranks)
    assert "".join(text[s[1]:s[2]] for s in found) == text and [s[0] for s in found] == list(range(5))
    assert sum(s[3] for s in found) == len(token_counts.token_starts(text, ranks))
    assert token_counts.section_tokens(" " * 1_200_000 + "a", ranks)[0][2] == 1_200_001
    pieces = token_counts._encoding(ranks)[0]
    for text in ("a" + " \n\t" * 50_000 + " b  c", "x" + " " * 150_000, "\n" * 120_000 + "\x1c y", " " * 99_999 + "end"):  # the pattern still takes these
        sizes = [len(pieces.decode_single_token_bytes(t)) for t in pieces.encode_ordinary(text)]
        assert token_counts.token_starts(text, ranks).tolist() == np.cumsum([0, *sizes[:-1]]).tolist()
    got = {r.doc_id: r.s for r in odd_rows.select("doc_id", token_counts.count_section_tokens("text", ranks).alias("s")).collect()}
    assert got[0] == got[1] == [] and len(got[2]) == 1 and got[4][0].tokens >= 60_000


def test_backoff_model_is_normalised(spark, odd_rows, no_rows):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(9000)]
    texts = [(i, " ".join(words[i * 30:i * 30 + 30])) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = katz.train(docs)
    known = {r.word: r for r in model.words.collect()}
    seen: dict[bytes, dict[bytes, float]] = {}
    for r in model.bigrams.collect():
        seen.setdefault(r.history, {})[r.word] = 10 ** (r.gain - known[r.history].scale)
    once, twice = (sum(r["count"] == n and r.word != b"\n" for r in known.values()) for n in (1, 2))
    new_words = 10 ** model.unseen_score * max(1, once ** 2 / (2 * max(1, twice)))
    assert sum(10 ** r.own for r in known.values()) + new_words == pytest.approx(1)
    assert seen.keys() == known.keys()
    for history, after in seen.items():
        rest = new_words + sum(10 ** r.own for w, r in known.items() if w not in after)
        assert sum(after.values()) + 10 ** known[history].backoff * rest == pytest.approx(1)
    scored = katz.score(docs, model).collect()
    assert len(scored) == 300 and all(r.n_known == r.n_tokens == 31 and r.score < 0 for r in scored)
    odd = {r.doc_id: r for r in katz.score(odd_rows, model).collect()}
    assert odd[0].n_tokens == odd[2].n_tokens == 1 and odd[4].n_tokens == 60_001 and odd[4].n_known == 1
    assert katz.score(odd_rows, katz.train(no_rows)).where("score > -1e9 and score <= 0").count() == 9
    assert katz.score(no_rows, model).count() == 0


def test_rare_words_are_modelled_in_context(spark, monkeypatch):
    """Scores follow from the model's tables, whichever words and bigrams are looked up where the text lies."""
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(40)) for _ in range(200)] + ["zebra crossing ahead"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [*texts[:20], "Zebra  crossing ahead", "ahead crossing zebra", "new w1 words w2 w1", "", "crossing"]
    for words, bigrams in ((katz.WORDS, katz.BIGRAMS), (20, 50), (1, 1)):
        monkeypatch.setattr(katz, "WORDS", words)
        monkeypatch.setattr(katz, "BIGRAMS", bigrams)
        model = katz.train(docs)
        known = {r.word: r for r in model.words.collect()}
        gains = {(r.history, r.word): r.gain for r in model.bigrams.collect()}
        assert (b"zebra", b"crossing") in gains and (b"crossing", b"zebra") not in gains
        got = {r.doc_id: r for r in katz.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
        for i, text in enumerate(asked):
            tokens, score = [b"\n", *text.lower().encode().split(), b"\n"], 0.0
            for history, word in zip(tokens, tokens[1:], strict=False):
                if (history, word) in gains:
                    score += gains[history, word] - known[history].scale
                else:
                    score += known[word].own if word in known else model.unseen_score
                    score += known[history].backoff if history in known else 0.0
            assert got[i].score == pytest.approx(score) and got[i].n_tokens == len(tokens) - 1
            assert got[i].n_known == sum(w in known for w in tokens[1:])
        assert got[20].score > got[21].score + 1


def test_long_runs_beside_an_at_sign_take_little_time():
    for text in ("x" * 300_000 + " @", "@" + "x" * 300_000, "a@" + "b." * 150_000 + "1", "a.b" * 100_000 + "@"):
        begin = time.process_time()
        assert pseudonyms.pseudonymize_text(text, b"key") == (text, 0)
        assert time.process_time() - begin < 1


def test_addresses_that_touch_are_all_replaced():
    text = "mira@example.com.j_o@example.org,ann@example.net"
    new, replaced = pseudonyms.pseudonymize_text(text, b"key")
    assert replaced == 3 and not any(name in new for name in ("mira", "j_o@", "ann"))
    assert pseudonyms.pseudonymize_text(new, b"key", restore=True)[0] == text


def test_the_sessions_key_decides(spark):
    docs = spark.createDataFrame([("call +1 (826) 555-4081",)], "text string")

    def replaced():
        return docs.select(pseudonyms.pseudonymize("text", pseudonyms.session_key(spark))["text"]).first()[0]

    spark.conf.unset(pseudonyms.KEY_SETTING)
    drawn = replaced()
    assert len(spark.conf.get(pseudonyms.KEY_SETTING)) == 64 and replaced() == drawn
    found = {drawn}
    for key in ("one", "two"):
        spark.conf.set(pseudonyms.KEY_SETTING, key)
        found.add(replaced())
    spark.conf.unset(pseudonyms.KEY_SETTING)
    assert len(found) == 3
