"""Corpus operators against brute force, on small made-up rows with nulls, copies and odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cumulus.llm import (
    decontamination,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    queries,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filters,
)
from cumulus.llm.text import whitespace_words

# Extra columns whose names operators also use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size long, shard int, copy string, words string"


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(("river", "stone", "Été", "cloud", "amber", "field", "north", "wind7", "a", "of")) +
                    rng.choice(("", "s", "ing", ",", ".")) for _ in range(count))


def rows() -> list[tuple]:
    texts = [prose(i, 5 * i) for i in range(1, 25)]
    texts += [texts[20]] * 6 + [texts[20] + " end"]
    texts += [None, "", " \n\t ", "one", "one two", "!!! ###", "same line here\n" * 30, prose(99, 6000)]
    return [(i, text, "en", None if i % 7 == 0 else f"s{i % 3}", 1, 2, "x", "y") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*rows(), rows()[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def white_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_measures(spark, docs, empty):
    for row in quality_rules.judge_texts(spark, docs).collect():
        text = rows()[row["doc_id"]][1] or ""
        words = white_words(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if white_words(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.judge_texts(spark, empty).count() == 0


def test_repeats_are_exact_when_hashes_collide(spark, monkeypatch):
    texts = ["aa bb cc dd ee ff gg hh", "aa bb cc dd aa bb cc ee", "a b", ""]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    # Runs of equal length get the same hash.
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *words: F.length(F.concat(*words)).cast("long"))
    counted = table.select("text", quality_rules.repeated_window_words(whitespace_words(F.col("text"))).alias("n")).collect()
    assert {row["text"]: row["n"] for row in counted} == dict(zip(texts, (0, 6, 0, 0)))


def test_cascade_keeps_what_every_rule_passes(spark, docs, empty):
    verdicts = quality_rules.judge_texts(spark, docs).collect()
    kept = quality_rules.keep_good_texts(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in verdicts if r["kept"])
    assert not any(r["kept"] for r in verdicts if r["base_failed"])
    assert quality_rules.keep_good_texts(spark, empty).count() == 0


def fingerprint(text):
    words = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest reachable id, by spreading labels over all close pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicate_groups(spark, docs, empty):
    prints = {row[0]: fingerprint(row[1]) for row in rows()}
    expected = groups_of(prints, 3)
    found = simhash.near_duplicate_groups(spark, docs).collect()
    assert len(found) == docs.count()
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {
        (i, prints[i], expected[i]) for i in prints}
    kept = simhash.drop_near_duplicates(spark, docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicate_groups(spark, empty).count() == 0


@pytest.mark.parametrize("max_bits,block_rows", [(0, 50), (3, 1000), (3, 7), (5, 20)])
def test_links_connect_all_close_fingerprints(spark, max_bits, block_rows):
    rng = random.Random(max_bits)
    prints = {i: rng.getrandbits(64) for i in range(60)}
    for i in range(60, 160):
        prints[i] = prints[rng.randrange(i)] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
    prints = {i: value for i, value in prints.items() if value not in [prints[j] for j in range(i)]}
    unique = spark.createDataFrame([(i, v - 2**64 if v >= 2**63 else v) for i, v in prints.items()], "rep long, fingerprint long")
    links = simhash.fingerprint_links(unique, max_bits, block_rows)
    assert all((prints[r["u"]] ^ prints[r["v"]]).bit_count() <= max_bits for r in links.collect())
    label = {r["vertex"]: r["component"] for r in simhash.connected_components(spark, links).collect()}
    assert {i: label.get(i, i) for i in prints} == groups_of(prints, max_bits)


def test_contamination(spark, docs, empty):
    texts = {row[0]: row[1] for row in rows()}
    item = " ".join(white_words(texts[23])[20:60])
    bench = [(1, item), (2, "ONE two"), (3, None), (4, "###"), (5, prose(500, 30)), (6, " ".join(white_words(texts[10])[3:13]))]
    table = spark.createDataFrame(bench, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for number, text in bench:
        found = words(text)
        length = min(10, len(found))
        for i in range(len(found) - length + 1 if found else 0):
            windows[tuple(found[i : i + length])].add(number)
    hits = 0
    for row in decontamination.contamination(spark, docs, table).collect():
        own, covered, items = words(texts[row["doc_id"]]), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                if tuple(own[i : i + length]) in windows:
                    items |= windows[tuple(own[i : i + length])]
                    covered |= set(range(i, i + length))
        assert (row["n_words"], row["n_hit"], set(row["items"] or ())) == (len(own), len(covered), items)
        hits += bool(covered)
    assert hits >= 3
    clean = decontamination.drop_contaminated(spark, docs, table)
    assert clean.columns == docs.columns and clean.select("doc_id").distinct().count() == len(rows()) - hits
    assert decontamination.contamination(spark, empty, table).count() == 0
    assert decontamination.drop_contaminated(spark, docs, table.limit(0)).count() == docs.count()


def test_mix_meets_targets(spark, docs, empty):
    plan, sizes = mixing.plan_mix(spark, docs, shards=5)
    draws = mixing.draw_copies(sizes, plan).collect()
    taken, most = Counter(), Counter()
    assert sum(max(1, row["copies"]) for row in draws if not row["copy"]) == len(draws)
    assert sum(not row["copy"] for row in draws) == docs.count()
    for row in draws:
        if row["copy"] is not None:
            taken[row["source"]] += row["size"]
            most[row["id"]] += 1
            assert 0 <= row["mix_shard"] < 5
    sources = {row["source"]: row for row in plan.sources.collect()}
    total = sum(len(white_words(r[1])) for r in [*rows(), rows()[3]])
    assert sum(s["source_size"] for s in sources.values()) == total
    assert sum(s["target"] for s in sources.values()) == pytest.approx(total)
    for name, source in sources.items():
        assert source["target"] <= 3 * source["source_size"] + 1e-6
        assert taken[name] <= source["target"] + 1e-6
    mixed = mixing.mixed_documents(spark, docs, shards=5)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(row["copy"] is not None for row in draws)
    assert mixing.mixed_documents(spark, empty).count() == 0


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by weights 1, 2, 3 in turn; what exceeds three times a source's size goes to the others by weight."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(names):
        left = sum(sizes.values()) - sum(targets.values())
        open_weights = sum(weights[name] for name in names if name not in targets)
        shares = {name: left * weights[name] / open_weights for name in names if name not in targets}
        full = {name: 3.0 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]}
        targets |= full or shares
    return targets


def test_targets_follow_from_weights_and_the_mix_meets_them(spark, tmp_path):
    counts = {"a": 400, "b": 30, "c": 90, "d": 4, None: 200}
    rows = [(i, name, "word " * (5 + i * 7 % 60)) for i, name in enumerate(n for n, count in counts.items() for _ in range(count))]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sizes = Counter()
    for _, name, text in rows:
        sizes[name] += len(text.split())
    targets, taken = shared_out(sizes), Counter()
    for row in queries.source_mix(spark, str(tmp_path)).collect():
        assert (row["source_size"], row["target"]) == (sizes[rows[row["doc_id"]][1]], pytest.approx(targets[rows[row["doc_id"]][1]]))
        assert row["taken"] <= 3 * row["size"]
        taken[rows[row["doc_id"]][1]] += row["taken"]
    assert all(0 <= targets[name] + 1e-6 - taken[name] < 10 for name in counts)


@pytest.mark.parametrize("weights", [(1.0, 1.0), (3.0, 7.0)])
def test_short_documents_fill_the_gap_of_a_long_one(spark, weights):
    texts = [("a", 3000)] + [("a", 20)] * 60 + [("b", 50)] * 100
    table = spark.createDataFrame([(i, "word " * n, s) for i, (s, n) in enumerate(texts)], "doc_id long, text string, source string")
    shares = spark.createDataFrame(list(zip("ab", weights)), "source string, weight double")
    for seed in (1, 2):
        plan, sizes = mixing.plan_mix(spark, table, shares, shards=3, seed=seed)
        taken = Counter()
        for row in mixing.deal_copies(sizes, plan).collect():
            taken[row["source"]] += row["copies"] * row["size"]
            assert row["copies"] <= 3
        for source in plan.sources.collect():
            assert 0 <= source["target"] - taken[source["source"]] < {"a": 40, "b": 100}[source["source"]]


def test_mixed_shards_stay_together_in_order(spark, docs, tmp_path):
    plan, sizes = mixing.plan_mix(spark, docs, shards=5)
    draws = [row for row in mixing.draw_copies(sizes, plan).collect() if row["copy"] is not None]
    draws.sort(key=lambda row: (row["mix_shard"], row["mix_order"]))
    mixed = mixing.mixed_documents(spark, docs, shards=5)
    assert [row["doc_id"] for row in mixed.collect()] == [row["id"] for row in draws]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in queries.source_mix(spark, str(tmp_path)).collect():
        assert len(row["mix_shard"]) == len(row["mix_order"]) and len(row["mix_shard"]) * row["size"] == row["taken"]
        assert all(0 <= shard < 24 for shard in row["mix_shard"])


def test_blocks_split_exactly(spark):
    quotas = spark.createDataFrame([("a", 70), ("b", 10), (None, 1)], "source string, blocks int")
    dealt = mixing.split_blocks(quotas, 6, 1).collect()
    assert len({(r["source"], r["block"]) for r in dealt}) == len(dealt) == 81
    per_shard = Counter(r["shard"] for r in dealt)
    assert set(per_shard) == set(range(6)) and max(per_shard.values()) - min(per_shard.values()) <= 2


def test_shards_hold_every_row_once(spark, docs, empty):
    placed = sharding.assign_shards(spark, docs, shards=3).collect()
    assert sorted(r["doc_id"] for r in placed) == sorted(r["doc_id"] for r in docs.collect())
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
        assert row["size"] == len((rows()[row["doc_id"]][1] or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(spark, empty).count() == 0


def test_shard_report(spark, docs, tmp_path):
    import zlib

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_shards(spark, str(tmp_path)).collect()
    assert len(found) == docs.count()
    for row in found:
        text = (rows()[row["doc_id"]][1] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text) + 8, zlib.crc32(text), "bytes", None)


def test_equal_texts_share_a_shard(spark):
    texts = [(i, prose(i % 200, 30)) for i in range(1000)]
    placed = sharding.assign_shards(spark, spark.createDataFrame(texts, "doc_id long, text string"), shards=6).collect()
    together = defaultdict(set)
    for row in placed:
        together[row["text_crc32"]].add(row["shard"])
    # Only the last groups, for which no shard has room as a whole, are split.
    assert len(together) == 200 and sum(len(shards) == 1 for shards in together.values()) >= 180


def test_pipeline_keeps_copies_apart_and_sources_mixed(spark, tmp_path):
    import corpus_pipeline

    # Sources of 600 and 1200 different texts, of which the second has to be repeated to reach its weight.
    texts = [(i, " ".join(prose(j, 1) + str(i * j % 997) for j in range(i, i + 60)), "en", "a" if i % 3 else "b", 1) for i in range(1800)]
    spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "no such passage anywhere")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    where = defaultdict(list)
    for row in placed:
        where[row["doc_id"]].append((row["shard"], row["slot"]))
    pairs = [(a, b) for places in where.values() for i, a in enumerate(places) for b in places[:i]]
    assert len(pairs) > 100
    assert sum(a[0] == b[0] for a, b in pairs) < 0.12 * len(pairs)
    assert sum(a[0] == b[0] and abs(a[1] - b[1]) == 1 for a, b in pairs) < 0.02 * len(pairs)
    shares = defaultdict(list)
    for row in placed:
        shares[row["shard"]].append(row["doc_id"] % 3 == 0)
    assert len(shares) == 24 and all(0.4 < np.mean(share) < 0.9 for share in shares.values())


def test_placing_balances_all_loads():
    rng = np.random.default_rng(3)
    loads = rng.lognormal(0, 1, (4000, 3))
    shard = sharding.place(np.arange(4000), loads, 8)
    for column in loads.T:
        sums = np.bincount(shard, column, 8)
        assert sums.max() / sums.mean() < 1.01
    pieces = sharding.place(np.zeros(40, int), np.ones((40, 3)), 4)
    assert np.bincount(pieces).tolist() == [10] * 4


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/xyz", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://A.org/xy?q": ("a.org/x", "block"), "https://b.a.org/xyz/1": ("a.org/xyz", "allow"), "http://a.org": (None, "allow"),
            "http://ba.org/x": ("org/", "allow"), "a.org/x": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
            "x://c.com/://a.org/x#f": (None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in urls for _ in range(2)], "url string, rule string")
    judged = url_filters.judge_urls(pages, rules).collect()
    assert len(judged) == 2 * len(urls)
    assert all((r["rule"], r["verdict"]) == urls[r["url"]] for r in judged)


def test_url_rules_against_every_rule(spark):
    rng = random.Random(11)
    hosts = ["org", "a.org", "b.a.org", "com", "x.com", "aorg", ""]
    paths = ["", "/", "/a", "/ab", "/a/b", "/b?a", "/ab#/a"]
    rules = [(host, path, rng.choice(("allow", "block"))) for host in hosts[:5] for path in paths[:5] if rng.random() < 0.4]
    urls = [f"{rng.choice(('http://', 'HTTPS://', ''))}{rng.choice(hosts).upper() if rng.random() < 0.3 else rng.choice(hosts)}"
            f"{rng.choice(paths)}" for _ in range(300)]

    def judge(url: str):
        if "://" not in url:
            host, path = "", ""
        else:
            host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups()
        host = host.lower()
        fitting = [rule for rule in rules if (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1])]
        best = max(fitting, key=lambda rule: (len(rule[0] + rule[1]), len(rule[1]), rule[2]), default=None)
        return (host, path, best and f"{best[0]}{best[1]}", best[2] if best else "allow")

    table = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id int, url string")
    found = url_filters.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert got == {i: judge(url) for i, url in enumerate(urls)}


def test_token_histogram(spark, docs, tmp_path):
    import base64

    ranks = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    (tmp_path / "bytes.tiktoken").write_bytes(ranks)
    lengths = [len((row["text"] or "").encode()) for row in docs.collect()]
    histogram = token_counts.length_histogram(spark, docs, str(tmp_path / "bytes.tiktoken")).collect()
    assert Counter({r["n_tokens"]: r["n_docs"] for r in histogram}) == Counter(lengths)
    for row in histogram:
        assert row["truncated_tokens"] == sum(min(n, row["n_tokens"]) for n in lengths)
        assert row["docs_beyond"] == sum(n > row["n_tokens"] for n in lengths)


def test_long_white_space_does_not_change_counts():
    import base64

    ranks = [bytes([i]) for i in range(256)] + [b"  ", b"    ", b" a", b"\n\n", b" \n"]
    file = b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(ranks))
    plain, careful = token_counts.token_counter(file), token_counts.token_counter(file, long_space=3)
    rng = random.Random(9)
    for _ in range(500):
        text = "".join(rng.choice(("a", "b1", " ", "  ", "     ", "\n", "\n\n", "\t", "\x1c", "\u2003", "!")) for _ in range(rng.randrange(30)))
        assert careful(text) == plain(text)
    # All but the last space make groups of four, with one of two and a single one left over.
    assert plain("a" + " " * 2_000_000 + "a") == 1 + 499_999 + 1 + 1 + 1


def test_license_notices(spark, docs, empty):
    notice = licenses.NOTICES["MIT header"]
    changed = notice.replace("free of charge", "free of any charge").replace("obtaining", "getting")
    text = f"{prose(1, 40)} {changed}; {prose(2, 40)} Released under the MIT license. {prose(3, 9)}"
    table = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, prose(4, 50))], "doc_id long, text string")
    found = {r["notice"]: r for r in licenses.license_notices(table).collect()}
    assert set(found) == {"MIT", "MIT header"}
    assert found["MIT"]["matched"] == text[found["MIT"]["start"] : found["MIT"]["end"]] == "Released under the MIT license"
    assert 0.9 < found["MIT header"]["coverage"] < 1
    assert licenses.license_notices(empty).count() == 0


@pytest.mark.parametrize("text, names", [
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the General Public License v3.0.", ["GPL-3.0"]),
    ("This work is licensed under the Pebble General Public License, version 3.", []),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
    ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ("Licensed under CC BY-NC 9.0", ["CC-BY-NC"]),
    ("Licensed under the Mozilla Public License, version 2.0", ["MPL-2.0"]),
    ("Licensed under the Apache License, Version 2.0. Released under the MIT License.", ["Apache-2.0", "MIT"]),
    ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause identifier"]),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. "
     "<https://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies of this license document, but "
     "changing it is not allowed.", ["GPL-3.0 text"]),
    ("Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS FOR USE, "
     "REPRODUCTION, AND DISTRIBUTION", ["Apache-2.0 text"]),
    ("THE SOFTWARE IS PROVIDED 'AS IS', WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
     "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.", ["MIT disclaimer"]),
])
def test_licenses_get_their_own_name(text, names):
    index = licenses.NoticeIndex(licenses.NOTICES)
    assert [found[0] for found in licenses.find_notices(text, index, 0.8)] == names


def test_no_notice_that_reaches_the_coverage_is_missed():
    index = licenses.NoticeIndex(licenses.NOTICES)
    for text, name in (("Released under MIT License.", "MIT"), ("Licensed by CC BY-NC 4.0", "CC-BY-NC-4.0")):
        assert [found[0] for found in licenses.find_notices(f"A stone. {text} A river.", index, 0.8)] == [name]
    rng = random.Random(5)
    for name in ("MIT header", "BSD header", "ISC header"):
        words = licenses.WORD.findall(licenses.NOTICES[name])
        for _ in range(20):
            changed = list(words)
            for at in rng.sample(range(len(words)), len(words) // 5):
                changed[at] = "pebble"
            assert [found[0] for found in licenses.find_notices(" ".join(changed), index, 0.8)] == [name]


def test_fingerprints_miss_no_match_of_a_plain_alignment():
    chosen = {name: licenses.NOTICES[name] for name in ("MIT", "MIT header", "BSD header", "GPL-3.0", "Unlicense", "MIT disclaimer", "Zlib")}
    index = licenses.NoticeIndex(chosen)
    rng = random.Random(6)
    for _ in range(60):
        wording = rng.choice(list(chosen.values()))
        words = licenses.WORD.findall((wording if isinstance(wording, str) else rng.choice(wording)).lower())
        for _ in range(rng.randrange(len(words) // 4 + 1)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choice(([], ["pebble"], ["the"]))
        text = " ".join(["some", "licence", "the", *words, "and", "mit"])
        numbers = np.array([index.vocabulary.get(word, 0) for word in text.split()])
        everywhere = [
            match for notice in index.notices for shift in range(-8, len(numbers))
            if (match := licenses.align(notice, numbers, shift)) and notice.accepts(match, 0.8)]
        expected = {(match.name, match.coverage) for match in licenses.best_matches(everywhere, len(numbers))}
        assert {found[:2] for found in licenses.find_notices(text, index, 0.8)} == expected


# Invented labels: "zorgish" stands for an insult, capitals and symbols for bad text.
def labelled(spark):
    texts = [(i, prose(i, 60) + (" zorgish" if i % 3 == 0 else "") + prose(i + 900, 20)) for i in range(400)]
    texts = [(i, text.upper().replace(" ", " ### ") if i % 4 == 0 else text) for i, text in texts]
    docs = spark.createDataFrame([(*t, "en") for t in texts] + [(400, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(400)] + [(401, None, None)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def test_classifiers_on_held_out_texts(spark):
    docs, labels = labelled(spark)
    toxic = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    good = {r["doc_id"]: r["score"] for r in quality_classifier.quality_scores(docs, labels).collect()}
    import zlib

    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([(toxic[i] >= 0.5) == (i % 3 == 0) for i in held]) > 0.95
    assert np.mean([(good[i] >= 0.5) == (i % 4 != 0) for i in held]) > 0.95
    assert 0 <= toxic[400] <= 1 and 0 <= good[400] <= 1
    assert quality_classifier.quality_scores(docs, labels.limit(0)).count() == 401
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
